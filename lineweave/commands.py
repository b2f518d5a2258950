"""Expose jobs (functions that take a SparkSession and an input directory) as CLI subcommands."""

import argparse
import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from lineweave.session import build_session
from lineweave.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]

_OPTION_TYPES = {int: int, int | None: int, float: float, str | None: str}


class CommandLine:
    """CLI with one subcommand per job and an option for each job parameter of a supported scalar type."""

    def __init__(self, program: str, description: str, jobs: Iterable[Job]):
        self.parser = argparse.ArgumentParser(prog=program, description=description)
        self._commands = self.parser.add_subparsers(metavar="JOB", required=True)
        for job in jobs:
            self._add_job(job)

    def add_command(
        self,
        name: str,
        description: str,
        action: Callable[[SparkSession, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        """Register a subcommand with the common arguments and return its parser."""
        subparser = self._commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("input_dir", help="folder of input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser

    def run(self, argv: Iterable[str] | None = None) -> None:
        args = self.parser.parse_args(argv)
        args.action(build_session(args.master), args)

    def _add_job(self, job: Job) -> None:
        subparser = self.add_command(job.__name__, job.__doc__, _run_job)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output-dir",
            help="folder for the result and the job's tables; else rows are shown",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            if param.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            elif param.name != "output_dir" and param.annotation in _OPTION_TYPES:
                subparser.add_argument(
                    flag, type=_OPTION_TYPES[param.annotation], default=param.default
                )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_params = inspect.signature(args.job).parameters
    result = args.job(
        spark,
        **{name: value for name, value in vars(args).items() if name in job_params},
    )
    if args.output_dir:
        Warehouse(spark, f"{args.output_dir}/results").table(args.job.__name__).replace(
            result
        )
    else:
        result.show(truncate=80)
