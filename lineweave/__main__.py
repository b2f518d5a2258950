"""The command line: ``python -m lineweave JOB INPUT_DIR [--output-dir DIR]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lineweave.commands import CommandLine, Job
from lineweave.jobs import (
    catalog,
    collector,
    eventlog,
    graph,
    harvest,
    learning,
    naming,
    store,
    streams,
    usage,
)
from lineweave.sources.feeds import Feeds
from lineweave.streaming.base import KEY_BUCKETS, StreamJob
from lineweave.streaming.collector import LogCollector

JOB_MODULES = (
    collector,
    harvest,
    naming,
    catalog,
    store,
    eventlog,
    usage,
    graph,
    streams,
    learning,
)


def find_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_streams() -> dict[str, type[StreamJob]]:
    """Return the streaming job classes, keyed by output table name."""
    return {job_cls.name: job_cls for job_cls in StreamJob.__subclasses__()}


def build_commands() -> CommandLine:
    """Build the CLI with one subcommand per job, plus ``follow`` for streaming jobs."""
    cli = CommandLine(
        "lineweave", "Lineage and metadata jobs for Spark.", find_jobs().values()
    )
    follow = cli.add_command(
        "follow", "Keep a table current from files as they land.", _follow
    )
    follow.add_argument("--table", choices=find_streams(), required=True)
    follow.add_argument(
        "--landing-dir",
        required=True,
        help="folder of event logs, or with a sub-folder per feed",
    )
    follow.add_argument(
        "--output-dir",
        required=True,
        help="folder for the table and the record of progress",
    )
    follow.add_argument("--max-files-per-batch", type=int)
    follow.add_argument(
        "--key-buckets",
        type=int,
        default=KEY_BUCKETS,
        help="partitions of what the job remembers",
    )
    follow.add_argument(
        "--stock-logs",
        action="store_true",
        help="the event logs are those of an unmodified Spark",
    )
    follow.add_argument(
        "--every", help="an interval such as '1 minute'; without it, catch up and stop"
    )
    return cli


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    job_cls = find_streams()[args.table]
    feeds = Feeds(spark, args.input_dir)
    options = {"stock_logs": args.stock_logs} if job_cls is LogCollector else {}
    job = job_cls(
        feeds,
        args.landing_dir,
        args.output_dir,
        args.max_files_per_batch,
        args.key_buckets,
        **options
    )
    if args.every:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def main(argv: Sequence[str] | None = None) -> None:
    build_commands().run(argv)


if __name__ == "__main__":
    main()
