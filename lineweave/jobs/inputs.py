"""Derived inputs shared across jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lineweave.operators import catalog_events, processes
from lineweave.operators.executions import classify_executions
from lineweave.operators.graph import DatasetGraph
from lineweave.operators.logged_lineage import COMMAND_ROOTS, LoggedStatements
from lineweave.plans.staging import materialize
from lineweave.sources.event_logs import read_event_logs
from lineweave.sources.feeds import Feeds


class Inputs(Feeds):
    """Reader for an input directory that applies common preprocessing to its tables.

    Event logs are read from the text files in ``log_dir`` if set, otherwise from ``listener_log``.
    """

    def __init__(self, spark: SparkSession, input_dir: str, log_dir: str | None = None):
        super().__init__(spark, input_dir)
        self.log_dir = log_dir

    @cached_property
    def runs(self) -> DataFrame:
        return classify_executions(self["executions"], self["app_settings"])

    @cached_property
    def events(self) -> DataFrame:
        return catalog_events.classify_events(
            self["catalog_events"], self["app_settings"]
        )

    @cached_property
    def log(self) -> DataFrame:
        return (
            read_event_logs(self.spark, self.log_dir)
            if self.log_dir
            else self["listener_log"]
        )

    def logged_edges(self, stock_logs: bool) -> DataFrame:
        """Extract lineage edges from the commands in the event logs, excluding V2 writes."""
        tables = self.log, self["app_settings"], self["connections"]
        return LoggedStatements(
            *tables, stock_logs, roots=COMMAND_ROOTS
        ).lineage_edges()

    def lineage_edges(self) -> DataFrame:
        return processes.extract_lineage_edges(self.runs, self["plan_nodes"])

    def process_datasets(self, *span_columns: str) -> DataFrame:
        """Materialize ``processes.process_datasets`` for operators that read the result multiple times."""
        return materialize(
            processes.process_datasets(self.runs, self["plan_nodes"], *span_columns)
        )

    def graph(self) -> DatasetGraph:
        edges = processes.lineage_edges(
            processes.get_process_roles(self.runs, self["plan_nodes"])
        )
        return DatasetGraph(edges.drop("process_qn"))
