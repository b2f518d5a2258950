"""Streaming jobs that process event log lines as they arrive."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.operators import eventlog
from lineweave.sources.warehouse import Table, Warehouse
from lineweave.streaming.base import Flow, StreamJob, filter_affected_rows


class LoggedExecutions(StreamJob):
    """Maintains the executions whose start and end lines have both arrived, in either order."""

    name = "live_logged_executions"
    key = eventlog.EXECUTION_KEY
    feeds = ("listener_log",)

    def flows(self) -> dict[str, Flow]:
        lines_df = self.stream("listener_log")
        quarantine = self.side_table("quarantine", ["line_id"])
        finished_df = (
            eventlog.with_outcome(eventlog.pair_starts_and_ends(lines_df))
            .where("start IS NOT NULL AND end IS NOT NULL")
            .selectExpr(
                *self.key,
                "root_execution_id",
                "started_at",
                "ended_at",
                "duration_ms",
                "status",
            )
        )

        def quarantine_malformed_lines(batch_df: DataFrame, batch_id: int) -> None:
            quarantine.upsert(eventlog.find_malformed_lines(batch_df), batch_id)

        return {
            "executions": self.stateful_flow(finished_df, self.stored.upsert),
            "quarantine": Flow(lines_df, quarantine_malformed_lines),
        }


class SinkPaths(StreamJob):
    """Maintains the sink paths of streaming queries, with their batch and row counts.

    A report may correct an earlier one. Each batch therefore looks up only the reports with matching keys,
    and appends the difference between the totals with and without its own reports.
    """

    name = "live_sink_paths"
    key = ["app_id", "query_id", "qualified_name"]
    feeds = ("listener_log",)

    @classmethod
    def table_in(cls, warehouse: Warehouse) -> Table:
        return warehouse.table(cls.name, combine=cls._add_up)

    @classmethod
    def _add_up(cls, totals_df: DataFrame) -> DataFrame:
        agg_funcs = {"n_batches": "sum", "last_batch_id": "max", "n_input_rows": "sum"}
        agg_exprs = exprs(
            *(
                f"{agg_func}({column}) AS {column}"
                for column, agg_func in agg_funcs.items()
            )
        )
        return totals_df.groupBy(*cls.key, "type_name").agg(*agg_exprs)

    def flows(self) -> dict[str, Flow]:
        journal = self.side_table(
            "reports", partition=self.bucket("query_id", "batch_id")
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            journal.append(
                batch_df.selectExpr("*", f"{batch_id}L AS arrived_in"), batch_id
            )
            report_keys_df = journal.batch(batch_id).select(*self.key, "batch_id")
            reports_df = filter_affected_rows(
                journal.read(near=report_keys_df), report_keys_df
            )
            prior_totals_df = eventlog.aggregate_sink_reports(
                reports_df.where(f"arrived_in < {batch_id}")
            )
            retractions_df = prior_totals_df.selectExpr(
                *self.key, "type_name", "-n_batches", "last_batch_id", "-n_input_rows"
            )
            self.stored.append(
                eventlog.aggregate_sink_reports(reports_df).union(retractions_df),
                batch_id,
            )

        return {
            "sinks": Flow(
                eventlog.extract_sink_reports(
                    self.stream("listener_log"), self.static["app_settings"]
                ),
                write_batch,
            )
        }
