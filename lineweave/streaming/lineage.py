"""Incrementally maintain lineage edges from the execution and plan node streams."""

from pyspark.sql import DataFrame

from lineweave.operators import processes
from lineweave.operators.executions import (
    classify_executions,
    prune_command_runs,
    filter_by_verdict,
)
from lineweave.plans.staging import materialize_as_table
from lineweave.streaming.base import (
    Flow,
    StreamJob,
    filter_affected_rows,
    id_range_expr,
)


class LineageEdges(StreamJob):
    """Maintain the lineage edges of all processes seen so far.

    Either stream may arrive first, and a late input can turn a stored output into a cycle, so edges must
    be retracted as well as inserted. Relevant rows from both streams are appended to a journal, which is
    used to recompute the edges of the processes affected by each micro-batch.
    """

    name = "live_lineage_edges"
    key = ["process_qn"]
    feeds = ("executions", "plan_nodes")

    def flows(self) -> dict[str, Flow]:
        journal = self.side_table("journal", partition=id_range_expr("id"))

        def read_journal_entries(ids: DataFrame, entry_column: str) -> DataFrame:
            return filter_affected_rows(
                journal.read(near=ids).where(f"{entry_column} IS NOT NULL"), ids
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            journal.append(batch_df, batch_id)
            root_ids = read_journal_entries(
                journal.batch(batch_id).select("id"), "root_id"
            ).selectExpr("root_id AS id")
            affected_runs = materialize_as_table(
                read_journal_entries(materialize_as_table(root_ids), "run").selectExpr(
                    "run.*"
                )
            )
            leaves = read_journal_entries(
                affected_runs.selectExpr("execution_id AS id"), "leaf"
            ).selectExpr("leaf.*")
            edges = processes.extract_lineage_edges(affected_runs, leaves)
            self.stored.upsert(
                edges, batch_id, retire=affected_runs.select("process_qn").distinct()
            )

        return {"edges": Flow(self._arrivals(), process_batch)}

    def _arrivals(self) -> DataFrame:
        """Stream journal entries: runs keyed by root execution ID, ``root_id`` mappings and leaves by execution ID."""
        runs = filter_by_verdict(
            classify_executions(self.stream("executions"), self.static["app_settings"]),
            "process",
        )
        root_id_expr = "nvl(root_execution_id, execution_id)"
        entries_expr = f"stack(2, {root_id_expr}, NULL, run, execution_id, {root_id_expr}, NULL) AS (id, root_id, run)"
        runs = (
            prune_command_runs(runs)
            .selectExpr("*", "struct(*) AS run")
            .selectExpr(entries_expr)
        )
        leaves = self.stream("plan_nodes").where("is_leaf AND leaf_kind IS NOT NULL")
        return runs.unionByName(
            leaves.selectExpr("execution_id AS id", "struct(*) AS leaf"),
            allowMissingColumns=True,
        )
