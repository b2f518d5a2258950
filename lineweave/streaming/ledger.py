"""Incrementally maintain the dataset graph by merging in batches of executions."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from lineweave.functions import exprs, times
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators import mentions, processes
from lineweave.operators.executions import prune_command_runs, filter_by_verdict
from lineweave.operators.processes import EDGE_KEY, OUTPUT_KEY
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import (
    run_concurrently,
    materialize_as_table,
    materialize_partitioned,
    scratch_scope,
)
from lineweave.sources.warehouse import Warehouse
from lineweave.streaming.base import filter_affected_rows, id_range_expr

_ID_RANGE = id_range_expr("bigint(substring_index(process_qn, '.', -1))")
_COLUMNS_WITH_ID_RANGE = "*", f"{_ID_RANGE} AS id_range"
_FACT_COLUMNS = ["process_qn", "role", *ENTITY_KEY_COLUMNS, "ended_at"]
_EDGE_AGGREGATES = (
    "sum(n_processes) AS n_processes",
    "min(first_seen) AS first_seen",
    "max(last_seen) AS last_seen",
)
_MAX_BATCH_ID = 2**31 - 1


class _Revisions(NamedTuple):
    """The data needed to correct processes that span multiple batches.

    ``datasets`` holds their datasets as of each of those batches, and ``edges`` counts all edges into their outputs.
    A row is valid from ``batch`` (inclusive) to ``until`` (exclusive), the next batch that revises its process.
    """

    datasets: DataFrame
    edges: DataFrame


class EdgeLedger:
    """Stores the dataset graph and the per-process datasets needed to correct it.

    Both are stored by execution ID range. A batch reads only the ranges of its own processes. When it
    revises a process, it recomputes only the edges into that process's outputs, within the same range.
    Batches merged in the same run share these lookups to avoid rereading the history for each one.

    Each batch is applied in atomic steps: first to the datasets, then to the graph and the table of
    processed executions. If a run is interrupted between steps, the next run completes it.
    """

    def __init__(self, warehouse: Warehouse):
        self.datasets = warehouse.table(
            "merged_process_datasets", ["process_qn"], partition=_ID_RANGE
        )
        self.edges = warehouse.table("merged_dataset_edges", ["id_range", *OUTPUT_KEY])
        self.done = warehouse.table("merged_executions")

    def graph(self) -> DataFrame:
        """Return the dataset edges aggregated over all batches merged so far."""
        return self.edges.read().groupBy(*EDGE_KEY).agg(*exprs(*_EDGE_AGGREGATES))

    def merge_weeks(
        self,
        runs_df: DataFrame,
        plan_nodes_df: DataFrame,
        max_batches: int | None = None,
    ) -> None:
        """Merge unprocessed runs, regardless of when they arrived, in one batch per UTC week of arrival."""
        with scratch_scope(runs_df.sparkSession):
            for batch_id in set(self.datasets.numbers) - set(self.edges.numbers):
                pending_df = self.datasets.batch(batch_id).selectExpr(
                    "*", f"{batch_id} AS batch"
                )
                self._update_graph(batch_id, self._revisions(batch_id, pending_df))
            runs_df = prune_command_runs(filter_by_verdict(runs_df, "process"))
            if self.done.numbers:
                runs_df = runs_df.join(self.done.read(), "execution_id", "left_anti")
            runs_df = materialize_partitioned(
                runs_df.selectExpr("*", f"{times.utc_week('received_at')} AS week"),
                "week",
            )
            weeks = [
                f"DATE '{week}'"
                for (week,) in sorted(runs_df.select("week").distinct().collect())
            ][:max_batches]
            if not weeks:
                return
            # Read the plans once for all pending weeks.
            facts_df = build_process_facts(
                runs_df.where(f"week <= {weeks[-1]}"), plan_nodes_df, "week"
            )
            self.merge(
                materialize_partitioned(facts_df, "week"),
                runs_df,
                [f"week = {week}" for week in weeks],
            )

    def merge(
        self,
        facts_df: DataFrame,
        runs_df: DataFrame,
        batch_filters: Sequence[str] = ("true",),
    ) -> None:
        """Merge the output of ``build_process_facts`` for ``runs_df``. Previously merged facts have no effect.

        Each predicate in ``batch_filters`` defines a batch (one by default) and must split both inputs the same way.
        """
        first_batch_id = max(self.datasets.numbers, default=-1) + 1
        when_clauses = " ".join(
            f"WHEN {predicate} THEN {batch_id}"
            for batch_id, predicate in enumerate(batch_filters, first_batch_id)
        )
        revisions = self._revisions(
            first_batch_id,
            facts_df.selectExpr(*_FACT_COLUMNS, f"CASE {when_clauses} END AS batch"),
        )
        for batch_id, predicate in enumerate(batch_filters, first_batch_id):
            self._update_datasets(
                batch_id, facts_df.where(predicate).select(*_FACT_COLUMNS), revisions
            )
            mark_processed = partial(
                self.done.append, runs_df.where(predicate).select("execution_id")
            )
            run_concurrently(
                runs_df.sparkSession,
                partial(self._update_graph, batch_id, revisions),
                mark_processed,
            )

    def _stored_before(
        self, batch_id: int, processes_df: DataFrame
    ) -> DataFrame | None:
        """Read earlier facts in the given processes' ID ranges as one batch, or return None if no earlier batch exists."""
        if min(self.datasets.numbers, default=batch_id) >= batch_id:
            return None
        return self.datasets.read(batch_id - 1, near=processes_df).selectExpr(
            "*", f"{batch_id - 1} AS batch"
        )

    def _known_before(self, batch_id: int, facts_df: DataFrame) -> DataFrame | None:
        """Read earlier facts for the processes in ``facts_df``, or return None if no earlier batch exists."""
        processes_df = facts_df.where("role IS NULL").select("process_qn")
        stored_df = self._stored_before(batch_id, processes_df)
        return (
            None
            if stored_df is None
            else materialize_as_table(
                stored_df.join(processes_df, "process_qn", "left_semi")
            )
        )

    def _revisions(self, first_batch_id: int, facts_df: DataFrame) -> _Revisions | None:
        """Compute the revisions from ``first_batch_id`` onward, if any. ``facts_df`` must have a ``batch`` column."""
        existing_df = self._known_before(first_batch_id, facts_df)
        all_facts_df = (
            facts_df if existing_df is None else facts_df.unionByName(existing_df)
        )
        process_batches_df = materialize_as_table(
            _find_multi_batch_processes(all_facts_df)
        )
        (last_batch_id,) = process_batches_df.selectExpr("max(batch)").first()
        if last_batch_id is None:
            return None
        cumulative_df = all_facts_df.selectExpr(
            *_FACT_COLUMNS, "role = 'input' AS is_input", "batch AS seen_in"
        ).join(process_batches_df, "process_qn")
        cumulative_df = materialize_as_table(cumulative_df.where("seen_in <= batch"))
        datasets_df = materialize_as_table(
            _aggregate_facts(
                cumulative_df.where("role IS NOT NULL"),
                cumulative_df,
                "batch",
                "until",
                "revises",
            )
        )

        stored_df = self._stored_before(first_batch_id, process_batches_df)
        prior_facts_df = facts_df.where(f"batch < {last_batch_id}")
        prior_facts_df = (
            prior_facts_df
            if stored_df is None
            else prior_facts_df.unionByName(stored_df)
        )
        return _Revisions(
            datasets_df,
            materialize_as_table(
                _count_edges_into_outputs(datasets_df, prior_facts_df)
            ),
        )

    def _update_datasets(
        self, batch_id: int, facts_df: DataFrame, revisions: _Revisions | None
    ) -> None:
        """Insert new processes as they are, and replace revised ones with their cumulative facts."""
        revised_keys_df = facts_df.select("process_qn").where("false")
        if revisions is not None:
            cumulative_df = revisions.datasets.where(
                f"revises AND batch = {batch_id}"
            ).select(*_FACT_COLUMNS)
            revised_keys_df = cumulative_df.where("role IS NULL").select("process_qn")
            facts_df = facts_df.join(
                revised_keys_df, "process_qn", "left_anti"
            ).unionByName(cumulative_df)
        self.datasets.upsert(facts_df, batch_id, retire=revised_keys_df)

    def _update_graph(self, batch_id: int, revisions: _Revisions | None) -> None:
        """Add edge counts for new processes, and recompute the edges into the previous outputs of revised ones."""
        edges_df = _build_process_edges(
            self.datasets.batch(batch_id).selectExpr(*_COLUMNS_WITH_ID_RANGE)
        )
        stale_keys_df = edges_df.select(*self.edges.key).where("false")
        if revisions is not None:
            prior_outputs_df = revisions.datasets.where(
                f"role = 'output' AND until = {batch_id}"
            )
            stale_keys_df = prior_outputs_df.selectExpr(
                _ID_RANGE, *ENTITY_KEY_COLUMNS
            ).toDF(*self.edges.key)
            valid_edges_df = revisions.edges.where(
                f"batch < {batch_id} AND until > {batch_id}"
            ).drop("batch", "until")
            edges_df = edges_df.unionByName(
                valid_edges_df.join(stale_keys_df, list(self.edges.key), "left_semi")
            )
        self.edges.upsert(
            edges_df.groupBy("id_range", *EDGE_KEY).agg(*exprs(*_EDGE_AGGREGATES)),
            batch_id,
            retire=stale_keys_df,
        )


def build_process_facts(
    runs_df: DataFrame, plan_nodes_df: DataFrame, *batch_columns: str
) -> DataFrame:
    """Derive each process's datasets, their roles and its ``ended_at`` from runs, grouped by ``batch_columns``."""
    datasets_df = mentions.resolve_dataset_names(
        processes.get_process_references(runs_df, plan_nodes_df, *batch_columns)
    )
    return _aggregate_facts(
        datasets_df, filter_by_verdict(runs_df, "process"), *batch_columns
    )


def _aggregate_facts(
    datasets_df: DataFrame, timestamps_df: DataFrame, *batch_columns: str
) -> DataFrame:
    """Aggregate facts per process, adding a null-dataset row that preserves its end time even if it has no datasets."""
    group_columns = [*batch_columns, "process_qn"]
    end_times_df = timestamps_df.groupBy(*group_columns).agg(
        *exprs("max(ended_at) AS ended_at")
    )
    return join_skewed_to_aggregate(
        processes.assign_roles(datasets_df, *group_columns), end_times_df, group_columns
    ).unionByName(end_times_df, allowMissingColumns=True)


def _find_multi_batch_processes(facts_df: DataFrame) -> DataFrame:
    """Return each ``batch`` of multi-batch processes, whether it ``revises`` an earlier one, and the next as ``until``."""
    batch_window = "OVER (PARTITION BY process_qn ORDER BY batch)"
    window_exprs = (
        f"lag(batch) {batch_window} IS NOT NULL AS revises",
        f"lead(batch, 1, {_MAX_BATCH_ID}) {batch_window} AS until",
    )
    process_batches_df = facts_df.where("role IS NULL").selectExpr(
        "process_qn", "batch", *window_exprs
    )
    return process_batches_df.where(f"revises OR until < {_MAX_BATCH_ID}")


def _count_edges_into_outputs(revised_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Count the edges of the revised processes, plus those of other processes in ``facts_df`` into the same outputs."""
    revised_df = revised_df.selectExpr(*_COLUMNS_WITH_ID_RANGE)
    facts_df = facts_df.selectExpr(*_COLUMNS_WITH_ID_RANGE, f"{_MAX_BATCH_ID} AS until")
    output_keys_df = revised_df.where(
        f"role = 'output' AND until < {_MAX_BATCH_ID}"
    ).select("id_range", *ENTITY_KEY_COLUMNS)
    outputs_df = filter_affected_rows(facts_df.where("role = 'output'"), output_keys_df)
    outputs_df = materialize_as_table(
        outputs_df.join(revised_df.where("role IS NULL"), "process_qn", "left_anti")
    )
    roles_df = outputs_df.where("role = 'output'").unionByName(
        facts_df.where("role = 'input'")
    )
    other_edges_df = _build_process_edges(roles_df, "batch", "until")
    # Include the batch in the join key so inputs only pair with their process's outputs as of the same batch.
    revised_edges_df = _build_process_edges(
        revised_df.withColumn("process_qn", *exprs("struct(process_qn, batch)")),
        "batch",
        "until",
    )
    return (
        revised_edges_df.unionByName(other_edges_df)
        .groupBy("batch", "until", "id_range", *EDGE_KEY)
        .agg(*exprs(*_EDGE_AGGREGATES))
    )


def _build_process_edges(roles_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build each process's edges using the schema of the stored edge counts."""
    metric_exprs = (
        "1L AS n_processes",
        "ended_at AS first_seen",
        "ended_at AS last_seen",
    )
    return processes.lineage_edges(roles_df).selectExpr(
        "id_range", *EDGE_KEY, *metric_exprs, *passthrough_columns
    )
