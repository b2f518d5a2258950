"""Dataset health checks for missing sources and failing refreshes."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, sql_string_list
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators import mentions, processes, renames
from lineweave.operators.definitions import TABLE_KEY, resolved_table_exprs
from lineweave.operators.executions import PROCESS_COMMANDS
from lineweave.plans.joins import join_skewed_to_aggregate, last_per_key
from lineweave.plans.staging import materialize


def find_missing_sources(
    runs: DataFrame, plan_nodes: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per existing table or view and missing source of its latest build, with the ``cause``.

    A build is an entire process. A source is missing if it was 'dropped', 'moved' (renamed) or
    'dropped_with_database' after the process ended, and no table has reused its name since.
    """
    references = (
        processes.get_process_references(runs, plan_nodes.where("tbl IS NOT NULL"))
        .where("kind = 'table' AND item IS NOT NULL")
        .selectExpr(
            "process_qn", "is_input", *resolved_table_exprs("container", "item")
        )
        .distinct()
    )
    timestamped = join_skewed_to_aggregate(
        references,
        processes.get_process_spans(runs).select("process_qn", "ended_at"),
        "process_qn",
    )
    is_missing = (
        "(last.effect != 'replaced' AND last.ts > ended_at) IS TRUE AS has_gone"
    )
    flagged_references = materialize(
        renames.with_last_event(timestamped, events).selectExpr("*", is_missing)
    )
    latest_builds = last_per_key(
        flagged_references.where("NOT is_input"),
        TABLE_KEY,
        "struct(ended_at, process_qn)",
    )
    missing_sources = flagged_references.where("is_input AND has_gone").selectExpr(
        "process_qn",
        "qualified_name AS source_qn",
        "last.effect AS cause",
        "last.event_id",
        "last.ts AS vacated_at",
    )
    existing_outputs = latest_builds.where("NOT has_gone").select(
        *ENTITY_KEY_COLUMNS, "process_qn"
    )
    return existing_outputs.join(missing_sources, "process_qn").select(
        *ENTITY_KEY_COLUMNS, *missing_sources.columns
    )


def find_failed_refreshes(runs: DataFrame) -> DataFrame:
    """Return datasets whose most recent write attempts failed, with the time of the last successful write."""
    refresh_commands = [
        command for command in PROCESS_COMMANDS if command != "CreateViewCommand"
    ]
    write_runs = runs.where(
        f"collecting AND NOT is_streaming AND command IN ({sql_string_list(refresh_commands)})"
    )
    attempts = materialize(
        mentions.resolve_dataset_names(
            mentions.get_write_references(
                write_runs, "process_qn", "ended_at", "tracked"
            )
        ).selectExpr(
            *ENTITY_KEY_COLUMNS, "process_qn", "ended_at", "NOT tracked AS failed"
        )
    )
    successes = (
        attempts.where("NOT failed")
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(*exprs("max(ended_at) AS last_success_at"))
    )
    return (
        join_skewed_to_aggregate(
            attempts.where("failed"), successes, ENTITY_KEY_COLUMNS, "left"
        )
        .where("(last_success_at >= ended_at) IS NOT TRUE")
        .groupBy(*ENTITY_KEY_COLUMNS, "last_success_at")
        .agg(
            *exprs(
                "count(DISTINCT process_qn) AS n_failures",
                "min(ended_at) AS failing_since",
                "max(struct(ended_at, process_qn)).process_qn AS last_failed_qn",
            )
        )
    )
