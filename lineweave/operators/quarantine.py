"""Quarantine the records skipped during lineage extraction, with the reason for each."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, hbase, sql_string_list
from lineweave.operators import mentions
from lineweave.operators.executions import filter_by_verdict


def harvest_quarantine(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return one row per execution, ``reason`` and ``detail``; ``n`` counts the affected leaves, or is 1 for a command."""
    return _find_skipped_commands(runs).unionByName(
        find_skipped_leaves(runs, plan_nodes)
    )


def build_combined_quarantine(
    execution_quarantine: DataFrame, rejected_events: DataFrame
) -> DataFrame:
    """Union quarantined executions and rejected catalog events, identified by ``feed`` and ``record_id``."""
    skipped = execution_quarantine.selectExpr(
        "'executions' AS feed", "execution_id AS record_id", "reason", "detail", "n"
    )
    return skipped.union(
        rejected_events.selectExpr(
            "'catalog_events'", "event_id", "reason", "detail", "1L"
        )
    )


def count_by_reason(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason", "detail").agg(
        *exprs("count(*) AS n_executions", "sum(n) AS n")
    )


def _find_skipped_commands(runs: DataFrame) -> DataFrame:
    """List each run's candidate quarantine reasons, then drop those cleared by a resolved dataset reference."""
    processes = filter_by_verdict(runs, "process")
    candidate_reasons = """CASE WHEN verdict != 'process' THEN array(verdict)
                      WHEN input_rule = 'leaves' THEN array('missing_output')
                      ELSE array('missing_output', 'missing_source') END"""
    candidates = filter_by_verdict(
        runs, "process", "unknown_command", "empty_location"
    ).selectExpr(
        "execution_id",
        f"explode({candidate_reasons}) AS reason",
        "command AS detail",
        "false AS cleared",
    )
    references = mentions.get_write_references(processes, "command").selectExpr(
        "*", "'missing_output' AS reason"
    )
    references = references.unionByName(
        mentions.get_source_references(processes, "command").selectExpr(
            "*", "'missing_source' AS reason"
        )
    )
    resolved = mentions.resolve_dataset_names(references).selectExpr(
        "execution_id", "reason", "command", "true"
    )
    return (
        candidates.union(resolved)
        .groupBy("execution_id", "reason", "detail")
        .agg(*exprs("bool_or(cleared) AS cleared"))
        .where("NOT cleared")
        .selectExpr("execution_id", "reason", "detail", "1L AS n")
    )


def find_skipped_leaves(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return quarantine rows for leaves of process plans with an unknown kind or an invalid HBase catalog."""
    hbase_name = hbase.name(hbase.table("options['catalog']"))
    is_skipped = f"""leaf_kind NOT IN ({sql_string_list(mentions.KNOWN_LEAVES)})
                  OR leaf_kind = 'HBaseRelation' AND {hbase_name} IS NULL"""
    return (
        plan_nodes.where(f"is_leaf AND ({is_skipped})")
        .selectExpr(
            "execution_id",
            "node_id",
            "IF(leaf_kind = 'HBaseRelation', 'bad_hbase_catalog', 'unknown_leaf') AS reason",
            "leaf_kind AS detail",
        )
        .groupBy("execution_id", "reason", "detail")
        .agg(*exprs("count(DISTINCT node_id) AS n"))
        .join(
            filter_by_verdict(runs, "process").select("execution_id").distinct(),
            "execution_id",
            "left_semi",
        )
    )
