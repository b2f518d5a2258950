"""Inspect and validate the structure of recorded plans."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, sql_string_list

WRITER_NODES = ("DataWritingCommandExec", "WriteToDataSourceV2Exec")


def find_output_nodes(plan_nodes: DataFrame) -> DataFrame:
    """Return the nodes that can hold a command: leaves, writers and direct children of a union."""
    unions = (
        plan_nodes.where("node_kind = 'UnionExec'")
        .selectExpr("execution_id", "node_id AS parent_id", "true AS is_union")
        .distinct()
    )
    return (
        plan_nodes.join(unions, ["execution_id", "parent_id"], "left")
        .selectExpr(
            "execution_id",
            "node_id",
            "node_kind",
            "is_leaf",
            f"node_kind IN ({sql_string_list(WRITER_NODES)}) AS is_writer",
            "is_union IS NOT NULL AS under_union",
        )
        .where("is_leaf OR is_writer OR under_union")
        .distinct()
    )


def find_plan_defects(executions: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return one row per defect of each missing or malformed plan, with the number of nodes affected.

    Each node emits one row keyed by its own id and one by its parent's, so a single aggregation
    determines for each id whether the node exists and how many children it has.
    """
    node_and_parent_rows = """stack(2, node_id, 1, NOT is_leaf, 0,
                          parent_id, 0, false, 1) AS (id, present, needs_child, children)"""
    node_stats = (
        plan_nodes.selectExpr("execution_id", "node_id", "parent_id", "is_leaf")
        .distinct()
        .selectExpr("execution_id", node_and_parent_rows)
        .groupBy("execution_id", "id")
        .agg(
            *exprs(
                "sum(present) AS present",
                "max(needs_child) AS needs_child",
                "sum(children) AS children",
            )
        )
    )
    plan_stats = (
        node_stats.unionByName(
            executions.selectExpr("execution_id", "true AS ran"),
            allowMissingColumns=True,
        )
        .groupBy("execution_id")
        .agg(
            *exprs(
                "count(ran) > 0 AS ran",
                "sum(nvl(present, 0)) AS nodes",
                "sum(IF(id IS NULL, nvl(children, 0), 0)) AS roots",
                "sum(IF(id IS NOT NULL AND present = 0, children, 0)) AS orphans",
                "count_if(needs_child AND children = 0) AS childless",
            )
        )
    )
    defect_checks = """stack(5, 'no_plan', nodes, nodes = 0,
                          'no_execution', nodes, NOT ran,
                          'root_count', roots, nodes > 0 AND roots != 1,
                          'lost_parent', orphans, orphans > 0,
                          'lost_child', childless, childless > 0) AS (defect, n_nodes, applies)"""
    return (
        plan_stats.selectExpr("execution_id", defect_checks)
        .where("applies")
        .drop("applies")
    )
