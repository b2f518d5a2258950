"""Cluster linked tables into domains using parallel, modularity-based community detection."""

from itertools import count

from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.operators.structure import compose_label_mappings, relabel_edges
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import (
    materialize,
    materialize_as_table,
    release_tables,
    scratch_scope,
)


def find_domains(edges: DataFrame) -> DataFrame:
    """Assign a domain ``label`` to each ``node``, treating the edges as undirected and unweighted."""
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    ).distinct()
    with scratch_scope(edges.sparkSession):
        weighted_edges = materialize_as_table(
            symmetric_edges.selectExpr("*", "1L AS weight")
        )
        total_weight = weighted_edges.count()
        if not total_weight:
            return edges.selectExpr("src AS node", "src AS label")
        return _reassign_tables(
            weighted_edges, _merge_groups(weighted_edges, total_weight), total_weight
        )


def _merge_groups(edges: DataFrame, total_weight: int) -> DataFrame:
    """Start with one group per table and merge groups until modularity stops improving.

    In each iteration, every group selects the neighbour with the highest modularity gain. Groups that
    select each other merge, along with those up to two selection hops away, so the graph contracts quickly.
    """
    label_mappings = []
    best_modularity = float("-inf")
    for iteration in count(1):
        group_volumes = _compute_group_volumes(edges)
        modularity = _modularity(group_volumes, total_weight)
        if modularity <= best_modularity:
            return compose_label_mappings(label_mappings[:-1] or label_mappings)
        best_modularity = modularity
        label_mappings.append(
            materialize(
                _select_merge_targets(edges, group_volumes, total_weight, iteration)
            )
        )
        contracted_edges = (
            relabel_edges(edges, label_mappings[-1])
            .groupBy("src", "dst")
            .agg(*exprs("sum(weight) AS weight"))
        )
        edges = materialize_as_table(contracted_edges)


def _reassign_tables(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    """Refine greedy merges: move each table to its highest-gain neighbouring domain while modularity improves."""
    best_labels = labels
    best_modularity = float("-inf")
    degrees = edges.groupBy(*exprs("src AS node")).agg(*exprs("count(*) AS degree"))
    while True:
        node_domain_weights = materialize_as_table(
            edges.join(labels.withColumnRenamed("node", "dst"), "dst")
            .selectExpr("src AS node", "label AS dst", "weight")
            .union(labels.selectExpr("node", "label", "0"))
            .groupBy("node", "dst")
            .agg(*exprs("sum(weight) AS weight"))
            .join(labels.withColumnRenamed("label", "src"), "node")
        )
        group_volumes = _compute_group_volumes(node_domain_weights)
        modularity = _modularity(group_volumes, total_weight)
        if modularity <= best_modularity:
            return best_labels
        best_labels, best_modularity = labels, modularity
        gain_expr = f"weight - double(degree) * (volume - IF(src = dst, degree, 0)) / {total_weight}"
        labels = materialize(
            join_skewed_to_aggregate(
                join_skewed_to_aggregate(node_domain_weights, degrees, "node"),
                group_volumes.withColumnRenamed("src", "dst"),
                "dst",
            )
            .groupBy("node")
            .agg(
                *exprs(
                    f"max_by(dst, struct({gain_expr} AS gain, src = dst AS stays, dst)) AS label"
                )
            )
        )
        release_tables(node_domain_weights)


def _compute_group_volumes(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(
        *exprs("sum(weight) AS volume", "sum(IF(src = dst, weight, 0)) AS inside")
    )


def _modularity(group_volumes: DataFrame, total_weight: int) -> float:
    internal_weight, sum_squared_volumes = group_volumes.selectExpr(
        "sum(inside)", "sum(CAST(volume AS decimal(18)) * volume)"
    ).first()
    return internal_weight / total_weight - int(sum_squared_volumes) / total_weight**2


def _select_merge_targets(
    edges: DataFrame, group_volumes: DataFrame, total_weight: int, iteration: int
) -> DataFrame:
    # The gain and tie-breaker are symmetric in src and dst, so merge targets form no cycle longer than two.
    gain_expr = f"weight - double(volume) * other_volume / {total_weight}"
    tie_break_expr = f"xxhash64({iteration}, least(src, dst), greatest(src, dst))"
    merge_targets = materialize(
        edges.join(group_volumes, "src")
        .join(group_volumes.selectExpr("src AS dst", "volume AS other_volume"), "dst")
        .selectExpr(
            "src AS node",
            "dst",
            f"IF(src = dst, 0, {gain_expr}) AS gain",
            f"{tie_break_expr} AS lot",
        )
        .groupBy("node")
        .agg(*exprs("IF(max(gain) > 0, max_by(dst, struct(gain, lot)), node) AS pick"))
    )
    target_chains = merge_targets.toDF("node", "pick_1")
    for hop in range(1, 4):
        target_chains = target_chains.join(
            merge_targets.toDF(f"pick_{hop}", f"pick_{hop + 1}"), f"pick_{hop}"
        )
    return target_chains.selectExpr(
        "node", "IF(pick_2 = pick_4, least(pick_2, pick_3), node) AS label"
    )
