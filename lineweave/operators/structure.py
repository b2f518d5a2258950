"""Structural analysis of the dataset graph: connected components, cycles, topological levels and PageRank."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators.graph import (
    DatasetGraph,
    with_reversed_edges,
    with_dataset_names,
)
from lineweave.plans.iteration import HOPS_PER_PASS, propagate
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import (
    materialize,
    materialize_as_table,
    release_tables,
    scratch_scope,
)

_PIVOT_LANES = 16
_RANK_STEPS_PER_PASS = 5


def name_groups(members: DataFrame, nodes: DataFrame, prefix: str) -> DataFrame:
    """Name each group of ``members`` (node, label) after the dataset with the lowest node id, and add the group size."""
    groups = members.groupBy("label").agg(
        *exprs("min(node) AS smallest", f"count(*) AS {prefix}_size")
    )
    groups = with_dataset_names(
        groups, nodes, smallest=(f"{prefix}_type", f"{prefix}_qn")
    )
    return join_skewed_to_aggregate(
        members.join(nodes, "node"), groups, "label"
    ).selectExpr(
        *ENTITY_KEY_COLUMNS, f"{prefix}_type", f"{prefix}_qn", f"{prefix}_size"
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``."""
    passthrough_columns = [
        column for column in edges.columns if column not in ("src", "dst")
    ]
    return (
        edges.join(labels.selectExpr("node AS src", "label AS src_label"), "src")
        .join(labels.selectExpr("node AS dst", "label AS dst_label"), "dst")
        .selectExpr("src_label AS src", "dst_label AS dst", *passthrough_columns)
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` the ``label`` of its weakly connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Nodes whose neighbourhoods have the
    same minimum-hash node are merged, so the graph shrinks by a constant factor in each pass and
    long chains take O(log n) passes.
    """
    undirected_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    mappings = []
    with scratch_scope(edges.sparkSession):
        for pass_number in count(1):
            mappings.append(
                materialize_as_table(_find_min_neighbor(undirected_edges, pass_number))
            )
            undirected_edges, previous_edges = (
                materialize_as_table(
                    relabel_edges(undirected_edges, mappings[-1])
                    .where("src != dst")
                    .distinct()
                ),
                undirected_edges,
            )
            release_tables(previous_edges)
            if undirected_edges.isEmpty():
                return compose_label_mappings(mappings)


def compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose successive ``node`` to ``label`` mappings, joining the smallest (last) ones first."""

    def compose(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("label", "final"), "label", "left")
        return joined.selectExpr("node", "nvl(final, label) AS label")

    return materialize(reduce(compose, reversed(mappings)))


def _find_min_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    (min_hash_label,) = exprs(f"min_by(label, xxhash64({seed}, label)) AS label")
    candidates = edges.selectExpr("src AS node", "explode(array(src, dst)) AS label")
    for _ in range(HOPS_PER_PASS - 1):
        labels = candidates.groupBy(*exprs("node AS src")).agg(min_hash_label)
        candidates = join_skewed_to_aggregate(edges, labels, "src").selectExpr(
            "explode(array(src, dst)) AS node", "label"
        )
    return candidates.groupBy("node").agg(min_hash_label)


def find_strongly_connected_components(graph: DatasetGraph) -> DataFrame:
    """Return a ``label`` for each ``node`` in a strongly connected component (SCC) of two or more nodes.

    Nodes are hashed into a few buckets, and each node tracks the minimum hash (the pivot) per bucket
    among its ancestors and among its descendants. If a pivot is both, the node is in that pivot's SCC.
    All nodes in an SCC have identical pivots, so edges between nodes whose pivots differ are on no
    cycle and are pruned. Few edges remain for the next pass, and state stays linear in the node count.
    """
    components = []
    edges = graph.edges.select("src", "dst")
    for pass_number in count(1):
        trimmed_edges = materialize_as_table(_trim_source_and_sink_edges(edges))
        if components and trimmed_edges.isEmpty():
            release_tables(trimmed_edges)
            break
        reachability = _compute_pivot_reachability(trimmed_edges, pass_number)
        components.append(
            reachability.where("pivot IS NOT NULL").selectExpr(
                "node", f"{pass_number} AS pass", "pivot"
            )
        )
        unassigned = reachability.where("pivot IS NULL")
        edges = materialize(
            trimmed_edges.join(unassigned.selectExpr("node AS src", "learned"), "src")
            .join(unassigned.selectExpr("node AS dst", "learned"), ["dst", "learned"])
            .select("src", "dst")
        )
        release_tables(trimmed_edges)
    members = reduce(DataFrame.union, components)
    labels = (
        members.groupBy("pass", "pivot")
        .agg(*exprs("min(node) AS label", "count(*) AS size"))
        .where("size > 1")
    )
    return materialize(
        join_skewed_to_aggregate(members, labels, ["pass", "pivot"]).select(
            "node", "label"
        )
    )


def _trim_source_and_sink_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that start at a source (in-degree 0) or end at a sink (out-degree 0)."""
    non_sources = edges.selectExpr("dst AS src").distinct()
    non_sinks = edges.selectExpr("src AS dst").distinct()
    return join_skewed_to_aggregate(
        join_skewed_to_aggregate(edges, non_sources, "src", "left_semi"),
        non_sinks,
        "dst",
        "left_semi",
    ).select("src", "dst")


def _compute_pivot_reachability(edges: DataFrame, seed: int) -> DataFrame:
    # For a fixed seed, xxhash64 is one-to-one on longs, so a hash uniquely identifies its node.
    initial_state = (
        edges.selectExpr(
            "explode(array(src, ~src)) AS node", f"xxhash64({seed}, src) AS value"
        )
        .distinct()
        .selectExpr("*", f"pmod(value, {_PIVOT_LANES}) AS origin")
    )
    return materialize(
        propagate(initial_state, with_reversed_edges(edges))
        .groupBy(*exprs("greatest(node, ~node) AS node", "value"))
        .agg(*exprs("sum(IF(node < 0, 2, 1)) AS sides"))
        .groupBy("node")
        .agg(
            *exprs(
                "min(IF(sides = 3, value, NULL)) AS pivot",
                "bit_xor(xxhash64(sides, value)) AS learned",
            )
        )
    )


def compute_topological_levels(graph: DatasetGraph) -> DataFrame:
    """Compute each dataset's ``wave``: the length of the longest path to it, with each SCC collapsed to one node."""
    labeled_nodes = materialize(
        graph.nodes.join(
            find_strongly_connected_components(graph), "node", "left"
        ).selectExpr(
            "node",
            *ENTITY_KEY_COLUMNS,
            "nvl(label, node) AS label",
            "label IS NOT NULL AS in_loop",
        )
    )
    condensed_edges = materialize(
        relabel_edges(graph.edges, labeled_nodes).where("src != dst").distinct()
    )
    initial_levels = condensed_edges.selectExpr(
        "0 AS origin", "dst AS node", "1 AS value"
    ).distinct()
    levels = propagate(
        initial_levels, condensed_edges, carry="value + 1", merge="max(value)"
    )
    return labeled_nodes.join(
        levels.withColumnRenamed("node", "label"), "label", "left"
    ).selectExpr(*ENTITY_KEY_COLUMNS, "nvl(value, 0) AS wave", "in_loop")


def compute_reverse_pagerank(
    graph: DatasetGraph, damping: float, iterations: int
) -> DataFrame:
    """Compute PageRank on the reversed graph, so each dataset distributes its score to its inputs.

    Each iteration gives every dataset the same base score, which includes the mass of dangling nodes
    (datasets without inputs). Final scores are linear in these base scores, so a unit score is propagated
    from each dataset and the base scores are derived from the dangling mass at each hop. A final score is
    the sum of received contributions, each weighted by the base score of the iteration it started in.
    This avoids both a global aggregate per iteration and a supernode connected to every dataset.
    """
    num_nodes = graph.nodes.count()
    if num_nodes == 0:
        return graph.nodes.selectExpr(
            *ENTITY_KEY_COLUMNS, "0D AS score", "n_outputs AS n_consumers"
        )
    contributions = _propagate_unit_scores(graph, damping, iterations)
    dangling_contributions = contributions.join(
        graph.nodes.where("n_inputs = 0"), "node", "left_semi"
    )
    dangling_mass_by_hop = dict(
        dangling_contributions.groupBy("hops").sum("held").collect()
    )
    base_scores = [1 / num_nodes]
    for _ in range(iterations):
        dangling_mass = sum(
            base_score * dangling_mass_by_hop.get(hops, 0)
            for hops, base_score in enumerate(base_scores)
        )
        base_scores.insert(0, (1 - damping + damping * dangling_mass) / num_nodes)
    base_score_literals = ", ".join(f"{base_score!r}D" for base_score in base_scores)
    scores = contributions.groupBy("node").agg(
        *exprs(f"sum(held * array({base_score_literals})[hops]) AS score")
    )
    return graph.nodes.join(scores, "node").selectExpr(
        *ENTITY_KEY_COLUMNS, "score", "n_outputs AS n_consumers"
    )


def _propagate_unit_scores(
    graph: DatasetGraph, damping: float, iterations: int
) -> DataFrame:
    """Propagate a score of 1 upstream from every node, returning the mass (``held``) per ``node`` and ``hops``."""
    weights = graph.nodes.selectExpr(
        "node AS dst", f"try_divide({damping}D, n_inputs) AS part"
    )
    weighted_edges = materialize(
        graph.edges.join(weights, "dst").selectExpr("dst AS node", "src", "part")
    )
    passes = [graph.nodes.selectExpr("node", "1D AS held", "0 AS hops")]
    for completed_hops in range(0, iterations, _RANK_STEPS_PER_PASS):
        steps = [passes[-1].where(f"hops = {completed_hops}")]
        for hops in range(
            completed_hops + 1,
            min(completed_hops + _RANK_STEPS_PER_PASS, iterations) + 1,
        ):
            grouped_contributions = join_skewed_to_aggregate(
                weighted_edges, steps[-1], "node"
            ).groupBy(*exprs("src AS node"))
            steps.append(
                grouped_contributions.agg(
                    *exprs("sum(held * part) AS held", f"{hops} AS hops")
                )
            )
        passes.append(materialize(reduce(DataFrame.union, steps[1:])))
    return reduce(DataFrame.union, passes)
