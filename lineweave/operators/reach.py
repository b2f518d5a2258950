"""Upstream and downstream reachability queries on the dataset graph."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, set_fingerprint
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.functions.tables import IS_TABLE
from lineweave.operators.graph import (
    DatasetGraph,
    assign_node_ids,
    with_reversed_edges,
    with_dataset_names,
)
from lineweave.plans.iteration import (
    START_BIT,
    START_ROW,
    breadth_first_search,
    explode_starts,
    propagate,
    search_in_batches,
)
from lineweave.plans.staging import materialize

_INCREMENT_DISTANCE = "value + 1"
_SKETCH_LG_SIZE = 11


def compute_transitive_closure(graph: DatasetGraph) -> DataFrame:
    """Pair each dataset with every other dataset downstream of it, with the shortest distance in hops."""
    levels = breadth_first_search(
        graph.nodes.where("n_outputs > 0").selectExpr("node AS start", "node"),
        graph.edges,
    )
    source_columns = ("source_type", "source_qn")
    target_columns = ("target_type", "target_qn")
    pairs = explode_starts(levels.where("hops > 0"))
    return with_dataset_names(
        pairs, graph.nodes, start=source_columns, node=target_columns
    ).select(*source_columns, *target_columns, "hops")


def summarize_root_sources(graph: DatasetGraph) -> DataFrame:
    """Return the number of upstream roots and their distances, per dataset and root type.

    Roots of one type that feed the same datasets, such as the files in a directory, are collapsed into
    one start node, weighted by the group's size and identified by its smallest qualified name.
    """
    root_groups = assign_node_ids(
        graph.edges.join(
            graph.nodes.where("n_inputs = 0").withColumnRenamed("node", "src"), "src"
        )
        .groupBy("src", *ENTITY_KEY_COLUMNS)
        .agg(*exprs(f"{set_fingerprint('dst')} AS feeds"))
        .groupBy("type_name", "feeds")
        .agg(
            *exprs(
                "min(src) AS root",
                "min(qualified_name) AS qualified_name",
                "count(*) AS members",
            )
        )
    )
    start_nodes = root_groups.selectExpr(
        "node AS start", "root AS node", "type_name AS root_type", "members"
    )
    root_count = "aggregate(sizes, 0L, (n, size) -> n + size.members * bit_count(found & size.mask))"
    min_start_id = "origin + bit_count(~found & (found - 1))"

    def compute_root_stats(levels: DataFrame) -> DataFrame:
        by_type = levels.join(_build_bit_masks(start_nodes), "origin").selectExpr(
            "*", "bits & of_type AS found"
        )
        return by_type.where("hops > 0 AND found != 0").selectExpr(
            "node",
            "root_type",
            f"{root_count} n_roots",
            "hops",
            f"struct(hops, {min_start_id} AS start) nearest",
        )

    def merge_root_stats(root_stats: DataFrame) -> DataFrame:
        aggregates = exprs(
            "sum(n_roots) AS n_roots", "max(hops) AS hops", "min(nearest) AS nearest"
        )
        return root_stats.groupBy("node", "root_type").agg(*aggregates)

    summary = search_in_batches(
        start_nodes, graph.edges, compute_root_stats, merge_root_stats
    ).selectExpr(
        "node",
        "root_type",
        "n_roots",
        "nearest.hops nearest_hops",
        "hops farthest_hops",
        "nearest.start nearest",
    )
    with_names = with_dataset_names(
        with_dataset_names(summary, graph.nodes, node=ENTITY_KEY_COLUMNS),
        root_groups,
        nearest=("nearest_type", "nearest_root_qn"),
    )
    return with_names.selectExpr(
        *ENTITY_KEY_COLUMNS,
        "root_type",
        "n_roots",
        "nearest_hops",
        "farthest_hops",
        "nearest_root_qn",
    )


def _build_bit_masks(start_nodes: DataFrame) -> DataFrame:
    """For each bitset of start nodes, build a mask per root type and one per group size within that type."""
    return (
        start_nodes.groupBy(*exprs(f"{START_ROW} AS origin", "root_type", "members"))
        .agg(*exprs(f"bit_or({START_BIT}) AS mask"))
        .groupBy("origin", "root_type")
        .agg(
            *exprs(
                "bit_or(mask) AS of_type",
                "collect_list(struct(members, mask)) AS sizes",
            )
        )
    )


def trace(graph: DatasetGraph, requests: DataFrame) -> DataFrame:
    """Return the datasets within ``max_depth`` hops of each request's start node, each with its predecessor.

    Requests with the same start node and direction share one traversal, run to their largest depth limit.
    """
    depth_limit = f"nvl(max_depth, {2**31 - 1})"
    resolved_requests = (
        requests.where("direction IN ('downstream', 'upstream')")
        .join(graph.nodes, ENTITY_KEY_COLUMNS)
        .selectExpr(
            "request_id",
            "IF(direction = 'downstream', node, ~node) AS start",
            f"{depth_limit} AS max_hops",
        )
    )
    traversals = resolved_requests.groupBy("start").agg(
        *exprs("max(max_hops) AS max_hops")
    )
    seeds = traversals.selectExpr(
        "struct(start, max_hops) AS origin", "start AS node", "0 AS value"
    )
    edges = with_reversed_edges(graph.edges)
    below_max_hops = "value < origin.max_hops"
    reached = (
        propagate(seeds, edges, _INCREMENT_DISTANCE, when=below_max_hops)
        .where(below_max_hops)
        .join(edges.withColumnRenamed("src", "node"), "node")
        .where("dst != origin.start")
        .groupBy(*exprs("origin.start", "greatest(dst, ~dst) AS hit"))
        .agg(
            *exprs(
                "min(struct(value + 1 AS hops, greatest(node, ~node) AS via)) AS route"
            )
        )
        .selectExpr("start", "hit", "route.*")
    )
    results = (
        with_dataset_names(
            reached, graph.nodes, hit=ENTITY_KEY_COLUMNS, via=("via_type", "via_qn")
        )
        .join(resolved_requests, "start")
        .where("hops <= max_hops")
        .selectExpr("request_id", *ENTITY_KEY_COLUMNS, "hops", "via_type", "via_qn")
    )
    return results.union(
        requests.selectExpr("request_id", *ENTITY_KEY_COLUMNS, "0", "NULL", "NULL")
    )


def propagate_taint(temporal_graph: DatasetGraph, requests: DataFrame) -> DataFrame:
    """Return when, and through which process, each incident's bad data first reached each dataset.

    Edges must have ``process_qn`` and ``ended_at``; an edge propagates taint only if it ended after its source was tainted.
    """
    incidents = requests.where("direction = 'downstream' AND since IS NOT NULL")
    resolved_incidents = incidents.join(
        temporal_graph.nodes, ENTITY_KEY_COLUMNS
    ).selectExpr("request_id", "struct(node, since) AS origin")
    seeds = resolved_incidents.selectExpr(
        "origin", "origin.node", "origin.since AS value"
    ).distinct()
    is_after_taint = "ended_at > value"
    tainted = (
        propagate(
            seeds,
            temporal_graph.edges.drop("process_qn"),
            carry="ended_at",
            when=is_after_taint,
        )
        .join(temporal_graph.edges.withColumnRenamed("src", "node"), "node")
        .where(f"{is_after_taint} AND dst != origin.node")
        .groupBy("origin", "dst")
        .agg(*exprs("min(struct(ended_at AS tainted_at, process_qn)) AS first"))
    )
    with_names = with_dataset_names(
        tainted, temporal_graph.nodes, dst=ENTITY_KEY_COLUMNS
    ).join(resolved_incidents, "origin")
    incident_sources = incidents.selectExpr(
        "request_id", *ENTITY_KEY_COLUMNS, "since", "NULL"
    )
    return with_names.selectExpr("request_id", *ENTITY_KEY_COLUMNS, "first.*").union(
        incident_sources
    )


def find_downstream_of_marked(graph: DatasetGraph, marked: DataFrame) -> DataFrame:
    """Return ``marked`` datasets and those downstream, with the number of marked sources and hops to the nearest."""
    marked_nodes = assign_node_ids(
        graph.nodes.join(marked, ENTITY_KEY_COLUMNS, "left_semi").withColumnRenamed(
            "node", "marked"
        )
    )
    return (
        search_in_batches(
            marked_nodes.selectExpr("node AS start", "marked AS node"),
            graph.edges,
            describe=lambda levels: levels.selectExpr(
                "node", "hops", "bit_count(bits) AS n"
            ),
            add_up=lambda stats: stats.groupBy("node").agg(
                *exprs("min(hops) AS hops", "sum(n) AS n")
            ),
        )
        .join(graph.nodes, "node")
        .selectExpr(
            *ENTITY_KEY_COLUMNS,
            "hops",
            "n AS n_marked_sources",
            f"NOT {IS_TABLE} AS outside_catalog",
        )
    )


def estimate_blast_radius(graph: DatasetGraph) -> DataFrame:
    """Estimate the number of datasets downstream of each dataset by propagating theta sketches upstream.

    A theta sketch keeps the smallest hashes of a set: its size is bounded, it is exact for small
    sets, and it converges once its set does, even on cycles. Roots need no sketch during the iteration.
    """
    initial_sketches = graph.nodes.groupBy("node").agg(
        *exprs(
            "0 AS origin",
            "min(n_inputs) AS n_inputs",
            f"theta_sketch_agg(node, {_SKETCH_LG_SIZE}) AS value",
        )
    )
    upstream_edges = graph.edges.join(
        graph.nodes.selectExpr("node AS src", "n_inputs = 0 AS to_root"), "src"
    )
    upstream_edges = materialize(
        upstream_edges.selectExpr("dst AS src", "src AS dst", "to_root")
    )
    sketch_union = f"theta_union_agg(value, {_SKETCH_LG_SIZE})"
    non_root_sketches = propagate(
        initial_sketches.where("n_inputs > 0"),
        upstream_edges.where("NOT to_root"),
        merge=sketch_union,
    )
    root_estimates = (
        non_root_sketches.join(
            upstream_edges.where("to_root").withColumnRenamed("src", "node"), "node"
        )
        .groupBy("dst")
        .agg(*exprs(f"theta_sketch_estimate({sketch_union})"))
    )
    estimates = non_root_sketches.selectExpr(
        "node", "theta_sketch_estimate(value) - 1 AS others"
    ).union(root_estimates)
    return graph.nodes.join(estimates, "node").selectExpr(
        *ENTITY_KEY_COLUMNS,
        "n_outputs AS n_direct",
        "greatest(others, n_outputs) AS approx_downstream",
    )


def find_dead_end_tables(
    graph: DatasetGraph, writes: DataFrame, queried: DataFrame
) -> DataFrame:
    """Return the written tables with no path to a ``queried`` dataset or to a dataset outside the catalogs."""
    queried = materialize(queried.select(*ENTITY_KEY_COLUMNS).distinct())
    exported = graph.nodes.where(f"n_inputs > 0 AND NOT {IS_TABLE}")
    consumed = exported.unionByName(
        graph.nodes.where(IS_TABLE).join(queried, ENTITY_KEY_COLUMNS, "left_semi")
    )
    used_nodes = propagate(
        consumed.selectExpr("0 AS origin", "node", "true AS value"),
        graph.edges.selectExpr("dst AS src", "src AS dst"),
    )
    return (
        writes.where(IS_TABLE)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(*exprs("count(*) AS n_writes", "max(ended_at) AS last_written_at"))
        .join(
            used_nodes.join(graph.nodes, "node")
            .select(*ENTITY_KEY_COLUMNS)
            .union(queried),
            ENTITY_KEY_COLUMNS,
            "left_anti",
        )
    )


def resolve_view_base_datasets(view_sources: DataFrame) -> DataFrame:
    """Resolve each view to its non-view base datasets, with the minimum nesting depth of each.

    Base datasets are propagated to the views that read them, so the iteration state holds only result rows.
    """
    edges = materialize(
        view_sources.selectExpr(
            "struct(source_type AS type, source_qn AS qn) AS src",
            "struct(view_type AS type, view_qn AS qn) AS dst",
            "source_is_view",
        )
    )
    seeds = edges.where("NOT source_is_view").selectExpr(
        "src AS origin", "dst AS node", "1 AS value"
    )
    return (
        propagate(seeds, edges.where("source_is_view"), _INCREMENT_DISTANCE)
        .selectExpr("node.*", "origin.*", "value")
        .toDF("view_type", "view_qn", "base_type", "base_qn", "depth")
    )
