"""Cluster matching documents from hash buckets of candidates, without enumerating all pairs in a bucket.

The first pass compares each bucket member with the pivot, the member with the smallest id. This connects
nearly all of a group of duplicates at a cost linear in its size. The second pass compares only pairs that
share a bucket but are still in different clusters, so no match that could affect the result is missed.

Both passes partition their comparisons into *tiles* of bounded weight, regardless of bucket size. A tile
is the set of rows with the same ``tile`` id, each with a ``doc_id`` and its current cluster ``label``. An
``is_probe`` row must be compared with every ``is_target`` row that either has ``is_core`` set or has a
greater label. Pairs that also share a bucket in a hash table before the tile's ``table`` may be skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.llm.corpus import materialize
from lineweave.operators.structure import find_connected_components
from lineweave.plans.joins import join_without_broadcast, join_skewed_to_aggregate

# Takes tiles and returns the label pairs (``src``, ``dst``) of the verified matches in them.
Linker = Callable[[DataFrame], DataFrame]


def shared_buckets(members: DataFrame) -> DataFrame:
    """Return the non-pivot members of each bucket, with the bucket's smallest ``doc_id`` as ``pivot``.

    ``members`` has the columns ``table``, ``bucket``, ``doc_id`` and ``weight``. Bucket ids must be unique
    across hash tables. ``weight`` is the fraction of a tile that a document occupies.
    """
    aggregations = exprs(
        "min(doc_id) AS pivot",
        "count(*) AS size",
        "bigint(ceil(sum(weight))) AS blocks",
    )
    buckets = (
        members.groupBy("bucket").agg(*aggregations).where("size > 1").drop("size")
    )
    return materialize(
        join_without_broadcast(members, buckets, "bucket").where("doc_id != pivot")
    )


def classes(candidates: DataFrame, linker: Linker) -> DataFrame:
    """Assign each matched ``doc_id`` the smallest id in its connected component as ``class_id``."""
    labels = find_connected_components(
        materialize(linker(_build_pivot_tiles(candidates)))
    ).toDF("doc_id", "label")
    cross_cluster_edges = materialize(
        linker(_build_cross_class_tiles(candidates, labels))
    )
    if not cross_cluster_edges.isEmpty():
        merged = labels.join(
            find_connected_components(cross_cluster_edges).toDF("label", "merged"),
            "label",
            "full",
        )
        labels = materialize(
            merged.selectExpr(
                "nvl(doc_id, label) AS doc_id", "nvl(merged, label) AS label"
            )
        )
    class_ids = labels.groupBy("label").agg(*exprs("min(doc_id) AS class_id"))
    return join_skewed_to_aggregate(labels, class_ids, "label").drop("label")


def _build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles that compare each pivot with the deduplicated members of all its buckets."""
    pairs = candidates.groupBy("pivot", "doc_id").agg(*exprs("max(blocks) AS blocks"))
    return (
        pairs.selectExpr(
            "xxhash64(pivot, pmod(xxhash64(doc_id), blocks)) AS tile",
            "stack(2, pivot, true, doc_id, false) AS (doc_id, is_probe)",
        )
        .distinct()
        .selectExpr(
            "*",
            "0 AS table",
            "doc_id AS label",
            "NOT is_probe AS is_target",
            "NOT is_probe AS is_core",
        )
    )


def _build_cross_class_tiles(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Build tiles for buckets that span multiple clusters.

    Members outside the bucket's highest-weight cluster (the core) are compared with all members.
    """
    members = join_without_broadcast(candidates, labels, "doc_id", "left").selectExpr(
        "table", "bucket", "doc_id", "weight", "nvl(label, doc_id) AS label"
    )
    multi_cluster_buckets = (
        members.groupBy("bucket", "label")
        .agg(*exprs("sum(weight) AS weight"))
        .groupBy("bucket")
        .agg(
            *exprs(
                "max(struct(weight, label)) AS core",
                "sum(weight) AS total",
                "count(*) AS n_classes",
            )
        )
        .where("n_classes > 1")
        .selectExpr(
            "bucket",
            "core.label core",
            "bigint(ceil(total - core.weight)) n_rows",
            "bigint(ceil(total)) n_columns",
        )
    )
    # A bucket's tiles form a grid. Targets are replicated to every tile in their column, probes to every tile in their row.
    target_cells = "sequence(own_column, n_rows * n_columns - 1, n_columns)"
    probe_cells = "IF(label = core, array(), sequence(own_row * n_columns, (own_row + 1) * n_columns - 1))"
    return (
        join_without_broadcast(members, multi_cluster_buckets, "bucket")
        .selectExpr(
            "*",
            "pmod(xxhash64(doc_id), n_rows) own_row",
            "pmod(xxhash64(doc_id), n_columns) own_column",
        )
        .selectExpr("*", f"explode(array_union({target_cells}, {probe_cells})) AS cell")
        .selectExpr(
            "xxhash64(bucket, cell) AS tile",
            "doc_id",
            "label != core AND cell DIV n_columns = own_row AS is_probe",
            "table",
            "label",
            "cell % n_columns = own_column AS is_target",
            "label = core AS is_core",
        )
    )
