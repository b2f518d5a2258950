"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors don't
cause skew. The index is built once as a regular table that can be persisted and reused.
Each task searches one shard for one query block, and the per-shard top-k results are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions import exprs
from lineweave.llm.batches import flatten_lists, expand_ranges
from lineweave.llm.corpus import materialize, apply_session_defaults
from lineweave.llm.vantage_tree import VantageTree, build_tree_layout
from lineweave.plans.joins import get_shuffle_partitions

RELAXATION = 2.0
SHARD_ROWS = 16_384
BLOCK_ROWS = 4096
LEAF_ROWS = 64


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return the top ``k`` ``vec_id`` per ``query_id``, excluding itself, with 1-based ``rank`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Pruning scales the triangle-inequality lower bound on the distance
    to a subtree's directions by ``relaxation``: 1 gives exact results, and larger values trade recall for speed.
    Bounds on vector norms are never relaxed.

    Ties are broken by the smaller id. Rows with a null id are dropped, as are vectors that are null, empty or
    zero or contain null or non-finite components. Duplicate ids keep the lexicographically greatest vector.
    Shorter vectors are zero-padded, empty input returns no rows, and extra columns are ignored.
    """
    return search_index(
        materialize(build_index(vectors, shard_rows, leaf_rows)),
        queries,
        k,
        relaxation,
        block_rows,
    )


def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """Index each valid vector (see ``search``) with its ``shard``, tree position (``place``) and that node's split."""
    valid_vectors = _filter_valid_vectors(vectors)
    n_shards = vectors.count() // shard_rows + 1

    def build_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        order, vantages, radii = build_tree_layout(
            _to_embedding_matrix(table), leaf_rows
        )
        columns = {name: table[name].take(order) for name in table.column_names}
        return pa.table(
            columns
            | {"place": np.arange(len(table)), "vantage": vantages, "radius": radii}
        )

    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    return (
        valid_vectors.selectExpr("*", f"pmod(xxhash64(vec_id), {n_shards}) AS shard")
        .repartition(get_shuffle_partitions(valid_vectors), "shard")
        .groupBy("shard")
        .applyInArrow(
            build_tree,
            f"vec_id long, embedding {embedding_type}, shard long, place long, vantage long, radius double",
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run ``search`` against a prebuilt index, which must be the complete, stored output of ``build_index``."""
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")
    queries = materialize(_filter_valid_vectors(queries))
    (max_shard,), max_block = (
        index.selectExpr("nvl(max(shard), 0)").first(),
        queries.count() // block_rows,
    )
    replicated_index = index.selectExpr(
        "*", f"explode(sequence(0L, {max_block})) AS block"
    )
    replicated_queries = queries.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {max_block + 1}) AS block",
        f"explode(sequence(0L, {max_shard})) AS shard",
    )

    def search_shard(table: pa.Table) -> pa.Table:
        return _search_shard(table, k, relaxation)

    return (
        replicated_index.unionByName(replicated_queries, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(index), "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank",
        )
        .where(f"rank <= {k}")
        .select("query_id", "rank", "vec_id", "score")
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``results``, or 1 if ``ground_truth`` is empty."""
    hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(*exprs("nvl(avg(nvl(hit, 0)), 1)")).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        apply_session_defaults(vectors)
        .selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .withColumn(
            "square",
            F.expr(
                "aggregate(embedding, 0D, (total, part) -> total + double(part) * part)"
            ),
        )
        .where("vec_id IS NOT NULL AND square > 0 AND square < double('Infinity')")
        .groupBy("vec_id")
        .agg(*exprs("max(embedding) AS embedding"))
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values, offsets = flatten_lists(table["embedding"].combine_chunks())
    matrix = np.zeros((len(table), np.diff(offsets).max()))
    matrix[expand_ranges(np.diff(offsets))] = values
    return matrix


def _search_shard(table: pa.Table, k: int, relaxation: float) -> pa.Table:
    # Query rows have a null ``place``, so they sort after the index rows.
    table = table.sort_by("place")
    ids = table["vec_id"].to_numpy()
    n_points = len(table) - table["place"].null_count
    if n_points in (0, len(table)):
        return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)})
    matrix = _to_embedding_matrix(table)
    tree = VantageTree(
        ids[:n_points],
        matrix[:n_points],
        table["vantage"][:n_points].to_numpy(),
        table["radius"][:n_points].to_numpy(),
    )
    top_k = tree.search(ids[n_points:], matrix[n_points:], k, relaxation)
    hits = np.nonzero(top_k.scores > -np.inf)
    return pa.table(
        {
            "query_id": ids[n_points:][hits[0]],
            "vec_id": top_k.ids[hits],
            "score": top_k.scores[hits],
        }
    )
