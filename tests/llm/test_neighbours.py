import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from lineweave.llm import jobs, neighbours
from lineweave.llm.vantage_tree import VantageTree, build_tree_layout

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [row for row in np.lexsort([ids, -scores]) if ids[row] != query_id][:k]
        rows += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return sorted(rows)


def test_relaxation_of_one_is_exact_and_higher_values_reduce_comparisons():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=6000)] + 0.25 * rng.normal(
        size=(6000, 12)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True) * rng.uniform(
        1, 1.05, (6000, 1)
    )
    ids = np.arange(6000)
    exact = np.reshape(
        [
            row[2]
            for row in brute_force_neighbours(dict(enumerate(points)), ids[:100], 10)
        ],
        (100, 10),
    )
    order, vantages, radii = build_tree_layout(points, neighbours.LEAF_ROWS)
    tree = VantageTree(ids[order], points[order], vantages, radii)
    factors = 1, neighbours.RELAXATION, 20
    strict, default, relaxed = (
        tree.search(ids[:100], points[:100], 10, factor) for factor in factors
    )
    assert (strict.ids == exact).all()
    assert (
        np.mean(
            [np.isin(expected, actual) for expected, actual in zip(exact, default.ids)]
        )
        > 0.95
    )
    assert (
        relaxed.compared.sum()
        < default.compared.sum()
        < strict.compared.sum()
        < 0.7 * 100 * 6000
    )


@pytest.mark.parametrize("dimensions", [8, 64])
@pytest.mark.parametrize("spread, outlier", [(0, 2.5), (0, 1000), (0.5, 1), (1.5, 1)])
def test_default_relaxation_has_high_recall_with_varying_norms(
    dimensions, spread, outlier
):
    rng = np.random.default_rng(3)
    ids = np.arange(4000)
    points = rng.normal(size=(4000, dimensions))
    points *= rng.lognormal(0, spread, (4000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points[-1] *= outlier
    exact = np.reshape(
        [
            row[2]
            for row in brute_force_neighbours(dict(enumerate(points)), ids[:50], 20)
        ],
        (50, 20),
    )
    order, vantages, radii = build_tree_layout(points, neighbours.LEAF_ROWS)
    tree = VantageTree(ids[order], points[order], vantages, radii)
    result = tree.search(ids[:50], points[:50], 20, neighbours.RELAXATION)
    assert (
        np.mean(
            [np.isin(expected, actual) for expected, actual in zip(exact, result.ids)]
        )
        > 0.95
    )


def test_sharded_search_is_exact_with_ties_and_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: (rng.normal(size=3) * rng.uniform(0.1, 5)).tolist()
        for vec_id in range(-100, 200)
    }
    vectors |= {vec_id: [3.1, 4.1, 5.9] for vec_id in range(200, 350)}
    invalid = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [9.0, None, 9.0],
        [math.nan, 9.0, 9.0],
        [math.inf, 9.0, 9.0],
    ]
    edge_cases = [
        *zip(range(400, 1000, 20), invalid),
        (None, [9.0] * 3),
        (200, [1.0] * 3),
        (7, vectors[7]),
        (360, [8.0]),
    ]
    df = spark.createDataFrame([*vectors.items(), *edge_cases], SCHEMA).selectExpr(
        "*", "0 score", "0 shard", "0 square"
    )
    vectors[360] = [8.0, 0.0, 0.0]

    result = neighbours.search(
        df,
        df.where("vec_id % 20 = 0"),
        7,
        1,
        shard_rows=100,
        block_rows=10,
        leaf_rows=4,
    )
    assert sorted(result.collect()) == brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 7
    )
    assert neighbours.recall(result.where("rank > 1"), result) == pytest.approx(6 / 7)


def test_saved_index_contains_all_vectors_and_is_searchable(spark, tmp_path):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(400, 4)).tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    neighbours.build_index(df, shard_rows=150, leaf_rows=1).repartition(
        5
    ).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(row.vec_id for row in index.collect()) == list(vectors)
    for first_id, k in [(0, 3), (390, 12)]:
        result = neighbours.search_index(
            index,
            df.where(f"vec_id BETWEEN {first_id} AND {first_id + 9}"),
            k,
            relaxation=1,
        )
        assert sorted(result.collect()) == brute_force_neighbours(
            vectors, range(first_id, first_id + 10), k
        )


def test_search_handles_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [-2.0])], SCHEMA)
    assert sorted(neighbours.search(df, df, 20).collect()) == [
        (0, 1, 1, -2.0),
        (1, 1, 0, -2.0),
    ]
    assert neighbours.search(df.limit(0), df, 20).collect() == []


def test_nearest_vectors_job_has_high_recall(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    exact = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = jobs.nearest_vectors(spark, str(data_dir / "sf0.1")).collect()
    assert len(actual) == len(exact)
    assert len(
        {(row[0], *row[2:]) for row in actual} & {(row[0], *row[2:]) for row in exact}
    ) >= 0.99 * len(exact)
