"""Tests for versioned output tables."""

import pytest
from pyspark.errors import PySparkException

from lineweave.sources.warehouse import Table
from tests.compare import to_sorted_rows
from tests.estate import make_df


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "k string, v int", list(rows))


def test_failed_write_preserves_existing_data(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr(
                "'b' AS k", "IF(id < 8, 2, raise_error('made up for the test')) AS v"
            )
        )
    assert to_sorted_rows(Table(spark, str(tmp_path)).read()) == [("a", 1)]
    table.replace(pairs(("c", 3)))
    assert to_sorted_rows(Table(spark, str(tmp_path)).read()) == [("c", 3)]


def test_append_is_idempotent_and_rejects_out_of_order_batches(spark, tmp_path, pairs):
    for batch_id, value in [(1, 1), (1, 2), (5, 3)]:
        Table(spark, str(tmp_path)).append(pairs(("a", value)), batch_id)
    assert to_sorted_rows(Table(spark, str(tmp_path)).read()) == [("a", 1), ("a", 3)]
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path)).append(pairs(("a", 4)), 3)


@pytest.mark.parametrize("max_deltas", [2, 32])
def test_upserts_replace_or_delete_all_rows_for_a_key(
    spark, tmp_path, pairs, max_deltas
):
    table = Table(spark, str(tmp_path), ["k"], max_deltas=max_deltas)
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(pairs(("a", 5)))
    table.upsert(pairs(), retire=pairs(("b", None), ("c", None)))
    table.upsert(pairs(("c", 6), ("a", 7)))
    reopened = Table(spark, str(tmp_path), ["k"])
    assert to_sorted_rows(reopened.read()) == [("a", 7), ("c", 6)]
    assert to_sorted_rows(reopened.read(as_of=1)) == [("a", 5), ("b", 3), ("c", 4)]
    assert to_sorted_rows(reopened.batch(2)) == []


def test_repeated_upserts_do_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path), ["k"], partition="length(k)")
    table.upsert(pairs(("old", 0), ("a", 0)))
    for batch_id in range(1, 35):
        table.upsert(pairs(("ab"[batch_id % 2], batch_id)))
    assert (
        len(list(tmp_path.glob("*/_part=3")))
        == len(list(tmp_path.glob("*merged*/_part=1")))
        == 1
    )
    pruned_df = table.read(near=pairs(("b", None)))
    assert to_sorted_rows(pruned_df) == [("a", 34), ("b", 33)] and not any(
        "_part=3" in file for file in pruned_df.inputFiles()
    )
    assert to_sorted_rows(Table(spark, str(tmp_path), ["k"]).read()) == [
        ("a", 34),
        ("b", 33),
        ("old", 0),
    ]
    with pytest.raises(ValueError, match="other partitions"):
        Table(spark, str(tmp_path), ["k"], partition="length(k) % 2").upsert(
            pairs(("a", 0))
        )


def test_compaction_skips_older_levels_and_preserves_tombstones(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), ["k"], max_deltas=2)
    for key in "abcde":
        table.upsert(pairs((key, 1)))
    table.upsert(pairs(("b", 2)), retire=pairs(("a", None), ("b", None)))
    compactions = sorted(path.name[5:14] for path in tmp_path.glob("*merged*"))
    assert compactions == ["1-merged1", "3-merged1", "3-merged2", "5-merged1"]
    assert to_sorted_rows(Table(spark, str(tmp_path), ["k"]).read()) == [
        ("b", 2),
        ("c", 1),
        ("d", 1),
        ("e", 1),
    ]
