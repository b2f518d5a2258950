"""Unit tests for the timeline, join and staging utilities."""

import random
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lineweave.plans import staging
from lineweave.plans.joins import explode_range, join_skewed_to_aggregate
from lineweave.plans.timeline import (
    HOT_KEY_SETTING,
    Timeline,
    next_non_null,
    with_global_index,
    previous_non_null,
    running_count,
    running_sum,
)
from lineweave.session import apply_defaults
from tests.compare import to_sorted_rows
from tests.estate import make_df


def test_scans_match_sequential_reference_per_key(spark, either_slicing):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(99)]),
            n,
            n if rng.random() < 0.03 else None,
        )
        for n in range(600)
    ]
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [None] + [
                value for *_, value in group[:index] if value is not None
            ]
            following = [
                value for *_, value in group[index + 1 :] if value is not None
            ] + [None]
            expected.append((*row, preceding[-1], following[0], index + 1))
    timeline = Timeline.of(make_df(spark, "k int, n int, v int", rows), ["k"], ["n"])
    scanned = timeline.scan(
        before=previous_non_null("v"), after=next_non_null("v")
    ).scan(place=running_count())
    assert to_sorted_rows(scanned.rows) == expected


def test_running_sum_handles_null_keys(spark, either_slicing):
    df = spark.range(200).selectExpr("nullif(id % 2, 0) AS k", "id")
    totals = Timeline.of(df, ["k"], ["id"]).scan(total=running_sum("id")).rows
    assert to_sorted_rows(totals, "id", "total") == [
        (n, sum(range(n % 2, n + 1, 2))) for n in range(200)
    ]


def test_hot_key_is_sliced_evenly_despite_identical_timestamps(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "100")
    df = session.range(9000).selectExpr("IF(id < 3000, -1, id) AS k", "0 AS ts", "id")
    slice_sizes = [
        row["count"]
        for row in Timeline.of(df, ["k"], ["ts", "id"])
        .sliced.groupBy("_slice")
        .count()
        .collect()
    ]
    assert sum(slice_sizes) == 3000 and max(slice_sizes) < 3000 / 4


def test_slices_all_keys_when_hot_key_count_exceeds_limit(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "1")
    df = (
        session.range(7001)
        .selectExpr("id DIV 7 AS k", "id")
        .union(session.range(7001, 7003).selectExpr("-1", "id"))
    )
    timeline = Timeline.of(df, ["k"], ["id"]).scan(place=running_count())
    assert timeline.ordinary.isEmpty()
    assert to_sorted_rows(timeline.rows.where("k >= 0"), "id", "place") == [
        (n, n % 7 + 1) for n in range(7001)
    ]


def test_global_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr("999 - id AS value")
    assert to_sorted_rows(with_global_index(df, ["value"], "place")) == [
        (n, n) for n in range(1000)
    ]


def test_join_to_aggregate_splits_skewed_partitions(spark):
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 60_000, 1, 8).selectExpr("IF(id % 10 > 0, 0, id) AS k", "id")
    joined = join_skewed_to_aggregate(df, df.groupBy("k").count(), "k").selectExpr(
        "sum(id + count)"
    )
    joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_explode_range_is_inclusive_and_drops_empty_ranges(spark):
    ranges = make_df(spark, "low bigint, high bigint", [(5, 10_000), (3, 2), (-1, -1)])
    assert to_sorted_rows(explode_range(ranges, "low", "high", "n"), "n") == [
        (n,) for n in [-1, *range(5, 10_001)]
    ]


def test_checkpoint_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=staging.CHECKPOINT_SETTING):
        staging.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = staging.materialize_as_table(spark.range(3))
    with staging.scratch_scope(spark):
        scoped_df = staging.materialize_as_table(spark.range(3))
        assert scoped_df.count() == 3
    assert not Path(urlparse(scoped_df.inputFiles()[0]).path).parent.exists()
    assert unscoped_df.count() == 3


def test_filter_on_partitioned_table_prunes_partitions(spark):
    with staging.scratch_scope(spark):
        table = staging.materialize_partitioned(
            spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS k"), "k"
        )
        files = [Path(urlparse(file).path) for file in table.inputFiles()]
        # Corrupt partition k=2 so the query fails unless it is pruned.
        assert [
            file.write_bytes(b"unreadable")
            for file in files
            if file.parent.name == "k=2"
        ]
        assert to_sorted_rows(table.where("k = 1 OR k IS NULL")) == [
            (0, None),
            (1, 1),
            (3, None),
            (4, 1),
        ]
        assert staging.materialize_partitioned(table.where("false"), "k").isEmpty()
    assert not any(file.exists() for file in files)
