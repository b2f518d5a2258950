"""Tests comparing approximate, sketch-based reports with exact values."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lineweave.jobs import graph, usage
from tests.compare import to_sorted_rows, run_sql
from tests.dirty_estate import generate_dirty_tables
from tests.estate import write_input_tables


@pytest.fixture(scope="module", params=["sample", "dirty"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    return write_input_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=2)
    )


def test_approx_audience_is_within_tolerance(spark, folder):
    exact = to_sorted_rows(run_sql("exact_dataset_audience", folder))
    expected = [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=1) for count in row[3:]))
        for row in exact
    ]
    assert to_sorted_rows(usage.approx_dataset_audience(spark, folder)) == expected


def test_approx_blast_radius_is_within_tolerance(spark, folder):
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.1))
        for row in to_sorted_rows(run_sql("exact_blast_radius", folder))
    ]
    assert to_sorted_rows(graph.approx_blast_radius(spark, folder)) == expected


def test_approx_duration_quantiles_are_within_rank_tolerance(spark, folder):
    durations = defaultdict(dict)
    for row in pq.read_table(f"{folder}/executions.parquet").to_pylist():
        if (
            row["status"] == "SUCCEEDED"
            and not row["is_streaming"]
            and row["duration_ns"] is not None
        ):
            durations[row["ended_at"].date(), row["command"] or "(read)"][
                row["execution_id"]
            ] = row["duration_ns"]
    actual = to_sorted_rows(usage.approx_duration_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(durations)
    for day, command, n, max_duration, *quantiles in actual:
        values = sorted(durations[day, command].values())
        assert (n, max_duration) == (len(values), values[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert any(
                v == estimate and abs(rank - q * n) <= n / 100 + 1
                for rank, v in enumerate(values, 1)
            )
