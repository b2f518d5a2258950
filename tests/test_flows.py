"""Tests for cross-system flow counts and their subtotals."""

from lineweave.operators.usage import count_cross_system_flows
from tests.estate import SECONDS_PER_DAY, BASE_TIME


def get_max_shuffle_rows(plan) -> int:
    """Return the row count of the largest shuffle in an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    child_counts = [
        get_max_shuffle_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


def test_subtotals_are_exact_with_bounded_shuffle_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    edges = session.range(6000).selectExpr(
        "'p' || (id DIV 2) AS process_qn",
        "IF(id % 2 = 0, 'hive_table', 'fs_path') AS input_type",
        "'in' || (id DIV 2 % 2000) AS input_qn",
        "'hive_table' AS output_type",
        "'out' || (id DIV 2 % 500) AS output_qn",
        f"timestamp_seconds({int(BASE_TIME.timestamp())} + id DIV 3000 * {7 * SECONDS_PER_DAY}) AS ended_at",
    )
    flows = count_cross_system_flows(edges)
    counts = {row[:3]: row[3:] for row in flows.collect()}
    assert len(counts) == 3 * 3 * 2
    assert counts["ALL", "ALL", "ALL"] == (6000, 3000, 4000, 500)
    assert counts["ALL", "fs_path", "hive_table"] == (3000, 3000, 2000, 500)
    assert counts["2025-03-10", "ALL", "ALL"] == (3000, 1500, 3000, 500)
    assert get_max_shuffle_rows(flows._jdf.queryExecution().executedPlan()) <= 4 * 6000
