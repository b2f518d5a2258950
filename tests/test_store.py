"""Tests for the entity store and its version history."""

import pytest

from lineweave.jobs import store as store_jobs
from lineweave.operators import store
from lineweave.sources.warehouse import Warehouse
from tests.compare import to_sorted_rows
from tests.estate import timestamp_at, make_store_call, write_input_tables

LIFECYCLE_CALLS = [
    make_store_call(1, "update", attributes={"early": "x"}),
    make_store_call(2, "save", attributes={"a": "1", "b": "2"}),
    make_store_call(3, "update", attributes={"b": None, "c": "3"}),
    make_store_call(4, "get"),
    make_store_call(5, "delete"),
    make_store_call(6, "delete"),
    make_store_call(7, "get"),
    make_store_call(
        8,
        "save",
        attributes={"a": "4"},
        relations=[{"rel": "sd", "type_name": "sd", "qualified_name": "t.sd"}],
    ),
    make_store_call(9, "update", attributes={"d": "5"}),
    make_store_call(10, "update", attributes={"d": "6"}),
    make_store_call(11, "get", "t.sd", type_name="sd"),
    make_store_call(12, "get", "T"),
]


@pytest.fixture(scope="module")
def life(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("life"),
        store_calls=LIFECYCLE_CALLS + LIFECYCLE_CALLS[::-1],
    )


def test_store_state_replays_log_and_reports_unmatched_calls(spark, life, tmp_path):
    assert to_sorted_rows(store_jobs.store_state(spark, life, tmp_path)) == [
        ("spark_table", "t", "a=4;d=6", 8, 10, timestamp_at(10))
    ]
    unmatched_df = Warehouse(spark, tmp_path).table("unmatched_calls").read()
    assert to_sorted_rows(unmatched_df, "call_id", "reason", "next_save_call_id") == [
        (1, "never_saved", 2),
        (6, "deleted", 8),
    ]


def test_current_and_point_in_time_lookups(spark, life):
    assert to_sorted_rows(
        store_jobs.entity_lookup(spark, life), "call_id", "found", "holder_qn"
    ) == [
        (4, "direct", None),
        (7, "direct", None),
        (11, "relation", "t"),
        (12, "missing", None),
    ]
    as_of_rows = to_sorted_rows(store_jobs.entity_lookup_as_of(spark, life))
    assert as_of_rows[:2] == [(4, True, 3, "a=1;b;c=3"), (7, False, None, None)]


def test_attribute_is_forward_filled_across_thousands_of_versions(
    spark, tmp_path, either_slicing
):
    calls = [make_store_call(0, "save", attributes={"kept": "yes", "n": "0"})]
    calls += [
        make_store_call(
            n, "update", attributes={"n": str(n)}, called_at=timestamp_at(0)
        )
        for n in range(1, 5000)
    ]
    history = store_jobs.entity_history(
        spark, write_input_tables(tmp_path, store_calls=calls)
    )
    assert to_sorted_rows(history, "version", "attributes") == [
        (n + 1, f"kept=yes;n={n}") for n in range(5000)
    ]


def test_compacted_log_replays_to_same_state(spark, life, tmp_path):
    assert to_sorted_rows(
        store_jobs.store_log_compaction(spark, life, tmp_path), "call_id"
    ) == [(8,), (10,)]
    assert to_sorted_rows(
        store_jobs.store_state(spark, str(tmp_path))
    ) == to_sorted_rows(store_jobs.store_state(spark, life))


def test_invalid_compaction_is_not_published(spark, life, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "compact", lambda calls: calls.where("call_id = 8"))
    with pytest.raises(store_jobs.CompactionError):
        store_jobs.store_log_compaction(spark, life, tmp_path)
    assert not list(tmp_path.iterdir())
