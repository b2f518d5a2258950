"""Tests for deriving changes, messages and current entities from catalog events."""

import json
import random

import pytest

from lineweave.jobs import catalog
from lineweave.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.estate import make_event, write_input_tables


def test_table_entity_keeps_definition_after_rename_and_drop(spark, tmp_path):
    events = [
        make_event(1, "CreateDatabase"),
        make_event(2, "CreateTable", "Old"),
        make_event(3, "RenameTable", "old", "New"),
        make_event(4, "DropTablePre", "new"),
        make_event(5, "DropTable", "new"),
    ]
    crawled = [
        {
            "table_id": 1,
            "catalog_key": "app",
            "db": "db",
            "tbl": "old",
            "owner": "ana",
            "provider": "orc",
        }
    ]
    input_dir = write_input_tables(
        tmp_path / "in", catalog_events=events, catalog_tables=crawled
    )
    result = catalog.catalog_entities(spark, input_dir, tmp_path / "out")
    assert to_sorted_rows(
        result, "qualified_name", "name", "owner", "saved_event_id", "changed_event_id"
    ) == [
        ("app.db", "db", "ana", 2, 2),
        ("app.db.new", "new", "ana", 2, 3),
        ("app.db.new.storageFormat", None, None, 2, 3),
    ]
    table = (
        Warehouse(spark, tmp_path / "out")
        .table("catalog_entities")
        .read()
        .where("name = 'new'")
        .first()
    )
    assert (table.attributes["name"], table.attributes["provider"]) == ("new", "orc")
    assert [relation.qualified_name for relation in table.relations] == [
        "app.db",
        "app.db.new.storageFormat",
    ]


def test_pre_drop_event_matches_one_drop_in_same_application(spark, tmp_path):
    kinds = [
        "DropDatabase",
        "DropDatabasePre",
        "DropDatabasePre",
        "DropDatabase",
        "DropDatabase",
    ]
    events = [make_event(n, kind) for n, kind in enumerate(kinds)]
    events += [
        make_event(5, "DropDatabasePre", app_id="other"),
        make_event(6, "DropDatabase"),
    ]
    databases = [{"db_id": 1, "catalog_key": "app", "name": "db", "location": "/w/db"}]
    drops = catalog.db_drop_paths(
        spark,
        write_input_tables(
            tmp_path, catalog_events=events, catalog_databases=databases
        ),
    )
    assert to_sorted_rows(drops, "event_id", "path_qn") == [
        (0, None),
        (3, "file:/w/db"),
        (4, None),
        (6, None),
    ]


@pytest.mark.parametrize("names, save_rate", [("ab", 0.002), ("abcdefghijkl", 0.02)])
def test_random_renames_match_sequential_replay(spark, tmp_path, names, save_rate):
    rng, events, state = random.Random(7), [], {}
    for event_id in range(3000):
        old, new = rng.sample(names, 2)
        if rng.random() < save_rate:
            events.append(make_event(event_id, "CreateTable", old))
            state[old] = (event_id, event_id)
        else:
            events.append(make_event(event_id, "RenameTable", old, new))
            if old in state:
                state[new] = (state.pop(old)[0], event_id)
    tables = catalog.catalog_entities(
        spark, write_input_tables(tmp_path, catalog_events=events)
    )
    actual = to_sorted_rows(
        tables.where("type_name = 'spark_table'"),
        "name",
        "saved_event_id",
        "changed_event_id",
    )
    assert actual == sorted((name, *ids) for name, ids in state.items())


def test_rename_resolution_follows_long_chain_and_ignores_reused_name(spark, tmp_path):
    events = [make_event(n, "RenameTable", f"t{n}", f"t{n + 1}") for n in range(1000)]
    events += [
        make_event(1000, "CreateTable", "t1"),
        make_event(1001, "DropTable", "t1"),
    ]
    resolved = catalog.rename_resolution(
        spark, write_input_tables(tmp_path, catalog_events=events)
    )
    assert to_sorted_rows(resolved) == [
        (n, f"app.db.t{n}", "app.db.t1000", 1000 - n, "live") for n in range(1000)
    ]


def test_messages_have_per_entity_sequence_numbers_and_change_payloads(
    spark, data_dir, either_slicing
):
    input_dir = str(data_dir / "sf0.001")
    messages = catalog.publish_changes(spark, input_dir).toArrow()
    assert_rows_equal(
        messages.drop_columns("payload"), run_sql("change_message_keys", input_dir)
    )
    fields = (
        "event_id",
        "type_name",
        "op",
        "qualified_name",
        "new_qualified_name",
        "name",
        "owner",
    )
    payloads = [json.loads(text) for text in messages["payload"].to_pylist()]
    assert sorted(tuple(map(p.get, fields)) for p in payloads) == to_sorted_rows(
        run_sql("catalog_changes", input_dir), *fields
    )


def test_out_of_order_save_after_published_delete_is_marked_late(spark, tmp_path):
    events = [
        make_event(5, "DropDatabase"),
        make_event(1, "CreateDatabase"),
        make_event(9, "CreateDatabase"),
    ]
    for received in (events[:1], events):
        messages = catalog.publish_changes(
            spark,
            write_input_tables(tmp_path / "in", catalog_events=received),
            tmp_path / "out",
        )
    payloads = [
        json.loads(payload)
        for _, payload in to_sorted_rows(messages, "key_seq", "payload")
    ]
    assert [(payload["event_id"], payload.get("late")) for payload in payloads] == [
        (5, None),
        (1, True),
        (9, None),
    ]
