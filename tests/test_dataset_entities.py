"""Tests for full dataset entities and the lineage messages that include them."""

import gzip
import json
from datetime import timedelta

import pytest

from lineweave.jobs import collector, harvest
from lineweave.sources.warehouse import Warehouse
from tests.compare import to_sorted_rows
from tests.estate import timestamp_at, make_execution, leaf, write_input_tables

ENDED_AT = timestamp_at(1) + timedelta(microseconds=7)
QUERY = 'INSERT "два"\nlines'


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def make_jdbc_leaf(execution_id: int, node_id: int, table: str) -> dict:
        options = {"url": "jdbc:mysql://host/shop", "dbtable": table}
        return leaf(
            execution_id, None, node_id, leaf_kind="JDBCRelation", options=options
        )

    crawled = {
        "catalog_key": "app",
        "db": "db",
        "storage": {"location": "/w"},
        "partition_columns": ["p", "q"],
    }
    return write_input_tables(
        tmp_path_factory.mktemp("estate"),
        executions=[
            make_execution(1, out_table="new", ended_at=ENDED_AT, query_text=QUERY),
            make_execution(
                2,
                "InsertIntoDataSourceDirCommand",
                out_path="/out",
                provider="csv",
                options={"sep": ";"},
            ),
            make_execution(3),
        ],
        plan_nodes=[
            leaf(1, "a"),
            leaf(2, "B"),
            make_jdbc_leaf(1, 2, "ORDERS"),
            make_jdbc_leaf(2, 2, "orders"),
            make_jdbc_leaf(2, 3, "Orders"),
        ],
        catalog_tables=[
            crawled
            | {
                "table_id": 1,
                "tbl": "a",
                "owner": "ann",
                "columns": [{"name": "x", "type": "int"}],
            },
            crawled | {"table_id": 2, "tbl": "b", "owner": "bo"},
        ],
    )


def test_dataset_entities_use_latest_reference_and_rerun_is_idempotent(
    spark, folder, tmp_path
):
    first, second = (
        to_sorted_rows(harvest.dataset_entities(spark, folder, tmp_path))
        for _ in range(2)
    )
    assert first == second

    def get_attributes(name: str) -> dict[str, str]:
        return {
            key: value
            for _, entity, key, value in first
            if entity == name and key != "qualified_name"
        }

    assert get_attributes("app.db.new") == {"name": "new"} and get_attributes(
        "shop.orders"
    ) == {"name": "Orders"}
    assert get_attributes("app.db") == {
        "name": "db",
        "owner": "bo",
        "owner_type": "USER",
    }
    assert get_attributes("file:/out") == {
        "location": "/out",
        "provider": "csv",
        "storage_properties": "[sep=;]",
    }
    assert get_attributes("app.db.a.storageFormat") == {
        "location": "/w",
        "compressed": "false",
        "parameters": "",
    }
    crawled = {
        "schema_desc": "struct<x:int>",
        "partition_columns": "p,q",
        "db_qn": "app.db",
    }
    assert crawled.items() < get_attributes("app.db.a").items()
    assert Warehouse(spark, tmp_path).table("dataset_relations").read().count() == 4


def test_message_includes_all_dependencies_and_is_published_once(
    spark, folder, tmp_path
):
    harvest.publish_lineage(spark, folder, tmp_path)
    insert_message, _, empty_message = to_sorted_rows(
        harvest.publish_lineage(spark, folder, tmp_path)
    )
    payload = json.loads(insert_message[-1])
    dependencies = {
        entity["qualified_name"]: entity["attributes"]
        for entity in payload["dependencies"]
    }
    assert set(dependencies) == {
        "app.db",
        "app.db.a",
        "app.db.a.storageFormat",
        "app.db.new",
        "shop.orders",
    }
    assert insert_message[:6] == (
        "app.1",
        ENDED_AT,
        2,
        1,
        5,
        sum(map(len, dependencies.values())),
    )
    assert payload["process"]["query_text"] == QUERY and "\n" not in insert_message[-1]
    assert payload["outputs"] == [
        {"type_name": "spark_table", "qualified_name": "app.db.new"}
    ]
    assert empty_message[:6] == ("app.3", timestamp_at(3), 0, 0, 0, 0)


def test_messages_sharing_wide_table_are_compressed_on_disk(spark, tmp_path):
    columns = [{"name": f"column_{i}", "type": "int"} for i in range(100)]
    input_dir = write_input_tables(
        tmp_path / "in",
        executions=[make_execution(i, out_table=f"t{i}") for i in range(100)],
        plan_nodes=[leaf(i, "wide") for i in range(100)],
        catalog_tables=[
            {
                "table_id": 1,
                "catalog_key": "app",
                "db": "db",
                "tbl": "wide",
                "columns": columns,
            }
        ],
    )
    payloads = [
        payload
        for (payload,) in to_sorted_rows(
            harvest.publish_lineage(spark, input_dir, tmp_path / "out"), "payload"
        )
    ]
    assert len(payloads) == 100 and all(
        "column_99:int" in payload for payload in payloads
    )

    files = [
        file.read_bytes() for file in tmp_path.glob("out/lineage_messages/*/part-*")
    ]
    assert sum(map(len, files)) < sum(map(len, payloads)) / 5
    lines = b"".join(map(gzip.decompress, files)).splitlines()
    assert sorted(json.loads(line)["payload"] for line in lines) == payloads


def test_collector_enriches_input_only_table_with_crawled_metadata(
    spark, folder, tmp_path
):
    collector.collect_all_entities(spark, folder, tmp_path)
    entities = {
        row.qualified_name: row
        for row in Warehouse(spark, tmp_path).table("entities").read().collect()
    }
    assert entities["app.db.a"].attributes["schemaDesc"] == "struct<x:int>"
    assert [relation.rel for relation in entities["app.db.a"].relations] == ["db", "sd"]
    assert entities["file:/out"].attributes["provider"] == "csv"


def test_dotted_name_does_not_inherit_metadata_from_colliding_crawled_table(
    spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path / "in",
        executions=[
            make_execution(
                1, "CreateTableCommand", out_db="a", out_table="b.c", provider="csv"
            )
        ],
        catalog_tables=[
            {
                "table_id": 1,
                "catalog_key": "app",
                "db": "a.b",
                "tbl": "c",
                "provider": "orc",
            }
        ],
    )
    collector.collect_all_entities(spark, input_dir, tmp_path / "out")
    (table,) = Warehouse(spark, tmp_path / "out").table("entities").read().collect()
    assert table.attributes == {
        "name": "b.c",
        "tableType": "MANAGED",
        "provider": "csv",
    }
