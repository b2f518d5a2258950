"""Tests for lineage extraction from executions and query plans."""

import pyarrow.parquet as pq
import pytest

from lineweave.jobs import collector, harvest
from lineweave.operators import processes
from lineweave.operators.executions import classify_executions
from lineweave.sources.feeds import SchemaError
from lineweave.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.estate import (
    timestamp_at,
    make_event,
    make_execution,
    leaf,
    write_input_tables,
)

SOURCE = ("spark_table", "app.db.source")
TARGET = ("spark_table", "app.db.target")
OUTPUT_DIR_DATASET = ("fs_path", "file:/out")
JDBC = {
    "provider": "jdbc",
    "options": {"url": "jdbc:mysql://db.example/Shop", "dbtable": "Orders"},
}


def test_resolves_inputs_and_outputs_for_each_command(spark, tmp_path):
    cases = [
        ("InsertIntoHiveTable", {}, SOURCE, [TARGET]),
        (
            "InsertIntoHadoopFsRelationCommand",
            {"out_in_catalog": True},
            SOURCE,
            [TARGET],
        ),
        ("InsertIntoHadoopFsRelationCommand", {}, SOURCE, [OUTPUT_DIR_DATASET]),
        ("CreateHiveTableAsSelectCommand", {}, SOURCE, [TARGET]),
        ("CreateDataSourceTableAsSelectCommand", {}, SOURCE, [TARGET]),
        ("InsertIntoHiveDirCommand", {}, SOURCE, [OUTPUT_DIR_DATASET]),
        (
            "InsertIntoDataSourceDirCommand",
            {},
            SOURCE,
            [("spark_storagedesc", "file:/out")],
        ),
        (
            "WriteToDataSourceV2Exec",
            {"partition_locations": {"p=1": "/p"}},
            SOURCE,
            [OUTPUT_DIR_DATASET, ("fs_path", "file:/p")],
        ),
        (
            "LoadDataCommand",
            {"src_path": "/in/Names.txt"},
            ("fs_path", "file:/in/Names.txt"),
            [TARGET],
        ),
        (
            "CreateTableLikeCommand",
            {"src_table": "Model"},
            ("spark_table", "app.db.model"),
            [TARGET],
        ),
        ("CreateViewCommand", {"view_type": "PersistedView"}, SOURCE, [TARGET]),
        ("CreateViewCommand", {"view_type": "LocalTempView"}, SOURCE, []),
        ("InsertIntoDataSourceCommand", JDBC, SOURCE, [("rdbms_table", "shop.orders")]),
        ("SaveIntoDataSourceCommand", JDBC, SOURCE, [("rdbms_table", "shop.orders")]),
        ("SaveIntoDataSourceCommand", {"provider": "kafka"}, SOURCE, []),
        ("CreateTableCommand", {}, SOURCE, []),
        ("CreateDataSourceTableCommand", {}, SOURCE, []),
        ("InsertIntoHiveTable", {"status": "FAILED"}, SOURCE, []),
        ("InsertIntoHiveTable", {"is_streaming": True}, SOURCE, []),
        ("InsertIntoHiveTable", {"app_id": "off"}, SOURCE, []),
    ]
    input_dir = write_input_tables(
        tmp_path,
        app_settings=[{"app_id": "off", "enabled": False}],
        executions=[
            make_execution(n, command, out_table="Target", out_path="/out", **columns)
            for n, (command, columns, *_) in enumerate(cases)
        ],
        plan_nodes=[leaf(n, "SOURCE") for n in range(len(cases))],
    )
    expected = [
        (f"app.{n}", *source, *target, timestamp_at(n))
        for n, (*_, source, targets) in enumerate(cases)
        for target in targets
    ]
    assert to_sorted_rows(harvest.lineage_edges(spark, input_dir)) == sorted(expected)


def test_remote_metastore_tables_use_hive_qualified_names(spark, tmp_path):
    remote_settings = {
        "hive_enabled": True,
        "metastore_uris": "thrift://meta.example",
        "case_sensitive": True,
    }
    input_dir = write_input_tables(
        tmp_path,
        app_settings=[
            {"app_id": "app", "cluster_name": "East"} | remote_settings,
            {"app_id": "bare"} | remote_settings,
        ],
        executions=[
            make_execution(0, "LoadDataCommand", out_table="T"),
            make_execution(1, app_id="bare", out_table="T"),
        ],
    )
    outputs = to_sorted_rows(
        harvest.execution_outputs(spark, input_dir),
        "execution_id",
        "type_name",
        "qualified_name",
    )
    assert outputs == [(0, "hive_table", "db.t@East"), (1, "hive_table", "db.t")]


def test_nested_executions_form_one_process_without_cycles(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in",
        executions=[
            make_execution(
                1, out_table="loop", app_name="Spark shell", exec_user="ana"
            ),
            make_execution(2, root_execution_id=1, out_table="target", exec_user="bo"),
        ],
        plan_nodes=[leaf(1, "source"), leaf(2, "source"), leaf(2, "loop", 2)],
    )
    columns = (
        "process_qn",
        "name",
        "curr_user",
        "ended_at",
        "inputs",
        "outputs",
        "had_cycle",
    )
    for _ in range(2):
        assert to_sorted_rows(
            harvest.process_entities(spark, input_dir, tmp_path / "out"), *columns
        ) == [
            (
                "app.1",
                "Spark Job + app",
                "ana",
                timestamp_at(2),
                "app.db.loop\napp.db.source",
                "app.db.target",
                True,
            )
        ]


def test_edge_and_quarantine_writes_are_idempotent(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in",
        executions=[
            make_execution(1, out_table="target"),
            make_execution(2, "VacuumCommand"),
            make_execution(3, "InsertIntoHiveDirCommand", out_path=""),
            make_execution(4, "LoadDataCommand", src_path="no such path"),
        ],
        plan_nodes=[leaf(1, "source"), leaf(1, None, 2, leaf_kind="KafkaRelation")],
    )
    output = Warehouse(spark, tmp_path / "out")
    for _ in range(2):
        harvest.lineage_edges(spark, input_dir, output.folder)
        assert to_sorted_rows(output.table("lineage_edges").read()) == [
            ("app.1", *SOURCE, *TARGET, timestamp_at(1))
        ]
        assert to_sorted_rows(
            output.table("harvest_quarantine").read(), "execution_id", "reason"
        ) == [
            (1, "unknown_leaf"),
            (2, "unknown_command"),
            (3, "empty_location"),
            (4, "missing_output"),
            (4, "missing_source"),
        ]


def test_custom_rule_adds_support_for_new_command(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        executions=[
            make_execution(1, "MirrorCommand", src_table="source", out_path="/out")
        ],
        custom_rules=[("MirrorCommand", "source_table", "path", True)],
    )
    assert to_sorted_rows(
        harvest.custom_rule_lineage(spark, input_dir),
        "role",
        "type_name",
        "qualified_name",
    ) == [
        ("input", *SOURCE),
        ("output", *OUTPUT_DIR_DATASET),
    ]


def test_lineage_resolves_renamed_table_to_current_name(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        executions=[
            make_execution(1, out_table="staged"),
            make_execution(9, out_table="staged"),
        ],
        plan_nodes=[leaf(1, "source"), leaf(9, "source")],
        catalog_events=[
            make_event(2, "CreateTable", "staged"),
            make_event(3, "RenameTable", "staged", "target"),
        ],
    )
    outputs = to_sorted_rows(
        harvest.lineage_under_current_names(spark, input_dir), "output_qn", "last_seen"
    )
    assert outputs == [
        ("app.db.staged", timestamp_at(9)),
        ("app.db.target", timestamp_at(1)),
    ]


def test_operators_accept_tables_with_extra_columns(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    executions, settings, nodes = (
        spark.read.parquet(f"{input_dir}/{table}.parquet")
        for table in ("executions", "app_settings", "plan_nodes")
    )
    edges = processes.extract_lineage_edges(
        classify_executions(executions, settings), nodes
    )
    assert_rows_equal(edges.toArrow(), run_sql("lineage_edges", input_dir))


@pytest.mark.parametrize("job", [harvest.lineage_edges, collector.collect_all_entities])
def test_missing_required_column_raises_before_any_write(spark, tmp_path, job):
    input_dir = write_input_tables(tmp_path / "in")
    nodes_path = f"{input_dir}/plan_nodes.parquet"
    pq.write_table(pq.read_table(nodes_path).drop_columns("leaf_kind"), nodes_path)
    with pytest.raises(SchemaError, match="leaf_kind"):
        job(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_collector_merges_execution_and_catalog_feeds(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in",
        executions=[
            make_execution(
                5, "LoadDataCommand", src_path="/In/Names.txt", out_table="target"
            ),
            make_execution(6, "Odd"),
        ],
        catalog_events=[
            make_event(1, "CreateTable", "target"),
            make_event(2, "CreateFunction", "f"),
        ],
        catalog_tables=[
            {
                "table_id": 1,
                "catalog_key": "app",
                "db": "db",
                "tbl": "target",
                "provider": "orc",
            }
        ],
    )
    output = Warehouse(spark, tmp_path / "out")
    collector.collect_all_entities(spark, input_dir, output.folder)
    entities = {
        row.qualified_name: row for row in output.table("entities").read().collect()
    }
    assert set(entities) == {
        "app.5",
        "app.db",
        "app.db.target",
        "app.db.target.storageFormat",
        "file:/In/Names.txt",
    }
    assert entities["file:/In/Names.txt"].attributes == {
        "name": "/in/names.txt",
        "path": "/in/names.txt",
    }
    assert entities["app.db.target"].attributes["provider"] == "orc"
    assert entities["app.5"].lists == {
        "inputs": ["file:/In/Names.txt"],
        "outputs": ["app.db.target"],
    }
    assert to_sorted_rows(output.table("relations").read(), "rel") == [("db",), ("sd",)]
    assert output.table("lineage_edges").read().count() == 1
    assert to_sorted_rows(output.table("quarantine").read(), "feed", "record_id") == [
        ("catalog_events", 2),
        ("executions", 6),
    ]
