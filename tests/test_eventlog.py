"""Tests for reading event logs from directories of text files. The logs are synthetic and include corrupt lines."""

import json
import subprocess
import sys

import pytest

from lineweave.jobs import collector
from lineweave.jobs.inputs import Inputs
from lineweave.operators.eventlog import CATALOG_PACKAGE
from lineweave.sources.event_logs import read_event_logs
from lineweave.streaming.collector import LogCollector
from tests.compare import to_sorted_rows
from tests.estate import (
    timestamp_at,
    make_execution,
    leaf,
    make_log_line,
    write_input_tables,
)

SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecution"


def start(execution_id: int, plan: dict) -> str:
    return json.dumps(
        {
            "Event": f"{SQL_EVENT_PREFIX}Start",
            "executionId": execution_id,
            "time": to_epoch_millis(10),
            "sparkPlanInfo": plan,
        }
    )


def end(execution_id: int, **fields: str) -> str:
    return json.dumps(
        {
            "Event": f"{SQL_EVENT_PREFIX}End",
            "executionId": execution_id,
            "time": to_epoch_millis(12),
        }
        | fields
    )


def make_catalog_event(kind: str, **fields: str) -> str:
    return json.dumps(
        {"Event": f"{CATALOG_PACKAGE}{kind}Event", "database": "db"} | fields
    )


def to_epoch_millis(seconds: int) -> int:
    return int(timestamp_at(seconds).timestamp() * 1000)


def make_plan_node(name: str, arguments: str = "", *children: dict) -> dict:
    return {
        "nodeName": name,
        "simpleString": f"{name} {arguments}",
        "children": list(children),
    }


@pytest.fixture(scope="module")
def logs(tmp_path_factory):
    plan = make_plan_node(
        "Execute InsertIntoHiveTable",
        "`spark_catalog`.`db`.`Target`, false",
        make_plan_node("Scan orc spark_catalog.db.source"),
        make_plan_node("Scan JDBCRelation(Orders) [numPartitions=1]"),
    )
    log_files = {
        "events_2_app": [
            json.dumps(
                {
                    "Event": "SparkListenerApplicationStart",
                    "App Name": "nightly",
                    "Timestamp": to_epoch_millis(5),
                }
            ),
            make_catalog_event("CreateTable", name="old"),
            start(0, plan),
            start(1, plan)[:-1],
        ],
        "events_10_app": [
            json.dumps(
                {
                    "Event": f"{SQL_EVENT_PREFIX}End",
                    "executionId": 0,
                    "time": to_epoch_millis(12),
                }
            ),
            make_catalog_event("RenameTable", name="old", newName="new"),
        ],
    }
    log_dir = tmp_path_factory.mktemp("logs")
    (log_dir / "eventlog_v2_app").mkdir()
    for name, lines in log_files.items():
        (log_dir / "eventlog_v2_app" / name).write_text("\n".join(lines) + "\n")
    (log_dir / "other.inprogress").write_text("log rolled\n")
    return str(log_dir)


def test_lines_are_numbered_in_order_and_inherit_neighbouring_timestamps(
    spark, logs, either_slicing
):
    *lines, other = to_sorted_rows(
        read_event_logs(spark, logs), "app_id", "line_id", "logged_at", "received_at"
    )
    assert [(row[0], row[2]) for row in lines] == [
        ("app", timestamp_at(seconds)) for seconds in [5, 5, 10, 10, 12, 12]
    ]
    assert other[0] == "other" and other[2] == other[3]


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    (tmp_path / "app").write_text("".join(f"{number}\n" for number in range(1, 2001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = to_sorted_rows(read_event_logs(session, str(tmp_path)), "line_id", "line")
    assert lines == [(lines[0][0] + n, str(n + 1)) for n in range(2000)]
    assert lines == to_sorted_rows(
        read_event_logs(spark, str(tmp_path)), "line_id", "line"
    )


def test_stream_combines_rolling_log_files_across_restart(spark, tmp_path):
    plan = make_plan_node(
        "AppendData",
        "`spark_catalog`.`db`.`new`",
        make_plan_node("Scan orc spark_catalog.db.source"),
    )
    log_files = [[start(0, plan), make_catalog_event("CreateTable", name="old")]]
    log_files.append(
        [make_catalog_event("RenameTable", name="old", newName="new"), end(0)]
    )
    static_inputs = Inputs(spark, write_input_tables(tmp_path / "in"))
    app_log_dir = tmp_path / "logs" / "eventlog_v2_app"
    app_log_dir.mkdir(parents=True)
    for file_index, lines in enumerate(log_files, 1):
        (app_log_dir / f"events_{file_index}_app").write_text("\n".join(lines))
        job = LogCollector(static_inputs, str(app_log_dir.parent), tmp_path / "out")
        job.catch_up()
    assert to_sorted_rows(job.result(), "qualified_name", "changed_at") == [
        ("app.0", timestamp_at(12)),
        ("app.db", timestamp_at(10)),
        ("app.db.new", timestamp_at(10)),
        ("app.db.new.storageFormat", timestamp_at(10)),
    ]
    assert to_sorted_rows(job.edges.read(), "input_qn", "output_qn") == [
        ("app.db.source", "app.db.new")
    ]


def test_application_in_both_feeds_is_deduplicated(spark, tmp_path):
    plan = make_plan_node(
        "Execute InsertIntoHiveTable",
        "`spark_catalog`.`db`.`b`",
        make_plan_node("Scan orc spark_catalog.db.a"),
    )
    lines = [
        make_log_line(1, start(7, plan)),
        make_log_line(2, end(7)),
        make_log_line(3, start(7, plan), app_id="x"),
        make_log_line(4, end(7), app_id="x"),
    ]
    execution_tables = {
        "executions": [make_execution(1, out_table="b")],
        "plan_nodes": [leaf(1, "a")],
    }
    edges = collector.combined_dataset_edges(
        spark, write_input_tables(tmp_path, listener_log=lines, **execution_tables)
    )
    assert to_sorted_rows(edges, "output_qn", "n_processes", "n_from_logs") == [
        ("app.db.b", 1, 0),
        ("x.db.b", 1, 1),
    ]


EVENT_LOG_APP_SCRIPT = """
from pyspark.sql import SparkSession

settings = {"ui.enabled": False, "eventLog.enabled": True, "eventLog.dir": "logs", "eventLog.compress": False}
spark = SparkSession.builder.master("local[1]").config(map={f"spark.{k}": v for k, v in settings.items()}).getOrCreate()
spark.range(6).selectExpr("id", "id AS part").write.partitionBy("part").parquet("files")
spark.read.parquet(*(f"files/part={part}" for part in range(6))).write.saveAsTable("a")
spark.sql("CREATE TABLE b USING parquet AS SELECT DISTINCT id FROM a")
spark.sql("INSERT OVERWRITE DIRECTORY 'export' USING parquet SELECT * FROM b")
spark.table("b").write.format("noop").mode("append").save()
spark.stop()
"""
