"""Tests for streaming jobs: late-arriving data, write failures and restarts."""

import json
import random
import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from lineweave.functions.entities import ENTITY_BODY_COLUMNS, ENTITY_KEY_COLUMNS
from lineweave.jobs import catalog, streams
from lineweave.jobs.inputs import Inputs
from lineweave.operators import store
from lineweave.plans.timeline import HOT_KEY_SETTING, Timeline
from lineweave.session import overridden
from lineweave.sources.event_logs import read_event_logs, write_log_part
from lineweave.sources.warehouse import Table, Warehouse
from lineweave.streaming.base import IDS_PER_PARTITION
from lineweave.streaming.catalog import CatalogChanges, CatalogEntities, DdlActivity
from lineweave.streaming.collector import LogCollector
from lineweave.streaming.eventlog import LoggedExecutions, SinkPaths
from lineweave.streaming.ledger import EdgeLedger, build_process_facts
from lineweave.streaming.lineage import LineageEdges
from lineweave.streaming.store import StoreUpserts
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.dirty_estate import generate_dirty_tables
from tests.estate import (
    SECONDS_PER_DAY,
    timestamp_at,
    make_store_call,
    make_event,
    make_execution,
    make_df,
    leaf,
    write_input_tables,
    write_feed,
)


def inject_write_failure(
    monkeypatch, table_name: str, batch_index: int, after_writing: bool
) -> None:
    """Patch Table.append to fail once for the given table and batch, before or after the write commits."""
    original_append = Table.append
    failure_pending = [True]

    def failing_append(table, df, number=None):
        should_fail = (
            table.folder.endswith(table_name)
            and len(table.numbers) == batch_index
            and failure_pending
        )
        if not should_fail or after_writing:
            original_append(table, df, number)
        if should_fail:
            failure_pending.clear()
            raise OSError("crash made up for the test")

    monkeypatch.setattr(Table, "append", failing_append)


@pytest.mark.parametrize(
    "kind, statement, after_writing",
    [
        (CatalogChanges, "catalog_changes", False),
        (CatalogEntities, "catalog_entities", False),
        (DdlActivity, "hourly_ddl_activity", True),
        (LoggedExecutions, "finished_log_executions", True),
        (SinkPaths, "sink_paths", True),
        (StoreUpserts, "store_state", False),
        (LineageEdges, "lineage_edges", True),
    ],
)
def test_stream_matches_batch_result_after_failure_and_restart(
    spark, tmp_path, monkeypatch, kind, statement, after_writing
):
    tables = generate_dirty_tables(seed=3)
    input_dir = write_input_tables(tmp_path / "in", **tables)
    for feed in kind.feeds:
        for part in range(3):
            write_feed(
                tmp_path / "landing" / feed / f"{part}.parquet",
                feed,
                tables[feed][part::3],
            )

    def create_job():
        return kind(
            Inputs(spark, input_dir),
            str(tmp_path / "landing"),
            tmp_path / "out",
            max_files_per_batch=1,
        )

    inject_write_failure(monkeypatch, kind.name, 1, after_writing)
    with pytest.raises(StreamingQueryException):
        create_job().catch_up()
    restarted_job = create_job()
    restarted_job.catch_up()

    assert restarted_job.stored.numbers == [0, 1, 2]
    expected = run_sql(statement, input_dir)
    result_df = (
        store.format_for_display(restarted_job.result())
        if kind is StoreUpserts
        else restarted_job.result()
    )
    assert_rows_equal(result_df.select(*expected.column_names).toArrow(), expected)


def test_late_events_emit_and_retract_path_deletion(spark, tmp_path):
    databases = [{"db_id": 1, "catalog_key": "app", "name": "db", "location": "/w/db"}]
    static_inputs = Inputs(
        spark, write_input_tables(tmp_path / "in", catalog_databases=databases)
    )
    job = CatalogChanges(static_inputs, str(tmp_path / "landing"), tmp_path / "out")
    steps = [
        (make_event(9, "DropDatabase"), []),
        (make_event(1, "DropDatabasePre"), [(9,)]),
        (make_event(5, "DropDatabase"), [(5,)]),
    ]
    for batch_id, (event, expected_event_ids) in enumerate(steps):
        write_feed(
            tmp_path / "landing" / "catalog_events" / f"{batch_id}.parquet",
            "catalog_events",
            [event],
        )
        job.catch_up()
        assert (
            to_sorted_rows(job.result().where("type_name = 'fs_path'"), "event_id")
            == expected_event_ids
        )


def test_weekly_merges_resume_retract_edges_and_are_idempotent(
    spark, tmp_path, monkeypatch
):
    seconds_per_week = 7 * SECONDS_PER_DAY
    executions = [
        make_execution(10, out_table="b"),
        make_execution(20, out_table="c"),
        make_execution(5, out_table="b", received_at=timestamp_at(seconds_per_week)),
        make_execution(
            21, root_execution_id=20, received_at=timestamp_at(seconds_per_week)
        ),
        make_execution(
            11, root_execution_id=10, received_at=timestamp_at(2 * seconds_per_week)
        ),
    ]
    nodes = [leaf(10, "a"), leaf(20, "a"), leaf(5, "a"), leaf(21, "c")]
    input_dir = write_input_tables(
        tmp_path / "in", executions=executions, plan_nodes=nodes
    )
    output_dir = tmp_path / "out"

    def run_merge(max_batches=None):
        edges_df = streams.incremental_edge_merge(
            spark, input_dir, output_dir, max_batches
        )
        return to_sorted_rows(
            edges_df, "output_qn", "n_processes", "first_seen", "last_seen"
        )

    assert run_merge(1) == [
        ("app.db.b", 1, timestamp_at(10), timestamp_at(10)),
        ("app.db.c", 1, timestamp_at(20), timestamp_at(20)),
    ]
    assert run_merge(1) == [("app.db.b", 2, timestamp_at(5), timestamp_at(10))]
    inject_write_failure(monkeypatch, "merged_dataset_edges", 2, after_writing=False)
    with pytest.raises(OSError):
        run_merge()
    assert run_merge() == [("app.db.b", 2, timestamp_at(5), timestamp_at(11))]

    inputs = Inputs(spark, input_dir)
    ledger = EdgeLedger(Warehouse(spark, output_dir))
    ledger.merge(build_process_facts(inputs.runs, inputs["plan_nodes"]), inputs.runs)
    assert run_merge() == [("app.db.b", 2, timestamp_at(5), timestamp_at(11))]


@pytest.mark.parametrize("weeks_before, history_reads", [(0, 0), (2, 2)])
def test_catch_up_looks_up_history_once_and_matches_batch_result_each_week(
    spark, tmp_path, monkeypatch, weeks_before, history_reads
):
    rng = random.Random(5)
    table_names = [*"abcdef", "", None]
    n_weeks = 5
    root_ids = [None, *range(1, 25), *range(IDS_PER_PARTITION, IDS_PER_PARTITION + 25)]
    executions = [
        make_execution(
            execution_id,
            root_execution_id=rng.choice(root_ids),
            out_table=rng.choice(table_names),
            received_at=timestamp_at(rng.randrange(n_weeks) * 7 * SECONDS_PER_DAY),
        )
        for execution_id in range(100, 190)
    ]
    nodes = [
        leaf(rng.randrange(100, 190), rng.choice(table_names), node_id)
        for node_id in range(120)
    ]
    input_dir = write_input_tables(
        tmp_path / "in",
        executions=executions + executions[::3],
        plan_nodes=nodes + nodes[::3],
    )
    streams.incremental_edge_merge(spark, input_dir, tmp_path / "out", weeks_before)

    original_read, read_paths = Table.read, []

    def spy_read(table, *args, **kwargs):
        read_paths.append(table.folder)
        return original_read(table, *args, **kwargs)

    monkeypatch.setattr(Table, "read", spy_read)
    inputs = Inputs(spark, input_dir)
    ledger = EdgeLedger(Warehouse(spark, tmp_path / "out"))
    ledger.merge_weeks(inputs.runs, inputs["plan_nodes"])

    for week in range(n_weeks):
        received = [
            row
            for row in executions
            if row["received_at"] <= timestamp_at(week * 7 * SECONDS_PER_DAY)
        ]
        expected = run_sql(
            "dataset_edges",
            write_input_tables(
                tmp_path / str(week), executions=received, plan_nodes=nodes
            ),
        )
        monkeypatch.setattr(
            ledger.edges, "read", partial(original_read, ledger.edges, week)
        )
        assert_rows_equal(ledger.graph().toArrow(), expected)
    assert read_paths.count(ledger.datasets.folder) == history_reads


def test_entities_match_batch_result_after_each_micro_batch_with_late_events(
    spark, tmp_path
):
    rng = random.Random(4)
    event_types = [
        "CreateTable",
        "RenameTable",
        "RenameTable",
        "RenameTable",
        "DropDatabase",
    ]
    events = [
        make_event(
            n, rng.choice(event_types), *rng.sample("abcdefgh", 2), db=f"db{n % 30}"
        )
        for n in range(900)
    ]
    events_by_arrival = sorted(
        events, key=lambda row: row["event_id"] + rng.choice([0] * 15 + [300])
    )
    job = CatalogEntities(
        Inputs(spark, write_input_tables(tmp_path / "static")),
        str(tmp_path / "landing"),
        tmp_path / "out",
    )
    for end in range(225, 901, 225):
        landing_path = tmp_path / "landing" / "catalog_events" / f"{end}.parquet"
        write_feed(landing_path, "catalog_events", events_by_arrival[end - 225 : end])
        job.catch_up()
        expected = run_sql(
            "catalog_entities",
            write_input_tables(
                tmp_path / str(end), catalog_events=events_by_arrival[:end]
            ),
        )
        assert_rows_equal(
            job.result().select(*expected.column_names).toArrow(), expected
        )


def test_new_executions_with_equal_or_earlier_received_at_are_merged_once(
    spark, tmp_path
):
    arrival_times = {1: 100, 2: 100, 3: 50}
    for execution_ids in ([1], [1, 2, 3], [1, 2, 3]):
        executions = [
            make_execution(n, out_table="b", received_at=timestamp_at(arrival_times[n]))
            for n in execution_ids
        ]
        input_dir = write_input_tables(
            tmp_path / "in",
            executions=executions,
            plan_nodes=[leaf(n, "a") for n in arrival_times],
        )
        edges_df = streams.incremental_edge_merge(spark, input_dir, tmp_path / "out")
        assert to_sorted_rows(edges_df, "n_processes") == [(len(execution_ids),)]
    assert EdgeLedger(Warehouse(spark, tmp_path / "out")).done.numbers == [0, 1]


def test_late_plan_nodes_read_only_affected_journal_partitions(spark, tmp_path):
    old_id, unaffected_id, recent_id = (
        1 + partition * IDS_PER_PARTITION for partition in range(3)
    )
    executions = [
        make_execution(n, out_table="out", ended_at=timestamp_at(0))
        for n in (old_id, unaffected_id, recent_id)
    ]
    job = LineageEdges(
        Inputs(spark, write_input_tables(tmp_path / "static")),
        str(tmp_path / "landing"),
        tmp_path / "out",
    )
    write_feed(tmp_path / "landing/executions/0.parquet", "executions", executions)
    write_feed(
        tmp_path / "landing/plan_nodes/0.parquet",
        "plan_nodes",
        [leaf(unaffected_id, "b")],
    )
    job.catch_up()

    # Corrupt the unaffected partition so that any attempt to read it fails.
    partition_files = list(tmp_path.glob(f"out/{job.name}_journal/*/_part=1/*.parquet"))
    assert [file.write_bytes(b"unreadable") for file in partition_files]
    write_feed(
        tmp_path / "landing/plan_nodes/1.parquet",
        "plan_nodes",
        [leaf(old_id, "a"), leaf(recent_id, "c")],
    )
    job.catch_up()
    assert to_sorted_rows(job.result(), "input_qn") == [
        ("app.db.a",),
        ("app.db.b",),
        ("app.db.c",),
    ]


def test_repeated_backfill_ingests_only_new_records(spark, tmp_path):
    for n_calls in (4, 4, 5):
        input_dir = write_input_tables(
            tmp_path / "in",
            store_calls=[make_store_call(n, "save", f"t{n}") for n in range(n_calls)],
        )
        assert (
            streams.stream_store_upserts(spark, input_dir, tmp_path / "out").count()
            == n_calls
        )
        assert (
            spark.read.parquet(
                f"{tmp_path}/out/landing/{StoreUpserts.name}/store_calls"
            ).count()
            == n_calls
        )


@pytest.mark.parametrize(
    "kind, batch_job",
    [
        (CatalogEntities, catalog.catalog_entities),
        (CatalogChanges, catalog.catalog_changes),
    ],
)
def test_stream_attributes_and_relations_match_batch_job(
    spark, tmp_path, kind, batch_job
):
    tables = generate_dirty_tables(seed=2)
    input_dir = write_input_tables(tmp_path / "in", **tables)
    write_feed(
        tmp_path / "landing/catalog_events/all.parquet",
        "catalog_events",
        tables["catalog_events"],
    )
    job = kind(Inputs(spark, input_dir), str(tmp_path / "landing"), tmp_path / "out")
    job.catch_up()
    batch_job(spark, input_dir, tmp_path / "out")
    batch_df = Warehouse(spark, tmp_path / "out").table(batch_job.__name__).read()
    actual, expected = (
        sorted(map(str, df.select(*ENTITY_KEY_COLUMNS, *ENTITY_BODY_COLUMNS).collect()))
        for df in (job.result(), batch_df)
    )
    assert (
        actual == expected and "schemaDesc" in str(actual) and "rel='sd'" in str(actual)
    )


def test_large_log_is_written_and_timestamped_in_slices(spark, tmp_path, monkeypatch):
    # Synthetic log whose timestamps trend upward but are often out of order.
    rng, events, running_max = random.Random(4), [], [0]
    create_db_event_type = "org.apache.spark.sql.catalyst.catalog.CreateDatabaseEvent"
    for i in range(200):
        time_ms = 1000 * (i + rng.randrange(1, 100))
        running_max.append(max(running_max[-1], time_ms))
        events += [
            {"Event": "SparkListenerJobEnd", "time": time_ms},
            {"Event": create_db_event_type, "database": f"db{i}"},
        ]
    rows = [
        ("gateway", line_id, json.dumps(event)) for line_id, event in enumerate(events)
    ]
    log_df = spark.createDataFrame(
        rng.sample(2 * rows, 800), "app_id string, line_id long, line string"
    )
    write_log_part(log_df, str(tmp_path / "landing/part=0"))
    lines_by_file = [
        file.read_text().splitlines()
        for file in sorted(tmp_path.glob("landing/part=0/app_id=gateway/part-*"))
    ]
    assert (
        sum(lines_by_file, []) == [line for *_, line in rows]
        and max(map(len, lines_by_file)) < len(rows) / 4
    )

    original_scan, slice_counts = Timeline.scan, {}

    def spy_scan(timeline, **scans):
        if timeline.sliced is not None:
            slice_counts.update(
                dict.fromkeys(
                    scans, timeline.sliced.select("_slice").distinct().count()
                )
            )
        return original_scan(timeline, **scans)

    monkeypatch.setattr(Timeline, "scan", spy_scan)
    static_inputs = Inputs(spark, write_input_tables(tmp_path / "in"))
    job = LogCollector(
        static_inputs,
        str(tmp_path / "landing"),
        tmp_path / "out",
        max_files_per_batch=1,
    )
    with overridden(spark, {HOT_KEY_SETTING: "300"}):
        job.catch_up()
    timestamps_df = job.result().selectExpr(
        "attributes.name", "unix_millis(changed_at)"
    )
    assert to_sorted_rows(timestamps_df) == sorted(
        (f"db{i}", time_ms) for i, time_ms in enumerate(running_max[1:])
    )
    assert slice_counts["in_part"] > 4


def test_logs_combined_into_shared_files_preserve_lines_and_ids(spark, tmp_path):
    # The app IDs and malformed lines are synthetic.
    app_ids = [*(f"app{i}" for i in range(30)), "", "a b+c", "x/y=%41", "tab\tbed"]
    lines = ['{"Event": "два"}', "", "\tcut\t", "again", "again"]
    rows = [
        (app_id, 100 * position + n, line)
        for n, app_id in enumerate(app_ids)
        for position, line in enumerate(lines)
    ]
    log_df = make_df(spark, "app_id string, line_id long, line string", 2 * rows[::-1])
    write_log_part(log_df, str(tmp_path / "shared/part=1"))
    assert len(list(tmp_path.glob("shared/**/part-*"))) <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    with overridden(spark, {"spark.sql.shuffle.partitions": str(len(app_ids))}):
        write_log_part(log_df, str(tmp_path / "apart/part=1"))
    shared_rows, per_app_rows = (
        to_sorted_rows(
            read_event_logs(spark, str(tmp_path / name)), "app_id", "line_id", "line"
        )
        for name in ("shared", "apart")
    )
    assert shared_rows == per_app_rows
    assert [(app_id, line) for app_id, _, line in shared_rows] == [
        (app_id, line) for app_id, _, line in sorted(rows)
    ]


def test_late_lines_update_only_affected_statements_with_two_journal_scans(
    spark, tmp_path, monkeypatch
):
    # The logs, including the user and malformed lines, are synthetic.
    def make_start(execution_id, root_id, source_table, description=None):
        scan = {"nodeName": f"Scan hive spark_catalog.db.{source_table}"}
        plan = {
            "nodeName": "Execute InsertIntoHiveTable",
            "simpleString": "`spark_catalog`.`db`.`out`",
        }
        fields = {
            "executionId": execution_id,
            "rootExecutionId": root_id,
            "description": description,
        }
        return {
            "Event": "SparkListenerSQLExecutionStart",
            "sparkPlanInfo": plan | {"children": [scan]},
        } | fields

    def make_end(execution_id):
        return {
            "Event": "SparkListenerSQLExecutionEnd",
            "executionId": execution_id,
            "time": 1,
        }

    nested_events = [
        make_start(0, 0, "a", "first"),
        make_start(0, 0, "x", "again"),
        make_start(1, 0, "b"),
        make_start(None, 0, "c"),
        make_end(0),
    ]
    log_parts = [
        {
            "one": [*nested_events, make_start(2, None, "a"), make_end(2)],
            "two": [make_start(0, 0, "a", ""), make_end(0), make_end(0), None],
        },
        {"one": [{"Event": "SparkListenerTaskEnd"}]},
        {
            "one": [make_end(1), make_end(None)],
            "two": [{"Event": "SparkListenerApplicationStart", "User": "ann"}],
        },
    ]
    original_init = DataFrameWriter.__init__
    plans = []

    def spy_init(writer, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_init(writer, df)

    job = LogCollector(
        Inputs(spark, write_input_tables(tmp_path / "in")),
        str(tmp_path / "landing"),
        tmp_path / "out",
    )
    for part, logs in enumerate(log_parts):
        (tmp_path / f"landing/part={part}").mkdir(parents=True)
        for app_id, events in logs.items():
            (tmp_path / f"landing/part={part}/{app_id}").write_text(
                "\n".join(map(json.dumps, events))
            )
        if logs is log_parts[-1]:
            monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
        job.catch_up()

    result_df = job.result().selectExpr(
        "qualified_name", "attributes.details", "attributes.currUser", "lists.inputs"
    )
    assert to_sorted_rows(result_df) == [
        ("one.0", "first", None, ["one.db.a", "one.db.b"]),
        ("one.2", None, None, ["one.db.a"]),
        ("two.0", "", "ann", ["two.db.a"]),
    ]
    assert to_sorted_rows(job.stored.batch(2), "qualified_name") == [
        ("one.0",),
        ("two.0",),
    ]
    assert to_sorted_rows(job.edges.read(), "process_qn") == [
        ("one.0",),
        ("one.0",),
        ("one.2",),
        ("two.0",),
    ]
    assert to_sorted_rows(job.quarantine.read(), "detail") == [("null",)]
    journal_scans = re.findall(r"Relation \[line_id#\w+,kind#", "".join(plans))
    pairing_aggregates = re.findall(r"Aggregate .* AS start#", "\n".join(plans))
    assert (len(journal_scans), len(pairing_aggregates)) == (2, 1)
