"""Small scenarios with expected results derived by hand from each job's purpose, independently of its SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lineweave.__main__ import find_jobs
from tests.compare import to_sorted_rows
from tests.estate import (
    SECONDS_PER_DAY,
    timestamp_at,
    make_store_call,
    make_event,
    make_execution,
    leaf,
    make_log_line,
    write_input_tables,
)

NANOS_PER_SECOND = 10**9
A, B, C, D, E, V, W = (f"app.db.{name}" for name in "abcdevw")
HIVE_SETTINGS = {"hive_enabled": True, "metastore_uris": "thrift://m"}


def files(execution_id: int, *paths: str) -> dict:
    return leaf(execution_id, None, leaf_kind="FileRelation", input_files=list(paths))


def make_crawled_table(
    table_id: int, table_name: str, location: str | None = None, **columns
) -> dict:
    identifiers = {
        "table_id": table_id,
        "catalog_key": "app",
        "db": "db",
        "tbl": table_name,
    }
    return identifiers | {"storage": {"location": location}} | columns


def make_lineage_request(
    request_id: int, direction: str, qualified_name: str, **columns
) -> dict:
    dataset = {"type_name": "spark_table", "qualified_name": qualified_name}
    return {"request_id": request_id, "direction": direction} | dataset | columns


def compute_expected_ranks(inputs: dict[str, list[str]]) -> list[tuple]:
    scores = dict.fromkeys(inputs, 1 / len(inputs))
    out_links = {src: targets or list(inputs) for src, targets in inputs.items()}
    for _ in range(20):
        contributions = [
            (dst, scores[src] / len(targets))
            for src, targets in out_links.items()
            for dst in targets
        ]
        scores = {
            name: 0.15 / len(inputs)
            + 0.85 * sum(c for dst, c in contributions if dst == name)
            for name in inputs
        }
    return [(name, pytest.approx(score)) for name, score in scores.items()]


# Each execution's ID is also its end time in seconds: a -> b (10), b -> c (20), c -> d (30), a and c -> b (40), a -> e (50).
FLOW_INPUTS = {
    "executions": [
        make_execution(10, out_table="b", app_name="load", exec_user="ann"),
        make_execution(
            20,
            out_table="c",
            app_name="clean",
            exec_user="bo",
            duration_ns=4 * NANOS_PER_SECOND,
        ),
        make_execution(
            30,
            out_table="d",
            app_name="report",
            exec_user="bo",
            duration_ns=10 * NANOS_PER_SECOND,
        ),
        make_execution(40, out_table="b", app_name="load", exec_user="cy"),
        make_execution(50, out_table="e", app_name="load", exec_user="cy"),
        make_execution(60, None, exec_user="ann"),
        make_execution(5, out_table="b", status="FAILED"),
        make_execution(70, out_table="d", status="FAILED"),
        make_execution(80, out_table="d", status="FAILED"),
    ],
    "plan_nodes": [*map(leaf, (10, 20, 30, 40, 50, 60), "abcaad"), leaf(40, "c", 2)],
    "trace_requests": [
        make_lineage_request(1, "downstream", A, since=timestamp_at(0), max_depth=2),
        make_lineage_request(2, "downstream", A, since=timestamp_at(10), max_depth=0),
        make_lineage_request(3, "upstream", D),
        make_lineage_request(4, "upstream", "unknown"),
    ],
}
FLOW_CASES = {
    "trace_lineage: request_id hops qualified_name via_qn": [
        *[(1, 0, A, None), (1, 1, B, A), (1, 1, E, A), (1, 2, C, B), (2, 0, A, None)],
        *[
            (3, 0, D, None),
            (3, 1, C, D),
            (3, 2, B, C),
            (3, 3, A, B),
            (4, 0, "unknown", None),
        ],
    ],
    "bad_data_spread: request_id qualified_name tainted_at": [
        *[
            (1, A, timestamp_at(0)),
            (1, B, timestamp_at(10)),
            (1, C, timestamp_at(20)),
            (1, D, timestamp_at(30)),
            (1, E, timestamp_at(50)),
        ],
        *[(2, A, timestamp_at(10)), (2, B, timestamp_at(40)), (2, E, timestamp_at(50))],
    ],
    "rebuild_order: qualified_name wave in_loop": [
        (A, 0, False),
        (B, 1, True),
        (C, 1, True),
        (D, 2, False),
        (E, 1, False),
    ],
    "dataset_importance: qualified_name score": compute_expected_ranks(
        {A: [], B: [A, C], C: [B], D: [C], E: [A]}
    ),
    "run_provenance: process_qn qualified_name writer_qn age_seconds": [
        *[
            ("app.10", A, None, None),
            ("app.20", B, "app.10", 6),
            ("app.30", C, None, None),
        ],
        *[
            ("app.40", A, None, None),
            ("app.40", C, "app.20", 20),
            ("app.50", A, None, None),
        ],
    ],
    "job_dependencies: producer_job consumer_job max_age_seconds": [
        ("clean", "load", 20),
        ("load", "clean", 6),
    ],
    "stale_datasets: qualified_name built_by behind_seconds": [(C, "app.20", 20)],
    "lineage_drift: qualified_name source_qn change previous_qn": [
        (B, C, "added", "app.10")
    ],
    "dataset_usage: qualified_name n_reads n_writes n_readers last_writer": [
        *[
            (A, 3, 0, 2, None),
            (B, 1, 2, 1, "cy"),
            (C, 2, 1, 2, "bo"),
            (D, 1, 1, 1, "bo"),
            (E, 0, 1, 0, "cy"),
        ]
    ],
    "dead_end_datasets: qualified_name last_written_at": [(E, timestamp_at(50))],
    "failed_refreshes: qualified_name last_success_at n_failures failing_since": [
        (D, timestamp_at(30), 2, timestamp_at(70))
    ],
    "cross_system_flows: week n_edges n_processes n_inputs n_outputs": [
        *[("2025-03-03", 6, 5, 3, 4)] * 4,
        *[("ALL", 6, 5, 3, 4)] * 4,
    ],
}

# Write intervals in seconds: app x 0-10 and 5-12, app y 8-20, app z 20-30.
SHARED_CATALOG_INPUTS = {
    "app_settings": [HIVE_SETTINGS | {"app_id": app_id} for app_id in "xyz"],
    "executions": [
        make_execution(
            end,
            out_table="t",
            app_id=app_id,
            duration_ns=(end - start) * NANOS_PER_SECOND,
        )
        for app_id, start, end in [
            ("x", 0, 10),
            ("x", 5, 12),
            ("y", 8, 20),
            ("z", 20, 30),
        ]
    ],
    "plan_nodes": [leaf(10, "T"), leaf(12, "u", db="Other")],
    "catalog_tables": [
        make_crawled_table(table_id, name, catalog_key="thrift://m")
        for table_id, name in enumerate("tTu")
    ],
}
SHARED_CATALOG_CASES = {
    "write_conflicts: process_a process_b overlap_from overlap_to": [
        ("x.10", "y.20", timestamp_at(8), timestamp_at(10)),
        ("x.12", "y.20", timestamp_at(8), timestamp_at(12)),
    ],
    "table_references: type_name qualified_name table_id": [
        ("hive_table", "db.t", 0),
        ("hive_table", "other.u", None),
    ],
    "snapshot_qualified_names: qualified_name n_apps collides": [("db.t", 3, True)] * 2
    + [("db.u", 3, False)],
}

FILES_AND_VIEWS_INPUTS = {
    "executions": [
        make_execution(
            1,
            "InsertIntoDataSourceDirCommand",
            out_path="/out/",
            provider="csv",
            options={"sep": ";"},
        ),
        make_execution(
            2, "InsertIntoDataSourceDirCommand", out_path="/x/../out", provider="json"
        ),
        make_execution(3, None, exec_user="ann"),
        *(
            make_execution(
                n, "CreateViewCommand", out_table=v, view_type="PersistedView"
            )
            for n, v in zip((4, 5, 6), "vvw")
        ),
        make_execution(
            7,
            "CreateHiveTableAsSelectCommand",
            out_table="new",
            exec_user="bo",
            out_path="/new",
        ),
        make_execution(
            8,
            "CreateTableCommand",
            out_table="A",
            provider="csv",
            ended_at=timestamp_at(20 * SECONDS_PER_DAY),
        ),
    ],
    "plan_nodes": [
        files(
            3,
            "/out/1",
            "/out/1",
            "/out/day/2",
            "/out_bak/3",
            "/w/a/4",
            "/w/a/inner/5",
            "/w/a/inner/6",
        ),
        *map(leaf, (4, 5, 6, 8), "bavc"),
    ],
    "catalog_tables": [
        make_crawled_table(1, "a", "file:/w/a/", owner="cy"),
        make_crawled_table(2, "inner", "file:/w/a/inner"),
        make_crawled_table(3, "c"),
        make_crawled_table(4, "young", create_time=timestamp_at(10 * SECONDS_PER_DAY)),
    ],
}
FILES_AND_VIEWS_CASES = {
    "directory_export_descriptors: location provider storage_properties n_exports": [
        ("/x/../out", "json", None, 2)
    ],
    "file_handoffs: folder reader_qn n_files n_writers": [("file:/out", "app.3", 2, 2)],
    "catalog_bypass_reads: table_id n_files exec_user owner": [
        (1, 1, "ann", "cy"),
        (2, 2, "ann", None),
    ],
    "view_sources: view_qn source_qn source_is_view": [(V, A, False), (W, V, True)],
    "view_base_tables: view_qn base_qn depth": [(V, A, 1), (W, A, 2)],
    "created_table_entities: origin entity_only provider owner location": [
        ("catalog", True, "", "cy", "file:/w/a/"),
        ("statement", False, "", "bo", "/new"),
    ],
    "unused_tables: tbl state last_read_at": [
        ("a", "idle", timestamp_at(5)),
        ("inner", "never_read", None),
    ],
}

PLANS_INPUTS = {
    "executions": [make_execution(1), make_execution(2)],
    "plan_nodes": [
        leaf(1, None, 0, node_kind="DataWritingCommandExec", is_leaf=False),
        leaf(1, None, 1, parent_id=0, node_kind="UnionExec", is_leaf=False),
        leaf(1, None, 2, parent_id=1, node_kind="FilterExec", is_leaf=False),
        leaf(1, "a", 3, parent_id=1),
        leaf(3, "a", 4, parent_id=9),
    ],
    "listener_log": [make_log_line(1, '{"Event": "Other"}')] * 2
    + [make_log_line(2, '{"Event": "Other"'), make_log_line(3, '{"Event": 1}')],
}
PLANS_CASES = {
    "output_nodes: node_id is_writer under_union": [
        (0, True, False),
        (2, False, True),
        (3, False, True),
        (4, False, False),
    ],
    "plan_feed_validation: execution_id defect n_nodes": [
        *[
            (1, "lost_child", 1),
            (2, "no_plan", 0),
            (3, "lost_parent", 1),
            (3, "no_execution", 1),
            (3, "root_count", 0),
        ]
    ],
    "eventlog_line_audit: kind n_lines last_at": [
        ("malformed", 2, timestamp_at(3)),
        ("other", 1, timestamp_at(1)),
    ],
}

# A nested execution builds v. One source table is later renamed, and another is dropped with its database.
CATALOG_INPUTS = {
    "catalog_events": [
        make_event(1, "CreateTable", "A"),
        make_event(2, "CreateTable", "b"),
        make_event(13, "RenameTable", "a", "b"),
        make_event(14, "RenameTable", "x", "y"),
        make_event(15, "DropTable", "b"),
        make_event(16, "DropDatabase", db="old"),
        make_event(17, "CreateTable", "back", db="old"),
        make_event(18, "RenameTable", "b", "B"),
        make_event(19, "AlterTable", "b", alter_kind="stats"),
        make_event(20, "CreateFunction", "f"),
    ],
    "executions": [
        make_execution(7, "CreateHiveTableAsSelectCommand", out_table="v"),
        make_execution(6, root_execution_id=7),
    ],
    "plan_nodes": [
        leaf(6, "a"),
        leaf(6, "gone", 2, db="old"),
        leaf(6, "back", 3, db="old"),
        leaf(6, "stays", 4),
    ],
    "catalog_tables": [make_crawled_table(1, "b"), make_crawled_table(2, "stays")],
}
CATALOG_CASES = {
    "catalog_event_triage: event_id verdict": [
        *[
            (1, "save_table"),
            (2, "save_table"),
            (13, "rename"),
            (14, "rename"),
            (15, "drop_table"),
        ],
        *[
            (16, "drop_db"),
            (17, "save_table"),
            (18, "invalid"),
            (19, "ignored_alter"),
            (20, "unknown"),
        ],
    ],
    "rename_collisions: event_id problem replaced_event_id": [
        (13, "overwrites", 2),
        (14, "missing_source", None),
    ],
    "ghost_tables: qualified_name drop_event_id": [(B, 15)],
    "catalog_reconciliation: db_name n_both n_store_only n_crawl_only": [
        ("db", 1, 0, 1),
        ("old", 0, 1, 0),
    ],
    "vanished_sources: qualified_name source_qn cause": [
        (V, A, "moved"),
        (V, "app.old.gone", "dropped_with_database"),
    ],
}

STORE_INPUTS = {
    "store_calls": [
        make_store_call(
            1,
            "save",
            "t",
            {"owner": "ann", "tier": "1"},
            relations=[("db", "spark_table", n) for n in "tuv"],
        ),
        make_store_call(2, "save", "u", {"owner": "bo"}),
        make_store_call(3, "update", "t", {"owner": "bo", "tier": "1"}),
        make_store_call(4, "delete", "u"),
        make_store_call(5, "update", "u", {"owner": "cy"}),
        make_store_call(6, "find", None, {"owner": "bo"}),
        make_store_call(7, "find", None, {"owner": "bo", "tier": "2"}),
    ]
}
STORE_CASES = {
    "entity_search: call_id qualified_name changed_at": [(6, "t", timestamp_at(3))],
    "attribute_changes: call_id old_value new_value": [
        *[
            (1, None, "1"),
            (1, None, "ann"),
            (2, None, "bo"),
            (3, "ann", "bo"),
            (4, "bo", None),
        ]
    ],
    "dangling_relations: target_qn reason": [("u", "deleted"), ("v", "never_saved")],
}

SCENARIOS = [
    (FLOW_INPUTS, FLOW_CASES),
    (SHARED_CATALOG_INPUTS, SHARED_CATALOG_CASES),
    (FILES_AND_VIEWS_INPUTS, FILES_AND_VIEWS_CASES),
    (PLANS_INPUTS, PLANS_CASES),
    (CATALOG_INPUTS, CATALOG_CASES),
    (STORE_INPUTS, STORE_CASES),
]
EXPECTED = {case: rows for _, cases in SCENARIOS for case, rows in cases.items()}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Run all cases concurrently and yield their futures, keyed by case name ('job: columns')."""

    def run_case(case: str, input_dir: str) -> list[tuple]:
        job_name, columns = case.split(": ")
        return to_sorted_rows(find_jobs()[job_name](spark, input_dir), *columns.split())

    with ThreadPoolExecutor(6) as pool:
        scenarios = [
            (write_input_tables(tmp_path_factory.mktemp("estate"), **tables), cases)
            for tables, cases in SCENARIOS
        ]
        yield {
            case: pool.submit(run_case, case, input_dir)
            for input_dir, cases in scenarios
            for case in cases
        }


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_job_returns_expected_rows(answers, case):
    assert answers[case].result() == EXPECTED[case]
