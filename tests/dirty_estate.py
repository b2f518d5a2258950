"""Generate random synthetic input tables with frequent edge cases and data quality issues.

Names and timestamps have low cardinality, so collisions, ties, cycles and hot keys are common.
Strings are deliberately truncated or left empty.
"""

import json
import random

from lineweave.operators.catalog_events import VERDICTS
from lineweave.operators.eventlog import CATALOG_PACKAGE
from lineweave.operators.executions import RULES
from lineweave.operators.mentions import KNOWN_LEAVES
from lineweave.operators.settings import EMBEDDED_METASTORE
from tests.estate import SECONDS_PER_DAY, timestamp_at, make_log_line

APPS = [f"app{i}" for i in range(9)]
METASTORES = ["thrift://meta.example", "jdbc:mysql://meta.example/hive"]
USERS = ["ana", "Ana", "bo", "", None]
DATABASES = ["db", "db", "db", "DB", "default", "", None]
TABLES = ["a", "b", "c", "d", "e", "f", "g", "h", "A", "Ärm", "a.b", "", None]
PATHS = [
    "/w/a",
    "/w/a/",
    "/w/a/part-1",
    "/w/a_bak/x",
    "/w//a/./b/../c",
    "rel/x",
    "../../..",
    "/",
    "a b",
    "",
    None,
    "hdfs://nn/w/a",
    "hdfs://nn/w/a/d=1/F.csv",
    "hdfs:///w",
    "HDFS://nn/w",
    "file:///w/a",
    "https://h.example",
    "s3a://b/k?v=1#top",
    "/q?x/../y",
    "mailto:x",
]
URLS = [
    "jdbc:mysql://h/Shop?ca=/x/y",
    "jdbc:postgresql://h/db",
    "jdbc:derby:memory:db;x",
    "jdbc:oracle:thin:@h:1:db",
    "jdbc:sqlserver://h;databaseName=db;x",
    "jdbc:sqlserver://h",
    "jdbc:teradata://h/DATABASE=db/x",
    "jdbc:h2:x",
    None,
]
HBASE_CATALOGS = [
    '{"table": {"namespace": "NS", "name": "ns:T"}}',
    '{"table": {"namespace": "ns", "name": "t"}}',
    '{"table": {"name": "t"}}',
    '{"table": {"name": "t"}, "rowkey": "',
    '{"table": {"name": "t"}} x',
    "{}",
    "",
    None,
]
COMMANDS = [
    *RULES,
    *["InsertIntoHiveTable", "CreateViewCommand", None] * 3,
    "MergeCommand",
    "CloneCommand",
    "Other",
]


class _RandomGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def flag(self):
        return self.pick(True, False, None)

    def time(self):
        return timestamp_at(
            self.pick(0, 1, 8, 20) * SECONDS_PER_DAY + self.randrange(12) * 600
        )

    def mapping(self):
        keys = self.sample(["k", "owner", "K", "é", "sensitive"], self.randrange(4))
        return self.pick(
            None, *[{key: self.pick("true", "x;y", "", None) for key in keys}] * 4
        )

    def options(self):
        source_options = {
            "url": self.choice(URLS),
            "dbtable": self.choice(TABLES),
            "catalog": self.choice(HBASE_CATALOGS),
        }
        return self.pick(source_options, source_options, source_options, {}, None)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomGenerator(seed)
    catalogs = [*METASTORES, APPS[0]]
    databases = [(key, db) for key in catalogs for db in ("db", "DB")]
    table_keys = rng.sample(
        [(key, db, table) for key, db in databases for table in TABLES[:-1]], 50
    )
    return {
        "app_settings": [_random_settings(rng, app_id) for app_id in APPS[1:]],
        "executions": rng.with_copies([_random_execution(rng, n) for n in range(500)]),
        "plan_nodes": rng.with_copies(
            [
                _random_plan_node(rng, n, node_id)
                for n in range(510)
                for node_id in range(rng.randrange(6))
            ]
        ),
        "catalog_events": rng.with_copies([_random_event(rng, n) for n in range(700)]),
        "catalog_databases": [
            {
                "db_id": n,
                "catalog_key": key,
                "name": db,
                "location": rng.choice(PATHS),
                "properties": rng.mapping(),
            }
            for n, (key, db) in enumerate(databases)
        ],
        "catalog_tables": [
            _random_table(rng, n, *table_key) for n, table_key in enumerate(table_keys)
        ],
        "connections": [
            {
                "conn_id": n,
                "app_id": rng.choice(APPS),
                "url": rng.choice(URLS),
                "dbtable": rng.choice(TABLES),
            }
            for n in range(150)
        ],
        "paths": [
            {
                "path_id": n,
                "app_id": rng.choice(APPS),
                "seen_at": rng.time(),
                "path": rng.choice(PATHS),
            }
            for n in range(300)
        ],
        "listener_log": rng.with_copies(
            [_random_log_line(rng, n) for n in range(1200)]
        ),
        "store_calls": rng.with_copies(
            [_random_store_call(rng, n) for n in range(700)]
        ),
        "trace_requests": [_random_request(rng, n) for n in range(40)],
        "custom_rules": [
            {
                "command": "MergeCommand",
                "input_rule": "leaves",
                "output_rule": "table",
                "emits_process": True,
            },
            {
                "command": "CloneCommand",
                "input_rule": "source_path",
                "output_rule": "path",
                "emits_process": True,
            },
            {
                "command": "Other",
                "input_rule": "source_table",
                "output_rule": "table",
                "emits_process": False,
            },
            {
                "command": "LoadDataCommand",
                "input_rule": "none",
                "output_rule": "path",
                "emits_process": True,
            },
        ],
    }


def _random_settings(rng: _RandomGenerator, app_id: str) -> dict:
    return {
        "app_id": app_id,
        "app_user": rng.choice(USERS),
        "enabled": False if app_id == APPS[-1] else rng.pick(True, None),
        "case_sensitive": rng.flag(),
        "hive_enabled": rng.pick(True, True, True, True, None),
        "metastore_uris": rng.pick(METASTORES[0], f" {METASTORES[0]} ", " ", None),
        "jdo_driver": rng.pick(EMBEDDED_METASTORE, "other", None),
        "jdo_url": rng.pick(METASTORES[1], METASTORES[1], None),
        "cluster_name": rng.pick("Main", "", None),
        "default_fs": rng.pick(
            "hdfs://nn", "hdfs://nn//", "file:///", "s3a://b/", None
        ),
        "working_dir": rng.pick("/w", "/w/a/", None),
    }


def _random_execution(rng: _RandomGenerator, execution_id: int) -> dict:
    return {
        "execution_id": execution_id,
        "root_execution_id": rng.pick(
            None, execution_id, execution_id - execution_id % 4
        ),
        "app_id": APPS[execution_id // 4 % len(APPS)],
        "app_name": rng.pick("Spark shell", "spark shell", "nightly", "", None),
        "exec_user": rng.choice(USERS),
        "session_db": rng.choice(DATABASES),
        "ended_at": rng.time(),
        "received_at": rng.time(),
        "duration_ns": rng.pick(
            None, -5, 0, 999, 600 * 10**9, 1500 * 10**9, 9 * SECONDS_PER_DAY * 10**9
        ),
        "status": rng.pick(*["SUCCEEDED"] * 10, "FAILED", "succeeded"),
        "is_streaming": rng.random() < 0.05,
        "command": rng.choice(COMMANDS),
        "view_type": rng.pick("PersistedView", "PersistedView", "LocalTempView", None),
        "out_db": rng.choice(DATABASES),
        "out_table": rng.choice(TABLES),
        "out_path": rng.choice(PATHS),
        "out_in_catalog": rng.flag(),
        "provider": rng.pick("jdbc", "JDBC", "hbase", "parquet", None),
        "options": rng.options(),
        "partition_locations": rng.pick(
            None, {}, {"p=1": rng.choice(PATHS), "p=2": rng.choice(PATHS)}
        ),
        "src_db": rng.choice(DATABASES),
        "src_table": rng.choice(TABLES),
        "src_path": rng.choice(PATHS),
        "details": rng.pick('Relation db.a\n"quoted"', None),
        "query_text": rng.pick("SELECT * FROM b", "", None),
    }


def _random_plan_node(rng: _RandomGenerator, execution_id: int, node_id: int) -> dict:
    return {
        "execution_id": execution_id,
        "node_id": node_id,
        "parent_id": rng.pick(None, 0, 0, 1, 9),
        "node_kind": rng.pick(
            "UnionExec", "DataWritingCommandExec", "WriteToDataSourceV2Exec", "Scan"
        ),
        "is_leaf": rng.random() < 0.7,
        "leaf_kind": rng.pick(*KNOWN_LEAVES, "KafkaRelation", None),
        "db": rng.choice(DATABASES),
        "tbl": rng.pick(rng.choice(TABLES), rng.choice(TABLES), None),
        "input_files": rng.pick(None, rng.choices(PATHS, k=rng.randrange(4))),
        "options": rng.options(),
    }


def _random_event_kind(rng: _RandomGenerator) -> str:
    return rng.pick(
        *VERDICTS,
        *["RenameTableEvent"] * 6,
        "CreateTableEvent",
        "CreateTablePreEvent",
        "OddEvent",
    )


def _random_event(rng: _RandomGenerator, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "app_id": rng.choice(APPS),
        "ts": rng.time(),
        "received_at": rng.time(),
        "event": _random_event_kind(rng),
        "db": rng.choice(DATABASES),
        "name": rng.choice(TABLES),
        "new_name": rng.choice(TABLES),
        "alter_kind": rng.pick("table", "table", "stats", None),
    }


def _random_table(
    rng: _RandomGenerator, table_id: int, catalog_key: str, db: str, table: str
) -> dict:
    storage = {
        "location": rng.choice(PATHS),
        "compressed": rng.flag(),
        "properties": rng.mapping(),
    }
    return {
        "table_id": table_id,
        "catalog_key": catalog_key,
        "db": db,
        "tbl": table,
        "table_type": rng.pick("VIEW", None),
        "provider": rng.pick("orc", None),
        "columns": rng.pick(
            None, [], [{"name": "x", "type": "int"}, {"name": None, "type": None}, None]
        ),
        "partition_columns": rng.pick(None, [], ["p", None, "q"]),
        "tracks_partitions": rng.flag(),
        "bucket_spec": rng.mapping(),
        "owner": rng.choice(USERS),
        "create_time": rng.pick(rng.time(), None),
        "properties": rng.mapping(),
        "comment": rng.pick("two\nlines", None),
        "unsupported_features": rng.pick(None, ["x"]),
        "storage": rng.pick(storage, storage, storage, None),
    }


def _random_logged_plan(rng: _RandomGenerator, depth: int = 0) -> dict:
    table = f"`spark_catalog`.`Db`.`{rng.choice(TABLES)}`"
    path = rng.choice(PATHS)
    if depth == 0:
        name = f"Execute {rng.choice(COMMANDS)}"
    else:
        name = rng.pick(
            f"Scan orc spark_catalog.db.{rng.choice(TABLES)}",
            "Scan parquet ",
            "Filter",
            None,
        )
        name = rng.pick(
            name, name, f"Scan JDBCRelation({rng.choice(TABLES)}) [numPartitions=1]"
        )
    arguments = [
        table,
        "`spark_catalog`.`db`.`b`",
        path,
        f"Storage(Location: {path})",
        "[dbtable=a]",
        "PersistedView",
    ]
    return {
        "nodeName": name,
        "simpleString": f"{name} " + ", ".join(map(str, rng.sample(arguments, 2))),
        "children": rng.pick(
            None, *[[_random_logged_plan(rng, depth + 1) for _ in range(2 - depth)]] * 4
        ),
        "metadata": rng.pick(
            {}, {"Location": f"InMemoryFileIndex(2 paths)[{path}, {rng.choice(PATHS)}]"}
        ),
    }


def _random_log_line(rng: _RandomGenerator, line_id: int) -> dict:
    execution_fields = {
        "executionId": rng.pick(*range(18), "3", 4.5, None),
        "time": rng.pick(1_741_000_000_000 + line_id, None),
    }
    sink = rng.pick(
        f"FileSink[{rng.choice(PATHS)}]", "FileSink]x[", "FileSink", "Console[/w]", None
    )
    progress = {
        "id": rng.pick("q", None),
        "batchId": rng.pick(0, 1, None),
        "numInputRows": rng.pick(line_id, None),
    }
    catalog_fields = {
        "database": "db",
        "name": rng.choice(TABLES),
        "newName": rng.choice(TABLES),
        "kind": "table",
    }
    start_event = execution_fields | {"Event": "x.SparkListenerSQLExecutionStart"}
    app_fields = {"App Name": f"n{line_id}", "note": CATALOG_PACKAGE}
    event = rng.pick(
        start_event | {"sparkPlanInfo": _random_logged_plan(rng)},
        start_event | {"rootExecutionId": 1, "sparkPlanInfo": _random_logged_plan(rng)},
        execution_fields
        | {
            "Event": "x.SparkListenerSQLExecutionEnd",
            "errorMessage": rng.pick("", "", None, "boom"),
        },
        execution_fields | {"Event": "x.SparkListenerSQLExecutionEnd"},
        {
            "Event": "x.QueryProgressEvent",
            "progress": progress | {"sink": {"description": sink}},
        },
        {"Event": CATALOG_PACKAGE + _random_event_kind(rng)} | catalog_fields,
        {"Event": rng.pick("SparkListenerApplicationStart", 7, "Other")} | app_fields,
    )
    text = json.dumps(event)
    text = rng.pick(
        *[text] * 30,
        f" {text} ",
        text[:-1],
        text + "}",
        f"[{text}]",
        text.replace('"', "'"),
        "",
    )
    return make_log_line(
        line_id,
        text,
        app_id=rng.choice(APPS),
        logged_at=rng.time(),
        received_at=rng.time(),
    )


def _random_store_call(rng: _RandomGenerator, call_id: int) -> dict:
    def random_relation() -> tuple:
        return rng.pick("db", None), rng.pick("x", "y", None), rng.pick(*TABLES, "z")

    return {
        "call_id": call_id,
        "called_at": rng.time(),
        "received_at": rng.time(),
        "caller": rng.choice(USERS),
        "op": rng.pick(
            "save", "update", "update", "update", "delete", "get", "find", "SAVE"
        ),
        "type_name": rng.pick("x", "x", "y"),
        "qualified_name": rng.pick("a", rng.choice(TABLES)),
        "attributes": rng.mapping(),
        "relations": rng.pick(None, [random_relation(), random_relation(), None]),
    }


def _random_request(rng: _RandomGenerator, request_id: int) -> dict:
    type_name, prefix = rng.pick(("hive_table", ""), ("spark_table", f"{APPS[0]}."))
    return {
        "request_id": request_id,
        "direction": rng.pick("downstream", "downstream", "upstream", "sideways"),
        "type_name": type_name,
        "qualified_name": f"{prefix}db.{rng.choice(TABLES)}",
        "max_depth": rng.pick(None, None, -1, 0, 1, 2),
        "since": rng.pick(rng.time(), timestamp_at(0), None),
    }
