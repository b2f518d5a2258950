"""Schemas of the input tables."""

from lineweave.functions.entities import RELATIONS_TYPE

_MAP = "map<string, string>"
_LIST = "array<string>"

SCHEMAS: dict[str, dict[str, str]] = {
    "app_settings": {
        "app_id": "string",
        "app_user": "string",
        "enabled": "boolean",
        "case_sensitive": "boolean",
        "hive_enabled": "boolean",
        "metastore_uris": "string",
        "jdo_driver": "string",
        "jdo_url": "string",
        "cluster_name": "string",
        "default_fs": "string",
        "working_dir": "string",
    },
    "executions": {
        "execution_id": "bigint",
        "root_execution_id": "bigint",
        "app_id": "string",
        "app_name": "string",
        "exec_user": "string",
        "session_db": "string",
        "ended_at": "timestamp",
        "received_at": "timestamp",
        "duration_ns": "bigint",
        "status": "string",
        "is_streaming": "boolean",
        "command": "string",
        "view_type": "string",
        "out_db": "string",
        "out_table": "string",
        "out_path": "string",
        "out_in_catalog": "boolean",
        "provider": "string",
        "options": _MAP,
        "partition_locations": _MAP,
        "src_db": "string",
        "src_table": "string",
        "src_path": "string",
        "details": "string",
        "spark_plan": "string",
        "query_text": "string",
    },
    "plan_nodes": {
        "execution_id": "bigint",
        "node_id": "bigint",
        "parent_id": "bigint",
        "node_kind": "string",
        "is_leaf": "boolean",
        "leaf_kind": "string",
        "db": "string",
        "tbl": "string",
        "input_files": _LIST,
        "options": _MAP,
    },
    "catalog_events": {
        "event_id": "bigint",
        "app_id": "string",
        "ts": "timestamp",
        "received_at": "timestamp",
        "event": "string",
        "db": "string",
        "name": "string",
        "new_name": "string",
        "alter_kind": "string",
    },
    "catalog_databases": {
        "db_id": "bigint",
        "catalog_key": "string",
        "name": "string",
        "description": "string",
        "location": "string",
        "properties": _MAP,
    },
    "catalog_tables": {
        "table_id": "bigint",
        "catalog_key": "string",
        "db": "string",
        "tbl": "string",
        "table_type": "string",
        "provider": "string",
        "columns": "array<struct<name: string, type: string>>",
        "partition_columns": _LIST,
        "tracks_partitions": "boolean",
        "bucket_spec": _MAP,
        "owner": "string",
        "create_time": "timestamp",
        "properties": _MAP,
        "comment": "string",
        "unsupported_features": _LIST,
        "storage": (
            "struct<location: string, input_format: string, output_format: string, serde: string,"
            f" compressed: boolean, properties: {_MAP}>"
        ),
    },
    "connections": {
        "conn_id": "bigint",
        "app_id": "string",
        "url": "string",
        "dbtable": "string",
    },
    "paths": {
        "path_id": "bigint",
        "app_id": "string",
        "seen_at": "timestamp",
        "path": "string",
    },
    "listener_log": {
        "line_id": "bigint",
        "app_id": "string",
        "logged_at": "timestamp",
        "received_at": "timestamp",
        "line": "string",
    },
    "store_calls": {
        "call_id": "bigint",
        "called_at": "timestamp",
        "received_at": "timestamp",
        "caller": "string",
        "op": "string",
        "type_name": "string",
        "qualified_name": "string",
        "attributes": _MAP,
        "relations": RELATIONS_TYPE,
    },
    "trace_requests": {
        "request_id": "bigint",
        "direction": "string",
        "type_name": "string",
        "qualified_name": "string",
        "max_depth": "int",
        "since": "timestamp",
    },
    "custom_rules": {
        "command": "string",
        "input_rule": "string",
        "output_rule": "string",
        "emits_process": "boolean",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string for readers and ``createDataFrame``."""
    return ", ".join(
        f"`{column}` {data_type}" for column, data_type in SCHEMAS[table].items()
    )
