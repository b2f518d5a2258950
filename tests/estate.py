"""Helpers for building small input datasets. All names, users and addresses are synthetic test data."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lineweave.sources.schemas import SCHEMAS, get_schema_ddl

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_feed(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(get_schema_ddl(table), rows), path)


def write_input_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty and omitted columns are null."""
    for table in SCHEMAS:
        write_feed(input_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(input_dir)


def make_execution(
    number: int, command: str | None = "InsertIntoHiveTable", **columns
) -> dict:
    defaults = {
        "app_id": "app",
        "status": "SUCCEEDED",
        "is_streaming": False,
        "session_db": "db",
    }
    timestamps = {
        "ended_at": timestamp_at(number),
        "received_at": columns.get("ended_at", timestamp_at(number)),
    }
    return (
        defaults | timestamps | {"execution_id": number, "command": command} | columns
    )


def leaf(execution_id: int, tbl: str | None, node_id: int = 1, **columns) -> dict:
    defaults = {"node_kind": "Scan", "is_leaf": True, "leaf_kind": "HiveTableRelation"}
    return (
        defaults
        | {"execution_id": execution_id, "node_id": node_id, "tbl": tbl}
        | columns
    )


def make_event(
    number: int,
    kind: str,
    name: str | None = None,
    new_name: str | None = None,
    **columns,
) -> dict:
    defaults = {
        "app_id": "app",
        "db": "db",
        "ts": timestamp_at(number),
        "received_at": timestamp_at(number),
    }
    return (
        defaults
        | {
            "event_id": number,
            "event": f"{kind}Event",
            "name": name,
            "new_name": new_name,
        }
        | columns
    )


def make_store_call(
    number: int,
    op: str,
    qualified_name: str | None = "t",
    attributes: dict | None = None,
    **columns,
) -> dict:
    defaults = {
        "type_name": "spark_table",
        "called_at": timestamp_at(number),
        "received_at": timestamp_at(number),
    }
    return (
        defaults
        | {
            "call_id": number,
            "op": op,
            "qualified_name": qualified_name,
            "attributes": attributes,
        }
        | columns
    )


def make_log_line(number: int, text: str, **columns) -> dict:
    defaults = {
        "app_id": "app",
        "logged_at": timestamp_at(number),
        "received_at": timestamp_at(number),
    }
    return defaults | {"line_id": number, "line": text} | columns
