"""Extract references to the datasets that runs read and write, and resolve their names.

Plan leaves, command arguments and log lines all become dataset *references*, rows with three columns:

============================  =================  =====================
``kind``                      ``container``      ``item``
============================  =================  =====================
table                         database or null   table
path, storage                 null               path as written
jdbc                          URL                table or subquery
hbase                         null               JSON catalog option
============================  =================  =====================

``resolve_dataset_names`` is the only place where a reference gets its type and qualified name. The
``passthrough_columns`` arguments list run columns to keep on each row, which avoids a later join.
"""

from pyspark.sql import DataFrame

from lineweave.functions import (
    exprs,
    hbase,
    jdbc,
    sql_string_list,
    evaluate_once,
    paths,
    tables,
)
from lineweave.operators.executions import filter_by_verdict
from lineweave.operators.settings import NAMING_COLUMNS
from lineweave.plans.joins import join_without_broadcast

# The relation types that plan leaves can read.
TABLE_LEAVES = ("HiveTableRelation", "HiveTableScanExec", "View")
FILE_LEAVES = ("FileRelation", "FileSourceScanExec")
KNOWN_LEAVES = (*TABLE_LEAVES, *FILE_LEAVES, "JDBCRelation", "HBaseRelation")

DATASET_TYPES = (
    *tables.TABLE_TYPES,
    *paths.PATH_TYPES,
    "spark_storagedesc",
    "rdbms_table",
    "hbase_table",
)

_LEAF_KIND = f"""
    CASE WHEN leaf_kind = 'JDBCRelation' THEN 'jdbc'
         WHEN leaf_kind = 'HBaseRelation' THEN 'hbase'
         WHEN leaf_kind IN ({sql_string_list(FILE_LEAVES)}) AND tbl IS NULL THEN 'path'
         ELSE 'table' END"""

_TARGET_KIND = """
    CASE WHEN output_rule IN ('table', 'path', 'storage') THEN output_rule
         WHEN output_rule = 'path_and_partitions' THEN 'path'
         WHEN output_rule IN ('any_relation', 'jdbc_only') AND provider = 'jdbc' THEN 'jdbc'
         WHEN output_rule = 'any_relation' AND provider = 'hbase' THEN 'hbase'
         WHEN output_rule IN ('any_relation', 'table_or_path') THEN IF(out_in_catalog, 'table', 'path') END"""

_TARGET_PATHS = """
    IF(output_rule = 'path_and_partitions' AND partition_locations IS NOT NULL,
       array(out_path) || map_values(partition_locations), array(out_path))"""

_QUALIFIED_NAME = f"""
    CASE kind WHEN 'table' THEN {tables.qualified_name(tables.resolve_database("container"), tables.normalize_identifier("item"))}
              WHEN 'jdbc' THEN {jdbc.qualified_name("container", "item")}
              WHEN 'hbase' THEN {hbase.qualified_name(hbase.table("item"))}
              ELSE {paths.qualified_name("item")} END"""

_TYPE_NAME = f"""
    CASE kind WHEN 'table' THEN {tables.TYPE_NAME}
              WHEN 'jdbc' THEN 'rdbms_table'
              WHEN 'hbase' THEN 'hbase_table'
              WHEN 'storage' THEN 'spark_storagedesc'
              ELSE {paths.type_name("qualified_name")} END"""


def resolve_dataset_names(references: DataFrame) -> DataFrame:
    """Add ``type_name`` and ``qualified_name``, and drop references that can't be resolved."""
    return (
        references.selectExpr("*", f"{_QUALIFIED_NAME} AS qualified_name")
        .withColumn("qualified_name", *exprs(evaluate_once("qualified_name")))
        .where("qualified_name IS NOT NULL")
        .selectExpr("*", f"{_TYPE_NAME} AS type_name")
    )


def get_leaf_references(plan_nodes: DataFrame) -> DataFrame:
    """Return the read references of each plan's leaves. Files outside any catalog get one row each."""
    return (
        plan_nodes.where(f"is_leaf AND leaf_kind IN ({sql_string_list(KNOWN_LEAVES)})")
        .selectExpr("*", f"{_LEAF_KIND} AS kind")
        .selectExpr("execution_id", *_reference_exprs("db", "tbl", "input_files"))
    )


def get_source_references(runs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the read references of tracked runs whose command has an explicit source and no query."""
    return runs.where(
        "tracked AND input_rule IN ('source_table', 'source_path')"
    ).selectExpr(
        *_context_columns(passthrough_columns),
        "IF(input_rule = 'source_table', 'table', 'path') AS kind",
        "IF(input_rule = 'source_table', src_db, NULL) AS container",
        "IF(input_rule = 'source_table', src_table, src_path) AS item",
    )


def get_read_references(
    runs: DataFrame, plan_nodes: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the read references of tracked runs according to their ``input_rule``."""
    readers = (
        runs.where("tracked AND input_rule = 'leaves'")
        .selectExpr(*_context_columns(passthrough_columns))
        .distinct()
    )
    return join_without_broadcast(
        get_leaf_references(plan_nodes), readers, "execution_id"
    ).unionByName(get_source_references(runs, *passthrough_columns))


def get_write_references(runs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the write references of runs according to their ``output_rule``."""
    return (
        runs.selectExpr("*", f"{evaluate_once(_TARGET_KIND)} AS kind")
        .where("kind IS NOT NULL")
        .selectExpr(
            *_context_columns(passthrough_columns),
            *_reference_exprs("out_db", "out_table", _TARGET_PATHS),
        )
    )


def get_all_references(
    runs: DataFrame, plan_nodes: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Union the read and write references, distinguished by the ``is_input`` flag."""
    reads = get_read_references(runs, plan_nodes, *passthrough_columns).selectExpr(
        "*", "true AS is_input"
    )
    return reads.unionByName(
        get_write_references(runs, *passthrough_columns).selectExpr(
            "*", "false AS is_input"
        )
    )


def get_input_datasets(
    runs: DataFrame, plan_nodes: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the datasets that each tracked run reads, one row per reference (not deduplicated)."""
    resolved = resolve_dataset_names(
        get_read_references(runs, plan_nodes, *passthrough_columns)
    )
    return resolved.selectExpr(
        "execution_id", "type_name", "qualified_name", *passthrough_columns
    )


def get_output_datasets(runs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the datasets that each process run writes, one row per reference (not deduplicated)."""
    resolved = resolve_dataset_names(
        get_write_references(filter_by_verdict(runs, "process"), *passthrough_columns)
    )
    return resolved.selectExpr(
        "execution_id", "type_name", "qualified_name", *passthrough_columns
    )


def _context_columns(passthrough_columns: tuple[str, ...]) -> list[str]:
    return ["execution_id", "session_db", *NAMING_COLUMNS, *passthrough_columns]


def _reference_exprs(db: str, table: str, path_list: str) -> list[str]:
    items = f"""CASE kind WHEN 'table' THEN array({table})
                          WHEN 'jdbc' THEN array(options['dbtable'])
                          WHEN 'hbase' THEN array(options['catalog'])
                          ELSE {path_list} END"""
    container = f"CASE kind WHEN 'table' THEN {db} WHEN 'jdbc' THEN options['url'] END"
    return ["kind", f"{container} AS container", f"explode({items}) AS item"]
