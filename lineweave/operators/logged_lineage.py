"""Extract scans, processes, lineage and lineage gaps from the names and descriptions of logged plan nodes."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, sql_string_list
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators import processes
from lineweave.operators.eventlog import (
    EXECUTION_KEY,
    marker_prefilter_expr,
    pair_starts_and_ends,
    parse_lines,
    with_application,
)
from lineweave.operators.executions import PROCESS_COMMANDS, RULES
from lineweave.operators.logged_plans import extract_logged_plans, plan_nodes
from lineweave.operators.mentions import resolve_dataset_names
from lineweave.operators.settings import resolve_application_catalogs, with_settings
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import materialize, materialize_as_table

# Patterns for datasets as Spark prints them in scan node names and command arguments.
_TABLE_SCAN = r"r'(?s)^Scan [^ ]+ spark_catalog\.([^.]*)\.(.*)'"
_JDBC_SCAN = r"r'(?s)^Scan JDBCRelation\((.*)\) \['"
_PATH_LIST = r"r'(?s)\[(.*)\]'"
_PATH_COUNT = r"r'\(([0-9]+) paths\)'"
_TABLE_ARGUMENT = r"r'`spark_catalog`\.`([^`]*)`\.`([^`]*)`'"
_LOCATION_ARGUMENT = r"r'Storage\(Location: ([^)]*)\)'"
_DBTABLE_ARGUMENT = r"r'dbtable=([^\]]*)\]'"

# Root node names of DataSource V2 write plans.
V2_WRITES = ("AppendData", "OverwriteByExpression", "OverwritePartitionsDynamic")
COMMAND_ROOTS = tuple(f"Execute {command}" for command in PROCESS_COMMANDS)

# Spark ends a truncated path list with "...".
_LISTED_PATHS = f"filter(split(regexp_extract(location, {_PATH_LIST}, 1), ', '), it -> it NOT IN ('', '...'))"
_ROOT = "get(nodes, 0)"

# Start event fields that describe the process, mapped to their column names.
_TEXT_FIELDS = {"description": "details", "physicalPlanDescription": "spark_plan"}


def extract_scanned_datasets(
    plans: DataFrame, app_settings: DataFrame, connections: DataFrame
) -> DataFrame:
    """Return the distinct datasets read by each logged plan."""
    references = plan_nodes(plans).selectExpr(
        *EXECUTION_KEY, f"inline(array({_node_inputs_expr()}))"
    )
    return (
        _resolve_references(references, app_settings, connections)
        .selectExpr(*EXECUTION_KEY, *ENTITY_KEY_COLUMNS)
        .distinct()
    )


class LoggedStatements:
    """Successful write statements in an event log, for applications with collection enabled.

    A statement is a write if its root plan node is in ``roots``.

    ``stock_logs`` parses the log in the format written by unmodified Spark. Commands are then also detected
    where that format prints them, and a statement's nested write to its own output directory is not
    counted as a second output.

    ``described`` is cheaper when both entities and edges are needed. It materializes the description
    fields along with the write plans and resolves dataset names only once.
    """

    def __init__(
        self,
        log: DataFrame,
        app_settings: DataFrame,
        connections: DataFrame,
        stock_logs: bool = False,
        roots: tuple[str, ...] = COMMAND_ROOTS + V2_WRITES,
        described: bool = False,
    ):
        self._log = log
        self._stock_logs = stock_logs
        self._described = described
        prefilter = marker_prefilter_expr(*sorted({root.split()[0] for root in roots}))
        plans = extract_logged_plans(log, stock_logs=stock_logs, wanted=prefilter)
        write_plans = _filter_collection_enabled(
            plans.where(f"status = 'SUCCEEDED' AND {_is_writer_expr(roots)}"),
            app_settings,
        )
        columns = [
            *EXECUTION_KEY,
            "app_id || '.' || root_execution_id AS process_qn",
            "ended_at",
            "nodes",
        ]
        if described:
            write_plans = parse_lines(
                write_plans.selectExpr("*", "start.line"), *_TEXT_FIELDS
            )
            columns += _texts("json")
        self._writers = materialize_as_table(write_plans.selectExpr(*columns))
        self._named = _extract_dataset_references(
            self._writers, app_settings, connections
        )
        self._datasets = materialize(self._roles()) if described else self._roles()

    def lineage_edges(self) -> DataFrame:
        """Return one row per statement, input and output, with the same schema as the harvested edges."""
        spans = self._writers.groupBy("process_qn").agg(
            *exprs("max(ended_at) AS ended_at")
        )
        return processes.lineage_edges(self._datasets, spans)

    def process_entities(self) -> DataFrame:
        """Build a 'spark_process' entity per statement, using its first execution's description as details."""
        write_plans = self._writers
        if not self._described:
            descriptions = pair_starts_and_ends(self._log, *_TEXT_FIELDS).selectExpr(
                *EXECUTION_KEY, *_texts("start")
            )
            write_plans = write_plans.join(descriptions, EXECUTION_KEY)
        executions = with_application(
            write_plans.selectExpr("*", "NULL AS query_text"), self._log
        )
        return processes.build_entities_from_executions(executions, self._datasets)

    def _roles(self) -> DataFrame:
        references = self._named
        if self._stock_logs:
            is_file_write = "kind = 'path' AND node_name = 'Execute InsertIntoHadoopFsRelationCommand'"
            outer_writes = references.where(
                f"NOT is_input AND NOT ({is_file_write})"
            ).selectExpr("process_qn", "true AS has_outer")
            references = join_skewed_to_aggregate(
                references, outer_writes.distinct(), "process_qn", "left"
            )
            references = references.where(
                f"is_input OR NOT ({is_file_write}) OR has_outer IS NULL"
            )
        return processes.assign_roles(references, "process_qn")


def find_lineage_gaps(
    plans: DataFrame, app_settings: DataFrame, connections: DataFrame
) -> DataFrame:
    """Count lineage gaps in logged plans by execution, ``reason`` and node name, excluding failed executions."""
    columns = (
        *EXECUTION_KEY,
        "status",
        "nodes",
        f"{_is_writer_expr(COMMAND_ROOTS + V2_WRITES)} AS is_writer",
    )
    plans = materialize_as_table(
        _filter_collection_enabled(
            plans.where("status != 'FAILED'"), app_settings
        ).selectExpr(*columns)
    )
    plan_gap_reason = f"""CASE WHEN size(nodes) = 0 THEN 'no_plan'
                       WHEN is_writer AND status = 'UNFINISHED' THEN 'unfinished'
                       WHEN startswith({_ROOT}.node_name, 'Execute ')
                            AND {_ROOT}.node_name NOT IN ({sql_string_list(f"Execute {command}" for command in RULES)})
                           THEN 'unknown_command' END"""

    write_plans = plans.where("is_writer AND status = 'SUCCEEDED'")
    flag_exprs = (
        "any(is_input) AS reads",
        "any(NOT is_input) AS writes",
        "any(kind = 'jdbc' AND url IS NULL) AS no_url",
    )
    node_flags = (
        _extract_dataset_references(write_plans, app_settings, connections)
        .groupBy(*EXECUTION_KEY, "place")
        .agg(*exprs(*flag_exprs))
    )
    expects_input = "node_name LIKE ANY ('Scan %', 'Execute LoadDataCommand', 'Execute CreateTableLikeCommand')"
    is_file_scan = f"node_name LIKE 'Scan %' AND node_name NOT RLIKE {_TABLE_SCAN} AND node_name NOT RLIKE {_JDBC_SCAN}"
    reported_path_count = (
        f"try_cast(regexp_extract(location, {_PATH_COUNT}, 1) AS bigint)"
    )
    node_gap_reasons = f"""explode(array(
        IF(place = 0 AND writes IS NOT TRUE, 'missing_output', NULL),
        IF(({expects_input}) AND reads IS NOT TRUE, 'unnamed_input', NULL),
        IF(no_url, 'missing_url', NULL),
        IF({is_file_scan} AND size({_LISTED_PATHS}) < {reported_path_count}, 'shortened_paths', NULL)
    ))"""
    return (
        _explode_nodes(write_plans)
        .join(node_flags, [*EXECUTION_KEY, "place"], "left")
        .selectExpr(
            *EXECUTION_KEY, f"{node_gap_reasons} AS reason", "node_name AS detail"
        )
        .union(
            plans.selectExpr(
                *EXECUTION_KEY, plan_gap_reason, f"nvl({_ROOT}.node_name, '')"
            )
        )
        .where("reason IS NOT NULL")
        .groupBy(*EXECUTION_KEY, "reason", "detail")
        .agg(*exprs("count(*) AS n"))
    )


def _texts(struct_column: str) -> list[str]:
    return [
        f"{struct_column}.{field} AS {column}" for field, column in _TEXT_FIELDS.items()
    ]


def _is_writer_expr(roots: tuple[str, ...]) -> str:
    is_persisted = f"{_ROOT}.node_name != 'Execute CreateViewCommand' OR contains({_ROOT}.simple_string, 'PersistedView')"
    return f"({_ROOT}.node_name IN ({sql_string_list(roots)}) AND ({is_persisted}))"


def _filter_collection_enabled(plans: DataFrame, app_settings: DataFrame) -> DataFrame:
    return plans.join(
        resolve_application_catalogs(app_settings).where("NOT collecting"),
        "app_id",
        "left_anti",
    )


def _explode_nodes(write_plans: DataFrame) -> DataFrame:
    return write_plans.selectExpr(
        "* EXCEPT (nodes)", "posexplode(nodes) AS (place, node)"
    ).selectExpr("*", "node.*")


def _extract_dataset_references(
    write_plans: DataFrame, app_settings: DataFrame, connections: DataFrame
) -> DataFrame:
    """Extract the input datasets of each node and the output datasets of each root node."""
    references = (
        _explode_nodes(write_plans)
        .selectExpr(
            "*", "explode(IF(place = 0, array(true, false), array(true))) AS is_input"
        )
        .selectExpr(
            "*",
            f"inline(array(IF(is_input, {_node_inputs_expr()}, {_root_outputs_expr()})))",
        )
    )
    return _resolve_references(references, app_settings, connections)


def _node_inputs_expr() -> str:
    table = _reference_struct_expr(
        "'table'",
        _regex_capture_expr("node_name", _TABLE_SCAN, 2),
        f"regexp_extract(node_name, {_TABLE_SCAN}, 1)",
    )
    jdbc_table = _reference_struct_expr(
        "'jdbc'", _regex_capture_expr("node_name", _JDBC_SCAN)
    )
    files = _reference_struct_expr("'path'", _LISTED_PATHS)
    loaded_file = _reference_struct_expr(
        "'path'", "array(split_part(simple_string, ', ', 2))"
    )
    return f"""CASE WHEN node_name RLIKE {_TABLE_SCAN} THEN {table}
                    WHEN node_name RLIKE {_JDBC_SCAN} THEN {jdbc_table}
                    WHEN startswith(node_name, 'Scan ') THEN {files}
                    WHEN node_name = 'Execute LoadDataCommand' THEN {loaded_file}
                    WHEN node_name = 'Execute CreateTableLikeCommand' THEN {_table_argument_expr(1)} END"""


def _root_outputs_expr() -> str:
    directory_kind = (
        "IF(node_name = 'Execute InsertIntoDataSourceDirCommand', 'storage', 'path')"
    )
    directory = _reference_struct_expr(
        directory_kind, _regex_capture_expr("simple_string", _LOCATION_ARGUMENT)
    )
    jdbc_table = _reference_struct_expr(
        "'jdbc'", _regex_capture_expr("simple_string", _DBTABLE_ARGUMENT)
    )
    output_path = _reference_struct_expr(
        "'path'",
        "array(substring_index(substr(simple_string, length(node_name) + 2), ', ', 1))",
    )
    return f"""CASE WHEN simple_string RLIKE {_TABLE_ARGUMENT} THEN {_table_argument_expr(0)}
                    WHEN simple_string RLIKE {_LOCATION_ARGUMENT} THEN {directory}
                    WHEN simple_string RLIKE {_DBTABLE_ARGUMENT} THEN {jdbc_table}
                    WHEN node_name = 'Execute InsertIntoHadoopFsRelationCommand' THEN {output_path} END"""


def _table_argument_expr(position: int) -> str:
    db, table = (
        f"get(regexp_extract_all(simple_string, {_TABLE_ARGUMENT}, {group}), {position})"
        for group in (1, 2)
    )
    return _reference_struct_expr("'table'", f"array({table})", db)


def _reference_struct_expr(kind: str, items: str, container: str = "NULL") -> str:
    return f"struct({kind} AS kind, string({container}) AS container, {items} AS items)"


def _regex_capture_expr(column: str, pattern: str, group: int = 1) -> str:
    return f"array(regexp_extract({column}, {pattern}, {group}))"


def _resolve_references(
    references: DataFrame, app_settings: DataFrame, connections: DataFrame
) -> DataFrame:
    """Resolve references to dataset names. Logs redact JDBC URLs, so those come from the application's connections."""
    urls = connections.groupBy(*exprs("app_id", "dbtable AS item")).agg(
        *exprs("min_by(url, conn_id) AS url")
    )
    exploded = references.selectExpr(
        "*", "explode(items) AS item", "string(NULL) AS session_db"
    )
    with_urls = join_skewed_to_aggregate(exploded, urls, ["app_id", "item"], "left")
    with_urls = with_urls.withColumn(
        "container", *exprs("IF(kind = 'jdbc', url, container)")
    )
    return resolve_dataset_names(with_settings(with_urls, app_settings))
