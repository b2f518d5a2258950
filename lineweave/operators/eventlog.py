"""Extract executions, catalog events and streaming progress from raw Spark event log lines."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, evaluate_once, paths, text
from lineweave.operators.settings import with_settings
from lineweave.plans.joins import join_skewed_to_aggregate

EXECUTION_KEY = ["app_id", "execution_id"]

CATALOG_PACKAGE = "org.apache.spark.sql.catalyst.catalog."

# Maps each line kind to the SQL comparison function and marker used to match its Event field.
KINDS = {
    "catalog": ("startswith", CATALOG_PACKAGE),
    "sql_start": ("endswith", "SparkListenerSQLExecutionStart"),
    "sql_end": ("endswith", "SparkListenerSQLExecutionEnd"),
    "progress": ("endswith", "QueryProgressEvent"),
    "app_start": ("equal_null", "SparkListenerApplicationStart"),
}

_VARIANT_FIELDS = ("Event", "executionId")

_CATALOG_FIELDS = {
    "database": "db",
    "name": "name",
    "newName": "new_name",
    "kind": "alter_kind",
}
_CATALOG_EVENT_COLUMNS = [
    f"substr(string(json.Event), {len(CATALOG_PACKAGE) + 1}) AS event",
    *(f"json.{field} AS {column}" for field, column in _CATALOG_FIELDS.items()),
]


def parse_lines(log: DataFrame, *fields: str) -> DataFrame:
    """Add each line's ``kind`` and a ``json`` struct containing ``Event`` and the given top-level fields.

    Fields are parsed as strings or, where their JSON type matters, as variants. Both accept any value,
    so a field of an unexpected type can't break parsing of the others.
    """
    schema = ", ".join(
        f"`{field}`: {'variant' if field in _VARIANT_FIELDS else 'string'}"
        for field in ("Event", *fields)
    )
    cases = " ".join(
        f"WHEN {match_func}(string(json.Event), '{marker}') THEN '{kind}'"
        for kind, (match_func, marker) in KINDS.items()
    )
    kind_expr = f"CASE WHEN NOT schema_of_variant(json.Event) <=> 'STRING' THEN 'malformed' {cases} ELSE 'other' END"
    parsed = log.selectExpr(
        "*", f"{evaluate_once(text.parse_json_object('line', schema))} AS json"
    )
    return parsed.selectExpr("*", f"{evaluate_once(kind_expr)} AS kind")


def marker_prefilter_expr(*markers: str) -> str:
    """Return a cheap predicate matching any ``line`` whose JSON may contain a marker, literal or Unicode-escaped."""
    return " OR ".join(f"contains(line, r'{marker}')" for marker in (*markers, r"\u00"))


def parse_lines_by_kind(log: DataFrame, kinds: list[str], *fields: str) -> DataFrame:
    """Run ``parse_lines`` for the given kinds. Lines that can't contain a marker are filtered out before parsing."""
    candidates = log.where(marker_prefilter_expr(*(KINDS[kind][1] for kind in kinds)))
    return parse_lines(candidates, *fields).where(
        " OR ".join(f"kind = '{kind}'" for kind in kinds)
    )


def count_lines_by_kind(log: DataFrame) -> DataFrame:
    """Count the lines of each kind per application."""
    return (
        parse_lines(log)
        .groupBy("app_id", "kind")
        .agg(
            *exprs(
                "count(DISTINCT line_id) AS n_lines",
                "min(logged_at) AS first_at",
                "max(logged_at) AS last_at",
            )
        )
    )


def find_malformed_lines(log: DataFrame) -> DataFrame:
    """Return the lines that aren't a single complete JSON event, with their raw text."""
    return (
        parse_lines(log)
        .where("kind = 'malformed'")
        .selectExpr("line_id", "'malformed_line' AS reason", "line AS detail")
        .distinct()
    )


def catalog_events(log: DataFrame) -> DataFrame:
    """Extract catalog events in the catalog feed schema, using ``line_id`` as ``event_id``."""
    lines = parse_lines_by_kind(log, ["catalog"], *_CATALOG_FIELDS)
    return lines.selectExpr(
        "line_id event_id",
        "app_id",
        "logged_at ts",
        "received_at",
        *_CATALOG_EVENT_COLUMNS,
    ).distinct()


def index_lines(log: DataFrame) -> DataFrame:
    """Add each line's kind, event time, execution ID, root execution ID and catalog event columns."""
    lines = parse_lines(
        log, "time", "Timestamp", "executionId", "rootExecutionId", *_CATALOG_FIELDS
    )
    event_time = _timestamp_expr(
        f"greatest({_bigint_expr('json.time')}, {_bigint_expr('json.Timestamp')})"
    )
    execution_id = f"IF(schema_of_variant(json.executionId) = 'BIGINT', {_bigint_expr('json.executionId')}, NULL)"
    return lines.selectExpr(
        *log.columns,
        "kind",
        f"IF(kind = 'malformed', NULL, {event_time}) AS stated_at",
        f"{execution_id} AS execution_id",
        f"nvl({_bigint_expr('json.rootExecutionId')}, {execution_id}) AS root_id",
        *_CATALOG_EVENT_COLUMNS,
    )


def pair_starts_and_ends(
    log: DataFrame, *start_fields: str, keep_line: str | None = None
) -> DataFrame:
    """Return one row per execution, with its first ``start`` and first ``end`` event as structs.

    ``start`` also includes the given JSON fields, and the raw ``line`` if it satisfies the ``keep_line``
    predicate. This is a single aggregation, so it works on both streaming and batch DataFrames.
    """
    lines = parse_lines_by_kind(
        log,
        ["sql_start", "sql_end"],
        "executionId",
        "rootExecutionId",
        "time",
        "errorMessage",
        *start_fields,
    )
    time_expr = f"{_bigint_expr('json.time')} AS time"
    extra_exprs = [f"json.{field}" for field in start_fields]
    extra_exprs += [f"IF({keep_line}, line, NULL) AS line"] if keep_line else []
    start_exprs = [
        "line_id",
        time_expr,
        f"{_bigint_expr('json.rootExecutionId')} AS root",
        *extra_exprs,
    ]
    end_exprs = ["line_id", time_expr, "nvl(json.errorMessage, '') = '' AS succeeded"]
    return (
        lines.where("schema_of_variant(json.executionId) = 'BIGINT'")
        .selectExpr("*", f"{_bigint_expr('json.executionId')} AS execution_id")
        .groupBy(*EXECUTION_KEY)
        .agg(
            *exprs(
                f"min(IF(kind = 'sql_start', struct({', '.join(start_exprs)}), NULL)) AS start",
                f"min(IF(kind = 'sql_end', struct({', '.join(end_exprs)}), NULL)) AS end",
            )
        )
    )


def with_outcome(paired_events: DataFrame) -> DataFrame:
    """Add the root execution ID, timestamps, duration and status to the output of ``pair_starts_and_ends``."""
    return paired_events.selectExpr(
        "*",
        "nvl(start.root, execution_id) AS root_execution_id",
        f"{_timestamp_expr('start.time')} AS started_at",
        f"{_timestamp_expr('end.time')} AS ended_at",
        "try_subtract(end.time, start.time) AS duration_ms",
        "IF(end IS NULL, 'UNFINISHED', IF(end.succeeded, 'SUCCEEDED', 'FAILED')) AS status",
    )


def with_application(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``app_name`` and ``exec_user`` from each application's first start event."""
    applications = (
        parse_lines_by_kind(log, ["app_start"], "App Name", "User")
        .groupBy("app_id")
        .agg(
            *exprs(
                "min_by(struct(json.`App Name` AS app_name, json.User AS exec_user), line_id) AS app"
            )
        )
    )
    return join_skewed_to_aggregate(
        df, applications.select("app_id", "app.*"), "app_id", "left"
    )


def extract_executions(log: DataFrame) -> DataFrame:
    """Return one row per execution that has a start or end event, with its application name and user."""
    return with_application(
        with_outcome(pair_starts_and_ends(log, "description")), log
    ).selectExpr(
        *EXECUTION_KEY,
        "root_execution_id",
        "app_name",
        "exec_user",
        "start.description",
        "started_at",
        "ended_at",
        "duration_ms",
        "status",
    )


def extract_sink_reports(log: DataFrame, app_settings: DataFrame) -> DataFrame:
    """Return one row per streaming progress event for a file sink, with its output directory."""
    schema = "id string, batchId string, numInputRows string, sink struct<description: string>"
    reports = (
        parse_lines_by_kind(log, ["progress"], "progress")
        .selectExpr(
            "line_id", "app_id", f"inline(array(from_json(json.progress, '{schema}')))"
        )
        .where("contains(sink.description, 'FileSink')")
        .selectExpr(
            "line_id",
            "app_id",
            "id AS query_id",
            f"{_bigint_expr('batchId')} AS batch_id",
            f"nvl({_bigint_expr('numInputRows')}, 0) AS input_rows",
            r"regexp_extract(sink.description, r'^[^\[\]]*\[([^\]]*)\]', 1) AS path",
        )
        .where("query_id IS NOT NULL AND batch_id IS NOT NULL")
    )
    return (
        with_settings(reports, app_settings)
        .where("collecting")
        .selectExpr(
            *reports.columns,
            f"{evaluate_once(paths.qualified_name('path'))} AS qualified_name",
        )
        .where("qualified_name IS NOT NULL")
        .drop("path")
    )


def aggregate_sink_reports(reports: DataFrame) -> DataFrame:
    """Aggregate the output of ``extract_sink_reports`` by query and directory.

    A restarted query can report a batch again, so only the latest report for each batch is counted.
    """
    sink_key = ["app_id", "query_id", "qualified_name"]
    return (
        reports.groupBy(*sink_key, "batch_id")
        .agg(*exprs("max_by(input_rows, line_id) AS input_rows"))
        .groupBy(*sink_key)
        .agg(
            *exprs(
                f"{paths.type_name('qualified_name')} AS type_name",
                "count(*) AS n_batches",
                "max(batch_id) AS last_batch_id",
                "sum(input_rows) AS n_input_rows",
            )
        )
    )


def _bigint_expr(field: str) -> str:
    return f"try_cast({field} AS bigint)"


def _timestamp_expr(epoch_millis: str) -> str:
    return f"timestamp_micros(try_multiply({epoch_millis}, 1000))"
