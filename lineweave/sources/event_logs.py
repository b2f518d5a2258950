"""Read and write Spark event log text files using the ``listener_log`` schema.

A line id is the sum of the application id's hash, an offset for the log part, and the line number within
that part. Ids therefore increase within a log and remain stable as it grows or other logs are added.
"""

from pyspark.sql import DataFrame, SparkSession

from lineweave.plans.joins import get_shuffle_partitions
from lineweave.plans.staging import materialize_as_table
from lineweave.plans.timeline import Timeline, previous_non_null, running_count
from lineweave.sources.warehouse import glob_paths


def _url_decode_expr(text: str) -> str:
    return f"url_decode(replace({text}, '+', '%2B'))"


# Extract the application id from an `app_id=ID` folder (decoded twice, since Spark escapes both the
# partition value and the path), an `eventlog_v2_ID` folder, or the file name, in that order.
_PARTITION_VALUE = _url_decode_expr(
    _url_decode_expr(
        "nullif(regexp_extract(file.file_path, '/app_id=([^/]+)/', 1), '')"
    )
)
_APP_ID = f"""coalesce(
    replace({_PARTITION_VALUE}, '__HIVE_DEFAULT_PARTITION__'),
    {_url_decode_expr("nullif(regexp_extract(file.file_path, '/eventlog_v2_([^/]+)/', 1), '')")},
    {_url_decode_expr("regexp_replace(file.file_name, '([.](inprogress|log|txt|json|jsonl|gz|bz2|zst|zstd))+$', '')")})"""

# A bundle is a file that Spark wrote directly into a `part=N` folder. It holds the logs of many applications,
# with each line prefixed by its URL-encoded application id and a tab.
_IS_BUNDLE = "file.file_path RLIKE '/part=[0-9]+/part-[0-9]{5}-[0-9a-f-]{36}-c[0-9]+[.]txt[^/]*$'"
_TAGGED_LINE = r"nvl(url_encode(app_id), '') || '\t' || nvl(line, '')"
_TAG = r"url_decode(substring_index(line, '\t', 1))"
_UNTAGGED_LINE = r"substr(line, instr(line, '\t') + 1)"

# Extract the part number from an `events_N_ID` file name or a `part=N` folder, defaulting to 0.
_PART = """coalesce(
    try_cast(regexp_extract(file.file_name, '^events_([0-9]{1,9})_', 1) AS bigint),
    try_cast(regexp_extract(file.file_path, '/part=([0-9]{1,9})/', 1) AS bigint),
    0)"""
_LINE_ID = (
    "shiftrightunsigned(xxhash64(app_id), 2) + shiftleft(part, 32) + place AS line_id"
)

_TIME_FIELDS = (
    "time bigint, Timestamp bigint, `Submission Time` bigint, `Completion Time` bigint"
)
_EVENT_TIMESTAMP = "timestamp_micros(try_multiply(coalesce(time, Timestamp, `Submission Time`, `Completion Time`), 1000))"

_FILE_COLUMNS = "value AS line", "_metadata AS file"

# A part's files are read in file name order, and Spark zero-pads the task number to only five digits.
_MAX_WRITERS = 100_000


def read_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under ``folder``, one event per line.

    Lines without a timestamp, such as catalog events, are forward-filled from the same application's
    log, falling back to the file's modification time.
    """
    lines = _with_file_metadata(
        spark.read.text(folder, recursiveFileLookup=True).selectExpr(*_FILE_COLUMNS)
    )
    parsed = lines.selectExpr("*", f"inline(array(from_json(line, '{_TIME_FIELDS}')))")
    return (
        Timeline.of(
            parsed.selectExpr(*lines.columns, f"{_EVENT_TIMESTAMP} AS own_time"),
            ["app_id"],
            ["part", "position"],
        )
        .scan(stated=previous_non_null("own_time"))
        .split_by("part")
        .scan(place=running_count())
        .rows.selectExpr(
            _LINE_ID,
            "app_id",
            "coalesce(own_time, stated, received_at) logged_at",
            "received_at",
            "line",
        )
    )


def stream_event_logs(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream completed logs and log parts as they arrive under ``folder``; see ``assign_line_ids``.

    Lines are numbered across all files of a part, so those files must be in the same micro-batch.
    ``max_files`` is therefore ignored if the folder contains parts from ``write_log_part``.
    """
    if max_files and glob_paths(spark, f"{folder}/part=*/_SUCCESS"):
        max_files = None
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    lines = reader.text(folder, recursiveFileLookup=True).selectExpr(*_FILE_COLUMNS)
    # Each file is read only once, so skip in-progress logs until Spark renames them on completion.
    return lines.where("NOT endswith(file.file_name, '.inprogress')")


def assign_line_ids(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Assign a ``line_id``, ``app_id`` and ``part`` to each ``line`` in a ``stream_event_logs`` micro-batch."""
    lines = Timeline.of(
        _with_file_metadata(batch, spark), ["app_id", "part"], ["position"]
    ).scan(place=running_count())
    return lines.rows.selectExpr(_LINE_ID, "app_id", "part", "line")


def write_log_part(lines: DataFrame, folder: str) -> None:
    """Write deduplicated, sorted ``listener_log`` rows as text files under a ``part=N`` folder.

    Output is partitioned by application, unless applications outnumber writer tasks, in which case each
    task writes one bundle. A stream lists all files on every trigger, so the file count must not grow
    with the number of logs. A long log is split across tasks and spans several files in file name order.
    Empty input produces one empty file, so that a stream still triggers a micro-batch.
    """
    n_writers = min(get_shuffle_partitions(lines), _MAX_WRITERS)
    n_logs = lines.select("app_id").distinct().count()
    if not n_logs:
        lines.select("line").write.mode("append").text(folder)
        return
    # JSON treats tabs and line breaks alike: whitespace between tokens, and invalid inside a string.
    deduplicated = lines.selectExpr(
        "app_id", "line_id", r"regexp_replace(line, '[\r\n]', '\t') AS line"
    ).distinct()
    sorted_lines = deduplicated.repartitionByRange(
        n_writers, "app_id", "line_id"
    ).sortWithinPartitions("app_id", "line_id")
    if n_logs > n_writers:
        sorted_lines.selectExpr(_TAGGED_LINE).write.mode("append").text(folder)
    else:
        sorted_lines.drop("line_id").write.partitionBy("app_id").mode("append").text(
            folder
        )


def _with_file_metadata(
    lines: DataFrame, reader: SparkSession | None = None
) -> DataFrame:
    position = "struct(file.file_path, file.file_block_start, monotonically_increasing_id() AS read_as) AS position"
    app_id = f"IF({_IS_BUNDLE}, {_TAG}, {_APP_ID})"
    line = f"IF({_IS_BUNDLE}, {_UNTAGGED_LINE}, line)"
    columns = (
        f"{app_id} AS app_id",
        f"{_PART} AS part",
        position,
        "file.file_modification_time AS received_at",
    )
    return materialize_as_table(lines.selectExpr(*columns, f"{line} AS line"), reader)
