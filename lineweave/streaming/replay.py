"""Backfill a streaming job from archived feeds.

Archived rows are written unchanged to the landing directory in chunks, and the job catches up after each
chunk, which limits reprocessing after a failure. Previously landed rows are skipped, so a rerun writes only
newly archived rows. The job can then continue with live files from the same checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame

from lineweave.plans.staging import run_concurrently
from lineweave.sources.event_logs import write_log_part
from lineweave.sources.warehouse import glob_paths
from lineweave.streaming.base import StreamJob

MIN_PARTS = 3
ROWS_PER_PART = 1_000_000_000

# Deduplication key for each feed: only duplicate rows share these column values.
_ROW_IDS = {
    "catalog_events": ["event_id"],
    "executions": ["execution_id"],
    "listener_log": ["line_id"],
    "plan_nodes": ["execution_id", "node_id"],
    "store_calls": ["call_id"],
}


def backfill(job: StreamJob) -> DataFrame:
    """Replay the job's feeds as Parquet in arrival order. Plan nodes have no arrival time and use execution ID order."""

    def get_pending_rows(feed: str) -> DataFrame:
        archive_df = job.static[feed]
        feed_dir = f"{job.landing_dir}/{feed}"
        if not glob_paths(job.spark, feed_dir):
            return archive_df
        return archive_df.join(
            job.spark.read.schema(archive_df.schema).parquet(feed_dir),
            _ROW_IDS[feed],
            "left_anti",
        )

    def write_chunk(feed: str, chunk: DataFrame) -> None:
        chunk.write.parquet(f"{job.landing_dir}/{feed}", mode="append")

    pending_dfs = [get_pending_rows(feed) for feed in job.feeds]
    n_rows = sum(df.count() for df in pending_dfs)
    if job.stored.numbers and not n_rows:
        job.catch_up()
        return job.result()
    n_chunks = max(MIN_PARTS, n_rows // ROWS_PER_PART)
    split_columns = [
        "received_at" if "received_at" in df.columns else "execution_id"
        for df in pending_dfs
    ]
    for chunks in zip(
        *(
            _split_by_range(df, column, n_chunks)
            for df, column in zip(pending_dfs, split_columns)
        )
    ):
        run_concurrently(
            job.spark,
            *(
                partial(write_chunk, feed, chunk)
                for feed, chunk in zip(job.feeds, chunks)
            ),
        )
        job.catch_up()
    return job.result()


def backfill_logs(job: StreamJob) -> DataFrame:
    """Replay ``listener_log`` as text logs. Each chunk's line IDs are saved first so that retries are deterministic."""
    lines = job.static["listener_log"]
    manifest = job.side_table("landed_lines")
    pending_ids = lines.select("line_id").distinct()
    if manifest.numbers:
        pending_ids = pending_ids.join(manifest.read(), "line_id", "left_anti")
    if (n_rows := pending_ids.count()) or not manifest.numbers:
        for chunk in _split_by_range(
            pending_ids, "line_id", max(MIN_PARTS, n_rows // ROWS_PER_PART)
        ):
            manifest.append(chunk)
    missing_batch_ids = [
        n
        for n in manifest.numbers
        if not glob_paths(job.spark, f"{job.landing_dir}/part={n}/_SUCCESS")
    ]
    for batch_id in missing_batch_ids:
        write_log_part(
            lines.join(manifest.batch(batch_id), "line_id"),
            f"{job.landing_dir}/part={batch_id}",
        )
        job.catch_up()
    if not missing_batch_ids:
        job.catch_up()
    return job.result()


def _split_by_range(df: DataFrame, column: str, n_chunks: int) -> list[DataFrame]:
    """Split a DataFrame into roughly equal chunks by ascending ranges of a timestamp or ID column."""
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    numeric_expr, literal_template = (
        (f"unix_micros({column})", "timestamp_micros({})")
        if is_timestamp
        else (column, "{}L")
    )
    percentiles = ", ".join(str(i / n_chunks) for i in range(1, n_chunks))
    (bounds,) = df.selectExpr(
        f"percentile_approx({numeric_expr}, array({percentiles}))"
    ).first()
    above_bounds = [
        f"{column} > {literal_template.format(bound)}"
        for bound in bounds or [0] * (n_chunks - 1)
    ]
    return [
        df.where(f"{start} AND NOT {end}")
        for start, end in zip(["true", *above_bounds], [*above_bounds, "false"])
    ]
