"""Shared infrastructure for streaming jobs: landing directory sources, output tables and safe restarts."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lineweave.functions import exprs
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import scratch_scope
from lineweave.sources.feeds import Feeds, stream_feed
from lineweave.sources.warehouse import Table, Warehouse

IDS_PER_PARTITION = 1 << 22
KEY_BUCKETS = 16


class Flow(NamedTuple):
    """A streaming DataFrame and the callback that writes each micro-batch, given its batch ID."""

    rows: DataFrame
    store: Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """Base class for jobs that stream each of their ``feeds`` from ``landing_dir/<feed>`` into the table ``name``.

    Static tables are read from ``static``. Checkpoints are stored alongside the output, and every
    write is tagged with its batch ID, so replaying a batch after a crash is idempotent.

    Job state is partitioned by ID range, by time or into ``key_buckets`` hash buckets, and each batch
    reads only the partitions it affects. The bucket count cannot change for an existing output directory.
    """

    name: str
    key: list[str]
    feeds: tuple[str, ...]

    def __init__(
        self,
        static: Feeds,
        landing_dir: str,
        output_dir: str | None = None,
        max_files_per_batch: int | None = None,
        key_buckets: int = KEY_BUCKETS,
    ):
        self.spark = static.spark
        self.static = static
        self.landing_dir = landing_dir
        self.output = Warehouse(self.spark, output_dir)
        self.max_files_per_batch = max_files_per_batch
        self.key_buckets = key_buckets
        self.stored = self.table_in(self.output)

    @classmethod
    def table_in(cls, warehouse: Warehouse) -> Table:
        """Open this job's output table. Used by both the job and its readers."""
        return warehouse.table(cls.name, cls.key)

    @abstractmethod
    def flows(self) -> dict[str, Flow]:
        """Return this job's streaming query definitions, keyed by name."""

    def start(self, **trigger_options: object) -> list[StreamingQuery]:
        """Start the queries with ``DataStreamWriter.trigger`` options, such as ``processingTime="1 minute"``."""
        return [
            flow.rows.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.output.folder}/_progress/{self.name}/{name}",
            )
            .foreachBatch(partial(self._store_batch, flow))
            .trigger(**trigger_options)
            .start()
            for name, flow in self.flows().items()
        ]

    def _store_batch(self, flow: Flow, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            flow.store(batch_df, batch_id)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def result(self) -> DataFrame:
        return self.stored.read()

    def stream(self, feed: str) -> DataFrame:
        return stream_feed(
            self.spark, feed, f"{self.landing_dir}/{feed}", self.max_files_per_batch
        )

    def side_table(
        self, suffix: str, key_columns: Sequence[str] = (), partition: str = ""
    ) -> Table:
        return self.output.table(
            f"{self.name}_{suffix}", key_columns, partition=partition
        )

    def bucket(self, *columns: str) -> str:
        """Return a SQL expression that hash-partitions rows by the given lookup columns."""
        return f"pmod(xxhash64({', '.join(columns)}), {self.key_buckets})"

    def stateful_flow(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> Flow:
        """Build a flow that consumes even batches written before a crash, as Spark only commits state for consumed batches."""

        def consume_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in self.stored.numbers:
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_id)

        return Flow(stream_df, consume_batch)


def id_range_expr(id_expr: str) -> str:
    """Return a SQL expression that range-partitions rows by a lookup ID that mostly increases over time."""
    return f"{id_expr} DIV {IDS_PER_PARTITION}"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily duplicated
    row doesn't overload a single task. In a stream, ``current_timestamp()`` is the micro-batch timestamp.
    """
    grouped = stream_df.selectExpr("*", "current_timestamp() AS _batch").groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(*exprs("min(_batch) = max(_batch) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def filter_affected_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, using all columns of ``keys_df`` as the join key.

    When ``keys_df`` comes from a materialized batch, Spark knows its size and broadcasts it if it is small,
    so the history in ``df`` is scanned but not shuffled.
    """
    return join_skewed_to_aggregate(
        df, keys_df.distinct(), keys_df.columns, "left_semi"
    )
