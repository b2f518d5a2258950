"""Materialize intermediate results in the shared checkpoint folder, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lineweave.session import overridden

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A task writes to this many partitions concurrently and falls back to sorting only above that limit.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

Result = TypeVar("Result")

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it if needed. Only local mode may fall back to a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_folder and context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        context.setCheckpointDir(
            configured_folder or tempfile.mkdtemp(prefix="lineweave-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/lineweave-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage and avoid recomputation."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that downstream plans in any session get accurate size statistics.

    Iterative self-joins need this. A checkpoint inherits its plan's size estimate, which each pass
    would raise to a power until computing the estimate alone stalls the planner.
    """
    folder = new_scratch_path(rows.sparkSession)
    rows.write.parquet(folder)
    _tables_in_scope.get([]).append(folder)
    table = (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Like ``materialize_as_table``, but partitioned by ``column`` to enable partition pruning."""
    folder = new_scratch_path(rows.sparkSession)
    with overridden(rows.sparkSession, _CONCURRENT_WRITER_CONF):
        rows.write.parquet(folder, partitionBy=column)
    _tables_in_scope.get([]).append(folder)
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete ``materialize_as_table`` results that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            _delete_folder(table.sparkSession, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that ``materialize_as_table`` wrote inside this scope.

    Yields a function that retains a table, typically the result, by moving it to the enclosing scope.
    """
    outer_folders = _tables_in_scope.get([])
    scope_folders = []

    def retain(table: DataFrame) -> DataFrame:
        scope_folders.remove(_table_folders[table])
        outer_folders.append(_table_folders[table])
        return table

    token = _tables_in_scope.set(scope_folders)
    try:
        yield retain
    finally:
        _tables_in_scope.reset(token)
        for folder in scope_folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group, tags and scratch scope."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
