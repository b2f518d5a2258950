"""Read the input tables with their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lineweave.session import STREAM_DEFAULTS, apply_defaults
from lineweave.sources.schemas import SCHEMAS, get_schema_ddl
from lineweave.sources.warehouse import Table


class SchemaError(ValueError):
    """Raised when an input table is missing required columns."""


class Feeds:
    """Lazily loaded tables from an input folder.

    ``feeds["executions"]`` reads the file or folder ``executions.parquet``, falling back to the
    ``executions`` table that another job has stored there.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def _open(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        try:
            self._check(table, self.spark.read.parquet(path))
        except AnalysisException as error:
            stored_table = Table(self.spark, f"{self.folder}/{table}")
            if error.getCondition() != "PATH_NOT_FOUND" or not stored_table.numbers:
                raise
            return self._check(table, stored_table.read()).select(*SCHEMAS[table])
        return self.spark.read.schema(get_schema_ddl(table)).parquet(path)

    def _check(self, table: str, df: DataFrame) -> DataFrame:
        """Raise ``SchemaError`` for missing columns, which would otherwise silently read as null."""
        actual_columns = {column.lower() for column in df.columns}
        missing_columns = [
            column for column in SCHEMAS[table] if column not in actual_columns
        ]
        if missing_columns:
            raise SchemaError(
                f"{table} in {self.folder} lacks the columns {', '.join(missing_columns)}"
            )
        return df


def stream_feed(
    spark: SparkSession, table: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream a feed's Parquet files from ``folder``, at most ``max_files`` per micro-batch."""
    reader = apply_defaults(spark, STREAM_DEFAULTS).readStream.schema(
        get_schema_ddl(table)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
