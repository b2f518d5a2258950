"""Spark helpers shared by the operators: session defaults, document loading and staging tables."""

from pyspark.sql import DataFrame

from lineweave.plans.joins import last_per_key
from lineweave.plans.staging import materialize_as_table
from lineweave.session import SQL_DEFAULTS, apply_defaults, overridden

# A Python task's memory use is a small multiple of the batch size, so limit batches by bytes rather than row count.
BATCH_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
}

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def apply_session_defaults(df: DataFrame) -> DataFrame:
    """Apply the defaults that the operators rely on to the session of ``df``, and return ``df`` unchanged."""
    apply_defaults(df.sparkSession, SQL_DEFAULTS | BATCH_DEFAULTS)
    return df


def sanitize_utf8(column: str) -> str:
    """Return a SQL expression that maps null to an empty string and invalid UTF-8 to replacement characters."""
    return f"make_valid_utf8(nvl({column}, ''))"


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped.

    The ids are checked first, so the text is shuffled only if there are duplicates.
    """
    docs = apply_session_defaults(docs).where("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    return last_per_key(docs, ["doc_id"], "struct(text)").select(*docs.columns)


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and sanitized ``text`` of the deduplicated documents. Extra columns are ignored."""
    texts = deduplicate_documents(docs.select("doc_id", "text"))
    return texts.selectExpr(
        "bigint(doc_id) AS doc_id", f"{sanitize_utf8('text')} AS text"
    )


def materialize(df: DataFrame) -> DataFrame:
    """End a pipeline phase by writing ``df`` to the shared directory and cleaning up its upstream shuffle files."""
    with overridden(df.sparkSession, _STAGING_CONF):
        return materialize_as_table(df)
