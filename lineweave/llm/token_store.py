"""Parquet storage for a tokenized corpus, supporting document, token-range and metadata-only reads.

A store is a folder with two tables. ``tokens`` has one file per shard and one row per document, sorted
by ``doc_id``, with the token ``ids`` as an array column and their offsets within the shard. ``shards``
has one row per file with its global offset; it is written last and serves as the completion marker.
"""

from dataclasses import dataclass
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.functions import exprs
from lineweave.llm.batches import Batches, frugal, to_list_array
from lineweave.llm.corpus import get_document_texts
from lineweave.llm.vocabulary import TextEncoder, Vocabulary
from lineweave.plans.joins import get_shuffle_partitions

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, end_in_shard long, ids array<int>"
)

# The Parquet v2 writer delta-encodes integers that are not dictionary-encoded.
_ENCODINGS = {
    "dictionary": {"parquet.writer.version": "v1", "parquet.enable.dictionary": "true"},
    "delta": {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"},
}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet file layout. Row groups are the unit of read parallelism, and pages the unit of data skipping.

    ``shards`` is the number of files and defaults to the session's number of shuffle partitions.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shards: int | None = None
    row_group_bytes: int = 32 << 20
    page_bytes: int = 1 << 20
    page_documents: int = 256

    def writer_options(self) -> dict[str, str]:
        return _ENCODINGS[self.encoding] | {
            "compression": "zstd",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_documents),
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token store in ``folder``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize each document, append ``end_id``, and write the token ids. Fails if the store already exists.

        A null or empty text is stored as just ``end_id``. Each text is one row regardless of length, and
        empty input produces an empty store. Null or duplicate ids and extra columns are handled as in
        ``get_document_texts``.
        """
        tokens = (
            get_document_texts(docs)
            .repartitionByRange(layout.shards or get_shuffle_partitions(docs), "doc_id")
            .sortWithinPartitions("doc_id")
            .withColumn("shard", F.spark_partition_id())
            .mapInArrow(partial(_encode_shard, vocabulary, end_id), _TOKENS_SCHEMA)
        )
        tokens.write.options(**layout.writer_options()).parquet(f"{self.folder}/tokens")

        agg_exprs = exprs(
            "min(doc_id) AS first_doc_id",
            "max(doc_id) AS last_doc_id",
            "max(end_in_shard) AS n_tokens",
        )
        shards = self._tokens().groupBy("shard").agg(*agg_exprs)
        shards = shards.selectExpr(
            "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
        )
        shards.write.parquet(f"{self.folder}/shards")

    def shards(self) -> DataFrame:
        """Return one row per file: ``shard``, ``first_doc_id``, ``last_doc_id``, ``n_tokens`` and ``start``."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its global token offset (``start``), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` are pushed down to skip row groups and pages. No tokens are read if ``ids`` is pruned.
        """
        return self._placed(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the token ids in the global range ``[start, end)``, with the same schema as ``documents``."""
        overlapping_shards = self.shards().where(
            f"start < {end} AND start + n_tokens > {start} AND {start} < {end}"
        )
        first, last = overlapping_shards.agg(
            *exprs("min(struct(shard, start))", "max(struct(shard, start))")
        ).first()
        predicate = "false"
        if first:
            predicate = f"""(shard > {first.shard} OR shard = {first.shard} AND end_in_shard > {start - first.start})
                AND (shard < {last.shard} OR shard = {last.shard} AND start_in_shard < {end - last.start})"""
        slice_start = f"greatest(start, {start})"
        slice_end = f"least(start + n_tokens, {end})"
        return self._placed(self._tokens().where(predicate)).selectExpr(
            "doc_id",
            f"{slice_start} AS start",
            f"{slice_end} - {slice_start} AS n_tokens",
            f"slice(ids, int({slice_start} - start + 1), int({slice_end} - {slice_start})) AS ids",
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # Safe to broadcast: two values per file, and the layout bounds the number of files.
        shard_offsets = F.broadcast(self.shards().select("shard", "start"))
        return tokens.join(shard_offsets, "shard").selectExpr(
            "doc_id",
            "start + start_in_shard AS start",
            "end_in_shard - start_in_shard AS n_tokens",
            "ids",
        )


@frugal
def _encode_shard(vocabulary: Vocabulary, end_id: int, batches: Batches) -> Batches:
    tokens_written = 0
    encoder = TextEncoder(vocabulary)
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "start_in_shard": tokens_written + offsets[:-1],
                "end_in_shard": tokens_written + offsets[1:],
                "ids": to_list_array(ids, offsets),
            }
        )
        tokens_written += len(ids)
