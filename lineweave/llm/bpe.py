"""BPE encoding via a lookup table of distinct corpus words, and decoding via a lookup table of token pieces."""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions import exprs
from lineweave.llm.batches import (
    Batches,
    flatten_bytes,
    frugal,
    numbers,
    sizes_to_offsets,
)
from lineweave.llm.corpus import get_document_texts, materialize, apply_session_defaults
from lineweave.llm.vocabulary import Vocabulary, concat_word_ids, split_words
from lineweave.plans.joins import join_without_broadcast, get_shuffle_partitions
from lineweave.plans.staging import release_tables

BROADCAST_WORDS = 500_000
BROADCAST_WORD_BYTES = 32

# Per-row overhead far exceeds the cost of a lookup, so ids are decoded in chunks of this size, with one join per slot.
_IDS_PER_CHUNK = 8


def encode(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return the token ``ids`` for each ``doc_id``, matching the tokenizers library without special tokens.

    Each distinct word in the corpus is encoded once, and its ids are joined back to its positions.
    Frequent words are hot keys and make up nearly all of the text, so up to ``broadcast_words`` of them,
    each at most ``BROADCAST_WORD_BYTES`` long, are broadcast. The remaining words use a shuffle join.
    The limit does not affect the result.

    Null or empty text produces no ids, and empty input produces no rows. Texts are never truncated.
    Missing or duplicate document ids and extra columns are handled as in ``get_document_texts``.
    """
    texts = get_document_texts(docs)
    words = materialize(build_word_table(texts, vocabulary))
    frequent = docs.sparkSession.sparkContext.broadcast(
        _get_frequent_words(words, broadcast_words)
    )

    rare_words = texts.mapInArrow(
        partial(_extract_rare_words, frequent),
        "doc_id long, position long, word string",
    )
    rare_ids = materialize(
        join_without_broadcast(rare_words, words, "word")
        .groupBy("doc_id")
        .agg(*exprs("sort_array(collect_list(struct(position, ids))).ids AS rare_ids"))
    )
    release_tables(words)

    # Shuffle each text as compressed word indices (about two bytes per word) for the join with its rare words.
    word_indices = texts.mapInArrow(
        partial(_encode_word_indices, frequent), "doc_id long, outline binary"
    )
    joined = join_without_broadcast(
        word_indices.repartition(get_shuffle_partitions(docs), "doc_id"),
        rare_ids,
        "doc_id",
        "left",
    )
    return joined.mapInArrow(
        partial(_assemble_token_ids, frequent), "doc_id long, ids array<int>"
    )


def build_word_table(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``occurrences`` count and token ``ids``."""

    @frugal
    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                split_words(batch["text"])[0].value_counts().flatten(),
                ["word", "occurrences"],
            )

    @frugal
    def add_token_ids(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column("ids", vocabulary.encode_words(batch["word"]))

    return (
        texts.select("text")
        .mapInArrow(count_words, "word string, occurrences long")
        .groupBy("word")
        .agg(*exprs("sum(occurrences) AS occurrences"))
        .mapInArrow(add_token_ids, "word string, occurrences long, ids array<int>")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    The ids are broadcast-joined to the vocabulary's pieces, so each row's pieces stay contiguous
    and in order, and can be concatenated without a shuffle.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``. A null
    or empty list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become replacement characters.
    """
    piece_table = pa.table(
        {
            "id": np.arange(len(vocabulary.pieces), dtype=np.int32),
            "piece": vocabulary.pieces,
        }
    )
    pieces = F.broadcast(encoded.sparkSession.createDataFrame(piece_table))
    slots = range(_IDS_PER_CHUNK)
    chunks = (
        apply_session_defaults(encoded)
        .selectExpr(
            "doc_id",
            "ids",
            f"explode(sequence(0, nvl(array_size(ids), 0) DIV {_IDS_PER_CHUNK})) AS position",
        )
        .selectExpr(
            "* EXCEPT (ids)",
            *(
                f"get(ids, int(position) * {_IDS_PER_CHUNK} + {slot}) id_{slot}"
                for slot in slots
            ),
        )
    )
    for slot in slots:
        chunks = chunks.join(
            pieces.toDF(f"id_{slot}", f"piece_{slot}"), f"id_{slot}", "left"
        )
    concat_args = ", ".join(f"nvl(piece_{slot}, X'')" for slot in slots)
    chunks = chunks.selectExpr(
        "bigint(doc_id) AS doc_id", "position", f"concat({concat_args}) AS spelled"
    )
    return chunks.mapInArrow(_concatenate_chunks, "doc_id long, text string")


def _get_frequent_words(words: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent short words, using a 512-bin log-scale histogram for the cutoff."""
    short_words = words.where(f"octet_length(word) <= {BROADCAST_WORD_BYTES}")
    short_words = short_words.withColumn(
        "level", F.expr("floor(8 * log2(occurrences))")
    )
    histogram = sorted(short_words.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    selected_levels = [
        level
        for (level, _), total in zip(histogram, cumulative_counts)
        if total <= limit
    ]
    frequent = (
        short_words.where(F.col("level").isin(selected_levels)).drop("level").toArrow()
    )
    return (
        frequent.sort_by([("occurrences", "descending")])
        .select(["word", "ids"])
        .combine_chunks()
    )


def _lookup_word_indices(words: pa.StringArray, frequent: pa.Table) -> np.ndarray:
    """Return each word's row index in ``frequent``, or -1 if it is not found."""
    return pc.index_in(words, frequent["word"]).fill_null(-1).to_numpy()


@frugal
def _extract_rare_words(frequent: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        words, offsets = split_words(batch["text"])
        rare_indices = np.flatnonzero(_lookup_word_indices(words, frequent.value) < 0)
        doc_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "position": rare_indices - offsets[doc_indices],
                "word": words.take(rare_indices),
            }
        )


@frugal
def _encode_word_indices(frequent: Broadcast, batches: Batches) -> Batches:
    """Encode each document as its words' row indices in ``frequent``, byte-shuffled and compressed with Zstandard."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in filter(len, batches):
        words, offsets = split_words(batch["text"])
        index_bytes = (
            _lookup_word_indices(words, frequent.value)
            .astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        compressed = [
            compress(doc_bytes.T.tobytes())
            for doc_bytes in np.split(index_bytes, offsets[1:-1])
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "outline": compressed})


@frugal
def _assemble_token_ids(frequent: Broadcast, batches: Batches) -> Batches:
    decompress = zstandard.ZstdDecompressor().decompress
    frequent_ids = frequent.value["ids"].combine_chunks()
    for batch in filter(len, batches):
        index_bytes = [
            np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
            for blob in batch["outline"].to_pylist()
        ]
        offsets = sizes_to_offsets([doc_bytes.shape[1] for doc_bytes in index_bytes])
        indices = np.frombuffer(np.concatenate(index_bytes, axis=1).T.tobytes(), "<i4")
        indices = np.where(
            indices < 0, len(frequent_ids) + np.cumsum(indices < 0) - 1, indices
        )
        ids = pa.concat_arrays(
            [frequent_ids, batch["rare_ids"].flatten().cast(frequent_ids.type)]
        ).take(indices)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": concat_word_ids(ids, offsets)}
        )


@frugal
def _concatenate_chunks(batches: Batches) -> Batches:
    """Concatenate chunks into documents, starting a new one at each position 0. A document may span batches."""

    def to_record_batch(docs: list[tuple[int, bytearray]]) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for _, text in docs], pa.string()
        )
        return pa.record_batch(
            {
                "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
                "text": decoded,
            }
        )

    pending, last_position = [], -1
    for batch in filter(len, batches):
        (positions,) = numbers(batch, "position")
        if np.any((np.diff(positions, prepend=last_position) != 1) & (positions != 0)):
            raise RuntimeError("the join to the pieces has reordered the ids")
        last_position = positions[-1]
        data, offsets = flatten_bytes(batch["spelled"])
        doc_starts = np.flatnonzero(positions == 0)
        continuation, *new_docs = np.split(data, offsets[doc_starts])
        if pending:
            pending[-1][1].extend(continuation.tobytes())
        pending += zip(
            batch["doc_id"].take(doc_starts).to_pylist(), map(bytearray, new_docs)
        )
        yield to_record_batch(pending[:-1])
        pending = pending[-1:]
    yield to_record_batch(pending)
