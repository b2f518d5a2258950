"""Bin-pack documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Only the length histogram is collected to the driver. The packing patterns planned from it are broadcast
as a small slot table, and each piece is matched to a slot by its global rank in length order.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions import exprs
from lineweave.llm.batches import Batches, frugal, sizes_to_offsets, expand_ranges
from lineweave.llm.corpus import get_document_texts, materialize
from lineweave.llm.patterns import plan_patterns
from lineweave.llm.vocabulary import TextEncoder, Vocabulary, ids_to_bytes
from lineweave.plans.joins import join_without_broadcast
from lineweave.plans.timeline import with_global_index

_PIECE_KEY = ["doc_id", "piece"]
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "times",
]


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into ``capacity``-token pieces; the first may be shorter.

    Each row has ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``end_id``, and
    empty input returns no rows. Null or duplicate ids and extra columns are handled as in ``get_document_texts``.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return get_document_texts(docs).mapInArrow(
        partial(_tokenize_and_split, vocabulary, capacity, end_id), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each ``split_into_pieces`` row a ``sequence_id`` and an ``offset`` in it, both 0-based and without gaps.

    ``doc_id`` and ``piece`` form the unique key and break ties on ``length``, so the result doesn't
    depend on partitioning. Extra columns are preserved, but existing assignments are overwritten.
    Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(_compute_length_histogram(pieces, capacity))
        )
    )
    assignments = (
        with_global_index(
            pieces.select("length", *_PIECE_KEY), ["length", *_PIECE_KEY], "rank"
        )
        .join(slots, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *_PIECE_KEY,
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )
    return join_without_broadcast(pieces, assignments, _PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            *exprs(
                "sum(length) AS length",
                "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces",
            )
        )
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


@frugal
def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encoder = TextEncoder(vocabulary)
    for batch in batches:
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        n_full_pieces, remainders = np.divmod(np.diff(offsets) - 1, capacity)
        row_indices, piece_indices = expand_ranges(n_full_pieces + 1)
        ends = remainders[row_indices] + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": ids_to_bytes(token_ids, sizes_to_offsets(lengths)),
            }
        )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces.groupBy(F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_slot_table(histogram: np.ndarray) -> pa.Table:
    """Build one row per pattern run, mapping a range of piece ranks to sequences that each hold ``times`` of them."""
    slots = []
    next_rank = sizes_to_offsets(histogram).tolist()
    sequence_id = 0
    for pattern in plan_patterns(histogram):
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += pattern.count * repeats
            slots.append(
                (length, first_rank, next_rank[length], sequence_id, offset, repeats)
            )
            offset += length * repeats
        sequence_id += pattern.count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
