import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineweave.llm import jobs, packing
from lineweave.llm.patterns import fit_counts, pack_residuals, plan_patterns
from tests.llm.corpora import EDGE_CASE_ROWS, pack_ids, documents, prose, texts_by_id


def count_sequences(patterns) -> int:
    return sum(pattern.count for pattern in patterns)


def get_expected_chunks(texts: dict[int, str], tokenize, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in texts.items():
        ids = [*tokenize(text), 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (doc_id, chunk_index, start, end - start, pack_ids(ids[start:end]))
            )
    return sorted(chunks)


def assert_contiguous_packing(rows, capacity: int) -> Counter:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=140)
)
def test_plan_allocates_one_slot_per_chunk(counts):
    histogram = np.array([0, *counts])
    allocated = np.zeros(len(counts) + 1, int)
    for pattern in plan_patterns(histogram):
        assert pattern.count > 0 and pattern.runs
        assert (
            len(counts) - sum(length * repeats for length, repeats in pattern.runs)
            == pattern.free
            >= 0
        )
        for length, repeats in pattern.runs:
            allocated[length] += pattern.count * repeats
    assert allocated.tolist() == histogram.tolist()


def test_fit_counts_finds_optimal_patterns_that_best_fit_misses():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 22, 37]] = 600, 600, 300, 600, 600
    triples, counts = fit_counts(histogram)
    fitted = {
        tuple(triple): round(count)
        for triple, count in zip(triples.tolist(), counts)
        if round(count)
    }
    assert fitted == {(51, 27, 22): 600, (37, 37, 26): 300}
    assert (
        count_sequences(plan_patterns(histogram))
        == 900
        < count_sequences(pack_residuals([], histogram))
    )


def test_edge_case_documents_are_split_packed_and_assembled(spark, vocabulary, ids_of):
    rows = EDGE_CASE_ROWS + [
        (doc_id, prose(doc_id % 50, doc_id % 25)) for doc_id in range(300)
    ]
    packed = packing.pack_pieces(
        packing.split_into_pieces(documents(spark, rows), vocabulary, 64, 2), 64
    )
    packed_rows = packed.collect()
    assert sorted(row[:5] for row in packed_rows) == get_expected_chunks(
        texts_by_id(rows), ids_of, 64
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert {
        seq_id: row.length for seq_id, row in sequences.items()
    } == assert_contiguous_packing(packed_rows, 64)
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_packing_breaks_ties_independently_of_partitioning_and_preserves_columns(spark):
    chunks = spark.range(500).selectExpr(
        "id doc_id", "0 piece", "id % 3 + 2 length", "'own' rank", "'old' offset"
    )
    first, second = (
        sorted(packing.pack_pieces(chunks.repartition(n_partitions), 9).collect())
        for n_partitions in (1, 5)
    )
    assert first == second and {row.rank for row in first} == {"own"}
    assert len(assert_contiguous_packing(first, 9)) <= 168


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark, vocabulary):
    assert (
        packing.pack_pieces(
            packing.split_into_pieces(documents(spark, []), vocabulary, 64, 2), 64
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            spark.createDataFrame(
                [(1, 0, 65), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            64,
        )


def test_packing_job_sequence_count_is_near_optimal(
    spark, sample_dir, sample_texts, ids_of
):
    rows = jobs.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*row[:4], crc32(row[4]))
        for row in get_expected_chunks(sample_texts, ids_of, 1024)
    ]
    assert sorted(row[:5] for row in rows) == expected
    sequence_lengths = assert_contiguous_packing(rows, 1024)
    assert len(sequence_lengths) <= 1.005 * math.ceil(sequence_lengths.total() / 1024)
