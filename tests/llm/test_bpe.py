import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineweave.llm import bpe, jobs
from lineweave.llm import vocabulary as vocabulary_module
from lineweave.llm.vocabulary import TextEncoder, Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, pack_ids, documents, prose, texts_by_id

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎   　.,!'sa1é。ß",
    "'ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=2), max_size=20
).map("".join)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, ids_of, texts):
    ids, offsets = TextEncoder(vocabulary).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_cache_eviction_does_not_change_token_ids(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(vocabulary_module, "_CACHE_BYTES", 500)
    encoder = TextEncoder(vocabulary)
    for text in (prose(seed, 200) for seed in range(4)):
        assert encoder.encode(pa.array([text]), end_id=2)[0].tolist() == [
            *ids_of(text),
            2,
        ]


@pytest.mark.parametrize("broadcast_words", [0, 200])
def test_edge_case_documents_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, ids_of, broadcast_words
):
    texts = texts_by_id(EDGE_CASE_ROWS)
    encoded = bpe.encode(documents(spark, EDGE_CASE_ROWS), vocabulary, broadcast_words)
    assert sorted(encoded.collect()) == [
        (doc_id, ids_of(text)) for doc_id, text in texts.items()
    ]
    assert sorted(bpe.decode(encoded, vocabulary).collect()) == list(texts.items())


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary, ids_of):
    table = bpe.build_word_table(
        documents(spark, [(1, "to be or not to be."), (2, "to be")]), vocabulary
    )
    counts = {"to": 2, " be": 3, " or": 1, " not": 1, " to": 1, ".": 1}
    assert sorted(table.collect()) == sorted(
        (word, count, ids_of(word)) for word, count in counts.items()
    )


def test_decoding_edge_case_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer, ids_of
):
    truncated_utf8_ids = [*ids_of("😀")[:-1], 64]
    rows = [
        (1, None),
        (2, []),
        (3, [64, None, 999_999, 65]),
        (4, truncated_utf8_ids),
        (4, truncated_utf8_ids),
        (None, [50256]),
    ]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1),
        vocabulary,
    )
    lossy_text = tokenizer.decode(truncated_utf8_ids)
    assert decoded.collect() == [
        (1, ""),
        (2, ""),
        (3, "ab"),
        (4, lossy_text),
        (4, lossy_text),
        (None, "<|endoftext|>"),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_round_trip_job_hashes_token_ids_and_text(
    spark, sample_dir, sample_texts, ids_of
):
    expected = [
        (
            doc_id,
            len(ids := ids_of(text)),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_texts.items()
    ]
    assert sorted(jobs.bpe_round_trip(spark, sample_dir).collect()) == sorted(expected)
