import os
import re
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineweave.llm import collection_bwt, jobs, minimizers, repeats
from lineweave.llm.batches import flatten_bytes
from lineweave.llm.repeats import RepeatSearchConfig
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    perturb_text,
    texts_by_id,
)

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def brute_force_repeats(texts: dict[int, str], window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, is_repeat in zip(data, mask) if not is_repeat),
            )
        )
    return rows


@settings(max_examples=40, deadline=None, database=None)
@given(
    strings=BYTE_STRINGS_STRATEGY,
    limit=st.sampled_from([3, 254, 255]),
    chunk=st.sampled_from([7, 1000]),
)
def test_builds_sorted_suffix_array_and_lcp_array(
    tmp_path_factory, strings, limit, chunk
):
    spill_dir, (data, offsets) = tmp_path_factory.mktemp("tapes"), flatten_bytes(
        pa.array(strings)
    )
    with patch.object(collection_bwt, "_CHUNK_CELLS", chunk):
        suffix_array, lcp = collection_bwt.build_suffix_array(
            data, offsets, limit, f"file:{spill_dir}", buffer_bytes=20
        )
    suffixes = [data[pos : offsets[offsets > pos][0]].tobytes() for pos in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and suffixes == sorted(
        suffixes
    )
    assert list(lcp) == [
        min(limit, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert not list(spill_dir.iterdir())


@pytest.mark.parametrize("scheme, n_files", [("file:", 1), ("unknown://host", 0)])
def test_large_buffer_spills_to_one_file_if_directory_is_accessible(
    tmp_path, scheme, n_files
):
    buffer = collection_bwt.SpillableBuffer(
        np.dtype(np.uint16), f"{scheme}{tmp_path}", 10
    )
    values = np.arange(9, dtype=np.uint16)
    buffer.replace([values], 9)
    buffer.replace((chunk + 1 for chunk in buffer.chunks()), 9)
    assert len(list(tmp_path.iterdir())) == n_files and list(
        next(buffer.chunks())
    ) == list(values + 1)


@settings(max_examples=200, deadline=None, database=None)
@given(strings=BYTE_STRINGS_STRATEGY, gram=st.integers(8, 12))
def test_segments_cover_each_window_once_and_duplicates_share_a_repeated_anchor(
    strings, gram
):
    strings += [b"", strings[0][3:] + strings[-1]]
    with patch.object(minimizers, "_CHUNK_WINDOWS", 17):
        segments = minimizers.split_segments(
            *flatten_bytes(pa.array(strings)), 12, gram
        )
    positions, anchors = [], {}
    for row, start, length, anchor, _ in zip(*segments):
        for pos in range(start, start + length - 11):
            positions.append((row, pos))
            if (window := strings[row][pos : pos + 12]) in anchors:
                assert (
                    anchors[window] == anchor
                    and segments.uses[segments.anchors == anchor].sum() > 1
                )
            anchors[window] = anchor
    assert positions == [
        (row, pos)
        for row, string in enumerate(strings)
        for pos in range(len(string) - 11)
    ]


@pytest.mark.parametrize(
    "search",
    [RepeatSearchConfig(), RepeatSearchConfig(30, group_segments=12, buffer_bytes=0)],
    ids=["usual", "tiny"],
)
def test_removed_bytes_match_brute_force(spark, search):
    passage = prose(1, 80)
    line = "a line of sixty bytes or so that many documents have in common"
    texts = [
        f"{prose(seed, 20)} {passage[seed:]} {prose(-seed, 9)}"
        for seed in range(10, 40)
    ] + [passage] * 30
    texts += [perturb_text(passage, seed, 2) for seed in range(20)]
    texts += [
        f"{prose(seed % 9 + 50, 4)} {line} {prose(seed % 7 + 60, 4)}"
        for seed in range(70)
    ]
    digits = "".join(map(str, range(200)))
    texts += ["a" * 100, "b" * 101, "xyz" * 900]
    texts += [digits[:150], digits[150:], digits[100:200], digits[:99], digits[1:101]]
    rows = EDGE_CASE_ROWS + [(i * 37 % 1009, text) for i, text in enumerate(texts)]
    result = repeats.get_retained_bytes(documents(spark, rows), search)
    assert sorted(result.collect()) == brute_force_repeats(
        texts_by_id(rows), search.window
    )


def test_span_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    # The characters on each side of the repeated span differ, but share the UTF-8 byte adjacent to it.
    docs = documents(spark, [(1, "é0123456789ä"), (2, "©0123456789ö!"), (3, None)])
    result = repeats.remove_repeated_spans(docs, RepeatSearchConfig(10))
    assert result.columns == docs.columns
    assert sorted(row[:2] for row in result.collect()) == [
        (1, "é0123456789ä"),
        (2, "©!"),
        (3, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.get_retained_bytes(documents(spark, [])).collect() == []


def test_repeated_passages_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in brute_force_repeats(sample_texts, 100)
    ]
    assert sorted(jobs.repeated_passages(spark, sample_dir).collect()) == expected
