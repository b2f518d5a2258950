"""Split texts into overlapping segments so that identical windows fall in segments with the same anchor.

A window's *anchor* is its minimizer: the smallest of its n-gram hashes (Roberts et al., 2004). It depends only on
the window's bytes, and adjacent windows usually share it. Each run of such windows forms one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lineweave.llm.batches import find_run_offsets, mix_hash64

MIN_GRAM_LENGTH = 8

_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Segments(NamedTuple):
    """Per-segment arrays of text index (``rows``), start, length, anchor and anchor occurrence count (``uses``)."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    uses: np.ndarray


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Segments:
    """Split the texts delimited by ``offsets`` into segments that cover each window exactly once."""
    if len(data) < window:
        return Segments(*np.empty((len(Segments._fields), 0), np.int64))
    starts, positions, anchors = map(
        np.concatenate, zip(*_iter_minimizer_runs(data, window, gram))
    )
    first_indices = find_run_offsets(positions)[:-1]
    starts, anchors = starts[first_indices], anchors[first_indices]

    # A run is no longer than the gap between two texts' valid windows, so it covers windows of at most one text.
    ends = np.append(starts[1:], len(data) - window + 1)
    rows = np.searchsorted(offsets, ends - 1, "right") - 1
    starts = np.maximum(starts - offsets[rows], 0)
    ends = np.minimum(ends, offsets[rows + 1] - window + 1) - offsets[rows]
    rows, starts, ends, anchors = (
        values[starts < ends] for values in (rows, starts, ends, anchors)
    )

    # Periodic text repeats the same minimizer every few windows, so merge the resulting short runs.
    run_offsets = find_run_offsets(rows, anchors, starts // window)
    first_indices = run_offsets[:-1]
    last_indices = run_offsets[1:] - 1
    lengths = ends[last_indices] - starts[first_indices] + window - 1
    return Segments(
        rows[first_indices],
        starts[first_indices],
        lengths,
        anchors[first_indices].view(np.int64),
        np.diff(run_offsets),
    )


def _iter_minimizer_runs(
    data: np.ndarray, window: int, gram: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start, minimizer position and hash of each run of windows sharing the same leftmost minimizer."""
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_WINDOWS):
        hashes = _hash_grams(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + window - 1], gram
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while shift := min(span, window - gram + 1 - span):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            span = span + shift
        starts = find_run_offsets(minimizers)[:-1]
        positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        yield chunk_start + starts, chunk_start + positions, hashes[positions]


def _hash_grams(data: np.ndarray, gram: int) -> np.ndarray:
    word_hashes = mix_hash64(
        np.ndarray(len(data) - MIN_GRAM_LENGTH + 1, "<u8", data, strides=1).copy()
    )
    hashes = word_hashes[gram - MIN_GRAM_LENGTH :].copy()
    for offset in range(0, gram - MIN_GRAM_LENGTH, MIN_GRAM_LENGTH):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes
