"""Build the suffix array and longest common prefix (LCP) array of a collection of short strings, column by column.

Implements the BCR algorithm of Bauer, Cox and Rosone (2013) with the LCP extension of Cox, Garofalo,
Rosone and Sciortino (2016). Each iteration extends every string's longest suffix by one symbol and inserts
the new suffixes in sorted order. Only one packed *cell* is stored per suffix: the preceding symbol, which is
its entry in the collection's Burrows-Wheeler transform (BWT), and its LCP length with the previous suffix.
Cells are read and written sequentially, one chunk at a time.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

_ALPHABET_SIZE = 256
_CHUNK_CELLS = 1 << 17


class SpillableBuffer:
    """A buffer of cells that is read sequentially and overwritten as a whole.

    Contents larger than ``buffer_bytes`` spill to a file in ``spill_dir``. Smaller contents stay in memory.
    Spilling is disabled if ``spill_dir`` is not set or Arrow can't open its file system.
    """

    def __init__(self, dtype: np.dtype, spill_dir: str | None, buffer_bytes: int):
        self.cell = dtype
        self._buffer_bytes = buffer_bytes
        self._content: pa.Buffer | str = pa.py_buffer(b"")
        try:
            self._files, self._folder = (
                FileSystem.from_uri(spill_dir) if spill_dir else (None, None)
            )
        except (pa.ArrowInvalid, OSError):
            self._files, self._folder = None, None

    def chunks(self) -> Iterator[np.ndarray]:
        content = self._content
        with (
            self._files.open_input_stream(content)
            if isinstance(content, str)
            else pa.BufferReader(content)
        ) as stream:
            while data := stream.read(_CHUNK_CELLS * self.cell.itemsize):
                yield np.frombuffer(data, self.cell)

    def replace(self, chunks: Iterable[np.ndarray], n_cells: int) -> None:
        should_spill = (
            self._files is not None
            and n_cells * self.cell.itemsize > self._buffer_bytes
        )
        path = f"{self._folder}/lineweave-{uuid.uuid4().hex}.tape"
        with (
            self._files.open_output_stream(path)
            if should_spill
            else pa.BufferOutputStream()
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
            self.close()
            self._content = path if should_spill else stream.getvalue()

    def close(self) -> None:
        if isinstance(self._content, str):
            self._files.delete_file(self._content)
        self._content = pa.py_buffer(b"")


def build_suffix_array(
    data: np.ndarray,
    offsets: np.ndarray,
    limit: int,
    spill_dir: str | None = None,
    buffer_bytes: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as positions in ``data``, and the LCP array.

    Strings are delimited by ``offsets``, and suffixes do not cross string boundaries. LCP values are capped
    at ``limit``. For ``spill_dir`` and ``buffer_bytes``, see ``SpillableBuffer``.
    """
    lengths = np.diff(offsets)
    counts = np.zeros(_ALPHABET_SIZE, np.int64)
    # IDs of the active strings, ordered by their longest suffix so far, and the sorted positions of those suffixes.
    string_ids = places = np.empty(0, np.int64)
    with closing(
        SpillableBuffer(
            np.min_scalar_type((limit + 2) * _ALPHABET_SIZE - 1),
            spill_dir,
            buffer_bytes,
        )
    ) as buffer:
        for column in range(lengths.max(), -1, -1):
            # Each string starts from its empty suffix. Shorter ones start later, so all reach column 0 together.
            new_ids = np.flatnonzero(lengths == column)
            n_active, symbols = (
                len(string_ids) + len(new_ids),
                data[offsets[string_ids] + column],
            )
            counts += np.bincount(symbols, minlength=_ALPHABET_SIZE)
            extended, lcp_positions, lcp_values = _extend_suffixes(
                buffer, places, n_active + np.cumsum(counts) - counts, limit
            )
            places = np.concatenate([np.arange(len(string_ids), n_active), extended])
            string_ids = np.concatenate(
                [new_ids, string_ids[np.argsort(symbols, kind="stable")]]
            )
            cells = _insert_cells(
                buffer,
                places,
                data[offsets[string_ids] + column - 1],
                lcp_positions,
                lcp_values,
            )
            buffer.replace(cells, n_active + int(counts.sum()))
        cells = np.concatenate(list(buffer.chunks()))
    return (
        _invert_bwt(cells.astype(np.uint8), places, offsets)[len(lengths) :],
        cells[len(lengths) :] >> 8,
    )


def _extend_suffixes(
    buffer: SpillableBuffer, places: np.ndarray, bucket_offsets: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Extend the suffixes at ``places``; return their new positions and the positions and values of LCP updates.

    An extended suffix sorts directly after the extension of the nearest earlier suffix with the same BWT symbol.
    Their LCP is one more than the minimum LCP over the range between the two original suffixes.
    """
    # For each symbol, 1 + the minimum LCP since its last occurrence, or 0 if it has not occurred yet.
    running_min = np.zeros(_ALPHABET_SIZE, buffer.cell)
    updates = [(places[:0], running_min[:0], np.empty(0, bool))]
    base = 0
    for cells in buffer.chunks():
        symbols = cells.astype(np.uint8)
        extended_lcp = np.append((cells >> 8) + 1, buffer.cell.type(limit))
        order = np.argsort(symbols, kind="stable")
        ends = np.searchsorted(
            symbols, np.arange(_ALPHABET_SIZE, dtype=np.uint8), "right", sorter=order
        )
        starts = np.append(0, ends[:-1])
        present = np.flatnonzero(ends > starts)

        is_new = np.zeros(len(cells), bool)
        is_new[
            places[slice(*np.searchsorted(places, [base, base + len(cells)]))] - base
        ] = True
        is_new = is_new.take(order)
        # Also update each new suffix's successor. A symbol's first occurrence may succeed one in an earlier chunk.
        needs_update = is_new.copy()
        needs_update[1:] |= is_new[:-1]
        needs_update[starts[present]] = True
        ranks = np.flatnonzero(needs_update)
        buckets = symbols[order[ranks]]
        is_first = ranks == starts[buckets]
        lcp_values = _range_minima(
            extended_lcp, np.where(is_first, 0, order[ranks - 1] + 1), order[ranks] + 1
        )
        lcp_values = np.minimum(
            lcp_values, np.where(is_first, running_min[buckets], limit)
        )
        updates.append(
            (
                bucket_offsets[buckets] + ranks - starts[buckets],
                lcp_values,
                is_new[ranks],
            )
        )

        running_min = np.minimum(running_min, extended_lcp.min())
        running_min[present] = np.minimum(
            _range_minima(extended_lcp, order[ends[present] - 1] + 1, len(cells)), limit
        )
        bucket_offsets = bucket_offsets + ends - starts
        base = base + len(cells)

    lcp_positions, lcp_values, is_new = map(np.concatenate, zip(*updates))
    order = np.argsort(lcp_positions, kind="stable")
    lcp_positions = lcp_positions[order]
    return lcp_positions[is_new[order]], lcp_positions, lcp_values[order]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray | int
) -> np.ndarray:
    """Return the minimum of each range, or the value at its start if the range is empty."""
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[::2], bounds[1::2] = starts, ends
    return np.minimum.reduceat(values, bounds)[::2]


def _insert_cells(
    buffer: SpillableBuffer,
    places: np.ndarray,
    symbols: np.ndarray,
    lcp_positions: np.ndarray,
    lcp_values: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the buffer's chunks with new cells inserted at ``places`` and the LCP updates applied."""
    insert_offsets = places - np.arange(len(places))
    n_read = 0
    n_inserted = 0
    chunks = buffer.chunks() if len(lcp_positions) else [np.empty(0, buffer.cell)]
    for chunk in chunks:
        base = n_read + n_inserted
        insert_end = np.searchsorted(insert_offsets, n_read + len(chunk), "right")
        new_indices = places[n_inserted:insert_end] - base
        cells = np.empty(len(chunk) + len(new_indices), buffer.cell)
        is_old = np.ones(len(chunk) + len(new_indices), bool)
        cells[new_indices], is_old[new_indices] = symbols[n_inserted:insert_end], False
        cells[is_old] = chunk
        in_chunk = slice(*np.searchsorted(lcp_positions, [base, base + len(cells)]))
        cells[lcp_positions[in_chunk] - base] = lcp_values[in_chunk] << 8 | cells[
            lcp_positions[in_chunk] - base
        ] & (_ALPHABET_SIZE - 1)
        yield cells
        n_read = n_read + len(chunk)
        n_inserted = insert_end


def _invert_bwt(
    bwt: np.ndarray, primary_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Recover the suffix array by LF-mapping from each empty suffix to its full string at ``primary_indices``."""
    lengths = np.diff(offsets)
    extensible = np.delete(np.arange(len(bwt), dtype=np.int32), primary_indices)
    lf_mapping, suffix_array = np.empty((2, len(bwt)), np.int32)
    lf_mapping[extensible[np.argsort(bwt[extensible], kind="stable")]] = np.arange(
        len(lengths), len(bwt)
    )
    string_ids = np.argsort(-lengths, kind="stable")
    places = np.arange(len(lengths))
    for length in range(1, lengths.max() + 1):
        string_ids = string_ids[lengths[string_ids] >= length]
        places = lf_mapping[places[: len(string_ids)]]
        suffix_array[places] = offsets[string_ids + 1] - length
    return suffix_array
