"""Executor-side helpers for working with Arrow string and list columns as flat NumPy arrays with offsets."""

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def frugal(task: Callable[..., Batches]) -> Callable[..., Batches]:
    """Decorate a task to release unused Arrow memory on completion, since its worker stays alive alongside others."""

    @wraps(task)
    def wrapper(*args: object) -> Batches:
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous ranges to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's range index and position within that range, given the sizes of contiguous ranges."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) - sizes_to_offsets(sizes)[range_indices],
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named numeric or boolean columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying the data. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by a numeric ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash finalizer to unsigned 64-bit values so that all output bits are well distributed."""
    # The multipliers come from the SplitMix64 generator.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
