"""NumPy and Arrow utilities for processing data within a Spark task.

Variable-length rows are stored as flat values plus offsets: row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_to_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Convert ascending row indices to offsets; the inverse of `offsets_to_row_indices`."""
    return np.searchsorted(row_indices, np.arange(n_rows + 1))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order, using sort-based deduplication."""
    values = np.sort(values)
    return values[is_run_start(values)]


def positions_in_run(start_mask: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    positions = np.arange(len(start_mask))
    return positions - np.maximum.accumulate(np.where(start_mask, positions, 0))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals per row; starts and ends must both be ascending."""
    start_mask = is_run_start(row_indices)
    start_mask[1:] |= starts[1:] > ends[:-1]
    return starts[start_mask], ends[np.roll(start_mask, -1)], row_indices[start_mask]


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive spans that exceed `target_size` by at most one row."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // target_size))
    return pairwise([*starts.tolist(), len(sizes)])


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_rows(matrix: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from the rows of a matrix."""
    return pack_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, treating null lists as empty."""
    lengths = np.asarray(pc.list_value_length(column).fill_null(0))
    return np.asarray(pc.list_flatten(column)), lengths_to_offsets(lengths)


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary column as a zero-copy view of `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Build an Arrow binary column from ascending, non-overlapping byte spans."""
    spans_and_gaps = pack_bytes(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))


def unpack_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary column with no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_spans(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Split a text column into row spans of about `SLICE_BYTES` each."""
    return split_by_size(np.asarray(pc.binary_length(texts)), SLICE_BYTES)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `SLICE_BYTES` of `text` each.

    Spark reuses Python workers across tasks, so unused memory is released before and after.
    """
    release_memory()
    for batch in batches:
        for start, stop in iter_text_spans(batch["text"]):
            yield batch[start:stop]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since Arrow and NumPy use separate allocators."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = np.asarray(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
