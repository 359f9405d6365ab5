"""NumPy and Arrow helpers for executor-side processing.

Ragged data is stored as a flat array plus *offsets*: segment i spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
# Per-row overhead added to the text size, so that blocks of very short texts are also bounded.
ROW_OVERHEAD_BYTES = 64
ROWS_PER_BATCH = 512
CACHE_BLOCK_ROWS = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty = np.flatnonzero(np.diff(offsets))
    sums[nonempty] = np.add.reduceat(values, offsets[nonempty])
    return sums


def scatter_add_rows(
    totals: np.ndarray, targets: np.ndarray, rows: np.ndarray, row_indices: np.ndarray
) -> None:
    """Compute ``np.add.at(totals, targets, rows[row_indices])``, optimized for wide rows.

    Targets with the same row count are summed together in a vectorized tree reduction, using
    blocks small enough to fit in the CPU cache.
    """
    index_bits = len(rows).bit_length()
    packed_pairs = np.sort(targets.astype(np.int64) << index_bits | row_indices)
    targets = packed_pairs >> index_bits
    row_indices = packed_pairs & (1 << index_bits) - 1
    offsets = run_offsets(targets)
    counts = np.diff(offsets)
    count_order = np.argsort(counts)
    ones = np.ones(CACHE_BLOCK_ROWS, rows.dtype)
    for begin, end in pairwise(run_offsets(counts[count_order]).tolist()):
        starts = offsets[count_order[begin:end]]
        count = int(counts[count_order[begin]])
        group_targets = targets[starts]
        group_indices = row_indices[starts + np.arange(count)[:, None]]
        step = max(1, CACHE_BLOCK_ROWS // count)
        for i in range(0, len(group_targets), step):
            block_targets = group_targets[i : i + step]
            sums = totals.take(block_targets, axis=0)
            for j in range(0, count, CACHE_BLOCK_ROWS):
                block = rows.take(
                    group_indices[j : j + CACHE_BLOCK_ROWS, i : i + step], axis=0
                )
                sums += (
                    ones[: len(block)]
                    .dot(block.reshape(len(block), -1))
                    .reshape(sums.shape)
                )
            totals[block_targets] = sums


def first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each value."""
    return ~pd.Series(values, copy=False).duplicated().to_numpy()


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs."""
    codes, _ = pd.factorize(values)
    return np.bincount(codes)[codes]


def to_byte_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from data and offsets. Inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert ragged data to an Arrow list column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def read_integers(
    data: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Read little-endian integers of up to eight bytes at the given byte offsets."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & LOW_BYTE_MASKS[np.minimum(widths, 8)]


def pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ragged unsigned integers into a binary column at the byte width of the largest value."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return to_binary_column(value_bytes[:, :width], offsets * width)


def unpack_integers(column: pa.ChunkedArray, counts: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`pack_integers`, given the number of integers in each row."""
    data, offsets = to_byte_buffers(column)
    widths = np.repeat(np.diff(offsets) // counts, counts)
    return read_integers(data, lengths_to_offsets(widths)[:-1], widths)


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a text column into row slices of about ``max_bytes``, keeping each text intact."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    boundaries = run_offsets(lengths_to_offsets(row_sizes)[:-1] // max_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``max_bytes`` of text to bound task memory usage."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[text_col], max_bytes):
            yield batch[row_slice]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of record batches as dicts, converting ``ROWS_PER_BATCH`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch[start : start + ROWS_PER_BATCH].to_pylist()


def iter_row_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[dict]]]:
    """Group rows by ``key``. The batches must already be sorted by that column."""
    return groupby(iter_rows(batches), itemgetter(key))


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert dicts to Arrow record batches. Inverse of :func:`iter_rows`."""
    for chunk in batched(rows, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)
