"""Array utilities shared by the jobs' tasks: vectorized word splitting, hashing and packed binary columns."""

import ctypes
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of any characters except ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 64

# Maximum bytes of text per task, processed one block at a time.
TASK_BYTES = 128 << 20

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = 1 << 18
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, so that working arrays stay in the CPU cache."""
    lengths = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release freed memory to the OS when it finishes, where the C library supports it.

    Spark reuses its Python workers, which would otherwise retain their peak memory through all later jobs.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)

    return wrapper


def block_layout(total_bytes: int, block_bytes: int, min_tasks: int) -> tuple[int, int]:
    """Return the block count and task count for ``total_bytes``, with the same number of blocks per task."""
    n_tasks = max(min_tasks, -(-total_bytes // TASK_BYTES))
    return n_tasks * max(1, round(total_bytes / n_tasks / block_bytes)), n_tasks


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return the 0-based index of each element within its run."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_ranges = np.flatnonzero(lengths > 8)
    if long_ranges.size:
        extra_block_counts = (lengths[long_ranges] - 1) // 8
        range_indices = np.repeat(long_ranges, extra_block_counts)
        remaining = lengths[range_indices] - 8 * (
            positions_in_runs(extra_block_counts) + 1
        )
        block_hashes = mix64(
            (
                uint64_view[ends[range_indices] - remaining]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            - remaining.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_ranges] += np.add.reduceat(
            block_hashes, counts_to_bounds(extra_block_counts)[:-1]
        )
    return hashes


class Words:
    """Word offsets for a column of texts. Null texts are treated as empty.

    Attributes:
        data: The UTF-8 bytes of all texts, each followed by a line feed.
        bounds: The start offset of each text in ``data``, followed by the end offset of the last one.
        starts, ends: The start and end offsets of each word in ``data``.
        counts: The number of words in each text.
        owner: The index of the text that contains each word.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        empty = pa.scalar(b"", pa.large_binary())
        line_feed = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        self.data, self.bounds = unpack(terminated, np.uint8)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, one run per row. Spark transfers binary far faster than arrays."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of values and its row offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
