"""Executor-side text utilities: split Arrow batches into bounded blocks and expose bytes and words as NumPy arrays.

A ragged array is a flat array with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4000
# SplitMix64 multipliers and increment.
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB
GOLDEN = 0x9E3779B97F4A7C15


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``BLOCK_ROWS`` rows and ``max_bytes`` of ``text``. A longer text gets its own block."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop_by_size = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            )
            stop = min(max(stop_by_size, start + 1), start + BLOCK_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of non-null ``texts`` as a zero-copy ragged array."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array without copying the values."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_ragged_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a ragged array. Null lists become empty rows."""
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return values, sizes_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def lookup_indices(
    table: pa.Array | pa.ChunkedArray, unique_values: pa.Array
) -> np.ndarray:
    """Return the index of each of ``unique_values`` in a much larger ``table``, or -1 if not found."""
    indices = np.full(len(unique_values) + 1, -1)
    # Building the hash table on the smaller side is several times faster.
    indices[pc.index_in(table, unique_values).fill_null(-1).to_numpy()] = np.arange(
        len(table)
    )
    return indices[:-1]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_rows(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(MIX_B)
    return values ^ (values >> 31)


def sliding_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, or tab through carriage return)."""
    return (data == 0x20) | is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive ASCII character range."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


class Words(NamedTuple):
    """The whitespace-delimited tokens of a block. ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` on whitespace."""
        data, text_offsets = to_utf8_bytes(texts)
        non_space = np.pad(~is_space(data), 1)
        mid_word = non_space[:-1] & non_space[1:]
        mid_word[text_offsets] = False
        starts = np.flatnonzero(non_space[1:] & ~mid_word)
        ends = np.flatnonzero(non_space[:-1] & ~mid_word)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[~is_space(self.data)], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        chunk_offsets = sizes_to_offsets((self.ends - self.starts + 7) // 8)
        word_ids = offsets_to_row_ids(chunk_offsets)
        chunk_indices = positions_within_rows(chunk_offsets)
        chunk_starts = self.starts[word_ids] + 8 * chunk_indices
        remaining_bytes = (self.ends[word_ids] - chunk_starts).astype(np.uint64)
        chunks = sliding_byte_windows(self.data)[chunk_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return row_sums(
            mix_hash64(chunks + remaining_bytes * np.uint64(GOLDEN)),
            chunk_offsets,
            np.uint64,
        )
