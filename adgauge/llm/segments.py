"""Tokenization cache that avoids re-encoding repeated text segments.

Subword tokenizers never merge across certain boundaries, such as the start of a word. Splitting there
yields highly repetitive segments, and a text's token ids are the concatenation of its segments' ids.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from adgauge.llm.text import to_binary_array, to_list_array, lookup_indices

ENCODE_BLOCK_BYTES = 3 << 20
CACHE_BYTES = 24 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver and shipped to executors in the task closure.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentCache:
    """Cache of token ids per distinct segment, limited to roughly ``CACHE_BYTES``."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode_fn
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, split_after: np.ndarray
    ) -> pa.ListArray:
        """Return token ids for a ragged array of texts, splitting after byte ``i`` where ``split_after[i]`` is true."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        ids = self._lookup(segments.dictionary).take(segments.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(segment_offsets, text_offsets)],
        )

    def _lookup(self, distinct_segments: pa.Array) -> pa.ListArray:
        if self._segments.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Frequent segments tend to be cached early, so evict the newer half.
            midpoint = len(self._segments) // 2
            self._segments, self._ids = self._segments[:midpoint], self._ids[:midpoint]
        indices = lookup_indices(self._segments, distinct_segments)
        cache_misses = distinct_segments.filter(indices < 0)
        indices[indices < 0] = len(self._segments) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(cache_misses.cast(pa.string()))]
        )
        self._segments = pa.concat_arrays([self._segments, cache_misses])
        return self._ids.take(indices)
