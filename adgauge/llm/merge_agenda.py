"""Rank-ordered symbol merging for byte-pair encoding (BPE).

Every adjacent pair that forms a vocabulary piece is a merge candidate. Each step merges the best-ranked
candidate, choosing the leftmost on ties, and adds the two resulting adjacent pairs as candidates.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from adgauge.llm.text import sizes_to_offsets, row_sums

NO_MERGE = np.iinfo(np.int32).max
# Maximum segment length of each bucket. A bucket's segments are padded into one matrix for vectorised merging.
MATRIX_WIDTHS = (4, 8, 12, 16, 24, 48)


class MergeRules:
    """A BPE merge table. ``merges`` maps each symbol pair to (merged symbol, rank); rank 0 has top priority."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        # The last entry is a sentinel for unknown pairs, whose lookup returns index -1.
        self._merged, self._ranks = np.array(
            [*merges.values(), (-1, NO_MERGE)], np.int32
        ).T.copy()

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each row of a ragged array until no mergeable pairs remain."""
        symbols = symbols.astype(np.int64)
        sizes = np.diff(offsets)
        for prev_width, width in zip((1, *MATRIX_WIDTHS), MATRIX_WIDTHS):
            rows = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            valid_mask = np.arange(width + 1) < sizes[rows, None]
            flat_indices = (offsets[rows, None] + np.arange(width + 1))[valid_mask]
            matrix = np.full(valid_mask.shape, -1)
            matrix[valid_mask] = symbols[flat_indices]
            symbols[flat_indices] = self._merge_matrix(matrix)[valid_mask]
        for row in np.flatnonzero(sizes > MATRIX_WIDTHS[-1]):
            segment = slice(offsets[row], offsets[row + 1])
            symbols[segment] = self._merge_long(symbols[segment])
        return symbols[symbols >= 0], sizes_to_offsets(
            row_sums(symbols >= 0, offsets, np.int64)
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer((left << 32 | right).ravel()).reshape(left.shape)

    def _merge_matrix(self, symbols: np.ndarray) -> np.ndarray:
        """Apply one merge per row in each iteration. Rows end in -1, and removed symbols are set to -1."""
        n_rows, width = symbols.shape
        prev_links = np.tile(np.arange(-1, width - 1, dtype=np.int8), (n_rows, 1))
        next_links = prev_links + 2
        rule_ids = self._find(symbols, np.roll(symbols, -1, axis=1))
        ranks = self._ranks[rule_ids]
        rows = np.arange(n_rows)
        while len(rows):
            best_pos = ranks[rows].argmin(axis=1)
            can_merge = ranks[rows, best_pos] < NO_MERGE
            rows, pos = rows[can_merge], best_pos[can_merge]
            prev_pos = prev_links[rows, pos]
            removed_pos = next_links[rows, pos]
            next_pos = next_links[rows, removed_pos]
            symbols[rows, pos], symbols[rows, removed_pos] = (
                self._merged[rule_ids[rows, pos]],
                -1,
            )
            next_links[rows, pos], prev_links[rows, next_pos] = next_pos, pos
            ranks[rows, removed_pos] = NO_MERGE
            for left, right in ((prev_pos, pos), (pos, next_pos)):
                rule_ids[rows, left] = new_rule_ids = self._find(
                    symbols[rows, left], symbols[rows, right]
                )
                ranks[rows, left] = self._ranks[new_rule_ids]
        return symbols

    def _merge_long(self, segment: np.ndarray) -> list[int]:
        """Apply merges to one long segment using a min-heap of candidates. Stale entries are skipped when popped."""
        symbols = [*segment.tolist(), -1]
        prev_links = list(range(-1, len(segment)))
        next_links = list(range(1, len(segment) + 2))
        heap = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (pair := symbols[pos] << 32 | symbols[next_links[pos]])
                in self._pairs
            ):
                rule_id = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (int(self._ranks[rule_id]), pos, pair, int(self._merged[rule_id])),
                )

        for pos in range(len(segment)):
            push_candidate(pos)
        while heap:
            _, pos, pair, merged = heapq.heappop(heap)
            removed_pos = next_links[pos]
            if symbols[pos] << 32 | symbols[removed_pos] == pair:
                symbols[pos], symbols[removed_pos] = merged, -1
                next_links[pos], prev_links[next_links[removed_pos]] = (
                    next_links[removed_pos],
                    pos,
                )
                push_candidate(prev_links[pos])
                push_candidate(pos)
        return symbols[:-1]
