"""Bin packing by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

The algorithm operates on a histogram of item lengths, so its cost depends on capacity rather than item count.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern: the item ``lengths`` in one bin and the number of ``bins`` that use it."""

    lengths: tuple[int, ...]
    bins: int


def minimum_slack_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each length into bins and return the packing patterns.

    Each bin takes the longest remaining item plus the subset of other items that minimizes slack. A
    pattern stays optimal while enough of its items remain, so all its repeats are allocated at once.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    remaining = +Counter(counts)
    patterns = []
    while remaining:
        longest = max(remaining)
        lengths = (
            longest,
            *find_best_fit_subset(remaining - Counter([longest]), capacity - longest),
        )
        pattern_counts = Counter(lengths)
        num_bins = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        remaining -= Counter(
            {length: count * num_bins for length, count in pattern_counts.items()}
        )
        patterns.append(BinPattern(lengths, num_bins))
    return patterns


def find_best_fit_subset(counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the subset of available lengths with the largest sum not exceeding ``max_sum``.

    Bit ``s`` of ``reachable`` is set if a subset of the items seen so far sums to ``s``. The search runs
    longest first and stops at an exact fit, leaving short items for bins that need them.
    """
    capacity_mask = (2 << max_sum) - 1
    reachable, steps = 1, []
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], max_sum // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> max_sum:
            break

    remaining_sum = reachable.bit_length() - 1
    subset = []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            subset.append(length)
            remaining_sum -= length
    return subset[::-1]
