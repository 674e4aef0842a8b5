"""Iterative per-table and per-schema algorithms that SQL cannot express in linear time.

Spark does the grouping; these functions run inside its tasks on inputs bounded by the date range.
Comparisons use integer arithmetic, so ties are exact regardless of how large the counts are.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def iter_smoothed_levels(
    counts: list[int], weight: float, limit: float
) -> Iterator[float | None]:
    """Yield the exponentially smoothed level before each count.

    Each count is clamped to within a factor of ``limit`` of the level before smoothing.
    """
    level = None
    for count in counts:
        yield level
        if level is None or level <= 0:
            level = float(count)
        else:
            level = (1 - weight) * level + weight * min(
                max(count, level / limit), level * limit
            )


def clip_outliers(
    counts: list[int], max_stddevs: int
) -> tuple[int, int, float, float | None]:
    """Sigma-clip until convergence and return (number retained, iterations, mean, stddev)."""
    iterations = 0
    while True:
        n, total = len(counts), sum(counts)
        scaled_sse = n * sum(count * count for count in counts) - total * total
        if n == 1:
            return n, iterations, total / n, None
        # |count - mean| <= max_stddevs * stddev, with both sides multiplied by n.
        threshold = math.isqrt(max_stddevs * max_stddevs * n * scaled_sse // (n - 1))
        inliers = [count for count in counts if abs(n * count - total) <= threshold]
        if len(inliers) == n:
            return n, iterations, total / n, math.sqrt(scaled_sse / (n * (n - 1)))
        counts, iterations = inliers, iterations + 1


def segment_by_level(
    counts: list[int], min_segment_days: int
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, length, mean) per segment, splitting while squared error more than halves."""
    prefix_sums = list(accumulate(counts, initial=0))
    prefix_squares = list(accumulate((count * count for count in counts), initial=0))
    pending_segments = [(0, len(counts))]
    while pending_segments:
        start, n = pending_segments.pop()
        total = prefix_sums[start + n] - prefix_sums[start]
        scaled_sse = (
            n * (prefix_squares[start + n] - prefix_squares[start]) - total * total
        )
        # The squared error is scaled_sse / n; a split after k days removes gain / (n * weight).
        best_split, best_gain, best_weight = 0, 0, 1
        for k in range(min_segment_days, n - min_segment_days + 1):
            gain = (n * (prefix_sums[start + k] - prefix_sums[start]) - k * total) ** 2
            weight = k * (n - k)
            if gain * best_weight > best_gain * weight:
                best_split = k
                best_gain = gain
                best_weight = weight
        if 2 * best_gain > scaled_sse * best_weight:
            pending_segments += [
                (start + best_split, n - best_split),
                (start, best_split),
            ]
        else:
            yield start, n, total / n


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each day to the earliest day in its connected component, using union-find."""
    parent: dict[int, int] = {}

    def find_root(day: int) -> int:
        while parent.setdefault(day, day) != day:
            parent[day] = parent[parent[day]]
            day = parent[day]
        return day

    for src, dst in edges:
        earlier_root, later_root = sorted((find_root(src), find_root(dst)))
        parent[later_root] = earlier_root
    return {day: find_root(day) for day in parent}
