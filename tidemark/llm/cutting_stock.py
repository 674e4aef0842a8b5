"""Solve the cutting-stock problem on a histogram of lengths (Gilmore and Gomory, 1961).

Runtime depends on the bin capacity and the number of size classes, not on the number of items.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-7

# Stop once the bin count is within this relative gap of the lower bound.
_OPTIMALITY_GAP = 1e-3


class CuttingPlan(NamedTuple):
    """Patterns (rows of item counts per size class), bin counts per pattern, and unmet demand."""

    patterns: np.ndarray
    bins: np.ndarray
    left_over: np.ndarray


def size_classes(
    histogram: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``max_classes`` ascending sizes to round lengths up to, and their item counts.

    Repeatedly merges a class into the next larger one, choosing the merge that adds least padding.
    """
    sizes = np.flatnonzero(histogram)
    demand = histogram[sizes]
    while len(sizes) > max_classes:
        merge_index = np.argmin(demand[:-1] * np.diff(sizes))
        demand[merge_index + 1] += demand[merge_index]
        sizes = np.delete(sizes, merge_index)
        demand = np.delete(demand, merge_index)
    return sizes, demand


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional bin counts that meet the demand with the fewest bins.

    Solves the LP relaxation by the revised simplex method with delayed column generation: the basis
    gives each size a dual price, and a knapsack subproblem finds patterns worth more than one bin.
    """
    patterns = np.diag(capacity // sizes)
    # Perturb the demand by small, distinct amounts to avoid stalling on degenerate pivots.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    lower_bound = sizes @ perturbed_demand / capacity
    while True:
        inverse = np.linalg.inv(patterns)
        bin_counts = np.maximum(perturbed_demand @ inverse, 0)
        prices = inverse.sum(axis=1)
        candidates = _best_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (candidates @ prices).max())
        if bin_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            return patterns, bin_counts
        _pivot_into_basis(patterns, bin_counts, candidates, candidates @ inverse)


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, min_fill: float
) -> CuttingPlan:
    """Round the LP solution to whole bins, using patterns with a fill ratio of ``min_fill`` or more.

    Counts are rounded down, then incremented by descending fractional part while items remain.
    """
    patterns, lp_counts = solve_relaxation(sizes, demand, capacity)
    meets_min_fill = patterns @ sizes >= min_fill * capacity
    patterns, lp_counts = patterns[meets_min_fill], lp_counts[meets_min_fill]
    bin_counts = np.zeros(len(patterns), np.int64)
    remaining = demand.copy()
    requests = [
        *enumerate(lp_counts),
        *((index, 1) for index in np.argsort(-(lp_counts % 1))),
    ]
    for index, requested in requests:
        in_pattern = patterns[index] > 0
        allocated = min(
            int(requested), (remaining[in_pattern] // patterns[index, in_pattern]).min()
        )
        bin_counts[index] += allocated
        remaining -= allocated * patterns[index]
    return CuttingPlan(patterns[bin_counts > 0], bin_counts[bin_counts > 0], remaining)


def _pivot_into_basis(
    patterns: np.ndarray,
    bin_counts: np.ndarray,
    candidates: np.ndarray,
    edges: np.ndarray,
) -> None:
    """Pivot candidate patterns into the basis, steepest edge first, until the gains become small.

    Each row of ``edges`` holds the bins of each basis pattern replaced by one bin of a candidate.
    """
    min_slope = None
    while True:
        slopes = (edges.sum(axis=1) - 1) / np.sqrt(
            1 + np.einsum("ij,ij->i", edges, edges)
        )
        entering = slopes.argmax()
        min_slope = min_slope or slopes[entering] / 10
        if slopes[entering] <= min_slope:
            return
        edge = edges[entering].copy()
        ratios = np.where(
            edge > _EPSILON, bin_counts / np.maximum(edge, _EPSILON), np.inf
        )
        leaving = ratios.argmin()
        multipliers = edges[:, leaving] / edge[leaving]
        edges -= np.outer(multipliers, edge)
        edges[:, leaving] = multipliers
        bin_counts = np.maximum(bin_counts - ratios[leaving] * edge, 0)
        bin_counts[leaving], patterns[leaving] = ratios[leaving], candidates[entering]


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the best pattern that contains it."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        while price > 0 and size <= capacity:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(sizes), dtype=np.int64)
    rows = np.arange(len(sizes))
    free_space = capacity - sizes
    while (can_improve := best_value[free_space] > 0).any():
        rows = rows[can_improve]
        free_space = free_space[can_improve]
        residual = free_space[:, None] - sizes
        fits = (residual >= 0) & (prices > 0)
        chosen = np.where(
            fits, best_value[np.maximum(residual, 0)] + prices, -np.inf
        ).argmax(axis=1)
        patterns[rows, chosen] += 1
        free_space = free_space - sizes[chosen]
    return patterns
