"""An inverted multi-index of unit vectors (Babenko and Lempitsky, 2012), fitted on a sample."""

import math
from collections.abc import Iterator

import numpy as np

from tidemark.llm.vectors import normalize_rows

_ROWS_PER_BATCH = 1024
_KMEANS_ITERATIONS = 12
_SAMPLE_ROWS_PER_CENTROID = 16
_CALIBRATION_PAIRS = 4096

# Number of sample vectors tried as dense cluster seeds, and the minimum sample vectors per cluster.
_DENSE_CLUSTER_SEEDS = 512
_MIN_DENSE_CLUSTER_SIZE = 16

# Safety margin in radians that protects the triangle inequality bounds from rounding errors.
_MARGIN = 1e-6


class MultiIndex:
    """Assigns each vector to a cell and selects the cells to probe for its near-duplicates.

    Each half of a vector has its own codebook, and each pair of centroids defines a grid cell.
    A vector probes cells in order of distance, up to ``slack`` beyond the distance to its own
    cell. The slack is calibrated to achieve ``target_recall`` for pairs exactly at the similarity
    threshold; recall is higher for closer pairs.

    A grid cannot split a dense cluster of nearly identical vectors, so each such cluster gets a
    dedicated cell, numbered from ``grid_cells``. Its radius is small enough that all members can
    be linked without comparison. Other vectors probe it if and only if they are close enough to
    potentially match a member.
    """

    def __init__(
        self,
        sample: np.ndarray,
        cells: float,
        threshold: float,
        target_recall: float,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        self._angle = math.acos(threshold)
        self._inside_clump = math.cos(max(self._angle / 2 - _MARGIN, 0))
        self._near_clump = math.cos(1.5 * self._angle + _MARGIN)
        self._clumps, grid_sample = self._find_clumps(sample)
        size = max(
            1,
            min(
                math.ceil(math.sqrt(cells)),
                len(grid_sample) // _SAMPLE_ROWS_PER_CENTROID,
            ),
        )
        self._codebooks = [
            _kmeans(half, size, rng) for half in np.array_split(grid_sample, 2, 1)
        ]
        self._size = size
        self.grid_cells = size * size
        self.slack = self._calibrate(grid_sample, target_recall, rng)

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's home cell, followed by the row indices and cells of all probes.

        For two vectors in different cells, only the one in the lower-numbered cell probes the
        other's, so no pair is compared twice.
        """
        probes = list(self._traverse(vectors))
        home_cells = probes[0][1].copy()
        if len(self._clumps):
            similarities = vectors @ self._clumps.T
            in_cluster = similarities.max(axis=1) >= self._inside_clump
            home_cells[in_cluster] = self.grid_cells + similarities[in_cluster].argmax(
                axis=1
            )
            rows, clusters = np.nonzero(similarities >= self._near_clump)
            probes.append((rows, self.grid_cells + clusters))
        rows, cells = map(np.concatenate, zip(*probes))
        should_probe = np.where(
            cells < self.grid_cells, cells >= home_cells[rows], cells > home_cells[rows]
        )
        return home_cells, rows[should_probe], cells[should_probe]

    def _traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence traversal, yielding each active row's next nearest cell per step.

        With both codebooks sorted by distance, the cells visited for each first-half centroid
        form a prefix of the second-half centroids. ``frontier`` holds the length of each prefix.
        """
        distances = self._distances(vectors)
        first_order, second_order = (
            np.argsort(half, axis=1, stable=True) for half in distances
        )
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        limit = first_dists[:, 0] + second_dists[:, 0] + self.slack
        first_dists = first_dists[
            :, : (first_dists + second_dists[:, :1] <= limit[:, None]).sum(axis=1).max()
        ]
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = np.zeros(first_dists.shape, int)
        rows = np.arange(len(vectors))
        while len(rows):
            costs = first_dists[rows] + second_dists[rows[:, None], frontier[rows]]
            within_limit = costs.min(axis=1) <= limit[rows]
            rows = rows[within_limit]
            first_rank = costs[within_limit].argmin(axis=1)
            second_rank = frontier[rows, first_rank]
            yield rows, first_order[rows, first_rank] * self._size + second_order[
                rows, second_rank
            ]
            frontier[rows, first_rank] += 1

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(_centroid_distances, np.array_split(vectors, 2, 1), self._codebooks)
        )

    def _find_clumps(self, sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense cluster centroids and the remaining vectors to fit the grid on."""
        centroids = []
        is_unassigned = np.ones(len(sample), bool)
        for seed in sample[:_DENSE_CLUSTER_SEEDS]:
            is_neighbour = is_unassigned & (sample @ seed >= math.cos(self._angle))
            if is_neighbour.sum() < _MIN_DENSE_CLUSTER_SIZE:
                continue
            centroid = normalize_rows(sample[is_neighbour].mean(axis=0, keepdims=True))[
                0
            ]
            is_member = is_unassigned & (sample @ centroid >= self._inside_clump)
            if is_member.sum() >= _MIN_DENSE_CLUSTER_SIZE:
                centroids.append(centroid)
                is_unassigned &= ~is_member
        return np.array(centroids), (
            sample[is_unassigned] if is_unassigned.any() else sample
        )

    def _calibrate(
        self, sample: np.ndarray, recall: float, rng: np.random.Generator
    ) -> float:
        """Estimate the slack for ``recall`` by rotating sample vectors by the threshold angle."""
        source, target = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
        target = target + rng.normal(scale=1e-6, size=target.shape)
        orthogonal = target - source * (target * source).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-30
        rotated = math.cos(self._angle) * source + math.sin(self._angle) * orthogonal
        required_slack = []
        for source_batch, rotated_batch in zip(
            _split_into_batches(source), _split_into_batches(rotated)
        ):
            required_slack += [
                sum(
                    dists[np.arange(len(dists)), rotated_dists.argmin(axis=1)]
                    - dists.min(axis=1)
                    for dists, rotated_dists in zip(
                        self._distances(source_batch), self._distances(rotated_batch)
                    )
                )
            ]
        return float(np.quantile(np.concatenate(required_slack), recall)) + 1e-9


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))


def _kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _centroid_distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=num_centroids)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
