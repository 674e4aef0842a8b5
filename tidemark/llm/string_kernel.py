"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002), with an SVM solver."""

from itertools import combinations, pairwise

import numpy as np

from tidemark.llm.tasks import indices_within_segments, run_bounds

# Length of the character subsequences used to compare words.
ORDER = 3

_SUBSEQUENCES_PER_BATCH = 1 << 17
_WORDS_PER_BATCH = 256

# Each subsequence is packed into one integer: character hash in the high bits, gap count in the low.
_GAP_BITS = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 20
_PREFILTER_SHIFT = 64 - _GAP_BITS - _PREFILTER_BITS

_DENSE_FEATURES = 512
_HESSIAN_BLOCKS = 16


class _LandmarkIndex:
    """Index of sparse landmark vectors, given in COO format as row ids, features and values.

    The most frequent features are multiplied as a dense matrix. The long tail of rare features uses
    an inverted index from feature to landmarks.
    """

    def __init__(
        self,
        row_ids: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        num_rows: int,
    ) -> None:
        self._known, inverse, counts = np.unique(
            features, return_inverse=True, return_counts=True
        )
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._known >> _PREFILTER_SHIFT] = True
        self._ranks = np.argsort(np.argsort(-counts, stable=True))
        ranks = self._ranks[inverse]
        is_dense = ranks < _DENSE_FEATURES
        self._dense = np.zeros((_DENSE_FEATURES, num_rows))
        self._dense[ranks[is_dense], row_ids[is_dense]] = values[is_dense]
        order = np.argsort(ranks, stable=True)
        self._owners = row_ids[order]
        self._values = values[order]
        self._starts = run_bounds(ranks[order])

    def inner_products(
        self,
        row_ids: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        num_rows: int,
    ) -> np.ndarray:
        """Compute the inner products of ``num_rows`` sparse vectors with every landmark vector."""
        candidates = np.flatnonzero(self._sieve[features >> _PREFILTER_SHIFT])
        positions = np.searchsorted(self._known[:-1], features[candidates])
        is_match = self._known[positions] == features[candidates]
        matches = candidates[is_match]
        ranks = self._ranks[positions[is_match]]
        row_ids = row_ids[matches]
        values = values[matches]
        dense = np.zeros((num_rows, _DENSE_FEATURES + 1))
        dense[row_ids, np.minimum(ranks, _DENSE_FEATURES)] = values
        products = dense[:, :-1] @ self._dense

        rare = np.flatnonzero(ranks >= _DENSE_FEATURES)
        starts = self._starts[ranks[rare]]
        counts = self._starts[ranks[rare] + 1] - starts
        postings = np.repeat(starts, counts) + indices_within_segments(counts)
        flat_indices = (
            np.repeat(row_ids[rare] * products.shape[1], counts)
            + self._owners[postings]
        )
        terms = np.repeat(values[rare], counts) * self._values[postings]
        np.add.at(products.reshape(-1), flat_indices, terms)
        return products


class SubsequenceKernel:
    """String kernel that scores a word's similarity to each landmark word, from 0 to 1.

    Similarity is based on shared subsequences, whose weights are multiplied by ``decay`` for every
    skipped character. Inserting a character therefore preserves all subsequences and only
    downweights some. The cosine similarity of the weight vectors is raised to ``degree``, which is
    still a valid kernel and suppresses coincidental matches.
    """

    def __init__(self, landmarks: list[str], decay: float, degree: int) -> None:
        self.landmarks = landmarks
        self._decays = decay ** np.arange(1 << _GAP_BITS)
        self._degree = degree
        batches = [
            (rows[local_ids], *rest)
            for rows, local_ids, *rest in self._features(landmarks)
        ]
        self._index = _LandmarkIndex(
            *map(np.concatenate, zip(*batches)), len(landmarks)
        )

    def project(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the word-to-landmark similarity matrix by ``weights``."""
        result = np.zeros((len(words), *weights.shape[1:]))
        for rows, *vectors in self._features(words):
            cosines = self._index.inner_products(*vectors, len(rows))
            similarities = cosines.copy()
            for _ in range(self._degree - 1):
                similarities *= cosines
            result[rows] = similarities @ weights
        return result

    def whitening(self) -> np.ndarray:
        """Return the Nyström whitening matrix, which maps landmark similarities to features."""
        gram = self.project(self.landmarks, np.eye(len(self.landmarks)))
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _features(self, words: list[str]):
        """Yield the row indices and COO-format unit vectors of each batch of equal-length words."""
        lengths = np.fromiter(map(len, words), int, len(words))
        by_length = np.argsort(lengths, stable=True)[np.count_nonzero(lengths == 0) :]
        for group_start, group_end in pairwise(run_bounds(lengths[by_length])):
            # Pad each side with a space so that subsequences capture word boundaries.
            padded_length = lengths[by_length[group_start]] + 2
            positions = np.array(list(combinations(range(padded_length), ORDER))).T
            gaps = (positions[-1] - positions[0] - (ORDER - 1)).astype(np.uint64)
            batch_size = np.clip(
                _SUBSEQUENCES_PER_BATCH // len(gaps), 1, _WORDS_PER_BATCH
            )
            for start in range(group_start, group_end, batch_size):
                rows = by_length[start : min(start + batch_size, group_end)]
                text = "".join([f" {words[row]} " for row in rows.tolist()]).encode(
                    "utf-32-le"
                )
                chars = (
                    np.frombuffer(text, np.uint32)
                    .reshape(-1, padded_length)
                    .astype(np.uint64)
                )
                yield rows, *self._unit_vectors(chars, positions, gaps)

    def _unit_vectors(
        self, chars: np.ndarray, positions: np.ndarray, gaps: np.ndarray
    ) -> tuple:
        codes = np.zeros((len(chars), len(gaps)), np.uint64)
        for char_indices in positions:
            chars = chars * _HASH_MULTIPLIER
            codes += (chars >> _GAP_BITS << _GAP_BITS).take(char_indices, axis=1)
        codes |= gaps
        codes.sort(axis=1)
        features = codes >> _GAP_BITS
        is_run_start = np.ones(codes.shape, bool)
        is_run_start[:, 1:] = features[:, 1:] != features[:, :-1]
        starts = np.flatnonzero(is_run_start)
        gap_counts = codes.ravel().astype(np.uint8) & (len(self._decays) - 1)
        weights = np.bincount(
            np.cumsum(is_run_start) - 1, self._decays.take(gap_counts)
        )
        row_ids = starts // len(gaps)
        weights /= np.sqrt(np.bincount(row_ids, weights * weights))[row_ids]
        return row_ids, features.ravel()[starts], weights


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method and return its weights and bias.

    ``labels`` must be -1 or 1.
    """
    l2_penalty = np.append(np.ones(features.shape[1]), 1e-6)
    weights = np.zeros(len(l2_penalty))

    def hinge_losses(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ candidate[:-1] + candidate[-1]), 0)

    def loss(candidate: np.ndarray) -> float:
        return l2_penalty @ candidate**2 + costs @ hinge_losses(candidate) ** 2

    for _ in range(50):
        hessian = np.diag(l2_penalty)
        rhs = np.zeros(len(l2_penalty))
        for rows in np.array_split(
            np.flatnonzero(hinge_losses(weights)), _HESSIAN_BLOCKS
        ):
            scales = np.sqrt(costs[rows])
            weighted = np.column_stack([features[rows] * scales[:, None], scales])
            hessian += weighted.T @ weighted
            rhs += (scales * labels[rows]) @ weighted
        step = np.linalg.solve(hessian, rhs) - weights
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(best_weights) >= loss(weights) * (1 - 1e-6):
            break
        weights = best_weights
    return weights[:-1], float(weights[-1])


def fit_sigmoid(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling on weighted samples and return the logistic weights, with the bias last."""
    features = np.column_stack([features, np.ones(len(features))])
    l2_penalty = np.append(np.full(features.shape[1] - 1, 0.5), 1e-3)
    weights = np.zeros(features.shape[1])
    # An upper bound on the Hessian keeps every step stable, even when the classes are separable.
    inv_hessian = np.linalg.inv(
        (features.T * sample_weights) @ features / 4 + np.diag(l2_penalty)
    )
    for _ in range(2000):
        errors = sample_weights * (sigmoid(features @ weights) - labels)
        weights -= inv_hessian @ (features.T @ errors + l2_penalty * weights)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2
