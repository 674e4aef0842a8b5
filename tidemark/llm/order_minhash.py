"""Order MinHash sketches (Marçais et al., 2019) and edit similarity over word shingles."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.alignment import within_edit_distance
from tidemark.llm.tasks import (
    lengths_to_offsets,
    indices_within_segments,
    python_values,
    run_bounds,
)

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UINT64_MAX = np.iinfo(np.uint64).max


class _Shingles(NamedTuple):
    """Flattened shingle hashes for a batch of texts, in text order, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    def labelled(self) -> np.ndarray:
        """Mix each hash with its occurrence index so that repeats within a text are distinct."""
        text_indices = np.repeat(
            np.arange(len(self.offsets) - 1), np.diff(self.offsets)
        )
        order = np.argsort(self.hashes, stable=True)
        occurrence = np.empty(len(order), np.uint64)
        occurrence[order] = indices_within_segments(
            np.diff(run_bounds(self.hashes[order], text_indices[order]))
        )
        return _mix_hash(self.hashes, occurrence)


@dataclass(frozen=True)
class OrderMinHash:
    """Defines the near-duplicate similarity measure and how candidate pairs are generated.

    A text is represented as a sequence of shingles of ``shingle_words`` lowercased words; a shorter
    text is a single shingle. Similarity is ``1 - edit_distance / max_length`` over two such
    sequences. Unlike set similarity, it distinguishes a duplicate from reordered passages.

    Each of the ``sketches`` hash functions selects a text's ``picks`` smallest occurrence-labelled
    shingles and lists them in text order. With the defaults, about 30% of sketches match at a
    similarity of 0.8, giving such pairs a false negative rate of about 1 in 70,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 3
    sketches: int = 32
    seed: int = 0

    @property
    def edit_share(self) -> float:
        """The edits allowed per shingle, plus an epsilon that makes the threshold inclusive."""
        return 1 - self.threshold + 1e-12

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``length`` in shingles and its ``buckets``, one hash per sketch."""
        shingles = self._shingles(texts)
        hashes = shingles.labelled()
        starts = shingles.offsets[:-1]
        lengths = np.diff(shingles.offsets)
        # Store the shingle's position in the low bits of its rank, so min also gives the argmin.
        positions = np.arange(len(hashes), dtype=np.uint64)
        position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        hashes_with_sentinel = np.append(hashes, np.uint64(0))
        multipliers = np.random.SeedSequence(self.seed).generate_state(
            self.sketches, np.uint64
        )
        buckets = []
        for multiplier in multipliers | 1:
            ranks = hashes * multiplier
            ranks &= ~position_mask
            ranks |= positions
            selected_indices = np.full((self.picks, len(starts)), len(hashes))
            for num_selected, indices in enumerate(selected_indices):
                has_more = lengths > num_selected
                indices[has_more] = (
                    np.minimum.reduceat(ranks, starts) & position_mask
                )[has_more]
                ranks[indices[has_more]] = _UINT64_MAX
            bucket = np.full(len(starts), multiplier)
            for indices in np.sort(selected_indices, axis=0):
                bucket = _mix_hash(bucket, hashes_with_sentinel[indices])
            buckets.append(bucket)
        flat_buckets = np.column_stack(buckets).ravel().view(np.int64)
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(starts) + 1) * self.sketches, flat_buckets
        )
        return pa.StructArray.from_arrays(
            [pa.array(lengths), bucket_lists], ["length", "buckets"]
        )

    def labelled_shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's occurrence-labelled shingles as a list of hashes."""
        shingles = self._shingles(texts)
        return pa.ListArray.from_arrays(
            shingles.offsets, shingles.labelled().view(np.int64)
        )

    def links(
        self, texts: pa.Array, classes: np.ndarray, num_queries: int
    ) -> list[tuple[int, int]]:
        """Return near-duplicate index pairs that link query texts to the classes of the candidates.

        The first ``num_queries`` texts are queries and the rest are candidates. A query's shingle
        overlap is computed against all texts at once. It is aligned only with candidates that
        overlap enough and are not already in its class. This pruning keeps the result exact.
        """
        shingles = self._shingles(texts)
        classes = classes.copy()
        edges = []
        unique_hashes, codes = np.unique(shingles.labelled(), return_inverse=True)
        spans = [slice(*bounds) for bounds in pairwise(shingles.offsets)]
        lengths = np.diff(shingles.offsets)
        for query in range(num_queries):
            in_query = np.zeros(len(unique_hashes), np.int32)
            in_query[codes[spans[query]]] = 1
            max_lengths = np.maximum(lengths, lengths[query])
            max_edits = (max_lengths * self.edit_share).astype(int)
            may_match = (
                max_lengths - np.add.reduceat(in_query[codes], shingles.offsets[:-1])
                <= max_edits
            )
            for candidate in num_queries + np.flatnonzero(may_match[num_queries:]):
                pair = shingles.hashes[spans[query]], shingles.hashes[spans[candidate]]
                if classes[candidate] != classes[query] and within_edit_distance(
                    *pair, int(max_edits[candidate])
                ):
                    classes[classes == classes[candidate]] = classes[query]
                    edges.append((query, candidate))
        return edges

    def _shingles(self, texts: pa.Array) -> _Shingles:
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts.fill_null(""))
        )
        words = word_lists.flatten().dictionary_encode()
        vocabulary = python_values(pc.utf8_lower(words.dictionary).cast(pa.binary()))
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        # Zero-pad short texts to the length of one shingle.
        word_counts = pc.list_value_length(word_lists).to_numpy()
        padded_counts = np.maximum(word_counts, self.shingle_words)
        offsets = lengths_to_offsets(padded_counts)
        padded_words = np.zeros(offsets[-1], np.uint64)
        word_positions = np.repeat(offsets[:-1], word_counts) + indices_within_segments(
            word_counts
        )
        padded_words[word_positions] = word_hashes[words.indices.to_numpy()]
        hashes = np.zeros(len(padded_words) - self.shingle_words + 1, np.uint64)
        for shift in range(self.shingle_words):
            hashes = _mix_hash(hashes, padded_words[shift : shift + len(hashes)])
        lengths = padded_counts - self.shingle_words + 1
        shingle_positions = np.repeat(offsets[:-1], lengths) + indices_within_segments(
            lengths
        )
        return _Shingles(hashes[shingle_positions], lengths_to_offsets(lengths))


def _mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    mixed = (state ^ value) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)
