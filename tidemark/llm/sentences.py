"""Split batches of texts into sentences of normalised words, reversing simple obfuscation."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.tasks import indices_within_segments, python_values, run_bounds

_MAX_WORD_LENGTH = 20
_MAX_SENTENCE_LENGTH = 32

# Minimum length for detecting a word that is spelled out or joined to another by punctuation.
_MIN_HIDDEN_WORD_LENGTH = 4


class SentenceBatch(NamedTuple):
    """Tokenized sentences from a batch of texts.

    Each sentence is a set of words. ``tokens`` holds indices into the vocabulary ``words``,
    ``bounds`` holds the sentence offsets in ``tokens``, and ``texts`` holds the index of each
    sentence's source text.
    """

    words: list[str]
    tokens: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into sentences at line breaks and after ``.``, ``!`` and ``?``.

        Words are split on whitespace, lowercased and stripped of non-letters. Both ``f.o-o*l`` and
        the spelled-out ``f o o l`` yield ``fool``. Sufficiently long parts of a token such as
        ``you,fool`` also count as words. Nothing is truncated: very long words are split into
        overlapping subwords, and long sentences into several shorter ones.
        """
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        line_tokens = pc.utf8_split_whitespace(lines.flatten())
        raw = line_tokens.flatten().dictionary_encode()
        normalised = _letters(raw.dictionary).dictionary_encode()
        words = python_values(normalised.dictionary)
        tokens = normalised.indices.take(raw.indices).to_numpy().astype(np.int64)

        line_ids = pc.list_parent_indices(line_tokens).to_numpy()
        ends_sentence = pc.not_equal(
            pc.ascii_rtrim(raw.dictionary, ".!?"), raw.dictionary
        )
        ends_sentence = ends_sentence.take(raw.indices).to_numpy(zero_copy_only=False)
        sentence_ids = line_ids + np.cumsum(ends_sentence) - ends_sentence

        _join_spelled_out(
            words, tokens, pc.utf8_length(normalised.dictionary).to_numpy() == 1
        )
        subword_starts, subword_counts = _split_into_subwords(words)
        counts = subword_counts[tokens]
        tokens = np.repeat(subword_starts[tokens], counts) + indices_within_segments(
            counts
        )
        sentence_ids = np.repeat(sentence_ids, counts)
        line_ids = np.repeat(line_ids, counts)
        chunk_ids = (
            indices_within_segments(np.diff(run_bounds(sentence_ids)))
            // _MAX_SENTENCE_LENGTH
        )
        bounds = run_bounds(sentence_ids, chunk_ids)
        text_ids = pc.list_parent_indices(lines).to_numpy()[line_ids[bounds[:-1]]]
        return cls(words, *_deduplicate_tokens(tokens, bounds), text_ids)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the words of each sentence."""
        return np.add.reduceat(word_values[self.tokens], self.bounds[:-1])

    def spelled(self, sentence_id: int) -> list[str]:
        """Return the words of one sentence in alphabetical order."""
        tokens = self.tokens[self.bounds[sentence_id] : self.bounds[sentence_id + 1]]
        return sorted(self.words[token] for token in tokens)


def _deduplicate_tokens(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = np.sort(
        np.repeat(np.arange(len(bounds) - 1) << 32, np.diff(bounds)) | tokens
    )
    packed_keys = packed_keys[run_bounds(packed_keys)[:-1]]
    return packed_keys & 0xFFFFFFFF, run_bounds(packed_keys >> 32)


def _letters(raw_words: pa.Array) -> pa.Array:
    """Lowercase each word, replace runs of non-letters with a space, and trim the result."""
    words = pc.utf8_lower(pc.ascii_rtrim(raw_words, ".,!?"))
    has_non_letters = pc.invert(pc.utf8_is_alpha(words))
    cleaned = pc.replace_substring_regex(
        words.filter(has_non_letters), r"[^\pL\pM]+", " "
    )
    return pc.replace_with_mask(words, has_non_letters, pc.ascii_trim(cleaned, " "))


def _join_spelled_out(
    words: list[str], tokens: np.ndarray, is_letter: np.ndarray
) -> None:
    """Replace the first letter token of each spelled-out word with the whole word, in place."""
    bounds = run_bounds(is_letter[tokens])
    is_spelled_out = is_letter[tokens[bounds[:-1]]] & (
        np.diff(bounds) >= _MIN_HIDDEN_WORD_LENGTH
    )
    for start, end in zip(bounds[:-1][is_spelled_out], bounds[1:][is_spelled_out]):
        words.append("".join(words[token] for token in tokens[start:end]))
        tokens[start] = len(words) - 1


def _split_into_subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Replace long or multi-part words with subwords appended to ``words`` in place.

    Return the start index and number of subwords for each original word.
    """
    lengths = np.fromiter(map(len, words), int, len(words))
    has_separator = np.fromiter((" " in word for word in words), bool, len(words))
    starts = np.arange(len(words))
    counts = np.minimum(lengths, 1)
    for index in np.flatnonzero(has_separator | (lengths > _MAX_WORD_LENGTH)):
        subwords, words[index] = _pieces(words[index]), ""
        starts[index], counts[index] = len(words), len(subwords)
        words += subwords
    return starts, counts


def _pieces(word: str) -> list[str]:
    parts = word.split()
    stride = _MAX_WORD_LENGTH // 2
    variants = dict.fromkeys(
        ["".join(parts), *(p for p in parts if len(p) >= _MIN_HIDDEN_WORD_LENGTH)]
    )
    return [
        variant[start : start + _MAX_WORD_LENGTH]
        for variant in variants
        for start in range(0, max(len(variant) - stride, 1), stride)
    ]
