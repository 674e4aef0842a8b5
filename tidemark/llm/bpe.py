"""Linear-time byte-pair encoding (BPE) by backtracking, and decoding with an offset table.

A token sequence equals the result of applying the merges in order if and only if every adjacent
pair is compatible, meaning that encoding their concatenated text yields the same two tokens. The
encoder therefore never applies merges. It takes the longest matching token and, if that is not
compatible with the previous one, tries shorter tokens or backtracks.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.functions.names import column_named
from tidemark.llm.chunks import ChunkedEncoder, byte_characters, load_tokenizer
from tidemark.llm.tasks import WordCache, batch_udf, lengths_to_offsets, python_values

# Code point offset that maps a word's last character to a distinct symbol in a private-use plane.
_WORD_END_SHIFT = 0xF0000

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(
    df: DataFrame,
    tokenizer_file: str | Path,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add each text's untruncated token IDs, matching the ``tokenizers`` library for this file.

    Special tokens are not inserted, but any that appear in the text are mapped to their IDs. Null
    and empty texts produce an empty list. All rows, including duplicates, and all other columns are
    preserved; an existing ``ids_column`` is replaced. No shuffle is required.
    """
    encode_udf = batch_udf(
        df.sparkSession, BytePairCodec(tokenizer_file).encode, "array<int>"
    )
    return df.withColumn(
        ids_column, encode_udf(column_named(text_column).cast("string"))
    )


def decode_ids(
    df: DataFrame,
    tokenizer_file: str | Path,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add the decoded text, including special tokens, matching the ``tokenizers`` library.

    A null list decodes to an empty string, and null or unknown IDs are skipped. Rows and other
    columns are handled as in ``encode_texts``.
    """
    decode_udf = batch_udf(
        df.sparkSession, BytePairCodec(tokenizer_file).decode, "string"
    )
    return df.withColumn(
        text_column, decode_udf(column_named(ids_column).cast("array<long>"))
    )


def encode_and_decode(
    df: DataFrame, tokenizer_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add ``ids`` as in ``encode_texts`` and ``decoded`` as in ``decode_ids``, in a single pass."""
    codec = BytePairCodec(tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    round_trip_udf = batch_udf(
        df.sparkSession, round_trip, "ids array<int>, decoded string"
    )
    result = round_trip_udf(column_named(text_column).cast("string"))
    return df.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class BacktrackingEncoder:
    """Splits words into tokens, which are numbered by rank: first the alphabet, then each merge."""

    def __init__(
        self, alphabet: Iterable[str], merges: Iterable[tuple[int, int]]
    ) -> None:
        token_texts = list(alphabet)
        self._alphabet_size = len(token_texts)
        self._halves = [(token, token) for token in range(len(token_texts))] + list(
            merges
        )
        self._merged: dict[tuple[int, int], int] = {}
        # Exclude unreachable tokens, whose halves are never adjacent because of earlier merges.
        reachable = dict(zip(token_texts, range(len(token_texts))))
        for token in range(len(token_texts), len(self._halves)):
            left, right = pair = self._halves[token]
            token_texts.append(token_texts[left] + token_texts[right])
            halves_reachable = all(
                reachable.get(token_texts[half]) == half for half in pair
            )
            if halves_reachable and self._compatible(left, right):
                reachable[token_texts[token]] = token
            self._merged.setdefault(pair, token)
        self._lengths = list(map(len, token_texts))
        self._shorter = [_longest_prefix(text, reachable) for text in token_texts]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Tokenise a word of alphabet symbols, backtracking from each position at most once."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        longest_match: list[int | None] = [None] * (len(word) + 1)
        for last_index, token in self._automaton.iter(word):
            longest_match[last_index + 1 - lengths[token]] = token
        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < len(word):
            if token is None:
                dead_ends.add(position)
                previous = tokens.pop()
                position = position - lengths[previous]
                token = prefix_tokens[previous]
                continue
            end = position + lengths[token]
            if end in dead_ends or tokens and not is_compatible(tokens[-1], token):
                token = prefix_tokens[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return tokens

    def _compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-boundary merge ranks first."""
        merge_ranks = self._merged
        halves = self._halves
        alphabet_size = self._alphabet_size
        rank_limit = len(halves)
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left > right:
                if left < alphabet_size:
                    return True
                rank_limit, left = left, halves[left][1]
            else:
                if right < alphabet_size:
                    return True
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                rank_limit, right = right + 1, halves[right][0]
        return False


class BytePairCodec:
    """Encodes and decodes Arrow arrays using a byte-level BPE ``tokenizer.json``.

    The file's normaliser and pre-tokenizer are used unchanged.
    """

    def __init__(self, tokenizer_file: str | Path) -> None:
        tokenizer = load_tokenizer(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer_config(config)
        word_encoder = _WordEncoder(config["model"])
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        chunk_encoder = _ChunkEncoder(
            word_encoder, added_tokens, tokenizer.normalizer, tokenizer.pre_tokenizer
        )
        self.encode = ChunkedEncoder(chunk_encoder)
        self.decode = _Decoder(
            config["model"]["vocab"], added_tokens, bool(config["decoder"])
        )


class _WordEncoder:
    """Encodes words in the byte-level alphabet to token IDs packed as 32-bit integers."""

    def __init__(self, model: dict) -> None:
        self._suffix = model["end_of_word_suffix"]
        alphabet = {char: char for char in byte_characters()}
        if self._suffix:
            alphabet |= {char + self._suffix: _mark_word_end(char) for char in alphabet}
        token_texts = [*alphabet, *map("".join, model["merges"])]
        ranks = {text: rank for rank, text in enumerate(token_texts)}
        if len(ranks) < len(token_texts):
            raise ValueError("Each token must come from a single merge")
        merges = [(ranks[left], ranks[right]) for left, right in model["merges"]]
        self._encoder = BacktrackingEncoder(alphabet.values(), merges)
        self._ids = [model["vocab"][text] for text in token_texts]

    def __call__(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            symbols = word[:-1] + _mark_word_end(word[-1]) if self._suffix else word
            tokens = self._encoder.encode(symbols)
            yield array("i", [self._ids[token] for token in tokens]).tobytes()


class _ChunkEncoder:
    """Encodes raw chunks to packed IDs, extracting added tokens and pre-tokenising the rest."""

    def __init__(
        self,
        word_encoder: _WordEncoder,
        added_tokens: dict[str, int],
        normalizer,
        pre_tokenizer,
    ) -> None:
        self._words = WordCache(word_encoder, capacity=300_000)
        self._added = {
            content: array("i", [token_id]).tobytes()
            for content, token_id in added_tokens.items()
        }
        longest_first = sorted(map(re.escape, added_tokens), key=len, reverse=True)
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._normalizer = normalizer
        self._splitter = pre_tokenizer

    def __call__(self, chunks: list[str]) -> Iterator[bytes]:
        chunk_pieces = [list(self._pieces(chunk)) for chunk in chunks]
        words = list(
            {
                piece
                for pieces in chunk_pieces
                for piece in pieces
                if isinstance(piece, str)
            }
        )
        packed = dict(zip(words, self._words(words)))
        return (
            b"".join([packed.get(piece, piece) for piece in pieces])
            for pieces in chunk_pieces
        )

    def _pieces(self, chunk: str) -> Iterator[str | bytes]:
        """Yield the chunk's words as unencoded strings and its added tokens as packed IDs."""
        for text in self._around_added.split(chunk):
            if text in self._added:
                yield self._added[text]
                continue
            if self._normalizer is not None:
                text = self._normalizer.normalize_str(text)
            for word, _ in self._splitter.pre_tokenize_str(text):
                yield word


class _Decoder:
    """Decodes token IDs using an offset table into a single buffer of all tokens.

    A byte-level decoder concatenates token bytes. Otherwise, token strings are joined with spaces.
    """

    def __init__(
        self, vocabulary: dict[str, int], added_tokens: dict[str, int], byte_level: bool
    ) -> None:
        char_to_byte = {char: byte for byte, char in enumerate(byte_characters())}
        token_to_id = vocabulary | added_tokens
        tokens: list[bytes | None] = [None] * (max(token_to_id.values()) + 2)
        for text, token_id in token_to_id.items():
            is_byte_encoded = byte_level and char_to_byte.keys() >= set(text)
            tokens[token_id] = (
                bytes(map(char_to_byte.get, text)) if is_byte_encoded else text.encode()
            )
        self._table = pa.array(tokens, pa.binary())
        self._separator = b"" if byte_level else b" "

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._table) - 1
        tokens = self._table.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), self._separator
        )
        texts = [data.decode(errors="replace") for data in python_values(joined)]
        return pa.array(texts, pa.string())


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (decoder and decoder["type"] != "ByteLevel")
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in _UNSUPPORTED_TOKEN_FLAGS
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _mark_word_end(char: str) -> str:
    return chr(ord(char) + _WORD_END_SHIFT)


def _longest_prefix(text: str, tokens: dict[str, int]) -> int | None:
    prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
    return next((tokens[prefix] for prefix in prefixes if prefix in tokens), None)
