"""Tokenise a corpus word by word, so each distinct word is encoded about once per worker.

Word-splitting tokenizers never merge across certain boundaries. Splitting text at those boundaries
produces frequently repeated chunks whose concatenated token IDs equal those of the full text.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm.tasks import WordCache, lengths_to_offsets, python_values

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def _byte_mask(*byte_groups: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in byte_groups for byte in group])


_ASCII_LETTERS = _byte_mask(range(0x41, 0x5B), range(0x61, 0x7B))
_WORD_ENDINGS = _byte_mask(b".,\n")
# In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
_VISIBLE_STARTS = _byte_mask(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))

# Regex that byte-level tokenizers use to split text into words.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_PROBE_TEXT = "It's  a test, of the 2 cuts.\n\n Größe  über,alles\n\tend... Ночь 夜 "


def tokenizer_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_FOLDER_VARIABLE]) / file_name


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a ``tokenizer.json`` without truncation or padding, and verify it splits at words."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " and ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    chunks, _ = split_chunks(pa.array([probe]))
    expected_ids, *ids_per_chunk = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *chunks.tolist()]
    )
    if expected_ids != [token_id for ids in ids_per_chunk for token_id in ids]:
        raise ValueError(
            f"{path} does not tokenise words independently of their neighbours"
        )
    return tokenizer


def byte_characters() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte) if visible else next(substitutes)
        for byte, visible in enumerate(is_visible)
    ]


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, ordered array of chunks and return it with each text's offset.

    A chunk starts at a space before a visible character, and at a full stop, comma or line feed
    after an ASCII letter. Null texts produce no chunks.
    """
    texts = texts.fill_null("")
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    joined = b"".join(python_values(texts.cast(pa.binary())))
    data = np.frombuffer(joined, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _VISIBLE_STARTS.take(data[1:])
    is_boundary[1:-1] |= _ASCII_LETTERS.take(data[:-1]) & _WORD_ENDINGS.take(data[1:])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
    )
    return chunks, np.searchsorted(offsets, text_offsets)


class ChunkedEncoder:
    """Encodes texts to token ID lists, caching a function that maps chunks to packed int32 IDs."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], Iterable[bytes]],
        cache_size: int = 500_000,
    ) -> None:
        self._packed_ids = WordCache(encode_chunks, cache_size)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_starts = split_chunks(texts)
        chunks = chunks.dictionary_encode()
        packed = self._packed_ids(python_values(chunks.dictionary))
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = np.frombuffer(b"".join(packed), np.int32)
        ids_per_chunk = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
            chunks.indices
        )
        return pa.ListArray.from_arrays(
            ids_per_chunk.offsets.take(text_starts), ids_per_chunk.values
        )


class LibraryEncoder:
    """Encodes each chunk to packed token IDs using the given tokenizer.

    For plain byte-level BPE, ``tiktoken`` produces the same IDs four times as fast. It is only used
    for short Latin chunks without added tokens, where Unicode version differences between the
    libraries cannot affect the result.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        config = json.loads(tokenizer.to_str())
        added_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        negative_lookaheads = "".join(f"(?!.*{pattern})" for pattern in added_patterns)
        self._simple = re.compile(
            negative_lookaheads + r"[\n -~\xa1-\u024f]{,64}", re.DOTALL
        )
        self._tokenizer = tokenizer
        self._quick = _as_tiktoken(config)

    def __call__(self, chunks: list[str]) -> Iterator[bytes]:
        for chunk in chunks:
            if self._quick and self._simple.fullmatch(chunk):
                ids = self._quick.encode_ordinary(chunk)
            else:
                ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
            yield array("i", ids).tobytes()


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert plain byte-level BPE with IDs in merge order to ``tiktoken``, or else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = {name for name, value in model.items() if value}
    if config["normalizer"] or not pre_tokenizer.get("use_regex"):
        return None
    if options != {"type", "vocab", "merges"}:
        return None
    char_to_byte = {char: byte for byte, char in enumerate(byte_characters())}
    merged = list(map("".join, model["merges"]))
    if merged != sorted(set(merged), key=model["vocab"].get):
        return None
    ranks = {
        bytes(map(char_to_byte.get, text)): model["vocab"][text]
        for text in [*char_to_byte, *merged]
    }
    return tiktoken.Encoding(
        "chunks",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
