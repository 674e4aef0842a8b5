import json
import random
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df
from tidemark.llm.bpe import (
    BacktrackingEncoder,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from tidemark.llm.chunks import (
    ChunkedEncoder,
    LibraryEncoder,
    load_tokenizer,
    tokenizer_path,
)
from tidemark.llm.plans import PACKING_TOKENIZER, WORD_TOKENIZER
from tidemark.sources.literals import create_local_relation

parametrize_tokenizers = pytest.mark.parametrize(
    "file_name", [WORD_TOKENIZER, PACKING_TOKENIZER]
)

EDGE_CASE_FRAGMENTS = [*" \n\t.,'sA1Σé́  　", "the", "  ", "'ll", "<|endoftext|>"]


@cache
def codec_and_library(file_name: str) -> tuple:
    return BytePairCodec(tokenizer_path(file_name)), load_tokenizer(
        tokenizer_path(file_name)
    )


@cache
def chunked_library(file_name: str) -> ChunkedEncoder:
    return ChunkedEncoder(LibraryEncoder(load_tokenizer(tokenizer_path(file_name))))


def apply_merges_in_order(
    tokens: list[int], merges: list[tuple[int, int]], first_merge_id: int
) -> list[int]:
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [first_merge_id + rank]
    return tokens


def test_backtracking_matches_reference_bpe_for_random_merges():
    rng = random.Random(0)
    for _ in range(300):
        merges = []
        while len(merges) < 12:
            pair = tuple(rng.choices(range(2 + len(merges)), k=2))
            merges += [pair] * (pair not in merges)
        encoder = BacktrackingEncoder("ab", merges)
        for _ in range(20):
            symbols = rng.choices([0, 1], k=rng.randint(0, 30))
            word = "".join("ab"[symbol] for symbol in symbols)
            assert encoder.encode(word) == apply_merges_in_order(symbols, merges, 2)


@parametrize_tokenizers
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(file_name, texts):
    codec, tokenizer = codec_and_library(file_name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == expected
    assert chunked_library(file_name)(pa.array(texts, pa.string())).tolist() == expected
    assert codec.decode(ids).tolist() == [
        tokenizer.decode(token_ids, False) for token_ids in expected
    ]


@parametrize_tokenizers
def test_spark_encode_and_decode_handle_edge_cases(spark, file_name):
    _, tokenizer = codec_and_library(file_name)
    texts = [*EDGE_CASE_TEXTS, "x" * 200_000, "Many words, again. " * 150_000]
    docs = make_texts_df(spark, texts).withColumn("ids", F.lit("clash"))
    path = tokenizer_path(file_name)
    rows = decode_ids(
        encode_texts(docs.union(docs), path), path, text_column="decoded"
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), path).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    _, tokenizer = codec_and_library(PACKING_TOKENIZER)
    partial_emoji_ids = tokenizer.encode("🙂").ids[:1]
    rows = [[None], [[64, None, -5, 10**9, 65]], [partial_emoji_ids]]
    df = create_local_relation(spark, rows, "ids array<long>")
    decoded_df = decode_ids(df, tokenizer_path(PACKING_TOKENIZER))
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "ab",
        tokenizer.decode(partial_emoji_ids),
    ]


@pytest.mark.parametrize(
    ("part", "option"),
    [("model", "byte_fallback"), ("pre_tokenizer", "add_prefix_space")],
)
def test_rejects_unsupported_tokenizer_options(tmp_path, part, option):
    config = json.loads(tokenizer_path(PACKING_TOKENIZER).read_text())
    config[part][option] = True
    (tmp_path / "altered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        BytePairCodec(tmp_path / "altered.json")
