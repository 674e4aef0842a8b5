"""Synthetic text and vector data for the corpus tests."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.literals import create_local_relation

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12345 ...",
    "It's  THE   end.\n\n  Isn't it,really? <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul Straße é   x  y　z \x1c \x85 \r\n ǅ",
    "日本語のテキスト、スペースなし。 🙂🙂 ночь  и день </w> \x00",
    "a" * 3000 + " " + "ab" * 1500,
]

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [float("nan")] * 8,
    [float("inf")] * 8,
    [1.0, None] * 4,
]


def words(count: int, seed: int) -> list[str]:
    """Generate random seven-letter words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghklmnoprstu", k=7)) for _ in range(count)]


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_relation(spark, enumerate(texts), "doc_id long, text string")


def make_vectors_df(spark: SparkSession, vectors: np.ndarray | list) -> DataFrame:
    vectors = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return create_local_relation(spark, enumerate(vectors), VECTOR_SCHEMA)
