"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994)."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.names import column_named
from tidemark.llm.tasks import (
    batch_udf,
    limit_arrow_batch_size,
    python_values,
    run_bounds,
    slice_by_size,
)

UNDETERMINED = "und"

# Text written mostly in a script that no profile covers scores below this. An unknown language in a
# known script may still score above it, as does a very short text in a known language.
MIN_SCORE = 0.15

# Bounds the size of the broadcast model. Exceeding it raises an error rather than truncating.
_MOST_LANGUAGES = 256

_CHARACTERS_AT_ONCE = 1 << 19
_COUNTS_BEFORE_SHUFFLE = 1 << 20
_RANKING_SHARDS = 16
_COUNTS_SCHEMA = "language string, gram long, n long"

# Fibonacci hashing multiplier (odd, well-mixed bits): 2^64 / golden ratio, as a signed integer.
_MIXER = np.int64(0x9E3779B97F4A7C15 - (1 << 64))

_Counts = tuple[np.ndarray, np.ndarray]


class NGramCounter:
    """Counts character n-grams after lowercasing and collapsing non-letters to a single space."""

    def __init__(self, max_length: int) -> None:
        self._longest = max_length
        self._letters = _build_lowercase_table()

    def __call__(self, text: str) -> _Counts:
        """Return the sorted hashes of the distinct n-grams and their counts."""
        symbols = self._letters.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        )
        keep_mask = symbols > 0
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        symbols = symbols[keep_mask]
        if len(symbols) == 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        counts = self._count(symbols, 0)
        for start in range(_CHARACTERS_AT_ONCE, len(symbols), _CHARACTERS_AT_ONCE):
            counts = _added([counts, self._count(symbols, start)])
        return counts

    def _count(self, symbols: np.ndarray, start: int) -> _Counts:
        window = symbols[
            start : start + _CHARACTERS_AT_ONCE + self._longest - 1
        ] + np.int64(1)
        ngrams = [window * _MIXER]
        for length in range(1, self._longest):
            ngrams.append((ngrams[-1][:-1] + window[length:]) * _MIXER)
        hashes = np.concatenate(
            [ngram_hashes[:_CHARACTERS_AT_ONCE] for ngram_hashes in ngrams]
        )
        hashes.sort()
        bounds = run_bounds(hashes)
        return hashes[bounds[:-1]], bounds[1:] - bounds[:-1]


class _NearestProfile:
    """Finds the profile with the smallest out-of-place distance from each text."""

    def __init__(
        self,
        profiles: dict[str, list[int]],
        counter: NGramCounter,
        size: int,
        text_grams: int,
    ) -> None:
        self.languages = sorted(profiles)
        self._counter = counter
        self._size = size
        self._text_grams = text_grams
        self._grams = np.unique([np.iinfo(np.int64).max, *chain(*profiles.values())])
        # N-grams missing from a profile get an out-of-range rank, as does the last (sentinel) row.
        self._ranks = np.full(
            (len(self._grams), len(profiles)), size + text_grams, np.int32
        )
        for index, language in enumerate(self.languages):
            rows = np.searchsorted(self._grams, profiles[language])
            self._ranks[rows, index] = np.arange(len(rows))

    def __call__(self, texts: pa.Array) -> pa.Array:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array(list(map(self._identify, python_values(texts))), result_type)

    def _identify(self, text: str | None) -> tuple[str, float]:
        ngrams, counts = self._counter(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        sort_keys = np.sort(
            (counts.max() - counts) * len(ngrams) + np.arange(len(ngrams))
        )
        top = ngrams[sort_keys[: self._text_grams] % len(ngrams)]
        rows = np.searchsorted(self._grams, top)
        ranks = self._ranks[np.where(self._grams[rows] == top, rows, -1)]
        distances = np.minimum(np.abs(ranks.T - np.arange(len(top))), self._size).sum(
            axis=1
        )
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self._size * len(top)
        )


class LanguageProfiles:
    """Language classifier based on each language's most frequent n-grams, in rank order.

    A text's ``text_grams`` most frequent n-grams are compared with each profile. Each contributes
    its rank difference to the distance, or the full profile size if the profile lacks it. The
    nearest profile is predicted, and ``score`` is 1 - distance / maximum possible distance.
    """

    def __init__(self, classifier: _NearestProfile) -> None:
        self._nearest = classifier
        self.languages = classifier.languages

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        size: int = 1000,
        text_grams: int = 300,
        max_ngram_length: int = 4,
    ) -> Self:
        """Fit profiles of ``size`` n-grams on the full text of every row with a language label.

        Counts are combined map-side, and only the profiles are collected to the driver. Frequency
        ties are broken by n-gram hash. Duplicate rows are counted each time they occur.
        """
        limit_arrow_batch_size(labelled_df.sparkSession)
        counter = NGramCounter(max_ngram_length)
        examples = labelled_df.select(
            column_named(language_column).cast("string").alias("language"),
            column_named(text_column).cast("string").alias("text"),
        ).dropna()
        counts = (
            examples.mapInArrow(partial(_count_ngrams, counter), _COUNTS_SCHEMA)
            .groupBy("language", "gram")
            .agg(F.sum("n").alias("count"))
        )
        # Take the top n-grams per shard first to bound the single-task sort for each language.
        shard = F.pmod(F.hash("gram"), F.lit(_RANKING_SHARDS))
        candidates = _top_ngrams(
            counts.withColumn("shard", shard), size, "language", "shard"
        )
        ranked = _top_ngrams(candidates, size, "language").select(
            "language", "rank", "gram"
        )
        profiles = defaultdict(list)
        max_rows = _MOST_LANGUAGES * size + 1
        for language, _, ngram in (
            ranked.orderBy("language", "rank").limit(max_rows).collect()
        ):
            profiles[language].append(ngram)
        if len(profiles) > _MOST_LANGUAGES:
            raise ValueError(
                f"{language_column} has more than {_MOST_LANGUAGES} different values"
            )
        return cls(_NearestProfile(profiles, counter, size, text_grams))

    def column(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed from the full text.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model
        has no languages. Ties go to the first language in alphabetical order.
        """
        predict_udf = batch_udf(spark, self._nearest, "lang_pred string, score double")
        return predict_udf(text.cast("string"))

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, replacing existing columns with those names."""
        prediction = self.column(docs.sparkSession, column_named(text_column))
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Iterable[str] | None = None,
        min_score: float = MIN_SCORE,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows in ``languages`` (default: all fitted) scoring at least ``min_score``."""
        prediction = self.column(docs.sparkSession, column_named(text_column))
        allowed = self.languages if languages is None else list(languages)
        return docs.filter(
            prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
        )


def _top_ngrams(counts: DataFrame, size: int, *group_columns: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(F.desc("count"), "gram")
    )
    return counts.withColumn("rank", rank).filter(F.col("rank") <= size)


def _count_ngrams(
    counter: NGramCounter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, _Counts] = {}

    def flush_totals() -> Iterator[pa.RecordBatch]:
        while totals:
            language, (ngrams, counts) = totals.popitem()
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "n": counts,
                }
            )

    for examples in (
        chunk for batch in batches for chunk in slice_by_size(batch.to_struct_array())
    ):
        counts_by_language = defaultdict(list)
        for language, text in zip(*map(python_values, examples.flatten())):
            counts_by_language[language].append(counter(text))
        for language, counts in counts_by_language.items():
            totals[language] = _added(
                counts + [totals[language]] if language in totals else counts
            )
        if sum(len(ngrams) for ngrams, _ in totals.values()) > _COUNTS_BEFORE_SHUFFLE:
            yield from flush_totals()
    yield from flush_totals()


def _added(partial_counts: list[_Counts]) -> _Counts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ngrams)
    starts = run_bounds(ngrams[order])[:-1]
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)


def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else 0 for c in characters], np.int32
    )
