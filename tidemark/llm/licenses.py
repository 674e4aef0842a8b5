"""Licence notice detection with a paragraph classifier, using only DataFrame operations.

A logistic regression over a paragraph's unigrams and bigrams predicts a licence family. The
prediction is confirmed if its calibrated probability is high enough and the paragraph contains most
of one of that family's templates. Any other paragraph classified as a notice is ``unknown``.
"""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import column_named
from tidemark.llm import license_notices as notices
from tidemark.llm.license_notices import NO_LICENSE, UNKNOWN
from tidemark.sources.workspace import materialize

# A blank line, or a line break after the end of a sentence. Other breaks are just line wrapping.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?][ \r]\n)|[ \t\r]*+\n)"
_WORD_BREAK = r"[^\p{L}\p{N}]+"

# English stop words. They only count in bigrams with a content word, which keeps features sparse.
_STOP_WORDS = (
    "a an and any are as at be by for from has he in is it not of on or that the this to was with"
).split()

_NUM_VARIANTS = 12
_DROPOUT_RATE = 0.25
_HOLDOUT_FRACTION = 0.2
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 9)]


@dataclass(frozen=True)
class _LogisticModel:
    """A multinomial logistic regression with per-class intercepts and n-gram weights."""

    intercepts: list[float]
    by_gram: dict[str, list[float]]

    def margins(self, ngrams: DataFrame, *keys: str) -> DataFrame:
        """Return distinct in-vocabulary ``grams`` and ``margins`` for each key that has any."""
        rows = [
            {"gram": ngram, "weights": weights}
            for ngram, weights in self.by_gram.items()
        ]
        weights_df = _json_literal_df(
            ngrams.sparkSession, rows, "gram string, weights array<double>"
        )
        logits = [
            bias + F.sum(F.col("weights")[i]) for i, bias in enumerate(self.intercepts)
        ]
        return (
            ngrams.join(F.broadcast(weights_df.select("gram")), "gram", "left_semi")
            .groupBy(*keys)
            .agg(F.collect_set("gram").alias("grams"))
            .select(*keys, F.explode("grams").alias("gram"))
            .join(F.broadcast(weights_df), "gram")
            .groupBy(*keys)
            .agg(
                F.collect_list("gram").alias("grams"), F.array(*logits).alias("margins")
            )
        )


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted licence classifier. Model size depends on the built-in notices, not the corpus."""

    classes: list[str]
    weights: _LogisticModel
    temperature: float
    templates: dict[str, list[list[str]]]
    min_probability: float = 0.5
    min_containment: float = 0.75

    @classmethod
    def fit(
        cls, corpus: DataFrame, text_column: str = "text", sample_docs: int = 200
    ) -> Self:
        """Train on the built-in notices plus negative examples from ``sample_docs`` documents.

        Each notice is augmented with several n-gram dropout variants. An initial fit holds out 20%
        of the paragraphs, and the temperature that maximises their log-likelihood is selected.
        """
        spark = corpus.sparkSession
        labelled_df = _json_literal_df(
            spark, _labelled_notices(), "label string, text string"
        )
        labelled_ngrams = _grams(labelled_df, "label", "text").distinct()
        vocabulary = sorted(
            {row.gram for row in labelled_ngrams.select("gram").collect()}
        )
        variants = labelled_ngrams.withColumn(
            "variant", F.explode(F.lit(list(range(_NUM_VARIANTS))))
        )
        is_dropped = (F.col("variant") > 0) & (
            _hash_to_unit_interval("text", "variant", "gram") < _DROPOUT_RATE
        )
        negatives = _grams(
            _sample_negative_paragraphs(corpus, text_column, sample_docs), "text"
        ).select(
            F.lit(NO_LICENSE).alias("label"),
            "text",
            F.when(F.col("gram").isin(vocabulary), F.col("gram")).alias("gram"),
            F.lit(0).alias("variant"),
        )
        classes = sorted(
            {NO_LICENSE, *notices.LICENSE_NAMES, *notices.LICENSE_PASSAGES}
        )
        examples = materialize(
            variants.filter(~is_dropped)
            .unionByName(negatives)
            .groupBy("label", F.xxhash64("text").alias("paragraph"), "variant")
            .agg(F.collect_set("gram").alias("grams"))
            .withColumn(
                "label",
                F.array_position(F.lit(classes), F.col("label")).cast("int") - 1,
            )
            .repartition(1)
            .sortWithinPartitions("paragraph", "variant")
        )
        is_held_out = _hash_to_unit_interval("paragraph") < _HOLDOUT_FRACTION
        initial_model = _train(examples.filter(~is_held_out), vocabulary)
        temperature = _calibrate_temperature(
            initial_model, examples.filter(is_held_out)
        )
        return cls(
            classes,
            _train(examples, vocabulary),
            temperature,
            _build_template_ngrams(spark),
        )

    def find_notices(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Classify every paragraph of every document and return one row per detected notice.

        The columns are the id; ``paragraph``, a zero-based index; ``predicted``, the most likely
        class, and its ``probability``; ``containment``, the largest fraction of any of that
        family's templates found in the paragraph; and ``license``, the family if confirmed,
        otherwise ``unknown``.
        """
        paragraphs = docs.select(
            column_named(id_column).alias("id"),
            F.xxhash64(column_named(text_column)).alias("version"),
            column_named(text_column).alias("whole"),
        ).select(
            "id", "version", _explode_paragraphs("whole").alias("paragraph", "text")
        )
        keys = ("id", "version", "paragraph")
        argmax = F.array_position("margins", F.array_max("margins")).cast("int")
        templates = _json_literal(self.templates, "map<string, array<array<string>>>")
        containment_scores = F.transform(
            templates[F.col("predicted")],
            lambda template: F.size(F.array_intersect(template, "grams"))
            / F.size(template),
        )
        is_confirmed = (F.col("probability") >= self.min_probability) & (
            F.col("containment") >= self.min_containment
        )
        return (
            self.weights.margins(_grams(paragraphs, *keys), *keys)
            .withColumn("predicted", F.element_at(F.lit(self.classes), argmax))
            .filter(F.col("predicted") != NO_LICENSE)
            .withColumn(
                "probability",
                _softmax_probability(F.array_max("margins"), self.temperature),
            )
            .withColumn(
                "containment", F.coalesce(F.array_max(containment_scores), F.lit(0.0))
            )
            .select(
                F.col("id").alias(id_column),
                "paragraph",
                "predicted",
                "probability",
                "containment",
                F.when(is_confirmed, F.col("predicted"))
                .otherwise(UNKNOWN)
                .alias("license"),
            )
        )

    def scan(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``license``, ``licenses``, ``n_notices`` and ``probability`` for each document id.

        ``licenses`` is the sorted list of confirmed families. ``license`` is the most likely one,
        with ties going to the last by name; ``unknown`` if no notice was confirmed; or ``none`` if
        there is no notice, as for null and empty text. ``probability`` is null unless a family is
        confirmed. Rows with the same id, including null, form one document, within which duplicate
        texts count once. Other columns are ignored, and empty input returns no rows.
        """
        texts = docs.select(
            column_named(id_column).alias("id"), column_named(text_column).alias("text")
        )
        is_confirmed = F.col("license") != UNKNOWN
        return (
            self.find_notices(texts, "id")
            .unionByName(texts.select("id"), allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max(F.when(is_confirmed, F.struct("probability", "license"))).alias(
                    "best"
                ),
                F.collect_set(F.when(is_confirmed, F.col("license"))).alias("licenses"),
                F.count("license").alias("n_notices"),
            )
            .select(
                F.col("id").alias(id_column),
                F.coalesce(
                    "best.license",
                    F.when(F.col("n_notices") > 0, UNKNOWN).otherwise(NO_LICENSE),
                ).alias("license"),
                F.sort_array("licenses").alias("licenses"),
                "n_notices",
                "best.probability",
            )
        )


def _explode_paragraphs(text: Column | str) -> Column:
    return F.posexplode(F.split(text, _PARAGRAPH_BREAK))


def _grams(paragraphs: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``text`` into one ``gram`` row per word unigram and bigram."""
    normalized = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    word = F.col("word")
    next_word = F.col("following")
    is_content_word = (word != "") & ~word.isin(_STOP_WORDS)
    is_bigram = (
        (word != "")
        & (next_word != "")
        & (is_content_word | ~next_word.isin(_STOP_WORDS))
    )
    ngrams = F.array(
        F.when(is_content_word, word),
        F.when(is_bigram, F.concat_ws(" ", word, next_word)),
    )
    return (
        paragraphs.select(
            *keep_columns, F.split(normalized, _WORD_BREAK).alias("words")
        )
        .select(*keep_columns, "words", F.posexplode_outer("words").alias("at", "word"))
        .select(
            *keep_columns, "word", F.get("words", F.col("at") + 1).alias("following")
        )
        .select(*keep_columns, F.explode(ngrams).alias("gram"))
        .filter(F.col("gram").isNotNull())
    )


def _labelled_notices() -> list[dict]:
    examples = [(NO_LICENSE, text) for text in notices.HARD_NEGATIVES]
    for word in notices.AMBIGUOUS_WORDS:
        examples += [
            (NO_LICENSE, template.format(word))
            for template in notices.MENTION_TEMPLATES
        ]
    for family, names in notices.LICENSE_NAMES.items():
        examples += [
            (family, template.format(name))
            for name in names
            for template in notices.NOTICE_TEMPLATES
        ]
        examples += [
            (family, f"SPDX-License-Identifier: {name}")
            for name in names
            if " " not in name
        ]
    examples += [
        (family, text)
        for family, passages in notices.LICENSE_PASSAGES.items()
        for text in passages
    ]
    return [{"label": label, "text": text} for label, text in examples]


def _build_template_ngrams(spark: SparkSession) -> dict[str, list[list[str]]]:
    """Return the n-grams of each family's names and passages. One-word names need a prefix word."""
    rows = [
        {"family": family, "text": f"{prefix} {text}"}
        for family, texts in [
            *notices.LICENSE_NAMES.items(),
            *notices.LICENSE_PASSAGES.items(),
        ]
        for text in texts
        for prefix in (("license", "under") if text.isalnum() else ("",))
        if family != UNKNOWN
    ]
    templates: dict[str, list[list[str]]] = {}
    ngrams_df = _grams(
        _json_literal_df(spark, rows, "family string, text string"), "family", "text"
    )
    for family, _, ngrams in (
        ngrams_df.groupBy("family", "text").agg(F.collect_set("gram")).collect()
    ):
        templates.setdefault(family, []).append(ngrams)
    return templates


def _sample_negative_paragraphs(
    corpus: DataFrame, text_column: str, sample_docs: int
) -> DataFrame:
    """Sample documents and return the paragraphs that are safe to label as having no licence."""
    texts = corpus.select(
        column_named(text_column).cast("string").alias("whole")
    ).dropna()
    license_keyword_pattern = (
        r"(?i)licen[sc]|copyright|rights|rechte|droits|derechos|permi[st]|public domain|proprietary"
        r"|\bunder\b|governed"
    )
    return (
        texts.orderBy(F.xxhash64("whole"))
        .limit(sample_docs)
        .select(_explode_paragraphs("whole").alias("paragraph", "text"))
        .filter(~F.col("text").rlike(license_keyword_pattern))
    )


def _train(examples: DataFrame, vocabulary: list[str]) -> _LogisticModel:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    model = estimator.fit(vectorizer.transform(examples))
    weights = model.coefficientMatrix.toArray().T.tolist()
    return _LogisticModel(
        model.interceptVector.tolist(), dict(zip(vocabulary, weights))
    )


def _calibrate_temperature(model: _LogisticModel, held_out: DataFrame) -> float:
    keys = ("label", "paragraph", "variant")
    likelihood = _softmax_probability(
        F.col("margins")[F.col("label")], F.col("temperature")
    )
    return (
        model.margins(held_out.select(*keys, F.explode("grams").alias("gram")), *keys)
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .groupBy("temperature")
        .agg(F.avg(F.log(likelihood)).alias("fit"))
        .orderBy(F.desc("fit"))
        .first()
        .temperature
    )


def _softmax_probability(margin: Column, temperature: Column | float) -> Column:
    """Return the temperature-scaled softmax probability for one element of ``margins``."""
    return 1 / F.aggregate(
        "margins", F.lit(0.0), lambda acc, x: acc + F.exp((x - margin) / temperature)
    )


def _hash_to_unit_interval(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(1000)) / 1000


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _json_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(_json_literal(rows, f"array<struct<{schema}>>"))
    )
