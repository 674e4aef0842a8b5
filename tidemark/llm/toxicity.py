"""Toxicity scoring with a sentence-level string-kernel SVM.

The similarity of two sentences is the sum of the subsequence kernel over all their word pairs. With
words as Nyström landmarks, a sentence's margin reduces to a sum of per-word scores, which a worker
computes once per distinct word. A text's toxicity is determined by its highest-margin sentences.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, compress
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import column_named
from tidemark.llm.groups import broadcast_if_small
from tidemark.llm.sentences import SentenceBatch
from tidemark.llm.string_kernel import SubsequenceKernel, fit_sigmoid, fit_svm, sigmoid
from tidemark.llm.tasks import WordCache, batch_udf, lengths_to_offsets, run_bounds
from tidemark.operators.frames import union_all
from tidemark.sources.workspace import materialize

THRESHOLD = 0.3

# Number of highest-margin sentences per text used for training and for scoring, respectively.
_MAX_CANDIDATE_SENTENCES = 8
_TOP_MARGIN_COUNT = 2

# A toxic text provides no training signal unless its highest sentence margin exceeds this value.
_MIN_TOXIC_MARGIN = -0.5

# Training sentences are capped per toxic word and augmented by inserting a letter into that word.
# The augmented examples share a total weight of _MISSPELLING_WEIGHT per sentence before the cap.
_SENTENCES_PER_TOXIC_WORD = 24
_MISSPELLING_WEIGHT = 0.3

# Toxic words seen in enough sentences get extra candidate misspellings. A candidate is used only if
# its similarity to the toxic word exceeds that of every clean word by the separation factor.
_MIN_CONFIDENT_SENTENCES = 3
_MISSPELLINGS = 64
_CLEAN_WORD_SEPARATION = 1.5

# The initial scorer uses words and stems associated with toxic texts. The threshold is the
# log-likelihood ratio at which an association is considered significant.
_MAX_TOXIC_TERMS = 20_000
_STEM_LENGTH = 5
_MAX_TERM_FREQUENCY = 3
_SIGNIFICANCE_THRESHOLD = 10.0

_QUANTIZATION_SCALE = 1 << 16

_Sentence = tuple[str, ...]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    At most ``sample_rows`` labelled rows are sampled per class, and only a few sentences from each
    are collected to the driver. ``landmarks`` is the number of words in the Nyström approximation.
    ``decay`` and ``degree`` are kernel parameters, and ``cost`` is the SVM's misclassification
    penalty.
    """

    sample_rows: int = 2500
    landmarks: int = 384
    decay: float = 0.8
    degree: int = 3
    cost: float = 2.0
    passes: int = 3
    seed: int = 0


class _MarginScorer:
    """Computes each sentence's margin as a bias plus the sum of its word scores."""

    def __init__(
        self, score_words: Callable[[list[str]], Iterable[float]], bias: float
    ) -> None:
        self.word_values = WordCache(score_words)
        self._bias = bias

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's top margins, clipped and shifted to span 0 (clean) to 2 (toxic)."""
        margins, _ = self._worst(SentenceBatch.of(texts), len(texts), _TOP_MARGIN_COUNT)
        return np.clip(margins, -1, 1) + 1

    def witnesses(self, texts: pa.Array) -> pa.Array:
        """Return each text's top margin and sentence, plus the next few with a positive margin."""
        sentences = SentenceBatch.of(texts)
        margins, indices = self._worst(sentences, len(texts), _MAX_CANDIDATE_SENTENCES)
        is_selected = margins > [-np.inf, *[0] * (_MAX_CANDIDATE_SENTENCES - 1)]
        selected = [
            list(map(sentences.spelled, row[mask]))
            for row, mask in zip(indices, is_selected)
        ]
        columns = [
            pa.array(margins[:, 0]),
            pa.array(selected, pa.list_(pa.list_(pa.string()))),
        ]
        return pa.StructArray.from_arrays(columns, ["margin", "sentences"])

    def _worst(
        self, sentences: SentenceBatch, texts: int, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        word_scores = np.array(self.word_values(sentences.words), float)
        remaining = self._bias + sentences.totals(word_scores)
        bounds = run_bounds(sentences.texts)
        margins = np.full((texts, top_k), -np.inf)
        indices = np.zeros((texts, top_k), int)
        for rank in range(top_k):
            max_margins = np.repeat(
                np.maximum.reduceat(remaining, bounds[:-1]), np.diff(bounds)
            )
            ties = np.flatnonzero(remaining == max_margins)
            top_indices = ties[run_bounds(sentences.texts[ties])[:-1]]
            margins[sentences.texts[top_indices], rank] = remaining[top_indices]
            indices[sentences.texts[top_indices], rank] = top_indices
            remaining[top_indices] = -np.inf
        return margins, indices


class ToxicityModel:
    """A fitted SVM with sigmoid calibration that maps a text's top margins to a probability."""

    def __init__(self, margins: _MarginScorer, calibration: np.ndarray) -> None:
        self._scores = partial(_scores, margins, calibration)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> Self:
        """Train on single sentences or whole texts whose ids are labelled 1 or 0 in ``labels``.

        This is multiple-instance learning: every sentence of a clean text is clean, but a toxic
        label does not identify the toxic sentences. Each pass selects every text's highest-margin
        sentences on the executors, assigns them the text's label, and refits the SVM. Null labels
        and texts are ignored, texts are deduplicated, and an id with conflicting labels is treated
        as toxic. If either class has no words, the model scores every text as 0.
        """
        texts = docs.select(
            column_named(id_column).alias("id"),
            column_named(text_column).cast("string").alias("text"),
        )
        labels_df = labels.select(
            column_named(id_column).alias("id"),
            column_named(label_column).cast("boolean").alias("toxic"),
        )
        sample_df, label_counts = _sample_labelled_texts(
            texts.dropna(), labels_df.dropna(), config
        )
        sample_counts = dict(sample_df.groupBy("toxic").count().collect())
        fallback_model = cls(
            _MarginScorer(partial(_score_by_toxic_terms, {}), -1),
            np.array([0] * _TOP_MARGIN_COUNT + [-np.inf]),
        )
        if len(sample_counts) < 2:
            return fallback_model
        toxic_terms = _find_toxic_terms(
            sample_df, sample_counts[True] / sum(sample_counts.values())
        )
        scorer = _MarginScorer(partial(_score_by_toxic_terms, toxic_terms), -1)
        clean = set()
        for _ in range(config.passes):
            toxic, hard_negatives = _select_training_sentences(sample_df, scorer)
            clean |= hard_negatives
            if not clean or not toxic:
                return fallback_model
            scorer = _fit_svm(sorted(toxic), sorted(clean), scorer, config)
        weights = {
            label: label_counts[label] / count for label, count in sample_counts.items()
        }
        return cls(scorer, _calibrate(sample_df, scorer, weights))

    def column(self, spark: SparkSession, text: Column) -> Column:
        """Return each text's toxicity probability. Texts with no words get the minimum score."""
        return batch_udf(spark, self._scores, "double")(text.cast("string"))

    def predict(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` columns, replacing any existing columns of those names.

        ``predicted`` is 1 when ``score >= threshold``. Null and empty texts are also scored.
        """
        scored_df = docs.withColumn(
            "score", self.column(docs.sparkSession, column_named(text_column))
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def keep(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Filter to the rows that score below ``threshold``, leaving their columns unchanged."""
        return docs.filter(
            self.column(docs.sparkSession, column_named(text_column)) < threshold
        )


def _scores(
    margins: _MarginScorer, calibration: np.ndarray, texts: pa.Array
) -> pa.Array:
    *weights, bias = calibration
    return pa.array(sigmoid((margins.evidence(texts) * weights).sum(axis=1) + bias))


def _sample_labelled_texts(
    texts: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, dict[bool, int]]:
    """Return a stratified sample of labelled texts and the class counts before sampling.

    Near-duplicates are removed, since every word of a heavily duplicated toxic text would otherwise
    look toxic. Each class is deduplicated on the minimum and maximum shingle hash, which most
    near-duplicates share.
    """
    labels_df = materialize(
        labels_df.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "id", "left_semi")
    )
    sampled_labels_df = union_all(
        labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("id", F.lit(config.seed)))
        .limit(config.sample_rows)
        for label in (False, True)
    )
    shingles = F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 3)))
    sample_df = (
        texts.join(broadcast_if_small(materialize(sampled_labels_df)), "id")
        .withColumn("words", F.split("text", r"\s+"))
        .withColumn("family", F.xxhash64(F.array_min(shingles), F.array_max(shingles)))
        .repartition(texts.sparkSession.sparkContext.defaultParallelism, "family")
        .groupBy("family", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return materialize(sample_df), dict(labels_df.groupBy("toxic").count().collect())


def _word_and_stem(word: str) -> tuple[str, str]:
    return word, f"{word[:_STEM_LENGTH]}-"


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return each text's capped word and stem frequencies, counting a word once per sentence."""
    sentences = SentenceBatch.of(texts)
    term_counts = []
    ends = sentences.bounds[np.searchsorted(sentences.texts, np.arange(1, len(texts)))]
    for tokens in np.split(sentences.tokens, ends):
        counts = Counter(
            term
            for token in tokens.tolist()
            for term in _word_and_stem(sentences.words[token])
        )
        term_counts.append(
            [(term, min(count, _MAX_TERM_FREQUENCY)) for term, count in counts.items()]
        )
    return pa.array(term_counts, pa.map_(pa.string(), pa.int32()))


def _find_toxic_terms(sample_df: DataFrame, base_rate: float) -> dict[str, float]:
    """Return the words and stems most associated with toxic texts, by log-likelihood ratio."""
    terms_udf = batch_udf(sample_df.sparkSession, _extract_terms, "map<string, int>")
    toxic_rate = F.col("share")
    kl_divergence = toxic_rate * F.log(toxic_rate / base_rate) + F.when(
        toxic_rate < 1, (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    return dict(
        sample_df.select("toxic", F.explode(terms_udf("text")))
        .groupBy("key")
        .agg(
            F.expr("sum(value) AS uses"),
            F.expr("sum(value * int(toxic)) / sum(value) AS share"),
        )
        .filter(toxic_rate > (1 + base_rate) / 2)
        .select("key", (F.col("uses") * kl_divergence).alias("ratio"))
        .orderBy(F.desc("ratio"), "key")
        .limit(_MAX_TOXIC_TERMS)
        .collect()
    )


def _score_by_toxic_terms(
    toxic_terms: dict[str, float], words: list[str]
) -> Iterable[float]:
    """Yield scores that exceed 1 for significant words, scaled so that the top word dominates."""
    for word in words:
        yield (
            max(toxic_terms.get(term, 0) for term in _word_and_stem(word))
            / _SIGNIFICANCE_THRESHOLD
        ) ** 4


def _select_training_sentences(
    sample_df: DataFrame, margins: _MarginScorer
) -> tuple[set[_Sentence], set[_Sentence]]:
    """Return the highest-margin sentences of the toxic texts and of the clean texts.

    Toxic texts with only low-margin sentences would add label noise, so they are skipped unless no
    other toxic texts are available.
    """
    schema = "margin double, sentences array<array<string>>"
    candidates_udf = batch_udf(sample_df.sparkSession, margins.witnesses, schema)
    toxic, low_confidence, clean = set(), set(), set()
    for is_toxic, (margin, sentences) in sample_df.select(
        "toxic", candidates_udf("text")
    ).collect():
        target = (
            (toxic if margin > _MIN_TOXIC_MARGIN else low_confidence)
            if is_toxic
            else clean
        )
        target.update(map(tuple, sentences))
    return toxic or low_confidence, clean


def _fit_svm(
    toxic: list[_Sentence],
    clean: list[_Sentence],
    prev_scorer: _MarginScorer,
    config: TrainingConfig,
) -> _MarginScorer:
    """Fit the SVM, choosing landmarks from the highest-scoring word of each sentence.

    Sentences are capped per toxic word so that the most frequent words do not dominate. Unambiguous
    misspellings are inserted into clean sentences, where no other toxic word can explain the label.
    """
    rng = np.random.default_rng(config.seed)
    words = sorted({word for sentence in toxic + clean for word in sentence})
    get_score = dict(zip(words, prev_scorer.word_values(words))).get
    sentences_by_word = defaultdict(list)
    for index in rng.permutation(len(toxic)):
        sentences_by_word[max(toxic[index], key=get_score)].append(toxic[index])
    toxic_words = sorted(
        sentences_by_word, key=lambda word: -len(sentences_by_word[word])
    )
    toxic_words = toxic_words[: max(1, config.landmarks * 2 // 3)]
    hard_negatives = sorted(
        (max(sentence, key=get_score) for sentence in clean),
        key=get_score,
        reverse=True,
    )
    landmarks = list(dict.fromkeys(toxic_words + hard_negatives))[: config.landmarks]
    kernel = SubsequenceKernel(landmarks, config.decay, config.degree)

    examples = [(sentence, -1, 1.0) for sentence in clean]
    for toxic_word in toxic_words:
        selected = sentences_by_word[toxic_word][:_SENTENCES_PER_TOXIC_WORD]
        weight = (
            _MISSPELLING_WEIGHT * len(sentences_by_word[toxic_word]) / len(selected)
        )
        for sentence in selected:
            misspelling = _insert_random_letter(toxic_word, rng)
            augmented = tuple(
                misspelling if word == toxic_word else word for word in sentence
            )
            examples += [(sentence, 1, 1.0), (augmented, 1, weight)]
    confident_words = [
        word
        for word in toxic_words
        if len(sentences_by_word[word]) >= _MIN_CONFIDENT_SENTENCES
    ]
    for misspelling in _generate_unambiguous_misspellings(
        confident_words, clean, kernel, rng
    ):
        context_words = sorted(clean[rng.integers(len(clean))], key=get_score)[:-1]
        examples.append(((*context_words, misspelling), 1, 1.0))
    sentences, labels, sample_weights = zip(*examples)
    whitening = kernel.whitening()
    blocks = (
        _embed_sentences(batch, kernel, whitening) for batch in batched(sentences, 500)
    )
    features = np.fromiter(
        chain.from_iterable(blocks), (float, whitening.shape[1:]), len(sentences)
    )
    weights, bias = fit_svm(
        features, np.array(labels), config.cost * np.array(sample_weights)
    )
    return _MarginScorer(
        partial(_compute_word_scores, kernel, whitening @ weights), bias
    )


def _generate_unambiguous_misspellings(
    toxic_words: list[str],
    clean: list[_Sentence],
    kernel: SubsequenceKernel,
    rng: np.random.Generator,
) -> Iterator[str]:
    """Yield misspellings that are clearly closer to their toxic landmark than any clean word is.

    Training on these generalises to spelling variants without flagging similar clean words.
    """
    one_hot = np.eye(len(kernel.landmarks))[
        :, list(map(kernel.landmarks.index, toxic_words))
    ]
    max_clean_sims = np.zeros(len(toxic_words))
    for batch in batched(
        sorted({word for sentence in clean for word in sentence}), 2000
    ):
        max_clean_sims = np.maximum(
            max_clean_sims, kernel.project(list(batch), one_hot).max(axis=0)
        )
    for toxic_word, selector, max_clean_sim in zip(
        toxic_words, one_hot.T, max_clean_sims
    ):
        candidates = [
            _insert_random_letter(toxic_word, rng) for _ in range(_MISSPELLINGS)
        ]
        yield from compress(
            candidates,
            kernel.project(candidates, selector)
            > _CLEAN_WORD_SEPARATION * max_clean_sim,
        )


def _compute_word_scores(
    kernel: SubsequenceKernel, weights: np.ndarray, words: list[str]
) -> list[float]:
    """Return quantized word scores, so sums are exact and a text scores the same in any batch."""
    return (
        np.rint(kernel.project(words, weights) * _QUANTIZATION_SCALE)
        / _QUANTIZATION_SCALE
    ).tolist()


def _embed_sentences(
    sentences: Sequence[_Sentence], kernel: SubsequenceKernel, whitening: np.ndarray
) -> np.ndarray:
    words, tokens = np.unique(
        [word for sentence in sentences for word in sentence], return_inverse=True
    )
    word_embeddings = kernel.project(words.tolist(), whitening)
    ends = lengths_to_offsets(list(map(len, sentences)))[1:-1]
    return np.array(
        [word_embeddings[word_ids].sum(axis=0) for word_ids in np.split(tokens, ends)]
    )


def _insert_random_letter(word: str, rng: np.random.Generator) -> str:
    pos = rng.integers(1, max(len(word), 2))
    return word[:pos] + chr(rng.integers(ord("a"), ord("z") + 1)) + word[pos:]


def _calibrate(
    sample_df: DataFrame, margins: _MarginScorer, weights: dict[bool, float]
) -> np.ndarray:
    """Fit Platt scaling on whole texts, reweighting the classes to their original proportions."""

    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.array(margins.evidence(texts).tolist(), pa.list_(pa.float64()))

    features_udf = batch_udf(sample_df.sparkSession, compute_features, "array<double>")
    labels, features = zip(
        *sorted(sample_df.select("toxic", features_udf("text")).collect())
    )
    sample_weights = np.array([weights[label] for label in labels])
    return fit_sigmoid(
        np.array(features), np.array(labels), sample_weights / sample_weights.mean()
    )
