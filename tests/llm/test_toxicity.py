import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df, words
from tidemark.llm.sentences import SentenceBatch
from tidemark.llm.string_kernel import SubsequenceKernel
from tidemark.llm.toxicity import ToxicityModel, TrainingConfig
from tidemark.sources.literals import create_local_relation

# Insults made up for these tests.
INSULTS = ["blorgwit", "snivquat", "zumjexy"]
VOCABULARY = words(300, 0)


def generate_text(num_sentences: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        " ".join(rng.choices(VOCABULARY, k=8)) + "." for _ in range(num_sentences)
    )


def subsequence_weights(word: str, decay: float) -> dict:
    weights, padded = Counter(), f" {word} "
    for indices in combinations(range(len(padded)), 3):
        weights[tuple(padded[i] for i in indices)] += decay ** (
            indices[2] - indices[0] - 2
        )
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(3, i)} {INSULTS[i % 3] * (i % 4 == 0)} {generate_text(3, -i)}"
        for i in range(400)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (400, 1),
    ]
    labels_df = create_local_relation(
        spark, label_rows, "doc_id long, toxic int"
    ).withColumn("text", F.lit("x"))
    return ToxicityModel.fit(
        make_texts_df(spark, [*texts, None]), labels_df, TrainingConfig(sample_rows=200)
    )


def test_kernel_and_nystrom_map_match_definition():
    landmarks = ["cat", "cart", "banana", "é"]
    queries = ["caat", "ananas", "dog", "", "é", "tac"]
    kernel = SubsequenceKernel(landmarks, decay=0.5, degree=2)
    expected = [
        [
            sum(weight * landmark_vec.get(key, 0) for key, weight in query_vec.items())
            ** 2
            for landmark_vec in landmark_vecs
        ]
        for landmark_vecs in [[subsequence_weights(word, 0.5) for word in landmarks]]
        for query_vec in (subsequence_weights(word, 0.5) for word in queries)
    ]
    assert kernel.project(queries, np.eye(4)) == pytest.approx(
        np.array(expected), abs=1e-6
    )
    left, right = (
        kernel.project(batch, kernel.whitening()) for batch in (queries, landmarks)
    )
    assert left @ right.T == pytest.approx(np.array(expected), abs=1e-5)


def test_sentences_are_tokenized_into_normalized_word_sets():
    sentences = SentenceBatch.of(
        pa.array(["One, t-w-o one! 3\nf o u r", None, "?", "x" * 25])
    )
    assert [sentences.spelled(i) for i in range(len(sentences.texts))] == [
        ["one", "two"],
        ["four", "o", "r", "u"],
        ["x" * 15, "x" * 20],
    ]
    assert sentences.texts.tolist() == [0, 0, 3]


def test_detects_insults_obfuscated_with_separators_and_inserted_characters(
    spark, model
):
    obfuscated = [
        "BLORGWIT!!",
        "s.n.i.v.q.u.a.t",
        "z u m j e x y",
        "everybody,snivquat/again",
    ]
    obfuscated += ["blorxgwit", "snivvquat", "zum1jexy"]
    toxic = [
        f"{generate_text(5, 1000)} {insult} {generate_text(5, 1001)}"
        for insult in obfuscated
    ]
    clean = [generate_text(20, seed) for seed in range(2000, 2030)]
    predictions = model.predict(make_texts_df(spark, toxic + clean)).collect()
    assert [row.predicted for row in predictions] == [1] * len(toxic) + [0] * len(clean)


def test_small_training_set_detects_insertions_without_flagging_clean_look_alike(spark):
    look_alike = "blorgwait"
    toxic = [
        f"{generate_text(1, i)} {INSULTS[i % 3]} {generate_text(1, -i)}"
        for i in range(18)
    ]
    clean = [
        f"{generate_text(1, i)} {look_alike * (i % 9 == 0)} {generate_text(1, -i)}"
        for i in range(18, 99)
    ]
    docs_df = make_texts_df(spark, toxic + clean)
    model = ToxicityModel.fit(
        docs_df, docs_df.withColumn("toxic", F.col("doc_id") < len(toxic))
    )
    misspelt = [
        insult[:i] + letter + insult[i:]
        for insult in INSULTS[1:]
        for i in range(1, len(insult))
        for letter in "aekxß"
    ]
    texts = [
        f"{generate_text(2, 500)} {word} {generate_text(2, 501)}"
        for word in [look_alike, *misspelt]
    ]
    look_alike_pred, *misspelt_preds = (
        row.predicted for row in model.predict(make_texts_df(spark, texts)).collect()
    )
    assert look_alike_pred == 0 and np.mean(misspelt_preds) >= 0.95


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    long_text = generate_text(40_000, 7)
    texts = [
        f"{long_text} {INSULTS[0]}",
        long_text,
        long_text.replace(".", ""),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_texts_df(spark, texts).withColumn("score", F.lit("clash"))
    predictions = model.predict(docs_df).collect()
    assert [row.predicted for row in predictions] == [1] + [0] * (len(texts) - 1)
    assert all(0 <= row.score <= 1 for row in predictions)
    clean_counts_df = model.keep(docs_df.union(docs_df)).groupBy("score").count()
    assert clean_counts_df.collect() == [("clash", 2 * len(texts) - 2)]
    assert model.predict(docs_df.limit(0)).collect() == []


def test_scores_are_independent_of_partitioning(spark, model):
    docs_df = make_texts_df(
        spark, [f"{generate_text(2, i)} blor{words(1, i)[0]}wit" for i in range(99)]
    )
    single_partition, multi_partition = (
        sorted(model.predict(docs_df.repartition(n)).collect()) for n in (1, 7)
    )
    assert (
        single_partition == multi_partition
        and len({row.score for row in single_partition}) > 9
    )


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(0, 0), (1, 1)]])
def test_scores_are_zero_when_a_class_has_no_training_words(spark, marks):
    docs_df = make_texts_df(spark, ["some words", "123"])
    model = ToxicityModel.fit(
        docs_df, create_local_relation(spark, marks, "doc_id long, toxic int")
    )
    assert [row.score for row in model.predict(docs_df).collect()] == [0, 0]
