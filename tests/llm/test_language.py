from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_texts_df
from tidemark.llm import language
from tidemark.llm.language import NGramCounter, LanguageProfiles
from tidemark.sources.literals import create_local_relation

LABELLED_SCHEMA = "lang string, text string"
ENGLISH = (
    "The weather was fine and the children went through the fields with their mother. "
)
GERMAN = (
    "Das Wetter war schön und die Kinder gingen mit ihrer Mutter durch die Felder. "
)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("de", None),
        (None, "ночь"),
        ("xx", "123"),
    ]
    return LanguageProfiles.fit(create_local_relation(spark, rows, LABELLED_SCHEMA))


def test_ngram_counts_match_substring_counts_for_any_window_size(monkeypatch):
    normalized = " abab ab öl a abab "
    expected = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    counter = NGramCounter(3)
    for window_size in (2, 5, 1000):
        monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", window_size)
        _, counts = counter("ABab, 12 ab-Öl\na  abab")
        assert sorted(counts) == sorted(expected.values())


def test_predict_and_keep_handle_edge_cases(spark, profiles):
    long_text = ENGLISH * 2000 + GERMAN * 20_000
    texts = [
        None,
        "",
        "12 + 3",
        "the other mother",
        "DIE KINDER",
        long_text,
        "ночь и день",
        ENGLISH,
    ]
    docs = make_texts_df(spark, texts).withColumn("score", F.lit("clash"))
    predictions = profiles.predict(docs).collect()
    assert profiles.languages == ["de", "en"]
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "en",
        "de",
        "de",
    ]
    assert [predictions[0].score, predictions[-1].score] == [0, 1]
    filtered_rows = profiles.keep(docs.union(docs)).select("doc_id", "score").collect()
    assert sorted(filtered_rows) == sorted(
        [(doc_id, "clash") for doc_id in (3, 4, 5, 7)] * 2
    )
    assert [row.doc_id for row in profiles.keep(docs, ["de"]).collect()] == [4, 5]
    assert profiles.predict(docs.limit(0)).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    labelled_df = create_local_relation(
        spark, [("nn", ENGLISH), ("nb", ENGLISH)], LABELLED_SCHEMA
    )
    for train_df, expected in ((labelled_df, "nb"), (labelled_df.limit(0), "und")):
        assert (
            LanguageProfiles.fit(train_df).predict(labelled_df).first().lang_pred
            == expected
        )


def test_fit_rejects_high_cardinality_language_column(spark):
    labelled_df = spark.range(300).selectExpr("string(id) AS lang", "'word' AS text")
    with pytest.raises(ValueError, match="different values"):
        LanguageProfiles.fit(labelled_df)
