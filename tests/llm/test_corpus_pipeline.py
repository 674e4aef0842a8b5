import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, words
from tidemark.sources.literals import create_local_relation

FOOTER = "subscribe to our letter"
CLEAN_IDS = range(0, 120)
TOXIC_IDS = range(120, 150)
COPY, NEAR_COPY, LONG, NULL, EMPTY, FOREIGN = range(150, 156)


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(words(200, 0), k=word_count))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = {doc_id: f"{generate_text(80, doc_id)}\n{FOOTER}" for doc_id in CLEAN_IDS}
    # "zumjexy" is a made-up word that stands in for a toxic term.
    texts |= {
        doc_id: f"{generate_text(40, doc_id)} zumjexy. zumjexy" for doc_id in TOXIC_IDS
    }
    texts |= {
        COPY: texts[0],
        NEAR_COPY: f"well {generate_text(80, 1)}",
        LONG: generate_text(60_000, LONG),
    }
    texts |= {NULL: None, EMPTY: "", FOREIGN: "ночь и день"}
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id < LONG else None,
            "site" if doc_id % 2 else None,
            None,
        )
        for doc_id, text in texts.items()
    ]
    path = tmp_path_factory.mktemp("corpus")
    docs = create_local_relation(spark, rows + rows[5:7], DOCUMENT_SCHEMA)
    extra_columns = dict.fromkeys(
        ["score", "lang_pred", "predicted", "class_id", "ids"], F.lit("mine")
    )
    docs.withColumns(extra_columns).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in range(10, 145)]
    create_local_relation(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_by_stage = [
        {NULL, EMPTY, FOREIGN},
        set(TOXIC_IDS),
        set(),
        {COPY, NEAR_COPY},
    ]
    for (_, stage), expected_dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        result = spark.createDataFrame(stage(spark, docs, corpus_dir).toArrow())
        assert result.dtypes == docs.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs, result)
        )
        assert input_ids - output_ids == expected_dropped
        docs = result
    rows = docs.collect()
    assert len(rows) == len(CLEAN_IDS) + 1
    for row in rows:
        assert (
            FOOTER not in row.text
            and row.n_chars == len(row.text)
            and row.score == "mine"
        )


def test_pipeline_packs_clean_documents(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir).filter("start = 0").collect()
    assert sorted(piece.doc_id for piece in pieces) == [*CLEAN_IDS, LONG]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_local_relation(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_relation(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
