"""Test corpus plans on sample data against brute force, reference libraries or held-out labels."""

import base64
import hashlib
import zlib

import numpy as np
import pytest

from tests.support import assert_matches_sql, query_duckdb, get_sample_dir
from tidemark.llm import plans
from tidemark.llm.__main__ import main
from tidemark.llm.chunks import load_tokenizer, tokenizer_path

SMALL = get_sample_dir("sf0.01")
LARGE = get_sample_dir("sf0.1")


def column(data_dir: str, table: str, expression: str) -> dict:
    return dict(query_duckdb(data_dir, f"SELECT #1, {expression} FROM {table}"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_embedding_neighbours_meet_target_recall(spark):
    vectors = column(LARGE, "embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    nearest = ids[np.argsort(-scores[ids % 20 == 0], axis=1)[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, top_k in zip(ids[ids % 20 == 0], nearest)
        for vec_id in top_k
    }
    actual = set(
        plans.embedding_neighbours(spark, LARGE).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.9 * len(expected)


def test_embedding_link_counts_match_brute_force(spark):
    expected = query_duckdb(
        SMALL,
        """SELECT a.vec_id, count(b.vec_id) FROM embeddings a LEFT JOIN embeddings b
           ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.embedding, b.embedding) >= 0.95
           GROUP BY ALL""",
    )
    actual = plans.embedding_classes(spark, SMALL).select("vec_id", "n_links").collect()
    assert sorted(actual) == sorted(expected)


def test_license_scan_labels_exactly_the_documents_with_notices(spark):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC 4.0",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    texts = column(SMALL, "documents", "text")
    for row in plans.license_scan(spark, SMALL).collect():
        text = texts.pop(row.doc_id)
        assert row.licenses == [
            family for family, phrase in phrases.items() if phrase in text
        ]
        assert row.license in (row.licenses or ["none"])
    assert not texts


def test_archived_pages_have_expected_sizes_and_digests(spark):
    html_by_id = column(SMALL, "pages", "coalesce(html, '')")
    latest_id_by_html = {html: page_id for page_id, html in sorted(html_by_id.items())}
    for row in plans.page_archive(spark, SMALL).collect():
        html = html_by_id.pop(row.page_id)
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(html.encode()), digest)
        assert row.refers_to == (
            None if latest_id_by_html[html] == row.page_id else latest_id_by_html[html]
        )
    assert not html_by_id


def test_boilerplate_removal_matches_reference_sql(spark):
    result = plans.boilerplate_removal(spark, LARGE)
    assert_matches_sql(result, LARGE, plans.BOILERPLATE_REMOVAL_SQL)


def test_exact_duplicates_share_class_id(spark):
    texts = column(SMALL, "documents", "text")
    class_by_text = {}
    for row in plans.document_classes(spark, SMALL).collect():
        assert (
            class_by_text.setdefault(texts.pop(row.doc_id), row.class_id)
            == row.class_id
        )
    assert not texts


def test_token_digests_match_reference_tokenizer(spark):
    tokenizer = load_tokenizer(tokenizer_path(plans.WORD_TOKENIZER))
    expected = []
    for doc_id, text in column(SMALL, "documents", "coalesce(text, '')").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert sorted(plans.token_digests(spark, SMALL).collect()) == sorted(expected)


def test_packed_piece_checksums_match_token_ids(spark):
    tokenizer = load_tokenizer(tokenizer_path(plans.PACKING_TOKENIZER))
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in column(SMALL, "documents", "coalesce(text, '')").items()
    }
    pieces = plans.sequence_packing(spark, SMALL).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens >= 0.98 * 2048 * len({piece.sequence_id for piece in pieces})


def test_language_id_meets_accuracy_on_held_out_documents(spark):
    languages = column(SMALL, "documents", "lang")
    rows = plans.document_languages(spark, SMALL).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


@pytest.mark.parametrize(("data_dir", "least_f1"), [(SMALL, 0.7), (LARGE, 0.9)])
def test_toxicity_model_meets_f1_on_held_out_documents(spark, data_dir, least_f1):
    labels = column(data_dir, "labels", "toxic")
    rows = plans.toxicity_scores(spark, data_dir).filter("held_out").collect()
    pairs = np.array(
        [(row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels]
    )
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() >= least_f1


def test_cli_writes_plan_output_to_parquet(spark, tmp_path):
    main(["boilerplate_removal", SMALL, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, SMALL, plans.BOILERPLATE_REMOVAL_SQL)
