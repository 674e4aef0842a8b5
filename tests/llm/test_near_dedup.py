import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_texts_df, words
from tidemark.llm import groups, near_dedup
from tidemark.llm.alignment import within_edit_distance
from tidemark.llm.near_dedup import drop_near_duplicates, duplicate_classes
from tidemark.llm.order_minhash import OrderMinHash
from tidemark.sources.literals import create_local_relation


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_classes(texts: list[list[str]]) -> list[int]:
    shingles = [
        [tuple(text[k : k + 5]) for k in range(max(1, len(text) - 4))] for text in texts
    ]
    classes = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if classes[i] != classes[j] and set(left) & set(right):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                low, high = sorted((classes[i], classes[j]))
                classes = [low if label == high else label for label in classes]
    return classes


def apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    tokens = list(tokens)
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + rng.randint(0, 1)] = words(
            rng.randint(0, 1), rng.getrandbits(40)
        )
    return tokens


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 2), min_size=1, max_size=45)] * 2, st.integers(0, 30))
def test_banded_alignment_matches_full_edit_distance(left, right, shift):
    for pair in ((left, right), ([7] * shift + left * 3, left * 3 + [8] * shift)):
        distance = edit_distance(*pair)
        arrays = list(map(np.array, pair))
        assert within_edit_distance(*arrays, distance)
        assert not within_edit_distance(*arrays, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    passages = [" ".join(words(200, seed)) for seed in range(8)]
    text = " ".join(passages)
    reordered = " ".join(reversed(passages))
    texts = pa.array(
        [text, text.upper() + " one more", reordered, " ".join([text] * 3)]
    )
    original, *variants = np.array(
        OrderMinHash(sketches=200).sketch(texts).field("buckets").tolist()
    )
    duplicate_sim, reordered_sim, repeated_sim = (
        (variant == original).mean() for variant in variants
    )
    assert duplicate_sim > 0.9 and reordered_sim < 0.2 and repeated_sim < 0.2


@pytest.mark.parametrize("most_rows", [0, groups.MOST_ROWS_TO_BROADCAST])
def test_duplicate_classes_match_brute_force(spark, monkeypatch, most_rows):
    monkeypatch.setattr(groups, "MOST_ROWS_TO_BROADCAST", most_rows)
    monkeypatch.setattr(near_dedup, "_TEXTS_PER_SIDE", 3)
    rng, texts = random.Random(most_rows), []
    for seed in range(12):
        variants = [words(rng.choice([3, 30, 70]), seed)]
        for _ in range(14):
            variants.append(
                apply_random_edits(
                    rng.choice(variants) + ["end"], rng.randint(0, 4), rng
                )
            )
        texts += variants
    texts += [
        words(40, 99) + words(rng.randint(2, 30), 100 + seed) for seed in range(30)
    ]
    rng.shuffle(texts)
    actual = sorted(
        duplicate_classes(make_texts_df(spark, list(map(" ".join, texts)))).collect()
    )
    assert [row.class_id for row in actual] == brute_force_classes(texts)
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_large_groups_require_few_alignments(spark, monkeypatch):
    pair_counts = []
    original_links = near_dedup._links

    def links_spy(searches, *args):
        side_counts = (
            searches.distinct()
            .groupBy("search")
            .pivot("is_seeker", [False, True])
            .count()
        )
        pair_counts.extend(
            n_candidates * n_queries
            for _, n_candidates, n_queries in side_counts.collect()
        )
        return original_links(searches, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    rng = random.Random(0)
    duplicates = [words(100, 0)] * 500 + [
        apply_random_edits(words(100, 0), 2, rng) for _ in range(500)
    ]
    shared_prefix_texts = [words(70, 1) + words(30, seed) for seed in range(2, 502)]
    result = duplicate_classes(
        make_texts_df(spark, list(map(" ".join, duplicates + shared_prefix_texts)))
    )
    assert [row.class_id for row in sorted(result.collect())] == [0] * 1000 + [
        *range(1000, 1500)
    ]
    assert sum(pair_counts) < 6000


def test_deduplication_handles_edge_cases(spark):
    long_doc = words(120_000, 0)
    rows = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(4, "Two  Words"), (5, "two\nwords "), (6, "two"), (6, "two")],
        *[
            (7, " ".join(long_doc)),
            (8, " ".join(long_doc[40:])),
            (9, " ".join(long_doc[:50_000])),
        ],
        *[(None, "two"), (None, "two")],
    ]
    docs = create_local_relation(spark, rows, "doc_id long, text string").withColumns(
        dict.fromkeys(["node", "row", "class_id", "a.b"], F.lit("x"))
    )
    classes = {row.doc_id: row.class_id for row in duplicate_classes(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9}
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        1,
        4,
        6,
        7,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_texts_df(spark, [])).count() == 0
