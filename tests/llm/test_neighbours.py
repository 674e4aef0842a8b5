from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import INVALID_VECTORS, make_vectors_df
from tidemark.llm.hilbert import hilbert_keys
from tidemark.llm.neighbours import CurveSearchConfig, nearest_neighbours


def brute_force_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [i for i in np.argsort(-scores, stable=True).tolist() if i != query_id][:k]


def group_neighbours_by_query(rows) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for row in sorted(rows):
        neighbours[row.query_id].append(row.neighbour_id)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


@pytest.mark.parametrize(("dimension", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimension, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimension)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    ordered_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("spread", "most_blocks"), [(0.1, 7), (10, 80)])
def test_calibrated_window_meets_recall_within_block_limit(
    spark, caplog, spread, most_blocks
):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 32))[rng.integers(100, size=4000)]
    vectors = centres + spread * rng.normal(size=centres.shape)
    vectors *= rng.uniform(1, 1.3, (4000, 1))
    df = make_vectors_df(spark, vectors)
    config = CurveSearchConfig(curves=8, block_rows=32, calibration_queries=80)
    with caplog.at_level("INFO", "tidemark.llm.neighbours"):
        queries = df.filter("vec_id % 20 = 0")
        actual = nearest_neighbours(df, queries, 10, search=config).collect()
    neighbours = group_neighbours_by_query(actual)
    hits = [
        len(set(neighbours[q]) & set(brute_force_neighbours(vectors, q, 10)))
        for q in range(0, 4000, 20)
    ]
    assert np.mean(hits) >= 9
    assert caplog.records[-1].args[0] <= most_blocks
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.neighbour_id], 1e-12
        )


def test_ties_among_many_identical_vectors_break_by_lowest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8))
    vectors[::2] = 9 * vectors[0]
    df = make_vectors_df(spark, vectors)
    neighbours = group_neighbours_by_query(
        nearest_neighbours(df, df.filter("vec_id % 25 = 0"), 5).collect()
    )
    assert neighbours == {
        q: brute_force_neighbours(vectors, q, 5) for q in range(0, 600, 25)
    }


def test_ignores_invalid_vectors_duplicate_rows_and_extra_columns(spark):
    df = make_vectors_df(
        spark, [[1.0] * 8, [2.0] * 8, [-1e30] * 8, [5.0], *INVALID_VECTORS]
    )
    df = df.union(df).union(df.withColumn("vec_id", F.lit(None)))
    df = df.withColumns(dict.fromkeys(["id", "score", "rank", "vector"], F.lit("x")))
    neighbours = group_neighbours_by_query(nearest_neighbours(df, df).collect())
    assert neighbours == {0: [1, 2], 1: [0, 2], 2: [0, 1]}


def test_empty_corpus_or_queries_return_no_rows(spark):
    df = make_vectors_df(spark, [[1.0, 2.0], [2.0, 1.0]])
    assert nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest_neighbours(df, df.limit(0)).count() == 0
