import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import INVALID_VECTORS, make_vectors_df
from tidemark.llm.embedding_dedup import MultiIndexConfig, embedding_duplicates
from tidemark.llm.multi_index import MultiIndex
from tidemark.llm.vectors import normalize_rows


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_rows(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def brute_force_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(1), labels
    ):
        labels = min_labels
    return labels.tolist()


def test_finds_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.normal(size=(1000, 64)))
    vectors = np.concatenate(
        [originals, 3 * (originals + rng.normal(0, 0.04, (1000, 64)))]
    )
    result = embedding_duplicates(
        make_vectors_df(spark, vectors), search=MultiIndexConfig(cell_rows=8)
    )
    counts = np.array([row.n_links for row in sorted(result.collect())])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert 500 < expected.sum() < 1900
    assert (counts <= expected).all()
    assert counts.sum() >= 0.97 * expected.sum()


def test_dense_cluster_and_skewed_cells_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(600, 16)))
    vectors[100:400] = vectors[0] + rng.normal(size=(300, 16)) * np.linspace(
        [0], [0.1], 300
    )
    vectors[400:450] = vectors[1]
    config = MultiIndexConfig(
        target_recall=1, cell_rows=150, shard_rows=40, lane_rows=70
    )
    actual = sorted(
        embedding_duplicates(make_vectors_df(spark, vectors), search=config).collect()
    )
    adjacency = brute_force_adjacency(vectors)
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in actual] == brute_force_components(adjacency)
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_routing_probes_few_cells_and_skips_dense_cluster_members():
    rng = np.random.default_rng(2)
    sample = normalize_rows(rng.normal(size=(6000, 64)))
    sample[::3] = normalize_rows(sample[0] + rng.normal(0, 0.005, (2000, 64)))
    index = MultiIndex(sample, cells=225, threshold=0.95, target_recall=0.99, seed=0)
    assigned_cells, probe_rows, _ = index.route(sample)
    assert (assigned_cells[::3] == index.grid_cells).all()
    assert (probe_rows % 3 != 0).all()
    assert len(probe_rows) / 4000 < index.grid_cells / 15


def test_invalid_vectors_are_singletons_and_duplicate_rows_count_once(spark):
    df = make_vectors_df(spark, [[1.0] * 8, [1e200] * 8, [1.0], *INVALID_VECTORS])
    df = df.union(df).union(df.withColumn("vec_id", F.lit(None)))
    df = df.withColumns(dict.fromkeys(["id", "node", "kept", "n_links"], F.lit("x")))
    assert sorted(embedding_duplicates(df).collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(2, 9)),
    ]


def test_handles_no_valid_vectors_and_rejects_invalid_threshold(spark):
    df = make_vectors_df(spark, [[0.0, 0.0]])
    assert embedding_duplicates(df).collect() == [(0, 0, 0, True)]
    assert embedding_duplicates(df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        embedding_duplicates(df, threshold=1.5)
