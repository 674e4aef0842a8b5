"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.groups import fingerprint
from tidemark.llm.hilbert import ShiftedCurves
from tidemark.llm.tasks import (
    batch_udf,
    indices_within_segments,
    run_bounds,
    iter_key_runs,
    broadcast_model,
)
from tidemark.llm.vectors import (
    as_matrix,
    normalize_rows,
    filter_valid_vectors,
    most_common_dimension,
)
from tidemark.operators.frames import salted_left_join, with_row_number
from tidemark.sources.literals import create_local_relation
from tidemark.sources.workspace import materialize

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, rank int, neighbour_id long, score double"
_MATCH_SCHEMA = "probe long, id long, score double"
_PROBES_PER_BATCH = 256
_MATCHES_BEFORE_MERGE = 500_000


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings for the Hilbert curve orderings and the search radius along each one.

    Each of the ``curves`` orderings is split into blocks of ``block_rows``. A query is compared
    with its own block and an equal number on either side. That radius is calibrated so that
    ``calibration_queries`` sampled queries reach ``target_recall`` against a brute-force search.
    """

    curves: int = 16
    projected_dimension: int = 12
    block_rows: int = 512
    target_recall: float = 0.96
    calibration_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product, excluding its own id.

    The columns are ``query_id``, a 1-based ``rank``, ``neighbour_id`` and ``score``, the inner
    product of the original vectors in double precision. Ties go to the smaller id, and a query
    with fewer than ``k`` candidates returns all of them. Narrow search windows suffice for
    clustered vectors; for unstructured vectors they widen until the cost matches brute force.

    Rows are skipped if their id is null, or their vector is null, zero, non-finite, contains a
    null or does not have the most common dimension. Duplicate rows count once. An id with several
    vectors also counts once, with its best score. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    items = filter_valid_vectors(vectors, id_column, vector_column)
    dimension, _ = most_common_dimension(items)
    if not dimension:
        return create_local_relation(vectors.sparkSession, [], _RESULT_SCHEMA)
    items, valid_queries = (
        df.filter(F.size("vector") == dimension).withColumn(
            "same", fingerprint(F.col("vector"))
        )
        for df in (items, filter_valid_vectors(queries, id_column, vector_column))
    )
    # Fetch one extra neighbour, because a query may match its own row.
    top_k = k + 1
    points = _deduplicate_points(items, valid_queries, top_k)
    indexed_points = materialize(
        points.join(_assign_blocks(points, dimension, search), "point")
    )
    radius = _calibrate_radius(indexed_points, dimension, top_k, search)
    logger.info(
        "Each query visits %d blocks of %d curves", 2 * radius + 1, search.curves
    )
    matches = _top_k_matches(
        _window_matches(indexed_points, radius, dimension, top_k), top_k
    )

    match_lists = matches.groupBy("probe").agg(
        F.collect_list(F.struct("id", "score")).alias("found")
    )
    probes = points.filter("is_probe").select("same", F.col("point").alias("probe"))
    query_keys = valid_queries.select("same", F.col("id").alias("query_id"))
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), "neighbour_id"
    )
    return (
        salted_left_join(
            query_keys, match_lists.join(probes, "probe"), ["same"], "query_id"
        )
        .select("query_id", F.inline("found"))
        .filter(F.col("id") != F.col("query_id"))
        .groupBy("query_id", F.col("id").alias("neighbour_id"))
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "neighbour_id", "score")
    )


def _deduplicate_points(items: DataFrame, queries: DataFrame, top_k: int) -> DataFrame:
    """Return one probe per distinct query vector, plus every item that can appear in a result.

    Identical vectors tie, so only their ``top_k`` smallest ids can ever be returned. Spark applies
    these rank limits before the shuffle, which prevents skew from heavily duplicated vectors.
    """
    rank = F.dense_rank().over(Window.partitionBy("same").orderBy("id"))

    def limit_per_vector(df: DataFrame, max_ids: int, is_probe: bool) -> DataFrame:
        limited = df.withColumn("rank", rank).filter(F.col("rank") <= max_ids)
        return limited.select(
            "same", "id", "vector", F.lit(is_probe).alias("is_probe")
        ).distinct()

    points = limit_per_vector(items, top_k, False).unionByName(
        limit_per_vector(queries, 1, True)
    )
    return materialize(points.withColumn("point", F.monotonically_increasing_id()))


def _assign_blocks(
    points: DataFrame, dimension: int, search: CurveSearchConfig
) -> DataFrame:
    """Assign each point a block on every curve, using one distributed sort of only the keys."""
    curves = ShiftedCurves(
        dimension, search.curves, search.projected_dimension, search.seed
    )

    def compute_curve_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(normalize_rows(as_matrix(vectors, dimension)))
        num_vectors, num_curves, key_width = keys.shape
        flat_keys = pa.Array.from_buffers(
            pa.binary(key_width),
            num_vectors * num_curves,
            [None, pa.py_buffer(keys.tobytes())],
        )
        return pa.ListArray.from_arrays(
            np.arange(num_vectors + 1) * num_curves, flat_keys.cast(pa.binary())
        )

    keys_udf = batch_udf(points.sparkSession, compute_curve_keys, "array<binary>")
    point_keys = points.select(
        "point", F.posexplode(keys_udf("vector")).alias("curve", "key")
    )
    curve_position = (F.col("position") - 1) % points.count()
    return (
        with_row_number(point_keys, "curve", "key", "point")
        .withColumn("block", F.floor(curve_position / search.block_rows))
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("curve", "block")))["block"].alias(
                "blocks"
            )
        )
    )


def _calibrate_radius(
    indexed_points: DataFrame, dimension: int, top_k: int, search: CurveSearchConfig
) -> int:
    """Return the search radius, in blocks, at which sampled probes reach the target recall."""
    sample = (
        indexed_points.filter("is_probe")
        .orderBy("same")
        .limit(search.calibration_queries)
        .select(F.col("point").alias("id"), "vector", "blocks")
        .toArrow()
    )
    if not sample.num_rows:
        return 1
    probes = broadcast_model(
        indexed_points.sparkSession, _Vectors.of(sample, dimension)
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (_Vectors.of(batch, dimension) for batch in batches)
        return _merged(
            (m for block in blocks for m in _match_probes(probes.value, block, top_k)),
            top_k,
        )

    items = indexed_points.filter("NOT is_probe")
    ground_truth = _top_k_matches(
        items.select("id", "vector").mapInArrow(brute_force_search, _MATCH_SCHEMA),
        top_k,
    )
    probe_blocks = indexed_points.sparkSession.createDataFrame(
        sample.select(["id", "blocks"])
    )
    pairs = ground_truth.join(
        F.broadcast(probe_blocks.toDF("probe", "origin")), "probe"
    )
    block_distance = F.array_min(
        F.zip_with("origin", "blocks", lambda x, y: F.abs(x - y))
    )
    radius_df = items.join(F.broadcast(pairs), "id").agg(
        F.percentile(block_distance, search.target_recall)
    )
    return max(1, int(np.ceil(radius_df.first()[0])))


def _window_matches(
    indexed_points: DataFrame, radius: int, dimension: int, top_k: int
) -> DataFrame:
    """Score every block against the probes whose search windows cover it.

    Each task buffers one block at a time and streams the probes against it. Range partitioning
    keeps adjacent blocks together, so most of a window's matches are merged before the shuffle.
    """
    point_radius = F.when(F.col("is_probe"), radius).otherwise(0)
    block_range = F.sequence(
        F.greatest(F.col("home") - point_radius, F.lit(0)), F.col("home") + point_radius
    )
    block_points = indexed_points.select(
        F.when(F.col("is_probe"), F.col("point")).otherwise(F.col("id")).alias("id"),
        "is_probe",
        "vector",
        F.posexplode("blocks").alias("curve", "home"),
    ).select("curve", F.explode(block_range).alias("block"), "is_probe", "id", "vector")

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Matches]:
        key_runs = iter_key_runs(batches, "curve", "block", "is_probe")
        for _, block in groupby(key_runs, lambda run: run[0][:2]):
            buffered_items = []
            for (_, _, is_probe), batch in block:
                vectors = _Vectors.of(batch, dimension)
                if is_probe:
                    for items in buffered_items:
                        yield from _match_probes(vectors, items, top_k)
                else:
                    buffered_items.append(vectors)

    return (
        block_points.repartitionByRange("curve", "block")
        .sortWithinPartitions("curve", "block", "is_probe")
        .mapInArrow(
            lambda batches: _merged(score_blocks(batches), top_k), _MATCH_SCHEMA
        )
    )


def _top_k_matches(matches: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` highest-scoring distinct matches for each probe."""
    rank = F.dense_rank().over(
        Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    )
    return (
        matches.withColumn("rank", rank)
        .filter(F.col("rank") <= top_k)
        .drop("rank")
        .distinct()
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, dimension: int) -> "_Vectors":
        return cls(batch["id"].to_numpy(), as_matrix(batch["vector"], dimension))


class _Matches(NamedTuple):
    probe: np.ndarray
    id: np.ndarray
    score: np.ndarray

    def best(self, top_k: int) -> "_Matches":
        order = np.lexsort((self.id, -self.score, self.probe))
        order = order[run_bounds(self.probe[order], self.id[order])[:-1]]
        order = order[
            indices_within_segments(np.diff(run_bounds(self.probe[order]))) < top_k
        ]
        return _Matches(*(column[order] for column in self))


def _match_probes(probes: _Vectors, items: _Vectors, top_k: int) -> Iterator[_Matches]:
    """Yield the ``top_k`` highest-scoring items for each probe.

    A matrix product selects candidates, with a tolerance for rounding error. Their scores are then
    summed from left to right, so a pair scores identically in every block and ties are preserved.
    """
    kth = max(len(items.ids) - top_k, 0)
    tolerance = (
        4 * items.matrix.shape[1] * np.finfo(float).eps * np.abs(items.matrix).max()
    )
    for start in range(0, len(probes.ids), _PROBES_PER_BATCH):
        probe_batch = probes.matrix[start : start + _PROBES_PER_BATCH]
        approx_scores = probe_batch @ items.matrix.T
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance * np.abs(
            probe_batch
        ).sum(axis=1)
        rows, columns = np.nonzero(approx_scores >= cutoff[:, None])
        scores = np.zeros(len(rows))
        for probe_axis, item_axis in zip(probe_batch.T, items.matrix.T):
            scores += probe_axis[rows] * item_axis[columns]
        yield _Matches(probes.ids[start + rows], items.ids[columns], scores).best(top_k)


def _merged(matches: Iterable[_Matches], top_k: int) -> Iterator[pa.RecordBatch]:
    """Buffer matches in bounded batches and reduce each batch to the ``top_k`` per probe."""

    def merge_top_k(chunks: list[_Matches]) -> pa.RecordBatch:
        return pa.record_batch(
            _Matches(*map(np.concatenate, zip(*chunks))).best(top_k)._asdict()
        )

    pending, num_pending = [], 0
    for chunk in matches:
        pending.append(chunk)
        num_pending += len(chunk.id)
        if num_pending >= _MATCHES_BEFORE_MERGE:
            yield merge_top_k(pending)
            pending, num_pending = [], 0
    if pending:
        yield merge_top_k(pending)
