"""Near-duplicate detection for embeddings using an inverted multi-index."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import column_named
from tidemark.llm.components import connected_components, local_connected_components
from tidemark.llm.groups import lookup_join, explode_salts
from tidemark.llm.multi_index import MultiIndex
from tidemark.llm.tasks import batch_udf, lengths_to_offsets, iter_key_runs
from tidemark.llm.vectors import (
    as_matrix,
    normalize_rows,
    filter_valid_vectors,
    most_common_dimension,
)
from tidemark.sources.literals import create_local_relation
from tidemark.sources.workspace import materialize

# A vector id, a representative of its component, and a partial link count. Individual pairs are
# never emitted.
_LINK_SUMMARY_SCHEMA = "node long, hub long, n_links long"

_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class MultiIndexConfig:
    """Configuration for building the inverted multi-index.

    The codebooks are fitted on at most ``sample_rows`` vectors, with enough centroids for about
    ``cell_rows`` vectors per cell. ``target_recall`` applies to pairs exactly at the threshold. A
    cell with more than ``shard_rows`` indexed vectors, or more than ``lane_rows`` query vectors, is
    split into tiles that together still compare every pair.
    """

    target_recall: float = 0.99
    sample_rows: int = 32_768
    cell_rows: int = 256
    shard_rows: int = 2048
    lane_rows: int = 16_384
    seed: int = 0


def embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    search: MultiIndexConfig = MultiIndexConfig(),
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and find the connected components.

    Returns one row per id with ``n_links``, the number of directly linked vectors;
    ``component_id``, the smallest id in the component; and ``kept``, true only for that id.
    Every link is verified in double precision; a few near the threshold may be missed.

    Vectors that are null, zero, non-finite, contain a null or do not have the most common dimension
    get no links. Rows with a null id are dropped, and for duplicate ids the greatest valid vector
    is used. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not {threshold}")
    vectors = filter_valid_vectors(df, id_column, vector_column)
    links = materialize(_find_links(vectors, threshold, search))
    nodes = df.select(column_named(id_column).cast("long").alias("node")).dropna()
    component = F.coalesce("component", "node")
    return (
        nodes.withColumn("n_links", F.lit(0))
        .unionByName(links.drop("hub"))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(links), "node", "left")
        .select(
            F.col("node").alias(id_column),
            "n_links",
            component.alias("component_id"),
            (component == F.col("node")).alias("kept"),
        )
    )


def _find_links(
    vectors: DataFrame, threshold: float, search: MultiIndexConfig
) -> DataFrame:
    spark = vectors.sparkSession
    dimension, num_vectors = most_common_dimension(vectors)
    if not num_vectors:
        return create_local_relation(spark, [], _LINK_SUMMARY_SCHEMA)
    vectors = vectors.filter(F.size("vector") == dimension)
    index = _fit_index(vectors, dimension, num_vectors, threshold, search)
    route_udf = batch_udf(
        spark,
        partial(_route_to_cells, index, dimension),
        "home long, visits array<long>",
    )
    routed = materialize(
        vectors.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("route", route_udf("vector"))
        .select("id", "vector", "route.*")
    )
    verified_links = _split_into_tiles(routed, search).mapInArrow(
        partial(_verify_candidates, threshold, dimension), _LINK_SUMMARY_SCHEMA
    )

    members = routed.filter(F.col("home") >= index.grid_cells).selectExpr(
        "id AS node", "home"
    )
    clusters = members.groupBy("home").agg(
        F.min("node").alias("hub"), (F.count("*") - 1).alias("n_links")
    )
    # Safe to broadcast: an index has at most a few hundred dense clusters.
    return verified_links.unionByName(
        members.join(F.broadcast(clusters), "home").drop("home")
    )


def _fit_index(
    vectors: DataFrame,
    dimension: int,
    num_vectors: int,
    threshold: float,
    search: MultiIndexConfig,
) -> MultiIndex:
    sample_key = F.pmod(F.xxhash64("id", F.lit(search.seed)), F.lit(1 << 53)) / (
        1 << 53
    )
    candidates = vectors.filter(sample_key < 2 * search.sample_rows / num_vectors)
    sample = (
        candidates.orderBy(sample_key, "vector").limit(search.sample_rows).toArrow()
    )
    if not sample.num_rows:
        sample = vectors.orderBy("id", "vector").limit(1).toArrow()
    points = normalize_rows(as_matrix(sample["vector"], dimension))
    num_cells = num_vectors / search.cell_rows
    return MultiIndex(points, num_cells, threshold, search.target_recall, search.seed)


def _route_to_cells(index: MultiIndex, dimension: int, vectors: pa.Array) -> pa.Array:
    chunks = []
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        points = normalize_rows(
            as_matrix(vectors[start : start + _ROWS_PER_BATCH], dimension)
        )
        home_cells, probe_rows, probe_cells = index.route(points)
        offsets = lengths_to_offsets(np.bincount(probe_rows, minlength=len(points)))
        probes = pa.ListArray.from_arrays(
            offsets, probe_cells[np.argsort(probe_rows, stable=True)]
        )
        chunks.append(
            pa.StructArray.from_arrays(
                [pa.array(home_cells), probes], ["home", "visits"]
            )
        )
    return pa.concat_arrays(chunks)


def _split_into_tiles(routed: DataFrame, search: MultiIndexConfig) -> DataFrame:
    """Split oversized cells into tiles, and sort each tile's indexed vectors before its queries."""
    is_query = F.col("stop") > 0
    assignments = routed.select(
        "id",
        "vector",
        "home",
        F.posexplode(F.concat(F.array("home"), "visits")).alias("stop", "cell"),
    )
    oversized_cells = (
        assignments.groupBy("cell")
        .agg(
            F.ceil(F.count_if(~is_query) / search.shard_rows).alias("shards"),
            F.ceil(F.count_if(is_query) / search.lane_rows).alias("lanes"),
        )
        .filter(F.greatest("shards", "lanes") > 1)
    )
    num_shards, num_lanes = (F.greatest(name, F.lit(1)) for name in ("shards", "lanes"))
    return (
        lookup_join(assignments, materialize(oversized_cells), "cell", "id")
        .withColumn("shard", explode_salts(num_shards, "id", is_query))
        .withColumn("lane", explode_salts(num_lanes, "id", ~is_query))
        .select(
            "cell",
            "shard",
            "lane",
            is_query.alias("is_visitor"),
            "home",
            "id",
            "vector",
        )
        .repartition("cell", "shard", "lane")
        .sortWithinPartitions("cell", "shard", "lane", "is_visitor")
    )


def _verify_candidates(
    threshold: float, dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer one tile's indexed vectors at a time and compare its streamed queries against them."""
    runs = iter_key_runs(batches, "cell", "shard", "lane", "is_visitor")
    for _, tile in groupby(runs, lambda run: run[0][:3]):
        indexed_batches = []
        for (cell, _, _, is_query), batch in tile:
            ids = batch["id"].to_numpy()
            points = normalize_rows(as_matrix(batch["vector"], dimension))
            if not is_query:
                indexed_batches.append((ids, points))
                continue
            is_cross_cell = batch["home"].to_numpy() != cell
            for start in range(0, len(ids), _ROWS_PER_BATCH):
                chunk = slice(start, start + _ROWS_PER_BATCH)
                for indexed_ids, indexed_points in indexed_batches:
                    matches = points[chunk] @ indexed_points.T >= threshold
                    # Vectors in the same cell query each other, so count each pair only once.
                    matches &= is_cross_cell[chunk, None] | (
                        ids[chunk, None] < indexed_ids
                    )
                    if matches.any():
                        yield _summarise_links(matches, ids[chunk], indexed_ids)


def _summarise_links(
    matches: np.ndarray, query_ids: np.ndarray, indexed_ids: np.ndarray
) -> pa.RecordBatch:
    """Reduce a match matrix to one row per linked vector, regardless of the number of links."""
    nodes, node_indices = np.unique(
        np.concatenate([query_ids, indexed_ids]), return_inverse=True
    )
    rows, columns = np.nonzero(matches)
    left = node_indices[rows]
    right = node_indices[len(query_ids) + columns]
    counts = np.bincount(left, minlength=len(nodes)) + np.bincount(
        right, minlength=len(nodes)
    )
    roots = nodes[local_connected_components(left, right, len(nodes))]
    return pa.record_batch({"node": nodes, "hub": roots, "n_links": counts}).filter(
        counts > 0
    )
