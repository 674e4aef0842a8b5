"""Near-duplicate detection: Order MinHash generates candidates and banded alignment verifies them.

Documents that share a sketch form a bucket. The resulting duplicate classes are the same as if
every pair in every bucket were aligned, but nearly all of those alignments are skipped:

1. Exact duplicates are linked to the one with the smallest id, and only that one is bucketed.
2. Each member of a bucket is aligned with a single pivot, the bucket's most typical member.
3. For pairs in a bucket that are still unconnected, documents with too many unique shingles are
   pruned, and the rest are compared in tiles of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import column_named
from tidemark.llm.components import connected_components
from tidemark.llm.groups import (
    broadcast_if_small,
    fingerprint,
    lookup_join,
    explode_salts,
    with_group_totals,
)
from tidemark.llm.order_minhash import OrderMinHash
from tidemark.llm.tasks import batch_udf
from tidemark.sources.workspace import materialize

# Approximate size limits for each side of a tile (queries and candidates).
_SHINGLES_PER_SIDE = 250_000
_TEXTS_PER_SIDE = 100


def duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return one row per document with its id, ``class_id`` and ``kept``.

    A class is a connected component of near-duplicates. Its ``class_id`` is its smallest document
    id, and only that document is ``kept``. Texts are compared in full regardless of length,
    ignoring case and whitespace differences. Null, empty and blank texts are all duplicates.

    Rows with a null id are dropped. Rows that share an id are treated as one document: all of its
    texts are used for exact matching, and the lexicographically greatest for near-duplicate
    matching. Other columns are ignored, and empty input returns no rows.
    """
    rows = _select_nodes_and_texts(docs, id_column, text_column)
    class_id = F.coalesce("component", "node")
    return (
        rows.select("node")
        .distinct()
        .join(_find_duplicate_components(rows, method), "node", "left")
        .select(
            F.col("node").alias(id_column),
            class_id.alias("class_id"),
            (class_id == F.col("node")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return the rows that ``duplicate_classes`` marks as ``kept``, with all columns unchanged.

    Among rows that share an id, the one with the lexicographically greatest text is retained. Rows
    with a null id cannot be identified, so they are all retained.
    """
    rows = _select_nodes_and_texts(docs, id_column, text_column)
    duplicates = (
        _find_duplicate_components(rows, method)
        .filter(F.col("node") != F.col("component"))
        .select("node")
    )
    repeated_ids = (
        rows.groupBy("node").count().filter(F.col("count") > 1).select("node")
    )
    repeated_ids = broadcast_if_small(materialize(repeated_ids))
    retained = docs.select(
        column_named(id_column).cast("long").alias("node"),
        F.struct(*map(column_named, docs.columns)).alias("row"),
    ).join(broadcast_if_small(duplicates), "node", "left_anti")
    max_text_row = F.max_by("row", F.coalesce(F.col("row")[text_column], F.lit("")))
    deduplicated = (
        retained.join(repeated_ids, "node", "left_semi")
        .groupBy("node")
        .agg(max_text_row.alias("row"))
    )
    return (
        retained.join(repeated_ids, "node", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _select_nodes_and_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return docs.select(
        column_named(id_column).cast("long").alias("node"),
        F.coalesce(column_named(text_column), F.lit("")).alias("text"),
    ).filter(F.col("node").isNotNull())


def _find_duplicate_components(rows: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a duplicate."""
    sketch_udf = batch_udf(
        rows.sparkSession, method.sketch, "length long, buckets array<long>"
    )
    sketches = rows.select(
        "node",
        fingerprint(F.col("text")).alias("same"),
        sketch_udf("text").alias("sketch"),
    )
    sketches = materialize(
        with_group_totals(sketches, "same", "node", hub=F.min("node")).select(
            "hub", "node", "sketch.*"
        )
    )
    members = _bucket_members(sketches.filter(F.col("node") == F.col("hub")))
    texts = _fetch_candidate_texts(members, rows)

    pivot = F.max(F.struct("typicality", "node", "length"))
    non_pivots = with_group_totals(members, "bucket", "node", pivot=pivot)
    non_pivots = materialize(non_pivots.filter(F.col("node") != F.col("pivot.node")))
    pivot_edges = _links(_build_pivot_searches(non_pivots, method), texts, method)
    components = connected_components(
        pivot_edges.unionByName(sketches.select("hub", "node"))
    )

    unresolved = _find_unresolved_members(
        non_pivots.drop("pivot"), components, texts, method
    )
    new_edges = materialize(
        _links(_build_cross_class_searches(unresolved), texts, method)
    )
    if new_edges.isEmpty():
        return components
    existing_edges = components.withColumnRenamed("component", "hub")
    return connected_components(existing_edges.unionByName(new_edges))


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of shared buckets, scoring ``typicality`` by summed log bucket size."""
    entries = sketches.select("node", "length", F.explode("buckets").alias("bucket"))
    members = with_group_totals(
        entries, "bucket", "node", F.col("size") > 1, size=F.count("*")
    )
    typicality = F.sum(F.ceil(F.log2("size"))).over(Window.partitionBy("node"))
    return materialize(
        members.select("bucket", "node", "length", typicality.alias("typicality"))
    )


def _fetch_candidate_texts(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Fetch the candidate texts from the corpus once, for reuse in all comparisons."""
    nodes = broadcast_if_small(materialize(members.select("node").distinct()))
    candidates = rows.join(nodes, "node", "left_semi")
    return materialize(candidates.groupBy("node").agg(F.max("text").alias("text")))


def _build_pivot_searches(non_pivots: DataFrame, method: OrderMinHash) -> DataFrame:
    """Build searches that compare each pivot with the similar-length members of its buckets."""

    def build_member_struct(prefix: str, is_query: bool) -> Column:
        columns = (F.col(prefix + name).alias(name) for name in ("node", "length"))
        return F.struct(*columns, F.lit(is_query).alias("is_seeker"))

    length_diff = F.abs(F.col("length") - F.col("pivot.length"))
    pair_rows = F.inline(
        F.array(build_member_struct("pivot.", True), build_member_struct("", False))
    )
    return (
        non_pivots.filter(
            length_diff <= F.greatest("length", "pivot.length") * method.edit_share
        )
        .select(F.col("pivot.node").alias("search"), pair_rows)
        .withColumn("component", F.col("node"))
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the members of buckets that may still contain near-duplicates across classes."""
    labelled = lookup_join(members, components, "node", "bucket").withColumn(
        "component", F.coalesce("component", "node")
    )
    candidates = materialize(_filter_mixed_buckets(labelled).select(*labelled.columns))
    unmatchable_nodes = _find_unmatchable_nodes(
        texts.join(candidates, "node", "left_semi"), method
    )
    return _filter_mixed_buckets(
        materialize(candidates.join(unmatchable_nodes, "node", "left_anti"))
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets that span multiple classes, adding the most typical member as ``leader``."""
    return with_group_totals(
        members,
        "bucket",
        "node",
        F.col("is_mixed"),
        is_mixed=F.min("component") < F.max("component"),
        leader=F.max(F.struct("typicality", "node", "component")),
    )


def _find_unmatchable_nodes(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the nodes that cannot be a near-duplicate of any other text in ``texts``.

    A shingle unique to one text costs an edit against every other text. Counting these shingles
    prunes, in one pass, non-duplicates that inflate a bucket because they share a long passage.
    """
    shingles_udf = batch_udf(
        texts.sparkSession, method.labelled_shingles, "array<long>"
    )
    shingles = texts.select("node", shingles_udf("text").alias("shingles")).select(
        "node",
        F.size("shingles").alias("length"),
        F.explode_outer("shingles").alias("shingle"),
    )
    return (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("length").alias("length"),
        )
        .filter(F.col("texts") == 1)
        .groupBy("node", "length")
        .count()
        .filter(F.col("count") > F.col("length") * method.edit_share)
        .select("node")
    )


def _build_cross_class_searches(unresolved: DataFrame) -> DataFrame:
    """Build searches over unresolved members, with those outside the leader's class as queries.

    Every member is a candidate. Buckets with the same leader contain mostly the same documents,
    so they are merged into one search.
    """
    outside_leader_class = F.col("component") != F.col("leader.component")
    roles = F.when(outside_leader_class, F.lit([False, True])).otherwise(F.lit([False]))
    search_id = F.col("leader.node").alias("search")
    is_query = F.explode(roles).alias("is_seeker")
    return unresolved.select(search_id, "node", "length", "component", is_query)


def _links(searches: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``(hub, node)`` edges linking each query to every class it matches in its search.

    Queries are the rows flagged ``is_seeker``. Each search is split into tiles of bounded size,
    and pairs are compared within a tile without materializing the cross join.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_seeker", "descending")])
        num_queries = np.count_nonzero(tile["is_seeker"].to_numpy())
        edges = method.links(
            tile["text"].combine_chunks(), tile["component"].to_numpy(), num_queries
        )
        hubs, nodes = tile["node"].to_numpy()[np.array(edges, int).reshape(-1, 2).T]
        return pa.table({"hub": hubs, "node": nodes})

    is_query = F.col("is_seeker")
    weight = F.greatest("length", F.lit(_SHINGLES_PER_SIDE // _TEXTS_PER_SIDE))
    salt_counts = {
        name: F.ceil(F.sum(F.when(side, weight)) / _SHINGLES_PER_SIDE)
        for name, side in (("shards", ~is_query), ("lanes", is_query))
    }
    return (
        with_group_totals(
            materialize(searches.distinct()), "search", "node", **salt_counts
        )
        .withColumn("shard", explode_salts(F.col("shards"), "node", is_query))
        .withColumn("lane", explode_salts(F.col("lanes"), "node", ~is_query))
        .select("search", "shard", "lane", "is_seeker", "node", "component")
        .join(texts, "node")
        .groupBy("search", "shard", "lane")
        .applyInArrow(search_tile, "hub long, node long")
    )
