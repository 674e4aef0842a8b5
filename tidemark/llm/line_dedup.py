"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages."""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import column_named
from tidemark.llm.groups import fingerprint, fits_broadcast, with_group_totals
from tidemark.llm.tasks import batch_udf, python_values
from tidemark.operators.frames import salted_left_join
from tidemark.sources.workspace import materialize

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 5

# Sentinel emitted once per page to count a site's pages. Real line hashes are never negative.
_PAGE_COUNT_KEY = -1


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def strip_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    text_column: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_column: str | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove from each page the lines that appear on more than ``ratio`` of its host's pages.

    A line must also appear on at least ``min_pages`` pages, or a small site would lose all its
    text. Lines are split on line feeds and compared after trimming ASCII whitespace. A line counts
    once per page and is kept at a frequency of exactly ``ratio``. Blank lines are always kept.

    All rows are returned with their other columns unchanged. If set, ``count_column`` is added or
    replaced with the number of lines removed. A page with only boilerplate becomes empty, and null
    text stays null. Every row counts as a page of its host, including duplicate, empty and null
    ones, and rows with a null host form one site. The id is only used for salting, to spread large
    sites across tasks, and may be null.
    """
    spark = pages.sparkSession
    keyed_pages = pages.select(
        fingerprint(column_named(host) if isinstance(host, str) else host).alias(
            "site"
        ),
        column_named(id_column).alias("id"),
        F.struct(*map(column_named, pages.columns)).alias("page"),
    )
    text = F.col("page")[text_column].cast("string")
    boilerplate = materialize(
        _find_boilerplate_keys(
            keyed_pages.select("site", text.alias("text")), ratio, min_pages
        )
    )
    # Each list is bounded by the site's average lines per page / ratio, regardless of page count.
    boilerplate_by_site = boilerplate.groupBy("site").agg(
        F.collect_list("line").alias("lines")
    )
    if fits_broadcast(boilerplate.count()):
        joined = keyed_pages.join(F.broadcast(boilerplate_by_site), "site", "left")
    else:
        joined = salted_left_join(keyed_pages, boilerplate_by_site, ["site"], "id")

    strip_udf = batch_udf(spark, _remove_lines, "text string, removed long")
    stripped = strip_udf(F.struct(text.alias("text"), "lines"))
    columns = {name: F.col("page")[name] for name in pages.columns}
    columns[text_column] = stripped["text"]
    if count_column:
        columns[count_column] = stripped["removed"]
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _find_boilerplate_keys(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Find each site's boilerplate line hashes in a single scan, without shuffling any text."""
    line_hashes_udf = batch_udf(
        pages.sparkSession, _distinct_line_hashes, "array<long>"
    )
    frequent_lines = materialize(
        pages.select("site", F.explode(line_hashes_udf("text")).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    return (
        with_group_totals(frequent_lines, "site", "line", site_pages=F.max("pages"))
        .filter(
            (F.col("line") != _PAGE_COUNT_KEY)
            & (F.col("pages") / F.col("site_pages") > ratio)
        )
        .select("site", "line")
    )


def _hash_line(line: bytes) -> int | None:
    content = line.strip()
    return xxhash.xxh3_64_intdigest(content) >> 1 if content else None


def _distinct_line_hashes(texts: pa.Array) -> pa.Array:
    hashes = [
        list({_PAGE_COUNT_KEY, *map(_hash_line, text.split(b"\n"))} - {None})
        for text in python_values(texts.fill_null("").cast(pa.binary()))
    ]
    return pa.array(hashes, pa.list_(pa.int64()))


def _remove_lines(pages: pa.StructArray) -> pa.Array:
    texts, boilerplate_hashes = pages.flatten()
    cleaned_texts, removed_counts = [], []
    for text, hashes in zip(
        python_values(texts.cast(pa.binary())), python_values(boilerplate_hashes)
    ):
        if text is None or hashes is None:
            cleaned_texts.append(text)
            removed_counts.append(0)
            continue
        boilerplate, lines = set(hashes.tolist()), text.split(b"\n")
        content_lines = [line for line in lines if _hash_line(line) not in boilerplate]
        cleaned_texts.append(b"\n".join(content_lines))
        removed_counts.append(len(lines) - len(content_lines))
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(removed_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "removed"])
