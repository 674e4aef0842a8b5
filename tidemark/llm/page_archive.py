"""Convert crawled pages to WARC records, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import column_named
from tidemark.llm.groups import with_group_totals

# WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_CONTENT_LENGTH = r"(?im)^Content-Length: *(\d+)"


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one record per row for ``write_warc``, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records. Null HTML produces an
    empty payload, and a null URL falls back to a URN built from the id. Rows with a null id are
    always responses, and duplicate rows produce identical records. Other columns are ignored. A
    naive ``captured_at`` is treated as UTC.
    """
    page_id = column_named(id_column).cast("long")
    payload = F.coalesce(column_named(html_column).cast("binary"), F.lit(b""))
    url = F.coalesce(column_named(url_column), F.format_string("urn:page:%d", page_id))
    payloads_df = pages.select(
        page_id.alias("id"),
        url.alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, because the SHA-1 used for WARC digests is open to collisions.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    grouped_df = with_group_totals(
        payloads_df, "content", "id", original=F.max(F.struct("id", "url"))
    )
    is_revisit = F.coalesce(F.col("id") < F.col("original.id"), F.lit(False)) & (
        F.length("payload") >= min_revisit_bytes
    )
    if captured_at.tzinfo:
        captured_at = captured_at.astimezone(UTC)
    date = F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    headers = {
        "Page-ID": F.col("id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original.id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    return grouped_df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("id"), date).alias("record_id"),
        date.alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id(F.col("original.id"), date)).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit(list(headers)),
            F.array(*(value.cast("string") for value in headers.values())),
        ).alias("headers"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def describe_archived_pages(records: DataFrame) -> DataFrame:
    """Describe the pages in records built by ``build_page_records`` and loaded by ``read_warc``.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. They are computed for
    response records and parsed from the headers for revisit records. For a revisit, ``html`` is
    null and ``refers_to`` is the ``page_id`` of the original response.
    """
    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = F.regexp_extract("http_head", _CONTENT_LENGTH, 1).try_cast("long")
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return records.select(
        F.col("headers")["page-id"].try_cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(base32_sha1(F.col("payload")))
        .alias("payload_digest"),
        "record_type",
        F.col("headers")["refers-to-page-id"].try_cast("long").alias("refers_to"),
        F.col("target_uri").alias("url"),
        F.when(~is_revisit, F.col("payload").cast("string")).alias("html"),
    )


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, with eight characters per ten hex digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        ]
        digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)

    # Transform a single-element array so that the hash is evaluated once, not once per group.
    return F.transform(F.array(F.sha1(data)), hex_to_base32)[0]


def _record_id(page_id: Column, date: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    digest = F.md5(F.concat_ws(" ", page_id, date, F.hex("content")))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
