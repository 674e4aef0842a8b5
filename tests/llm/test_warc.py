import base64
import gzip
import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, IsNotNull

from tidemark.llm.page_archive import describe_archived_pages, build_page_records
from tidemark.llm.warc import SCHEMA, WarcReader, read_warc, write_warc
from tidemark.llm.warc_format import WarcError, gzip_member, serialize_record
from tidemark.sources.literals import create_local_relation

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 3, 1, 12)

# Handwritten synthetic records that mimic another crawler's output.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"X-Note: one\r\n two\r\nContent-Type: application/http\r\nContent-Length: 24\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n",
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_directly(path, *filters, **options) -> list[dict]:
    reader = WarcReader({"path": str(path), "pushFilters": "true", **options}, SCHEMA)
    payload_filter = IsNotNull(("payload",))
    assert list(reader.pushFilters([*filters, payload_filter])) == [payload_filter]
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("compressed", [True, False])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, compressed):
    # The second page's body looks like a WARC record, and its URL attempts header injection.
    htmls = [
        "é" * 2_000_000,
        THIRD_PARTY_RECORDS[1].decode(),
        None,
        "",
        "same",
        "same",
        "same",
    ]
    urls = ["http://a.example/ü", "http://b.example/\r\nWARC-Type: x", *[None] * 5]
    pages_df = create_local_relation(spark, zip(range(7), urls, htmls), PAGE_SCHEMA)
    pages_df = pages_df.union(pages_df.filter("page_id = 5")).withColumn(
        "payload", F.lit("clash")
    )
    archive_dir = tmp_path / "an archive"
    write_warc(
        build_page_records(pages_df, CAPTURED_AT),
        f"file:{archive_dir}",
        compressed,
        file_bytes=1000,
    )
    records_df = read_warc(spark, archive_dir, verify_digests=True)
    rows = sorted(
        describe_archived_pages(records_df).collect(), key=lambda row: row.page_id
    )
    assert [row.refers_to for row in rows] == [None, None, 3, None, 6, 6, 6, None]
    for row in rows:
        html = htmls[row.page_id] or ""
        assert row.payload_bytes == len(html.encode())
        assert row.payload_digest == digest(html.encode())
        is_response = row.refers_to is None
        assert row.record_type == ("response" if is_response else "revisit")
        assert row.html == (html if is_response else None)
    references = records_df.select("record_id", "refers_to").collect()
    assert {row.refers_to for row in references} - {None} < {
        row.record_id for row in references
    }
    decompress = gzip.decompress if compressed else bytes
    assert all(
        decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )


def test_small_payloads_and_null_page_ids_are_never_revisits(spark):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, None, "abc"),
    ]
    records = build_page_records(
        create_local_relation(spark, rows, PAGE_SCHEMA),
        CAPTURED_AT,
        min_revisit_bytes=3,
    ).collect()
    assert len(records) == 5
    assert [
        row.headers["Page-ID"] for row in records if row.record_type == "revisit"
    ] == ["3"]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(
        build_page_records(create_local_relation(spark, [], PAGE_SCHEMA), CAPTURED_AT),
        tmp_path / "none",
    )
    assert read_warc(spark, tmp_path / "none").count() == 0


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one member", "member per record"],
)
def test_reads_third_party_archives(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "_unfinished.warc").write_bytes(content)
    assert [row["payload"] for row in read_directly(tmp_path)] == [b"info", b"hello"]
    [row] = read_directly(tmp_path, EqualTo(("record_type",), "response"))
    assert (row["http_head"], row["headers"]) == (
        "HTTP/1.1 200 OK",
        [("x-note", "one two")],
    )


def test_filter_pushdown_and_column_pruning_skip_payload_decompression(spark, tmp_path):
    noise = b"".join(
        hashlib.sha1(bytes(count)).hexdigest().encode() for count in range(9000)
    )
    # Deliberately corrupt the end of this payload.
    corrupt_member = gzip_member(serialize_record([("WARC-Type", "resource")], noise))
    corrupt_member = corrupt_member[:-50_000] + b"\xff" * 50_000
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(THIRD_PARTY_RECORDS[1])
    )
    filtered_df = read_warc(
        spark, tmp_path, where="record_type = 'response' AND content_length < 99"
    )
    assert [row.payload for row in filtered_df.collect()] == [b"hello"]
    assert len(read_warc(spark, tmp_path, columns=["record_type"]).collect()) == 2


def test_filters_follow_sql_semantics_and_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    assert read_warc(spark, tmp_path, where="NOT target_uri LIKE 'ftp%'").count() == 1
    for condition in (None, "content_length > 0"):
        records_df = read_warc(spark, tmp_path, condition)
        assert records_df.filter("target_uri IS NULL").union(records_df).count() == 3
        assert records_df.count() == 2


def test_files_are_packed_into_partitions(tmp_path):
    for name in "abcdef":
        (tmp_path / f"{name}.warc").write_bytes(THIRD_PARTY_RECORDS[0])
    options = {
        "path": str(tmp_path),
        "partitionBytes": str(2 * len(THIRD_PARTY_RECORDS[0])),
    }
    assert [
        len(partition.value) for partition in WarcReader(options, SCHEMA).partitions()
    ] == [2, 2, 2]


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[1][:-8],
        THIRD_PARTY_RECORDS[1][:30],
        gzip_member(THIRD_PARTY_RECORDS[1])[:-20],
        b"not an archive",
        serialize_record([("WARC-Payload-Digest", f"sha1:{digest(b'one')}")], b"two"),
    ],
    ids=["short block", "short header", "short member", "no archive", "wrong digest"],
)
def test_corrupt_archive_raises_warc_error(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(WarcError, match="a.warc"):
        read_directly(tmp_path, verifyDigests="true")


def test_archives_can_be_written_and_read_from_other_threads(spark, tmp_path):
    def run_in_new_thread(func, *args):
        with ThreadPoolExecutor(1) as pool:
            return pool.submit(func, *args).result()

    pages_df = create_local_relation(spark, [(1, None, "hello")], PAGE_SCHEMA)
    run_in_new_thread(write_warc, build_page_records(pages_df, CAPTURED_AT), tmp_path)
    records_df = run_in_new_thread(read_warc, spark, tmp_path)
    assert [
        row.html
        for row in run_in_new_thread(describe_archived_pages(records_df).collect)
    ] == ["hello"]
