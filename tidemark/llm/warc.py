"""Spark data source for web archives, registered as the ``warc`` format.

Each row is one WARC record. Common header fields have their own columns; the rest are stored in the
``headers`` map, keyed by lowercase name. The content block is split into ``http_head`` and
``payload``. File I/O uses PyArrow, so a path can be local or a URI for any filesystem it supports.
"""

import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidemark.llm.warc_format import (
    Record,
    WarcError,
    gzip_member,
    read_records,
    serialize_record,
)

# Maps each header column to its field name in the WARC standard.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_PROMOTED_FIELDS = {"content-length", *(field.lower() for field in _FIELDS.values())}
_BLOCK_COLUMNS = ("http_head", "payload")

SCHEMA = StructType(
    [
        *(StructField(column, StringType()) for column in _FIELDS),
        StructField("content_length", LongType()),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("http_head", StringType()),
        StructField("payload", BinaryType()),
        StructField("file", StringType()),
    ]
)

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, members: value in members
    or (None if None in members else False),
}

_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096
_READ_BUFFER_BYTES = 1 << 20


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format for use in the current thread and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark looks up Python data sources in the thread's active session, and a new thread has none.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    columns: Sequence[str] | None = None,
    verify_digests: bool = False,
    partition_bytes: int = 128 << 20,
) -> DataFrame:
    """Read records from one archive, or from all ``.warc`` and ``.warc.gz`` files under a folder.

    Predicates in ``where`` on header columns are pushed down and evaluated before a record's block
    is read. Blocks are skipped if ``columns`` includes neither ``http_head`` nor ``payload`` and
    ``verify_digests`` is off. Each task reads whole files totalling about ``partition_bytes``.

    Missing fields are null, and an empty folder returns no rows. A corrupt archive fails the query,
    as does a digest mismatch when ``verify_digests`` is set.
    """
    register(spark)
    records = spark.read.load(
        str(path),
        format=WarcDataSource.name(),
        schema=StructType([SCHEMA[name] for name in columns or SCHEMA.names]),
        verifyDigests=verify_digests,
        partitionBytes=partition_bytes,
        minPartitions=spark.sparkContext.defaultParallelism,
        pushFilters=where is not None,
    )
    if where is None:
        return records
    # The non-deterministic filter blocks pushdown of any later filters; see ``WarcDataSource``.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(
    records: DataFrame,
    folder: str,
    compressed: bool = True,
    file_bytes: int = 128 << 20,
) -> None:
    """Append records to ``folder`` as new archives of about ``file_bytes`` each.

    Columns are matched by name against the read schema, and extra columns are ignored. Null fields
    are omitted, except that the type defaults to ``resource``, the ID to a new UUID and the date to
    the current time. A null payload is written as empty.

    Existing files are never modified. New files become visible only after all tasks succeed, so
    task retries do not create duplicates. An empty DataFrame only creates the folder.
    """
    register(records.sparkSession)
    columns = [name for name in SCHEMA.names if name in records.columns]
    records.select(
        *(records[name].cast(SCHEMA[name].dataType) for name in columns)
    ).write.save(
        str(folder),
        WarcDataSource.name(),
        "append",
        compressed=compressed,
        fileBytes=file_bytes,
    )


class WarcDataSource(ds.DataSource):
    """WARC data source. Takes the options of ``read_warc`` and ``write_warc`` in camelCase.

    Spark 4.1 caches the filters pushed down to a Python data source and reapplies them to later
    queries on the same loaded DataFrame. Pushdown is therefore opt-in via ``pushFilters``, and is
    only safe if the DataFrame is always queried with the same filters. ``read_warc`` ensures this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or choose a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    """Reader that packs whole files into partitions and pushes down filters on header columns."""

    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        if unknown_columns := set(schema.names) - set(SCHEMA.names):
            raise ValueError(
                f"Archives have no columns named {sorted(unknown_columns)}"
            )
        self._path = options["path"]
        self._schema = schema
        self._verifies = options.get("verifyDigests", "false") == "true"
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._accepts_filters = options.get("pushFilters", "false") == "true"
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        if not self._accepts_filters:
            return filters
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        files = sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        )
        target_bytes = sum(file.size for file in files) / self._min_partitions
        groups, group_bytes = [[]], 0
        for file in files:
            if groups[-1] and group_bytes + file.size > min(
                self._partition_bytes, target_bytes
            ):
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return list(map(ds.InputPartition, groups))

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        filesystem, _ = _resolve_filesystem(self._path)
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(filesystem, path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        needs_block = self._verifies or set(_BLOCK_COLUMNS) & set(self._schema.names)
        with io.BufferedReader(
            filesystem.open_input_file(path), _READ_BUFFER_BYTES
        ) as file:
            try:
                for record in read_records(file):
                    row = _header_columns(record) | {"file": path}
                    if not all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        continue
                    if needs_block:
                        row |= zip(_BLOCK_COLUMNS, record.read_block())
                    if self._verifies:
                        record.verify(row["payload"])
                    yield row
            except (WarcError, EOFError, zlib.error) as error:
                raise WarcError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writer that stages task output in uniquely named hidden files and renames them on commit."""

    def __init__(self, options: dict[str, str]) -> None:
        self._folder = options["path"]
        self._compressed = options.get("compressed", "true") == "true"
        self._file_bytes = int(options.get("fileBytes", 128 << 20))
        self._date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = _resolve_filesystem(self._folder)
        filesystem.create_dir(folder)
        names, remaining_bytes = [], 0
        with ExitStack() as stack:
            for record in map(self._encode, _iter_rows(batches)):
                if remaining_bytes <= 0:
                    stack.close()
                    names.append(
                        f"part-{uuid.uuid4().hex}.warc{'.gz' * self._compressed}"
                    )
                    sink = filesystem.open_output_stream(
                        f"{folder}/_{names[-1]}", compression=None
                    )
                    file, remaining_bytes = stack.enter_context(sink), self._file_bytes
                remaining_bytes -= file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, folder = _resolve_filesystem(self._folder)
        filesystem.create_dir(folder)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = _resolve_filesystem(self._folder)
        for name in (name for message in messages if message for name in message.names):
            with suppress(FileNotFoundError):
                filesystem.delete_file(f"{folder}/_{name}")

    def _encode(self, row: dict) -> bytes:
        defaults = {
            "record_type": "resource",
            "record_id": f"<{uuid.uuid4().urn}>",
            "date": self._date,
        }
        block = row.get("payload") or b""
        if (http_head := row.get("http_head")) is not None:
            defaults["content_type"] = "application/http"
            block = http_head.encode("latin-1") + b"\r\n\r\n" + block
        values = defaults | {
            column: value for column, value in row.items() if value is not None
        }
        headers = [
            (field, values[column])
            for column, field in _FIELDS.items()
            if column in values
        ]
        headers += [
            (name, value)
            for name, value in values.get("headers", ())
            if value is not None and name.lower() not in _PROMOTED_FIELDS
        ]
        record = serialize_record(headers, block)
        return gzip_member(record) if self._compressed else record


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    uri = re.sub(r"^s3[an]:", "s3:", path.rstrip("/"))
    return fs.FileSystem.from_uri(quote(uri, safe="/:@?=&%"))


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not any(
            part.startswith(("_", ".")) for part in file.path[len(root) :].split("/")
        )
    ]


def _header_columns(record: Record) -> dict:
    row = {
        column: record.headers.get(field.lower()) for column, field in _FIELDS.items()
    }
    extra_headers = [
        item for item in record.headers.items() if item[0] not in _PROMOTED_FIELDS
    ]
    return row | {"content_length": record.length, "headers": extra_headers}


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    supported = isinstance(
        condition, (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    )
    return supported and condition.attribute in [
        (c,) for c in (*_FIELDS, "content_length", "file")
    ]


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    match condition:
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
