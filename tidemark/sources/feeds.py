"""Streaming sources backed by Parquet files."""

import itertools
import math

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import Folder

# Split large batches across many files so that they are read by many tasks.
_MAX_ROWS_PER_FILE = 250_000

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of ``num_batches`` micro-batches to process a backlog.

    A micro-batch reads at least one whole file, so the declared columns are first copied into
    small files under ``staging_dir``. Keep that folder with the stream's checkpoint, because a
    restart reuses the same copy. An incomplete copy is skipped and rewritten to a sibling folder.
    """
    for attempt in itertools.count():
        copy_dir = Folder(spark, f"{staging_dir}/copy-{attempt}")
        if not copy_dir.count():
            df = spark.read.schema(schema).parquet(path)
            # Write enough files that rounding up the files per batch still yields enough batches.
            rows_per_file = min(
                math.ceil(df.count() / num_batches**2), _MAX_ROWS_PER_FILE
            )
            writer = df.write.option("maxRecordsPerFile", rows_per_file)
            writer.option(_SUCCESS_MARKER_SETTING, True).parquet(
                copy_dir.uri, mode="append"
            )
            break
        if copy_dir.holds("_SUCCESS"):
            break
    return read_file_stream(
        spark, copy_dir.uri, schema, math.ceil(copy_dir.count("part-*") / num_batches)
    )
