"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and gets a temporary folder that lasts as long as
    the process. On a cluster no such folder would be shared, so the setting is required.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{_get_process_temp_dir().name}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_database(spark: SparkSession) -> str:
    """Create an empty database in the shared folder and return its name."""
    return get_or_create_database(spark, new_folder_path(spark, "tables"))


def get_or_create_database(spark: SparkSession, folder: str) -> str:
    """Return the name of the database located at ``folder``, creating it if missing."""
    name = f"tidemark_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        args={"name": name, "location": folder},
    )
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Unlike a checkpoint, this leaves no files."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tidemark-", ignore_cleanup_errors=True)
