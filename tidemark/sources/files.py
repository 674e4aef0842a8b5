"""Folder utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(str(path))
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._store.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether the folder directly contains a file or subfolder with this name."""
        return self._store.exists(self._hadoop.Path(self._path, name))

    def names(self) -> Iterator[str]:
        """Return the names of all direct children, including hidden files."""
        return (status.getPath().getName() for status in self._list("*"))

    def count(self, pattern: str = "*") -> int:
        """Count the entries that match a glob pattern."""
        return len(self._list(pattern))

    def remove_file(self, name: str) -> None:
        """Delete a single file. Non-empty folders are never deleted."""
        self._store.delete(self._hadoop.Path(self._path, name), False)

    def _list(self, pattern: str) -> list:
        if not self._store.exists(self._path):
            return []
        return self._store.listStatus(self._path, self._hadoop.GlobFilter(pattern))


def iter_source_locations(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file sources of ``df``, resolving views but not listing files."""
    as_list = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for leaf in as_list(df._jdf.queryExecution().analyzed().collectLeaves()):
        if leaf.nodeName() == "HiveTableRelation":
            yield leaf.tableMeta().location().toString()
        elif leaf.nodeName() == "LogicalRelation":
            if leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                yield from map(str, as_list(leaf.relation().location().rootPaths()))
