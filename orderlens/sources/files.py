"""CSV, text and Parquet outputs kept as numbered, write-once versions.

Nothing here deletes or overwrites a folder. Every output lives under a root
folder as ``<root>/v=<n>/attempt=<k>``: a new write goes to a folder that did
not exist before, an attempt counts once Spark has written its ``_SUCCESS``
marker, and readers take the newest complete version. A write cut short
leaves an incomplete attempt that readers ignore; writing a version that is
already complete does nothing, so rerunning a job, or replaying a streaming
batch under its batch id, never adds anything twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV into a new folder; null is an empty field.

    White space inside values is written as it is.
    """
    (df.write.mode("errorifexists")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType,
             multiline: bool = True) -> DataFrame:
    """Headed CSV read with a declared schema; an empty field is null.

    Quoted values may hold line breaks (dirty names do), which needs
    ``multiline``; each file is then read by one task, so large exports
    should arrive as many files.
    """
    return (spark.read.schema(schema).option("header", True)
            .option("multiLine", multiline)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """One text line per row of a small result, in one file."""
    df.select(column).coalesce(1).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", column)


class Versions:
    """Numbered, write-once versions of one output under a root folder.

    Works on any Hadoop-compatible file system.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(conf)

    def _children(self, folder: str, prefix: str) -> list[int]:
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(prefix) and name[len(prefix):].isdigit():
                found.append(int(name[len(prefix):]))
        return sorted(found)

    def _attempts(self, version: int) -> list[int]:
        return self._children(f"{self.root}/v={version}", "attempt=")

    def path(self, version: int) -> str | None:
        """The first complete attempt of ``version``, if there is one."""
        for attempt in self._attempts(version):
            candidate = f"{self.root}/v={version}/attempt={attempt}"
            if self._fs.exists(self._path(f"{candidate}/_SUCCESS")):
                return candidate
        return None

    def versions(self) -> list[int]:
        """Versions that have a complete attempt, ascending."""
        return [v for v in self._children(self.root, "v=") if self.path(v)]

    def latest(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def next_version(self) -> int:
        done = self.versions()
        return done[-1] + 1 if done else 1

    def write(self, version: int, writer: Callable[[str], None]) -> str:
        """Write ``version`` unless it is complete; return its folder."""
        existing = self.path(version)
        if existing:
            return existing
        attempts = self._attempts(version)
        target = f"{self.root}/v={version}/attempt={attempts[-1] + 1 if attempts else 0}"
        writer(target)
        return target

    def read_parquet(self, versions: list[int], schema: StructType | str) -> DataFrame:
        """The union of the given complete versions (empty if none)."""
        paths = [p for p in (self.path(v) for v in versions) if p]
        reader = self.spark.read.schema(schema)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*paths)


def publish(df: DataFrame, root: str, name: str | None = None) -> DataFrame:
    """Write a table as the next version under ``root`` and return it read
    back; with ``name`` it is also registered in the session under that name."""
    versions = Versions(df.sparkSession, root)
    path = versions.write(versions.next_version(), lambda p: write_parquet(df, p))
    out = df.sparkSession.read.parquet(path)
    if name:
        out.createOrReplaceTempView(name)
    return out
