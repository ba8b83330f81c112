"""A folder of named Parquet tables whose overwrite is safe against failed writes.

Each write of a table goes to a new version folder ``<root>/<name>/v00000001`` and counts
only once Spark's commit protocol has written its ``_SUCCESS`` marker. Readers take the
newest committed version, so a write that fails part-way leaves the previous content
readable. On object stores, where renames are not atomic, this still holds because no
rename is involved. A store keeps the newest versions it wrote itself and removes its older
ones; versions of other runs are never touched. A single writer per table is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Versions of a table that a store keeps of those it wrote; a DataFrame may still read one.
KEPT_VERSIONS = 3

# The table that names the versions of other tables that belong together.
RELEASE = "_release"

_VERSION = re.compile(r"^v(\d{8})$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


class TableStore:
    """Named tables below ``root``, each replaced whole on write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}
        self._schemas: dict[str, StructType] = {}

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        out = []
        for entry in list_dir(self.spark, self.table_path(name)):
            match = _VERSION.match(entry)
            if match:
                committed = path_exists(self.spark, f"{self.table_path(name)}/{entry}/_SUCCESS")
                out.append((int(match.group(1)), committed))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        committed = [v for v, ok in self._versions(name) if ok]
        if not committed:
            return None
        return f"{self.table_path(name)}/v{committed[-1]:08d}"

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write(
        self,
        df: DataFrame,
        name: str,
        order_by: list[Column] | None = None,
        partition_by: list[str] | None = None,
        hidden: tuple[str, ...] = (),
    ) -> str:
        """Replace table ``name`` with ``df``; returns the new version's folder.

        ``order_by`` stores the rows range-partitioned and sorted, so reading the files in
        name order gives that order. ``hidden`` columns may take part in the order (a salt
        that splits runs of identical rows across writers) and are not stored.
        """
        versions = self._versions(name)
        number = (versions[-1][0] + 1) if versions else 1
        target = f"{self.table_path(name)}/v{number:08d}"
        if order_by:
            df = df.orderBy(*order_by)
        if hidden:
            df = df.drop(*hidden)
        writer = df.write.mode("errorifexists").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        written = self._written.setdefault(name, [])
        written.append(target)
        if not partition_by:  # partition columns are read back last
            self._schemas[target] = df.schema
        while len(written) > KEPT_VERSIONS:
            oldest = written.pop(0)
            self._schemas.pop(oldest, None)
            fs, jpath = _hadoop_fs(self.spark, oldest)
            fs.delete(jpath, True)
        return target

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return self._read_version(path)

    def _read_version(self, path: str) -> DataFrame:
        """A version's rows; Spark looks into its files for the schema only if another store wrote it."""
        schema = self._schemas.get(path)
        return (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(path)

    def release(self, names: list[str]) -> None:
        """Record the current versions of ``names`` as belonging together.

        The record is a table of its own, so it appears at once and only when complete.
        """
        rows = [F.struct(F.lit(name).alias("name"), F.lit(self.current_path(name)).alias("path")) for name in names]
        self.write(self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows))), RELEASE)

    def read_released(self, name: str) -> DataFrame:
        """Table ``name`` as of the last :meth:`release`, whatever has been written since.

        While a run replaces table after table, or after it failed half-way, readers keep
        seeing the tables of the last complete run.
        """
        found = self.read(RELEASE).where(F.col("name") == name).first()
        if found is None:
            raise FileNotFoundError(f"table {name!r} was not released in {self.root}")
        return self._read_version(found["path"])
