"""Parquet storage for stage, final and history tables.

* Stage tables are replaced each load (truncate and load).
* Final snapshot and dimension tables are **versioned**: each load writes a new folder named
  after its load id, and readers take the highest version whose write committed (Spark's
  ``_SUCCESS`` marker). A failed write leaves the previous version readable, and the table is
  never overwritten while a plan reads it. The stored version number is the last applied load,
  so a replayed load is recognised and skipped.
* History and fact tables are partitioned; a load writes exactly its own static partition and
  a rerun replaces only that partition.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.session import shared_root

_VERSION = re.compile(r"^v(\d{9})(-[0-9a-f]{16})?-[0-9a-f]{8}$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def finish_step(spark: SparkSession, *folders: str) -> None:
    """Free the disk that a finished step of a long job used.

    Deletes ``folders``, which must be intermediate tables that the caller wrote in this run. The files of past
    exchanges are deleted by Spark once their plans are garbage, which a job with few objects on the driver may
    not notice for a long time; so a collection is asked for.
    """
    delete_folders(spark, *folders)
    spark.sparkContext._jvm.System.gc()


def delete_folders(spark: SparkSession, *folders: str) -> None:
    """Delete tables that the caller wrote in this run."""
    for folder in folders:
        fs, hpath, _ = _fs_and_path(spark, folder)
        fs.delete(hpath, True)


class VersionedTable:
    """A Parquet table kept as committed version folders ``v<load id>-<time>-<attempt>``.

    A version written again, as when a load is withdrawn, replaces the earlier one for readers. Columns
    in ``hidden`` are stored for the next merge and left out of what ``read`` returns. Without ``keep_all``, a commit
    deletes what this object committed before, but for the version right before the new one: who began to read
    that can end. Versions of earlier runs always stay.
    """

    def _committed(self) -> list[tuple[int, str]]:
        found = []
        for name in list_folders(self.spark, self.root):
            m = _VERSION.match(name)
            if m and exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.append((int(m.group(1)), name))
        return sorted(found)

    def current_version(self) -> int | None:
        committed = self._committed()
        return committed[-1][0] if committed else None

    def __init__(self, spark: SparkSession, root: str, schema=None, hidden: tuple[str, ...] = (), keep_all: bool = True):
        self.spark = spark
        self.hidden = hidden
        self.keep_all = keep_all
        self._own: list[str] = []  # folders that this object committed and that still exist
        self.root = root.rstrip("/")
        self.schema = schema

    def _reader(self):
        return self.spark.read.schema(self.schema) if self.schema is not None else self.spark.read

    def read(self, version: int | None = None) -> DataFrame | None:
        stored = self.read_stored(version)
        return None if stored is None else stored.drop(*self.hidden)

    def read_stored(self, version: int | None = None) -> DataFrame | None:
        committed = self._committed()
        if version is not None:
            committed = [c for c in committed if c[0] == version]
        if not committed:
            return None
        return self._reader().parquet(f"{self.root}/{committed[-1][1]}")

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` into a fresh folder; it becomes current once committed."""
        folder = f"{self.root}/{self._new_name(version)}"
        df.write.mode("errorifexists").parquet(folder)
        if self.schema is None:
            self.schema = df.schema
        self._own.append(folder)
        if not self.keep_all:
            delete_folders(self.spark, *self._own[:-2])
            self._own = self._own[-2:]
        return self._reader().parquet(folder).drop(*self.hidden)

    @staticmethod
    def _new_name(version: int) -> str:
        return f"v{version:09d}-{time.time_ns():016x}-{uuid.uuid4().hex[:8]}"


class ChangedTable(VersionedTable):
    """A versioned table with unique ``keys`` in which a version may hold only the rows that it changes.

    Such a version has the new and updated rows in its folder, and under ``replaced`` the keys of the stored rows that
    they take the place of. Readers put the last whole version and the changes since then together, so a small load
    writes little, however large the table is. The hidden column ``written_in`` is the version that wrote a row.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], hidden: tuple[str, ...] = ()):
        super().__init__(spark, root, hidden=(*hidden, "written_in"))
        self.keys = keys

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        return super().commit(df.withColumn("written_in", F.lit(version).cast("bigint")), version)

    def read_stored(self, version: int | None = None) -> DataFrame | None:
        committed = dict(self._committed())  # the last attempt of each version
        if not committed or (version is not None and version not in committed):
            return None
        partial = set(list_folders(self.spark, f"{self.root}/replaced"))
        names = []
        for number in sorted((n for n in committed if version is None or n <= version), reverse=True):
            names.append(committed[number])
            if committed[number] not in partial:
                break
        rows = self._reader().parquet(*[f"{self.root}/{name}" for name in names])
        replaced = [f"{self.root}/replaced/{name}" for name in names if name in partial]
        if not replaced:
            return rows
        gone = self.spark.read.schema(rows.select(*self.keys, "written_in").schema).parquet(*replaced)
        return rows.join(gone, [*self.keys, "written_in"], "left_anti").select(*rows.columns)

    def read_written(self, version: int) -> DataFrame:
        """The rows that ``version`` itself wrote."""
        return self._reader().parquet(f"{self.root}/{dict(self._committed())[version]}").drop(*self.hidden)

    def commit_changes(self, changes: DataFrame, version: int, merge: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
                       decisive: list[str], after: int | None = None) -> None:
        """Write what ``changes`` do to the table, as it was ``after`` an earlier version or is now, as ``version``.

        ``merge`` (stored rows, changes, keys) gives the rows that then hold; of stored rows it needs only the keys and the columns
        ``decisive``, the others are null.
        """
        shared_root(self.spark)
        stored = self.read_stored(after)
        known = (stored.select(*self.keys, *decisive, "written_in").join(changes.select(*self.keys), self.keys, "left_semi").checkpoint())
        types = dict(zip(stored.columns, stored.schema.fields))
        whole = known.select(*[F.col(c) if c in known.columns else F.lit(None).cast(types[c].dataType).alias(c) for c in stored.columns])
        written = merge(whole, changes.withColumn("written_in", F.lit(version).cast("bigint")), self.keys).where(
            F.col("written_in") == version)
        name = self._new_name(version)
        known.join(written.select(*self.keys), self.keys, "left_semi").select(*self.keys, "written_in").write.parquet(
            f"{self.root}/replaced/{name}")
        written.select(*stored.columns).write.parquet(f"{self.root}/{name}")


def replace_table(df: DataFrame, path: str, schema=None) -> DataFrame:
    """Truncate-and-load of a stage table; returns the stored rows."""
    df.write.mode("overwrite").parquet(path)
    reader = df.sparkSession.read
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


def write_partition(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write rows into their static partition(s), replacing only those partitions.

    Dynamic partition overwrite on a path rewrites exactly the partitions present in ``df``;
    every other partition stays intact, so replaying a load or re-archiving a date never
    doubles rows.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _partition_path(path: str, partition: dict[str, int]) -> str:
    return "/".join([path.rstrip("/"), *[f"{k}={v}" for k, v in partition.items()]])


def replace_partition(df: DataFrame, path: str, partition: dict[str, int]) -> None:
    """Write ``df`` as exactly one named partition. An empty ``df`` leaves it empty, which a
    dynamic overwrite can't do: that touches only partitions it has rows for."""
    df.drop(*partition).write.mode("overwrite").parquet(_partition_path(path, partition))


def is_complete(spark: SparkSession, path: str, partition: dict[str, int]) -> bool:
    """Whether a :func:`replace_partition` of this partition has committed."""
    return exists(spark, f"{_partition_path(path, partition)}/_SUCCESS")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register every partition folder found under a catalog table's location."""
    spark.catalog.recoverPartitions(table)
