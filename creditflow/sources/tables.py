"""Reading base tables and keeping the pipeline's own tables.

``read_table`` scans one base table of a folder with its fixed schema.

``TableStore`` keeps the tables a run writes under one root folder on any
Hadoop-compatible file system:

* append-only logs (raw, quarantine, audit) are written one folder per batch,
  ``<log>/batch=<id>/<date>=yyyy-mm-dd/``; writing a batch again replaces only
  that batch, which makes a replayed micro-batch idempotent;
* current-state and derived tables are written as immutable versions,
  ``<table>/v=<n>/``, and committed by a marker file written last; readers take
  the newest committed version, so a reader never sees a half-written table and
  a job never overwrites its own input;
* a group of tables refreshed together (analytics, ML) shares one version and
  one marker, so readers never see a mix of old and new tables.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from creditflow.functions.time import utc_date
from creditflow.schemas import BASE_TABLE_SCHEMAS

COMMIT_MARKER = "_COMMITTED"

# Base tables holding JSON text that every reader parses.
JSON_TABLES = {"raw_log", "push_requests", "publisher_requests", "outbox_rows", "quarantine_log"}


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with the table's fixed schema.

    For tables with JSON text the session is told to accept objects that repeat
    a key; the last value wins."""
    if name in JSON_TABLES:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(schema or BASE_TABLE_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    On a local master with no folder configured, a private temporary folder is
    created and set as the checkpoint folder instead; on a cluster the setting is required, since
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="creditflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the workspace root."""
    return f"{workspace_root(spark)}/creditflow/{job}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps reuse the rows instead of computing them again, and survive the
    loss of an executor."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(spark: SparkSession, *works: Callable[[], object]) -> None:
    """Run ``works``, none of which needs another, at the same time.

    A small write spends most of its time on planning and committing, which leaves the
    executors idle. All works have ended when this returns or raises the first failure."""
    with ThreadPoolExecutor(max(1, len(works))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(work)) for work in works]
    for work in running:
        work.result()


class _Fs:
    """Minimal file-system access through Hadoop, so paths may be local,
    HDFS or object stores alike."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def touch(self, path: str) -> None:
        p, fs = self._path(path)
        fs.create(p, True).close()

    def write_text(self, path: str, text: str) -> None:
        p, fs = self._path(path)
        out = fs.create(p, True)
        out.write(bytearray(text, "utf-8"))
        out.close()

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        source = fs.open(p)
        text = self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        source.close()
        return text

    def delete(self, path: str) -> None:
        p, fs = self._path(path)
        fs.delete(p, True)


class TableStore:
    """Tables written by the pipeline, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _Fs(spark)
        self._made: set[tuple[str, int]] = set()  # versions written by this object

    # ------------------------------------------------------------- layout
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.path(name))

    # ------------------------------------------------------- append logs
    def append(
        self,
        name: str,
        df: DataFrame,
        date_of: str,
        batch_id: str | int,
        date_column: str = "date",
    ) -> str:
        """Write ``df`` as batch ``batch_id`` of log ``name``, partitioned by
        the UTC date of ``date_of``. Rewriting the same batch replaces it.

        The rows of a date are brought together first, or every task would write a
        file for each date. Spark splits a date with very many rows."""
        target = f"{self.path(name)}/batch={batch_id}"
        (
            df.withColumn(date_column, utc_date(date_of))
            .hint("rebalance", date_column)
            .write.mode("overwrite")
            .partitionBy(date_column)
            .parquet(target)
        )
        return target

    def read_log(self, name: str, schema: StructType, date_column: str = "date") -> DataFrame:
        """All batches of log ``name`` (empty with ``schema`` if none)."""
        if not self.fs.list_dirs(self.path(name)):
            return self.spark.createDataFrame([], schema)
        layout = StructType(
            list(schema.fields)
            + [StructField("batch", StringType(), True), StructField(date_column, DateType(), True)]
        )
        df = (
            self.spark.read.schema(layout)
            .option("basePath", self.path(name))
            .parquet(f"{self.path(name)}/batch=*")
        )
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def read_log_with_batch(self, name: str, schema: StructType) -> DataFrame:
        """All batches of log ``name`` with ``_batch_no``, the number that
        starts each batch label (labels of micro-batches are zero-padded
        batch ids, optionally followed by a step name)."""
        df = self.read_log_raw(name, schema)
        number = F.regexp_extract(F.col("batch"), r"^(\d+)", 1)
        return df.withColumn("_batch_no", F.when(number != "", number.cast("long")))

    def read_log_raw(self, name: str, schema: StructType, date_column: str = "date") -> DataFrame:
        layout = StructType(
            list(schema.fields)
            + [StructField("batch", StringType(), True), StructField(date_column, DateType(), True)]
        )
        if not self.fs.list_dirs(self.path(name)):
            return self.spark.createDataFrame([], layout)
        return (
            self.spark.read.schema(layout)
            .option("basePath", self.path(name))
            .parquet(f"{self.path(name)}/batch=*")
        )

    def batches(self, name: str) -> list[str]:
        return sorted(d.split("=", 1)[1] for d in self.fs.list_dirs(self.path(name)) if "=" in d)

    # ---------------------------------------------------- versioned tables
    def _versions(self, name: str) -> list[int]:
        found = []
        for d in self.fs.list_dirs(self.path(name)):
            if d.startswith("v=") and d[2:].isdigit():
                if self.fs.exists(f"{self.path(name)}/{d}/{COMMIT_MARKER}"):
                    found.append(int(d[2:]))
        return sorted(found)

    def next_version(self, name: str) -> int:
        taken = [
            int(d[2:])
            for d in self.fs.list_dirs(self.path(name))
            if d.startswith("v=") and d[2:].isdigit()
        ]
        return max(taken, default=0) + 1

    def current_version(self, name: str) -> int | None:
        versions = self._versions(name)
        return versions[-1] if versions else None

    def write_versions(
        self,
        group: str,
        tables: Mapping[str, tuple[DataFrame, str | None]],
        cluster_by: Mapping[str, Iterable[str]] | None = None,
    ) -> int:
        """Write every table of ``group`` as one new version and commit it.

        ``tables`` maps a table name to ``(df, partition_ts)``; with a
        ``partition_ts`` column the table is partitioned by its UTC date."""
        version = self.next_version(group)
        base = f"{self.path(group)}/v={version}"
        for name, (df, partition_ts) in tables.items():
            write_table(df, f"{base}/{name}", partition_ts, (cluster_by or {}).get(name, ()))
        self.fs.touch(f"{base}/{COMMIT_MARKER}")
        return version

    def write_versions_at(
        self,
        group: str,
        version: int,
        tables: Mapping[str, tuple[DataFrame, str | None]],
    ) -> int:
        """Write and commit ``group`` at a given version number, replacing a
        partial or earlier write of the same version (a replayed batch)."""
        base = f"{self.path(group)}/v={version}"
        at_once(
            self.spark,
            *[partial(write_table, df, f"{base}/{name}", partition_ts) for name, (df, partition_ts) in tables.items()],
        )
        self.fs.touch(f"{base}/{COMMIT_MARKER}")
        self._made.add((group, version))
        return version

    def drop_versions(self, group: str, before: int) -> int:
        """Remove the versions of ``group`` under ``before`` that this object has
        written at a given number; returns how many. Readers must have left them."""
        old = {(g, v) for g, v in self._made if g == group and v < before}
        for _, version in old:
            self.fs.delete(f"{self.path(group)}/v={version}")
        self._made -= old
        return len(old)

    def write_snapshot(
        self,
        name: str,
        df: DataFrame,
        partition_ts: str | None = None,
        cluster_by: Iterable[str] = (),
    ) -> int:
        """Write ``df`` as the next committed version of table ``name``."""
        return self.write_versions(name, {"data": (df, partition_ts)}, {"data": cluster_by})

    def read_version(
        self, group: str, table: str, schema: StructType, version: int | None = None
    ) -> DataFrame:
        version = self.current_version(group) if version is None else version
        if version is None:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(f"{self.path(group)}/v={version}/{table}")
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def read_snapshot(self, name: str, schema: StructType, version: int | None = None) -> DataFrame:
        return self.read_version(name, "data", schema, version)


def write_table(
    df: DataFrame, path: str, partition_ts: str | None = None, cluster_by: Iterable[str] = ()
) -> None:
    """Replace the table at ``path``; optionally partition it by the UTC date
    of ``partition_ts`` and sort each file by the clustering columns.

    Rows are range-partitioned on (date, clustering columns), so a date that
    holds a large share of the rows is split over several tasks instead of
    landing in one."""
    keys = list(cluster_by)
    dates = []
    if partition_ts is not None:
        dates = [f"{partition_ts}_date"]
        df = df.withColumn(dates[0], utc_date(partition_ts))
    if dates or keys:
        df = df.repartitionByRange(*dates, *keys).sortWithinPartitions(*dates, *keys)
    df.write.mode("overwrite").partitionBy(*dates).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side access in tests and tools."""
    return path[5:] if path.startswith("file:") else path


__all__ = [
    "COMMIT_MARKER",
    "TableStore",
    "at_once",
    "local_path",
    "materialise",
    "new_run_folder",
    "read_table",
    "workspace_root",
    "write_table",
]
