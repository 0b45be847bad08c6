"""Jobs that keep the raw event log small and safe to share."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from creditflow.operators import retention
from creditflow.schemas import RAW_SCHEMA
from creditflow.sources.tables import COMMIT_MARKER, TableStore, new_run_folder, read_table

SPLIT_SCHEMA = StructType([*RAW_SCHEMA.fields]).add("archived", BooleanType())


def _contents(rows: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for the same rows in any order."""
    row_hash = F.xxhash64(*RAW_SCHEMA.fieldNames()).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def archive_raw_log(store: TableStore, raw: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Write the active log and the archive as the next version of ``raw_log``.

    They are two Parquet tables side by side, ``archived=false`` and ``archived=true``,
    written in one pass. Only when both together hold every row of ``raw`` is the
    version committed, and with it the new active log; else the old one stays. Returns
    both tables, told apart by ``archived``."""
    version = store.next_version("raw_log")
    folder = f"{store.path('raw_log')}/v={version}"
    retention.split_raw_log(raw, cutoff).write.partitionBy("archived").parquet(folder)
    written = store.spark.read.schema(SPLIT_SCHEMA).parquet(folder)
    if _contents(written) != _contents(raw):
        raise RuntimeError(f"{folder} does not hold the rows of the raw log; the old log stays")
    store.fs.touch(f"{folder}/{COMMIT_MARKER}")
    return written


def raw_log_archive(
    spark: SparkSession, tables_dir: str, cutoff: datetime | str = "2026-04-01T00:00:00+00:00", root: str | None = None
) -> DataFrame:
    """Move events that no replay needs any more out of the active raw log, without
    losing any. ``root`` is the folder of the lasting tables; without it each run gets
    its own."""
    store = TableStore(spark, root or new_run_folder(spark, "raw-archive"))
    return archive_raw_log(store, read_table(spark, tables_dir, "raw_log"), cutoff)


def pseudonymised_raw_log(spark: SparkSession, tables_dir: str, salt: str = "salt") -> DataFrame:
    """The raw log for analysts who may not see taxpayer ids: stable tokens take their
    place, so joins and counts still work. Production runs pass a secret ``salt``."""
    return retention.pseudonymise_raw_log(read_table(spark, tables_dir, "raw_log"), salt)
