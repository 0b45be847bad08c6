"""Keyed tables of which a job rewrites only the parts it changes.

The rows of a group of tables are split into buckets by a hash of their key. A new
version writes the buckets that changed and refers to older versions for all others,
so what a batch writes follows the batch and not the table:

    <group>/v=7/staging/bucket=3/...     rows that version 7 changed
    <group>/v=7/_BUCKETS                 for each table and bucket, the version that has it

The list of buckets is written last and commits the version. A version that is written
again after a failure replaces its first attempt.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow.sources.tables import TableStore, at_once

BUCKET_LIST = "_BUCKETS"
ROWS_PER_BUCKET = 200_000


class BucketedTables:
    """The tables of ``group`` in ``store``, split by ``key``."""

    def __init__(self, store: TableStore, group: str, key: Sequence[str]):
        self.store = store
        self.group = group
        self.key = list(key)
        self._made: set[str] = set()

    def _folder(self, version: int) -> str:
        return f"{self.store.path(self.group)}/v={version}"

    def _listed(self, version: int) -> dict:
        return json.loads(self.store.fs.read_text(f"{self._folder(version)}/{BUCKET_LIST}"))

    def exists(self, version: int) -> bool:
        return self.store.fs.exists(f"{self._folder(version)}/{BUCKET_LIST}")

    def current_version(self) -> int | None:
        """The newest committed version."""
        names = self.store.fs.list_dirs(self.store.path(self.group))
        versions = sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True)
        return next(filter(self.exists, versions), None)

    def bucket_of(self, buckets: int) -> Column:
        """The bucket of a row. Rows without a key share one."""
        return F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")

    def create(self, tables: Mapping[str, DataFrame], rows: int, version: int = 1) -> None:
        """Write all buckets; their number follows from the expected ``rows``."""
        buckets = max(1, -(-rows // ROWS_PER_BUCKET))
        self._write(version, tables, range(buckets), {"buckets": buckets, "tables": {name: {} for name in tables}})

    def touched(self, version: int, rows: DataFrame) -> list[int]:
        """The buckets of ``version`` that the keys of ``rows`` belong to."""
        bucket = self.bucket_of(self._listed(version)["buckets"])
        return sorted(r[0] for r in rows.select(bucket.alias("b")).distinct().collect())

    def read(self, table: str, schema: StructType, version: int, buckets: Iterable[int] | None = None) -> DataFrame:
        """``table`` as of ``version``, or only some of its buckets."""
        held = self._listed(version)["tables"][table]
        wanted = held if buckets is None else {str(b) for b in buckets} & held.keys()
        paths = [f"{self._folder(held[b])}/{table}/bucket={b}" for b in sorted(wanted, key=int)]
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)

    def rewrite(self, version: int, tables: Mapping[str, DataFrame], touched: Iterable[int]) -> None:
        """Commit ``version`` with new contents for the ``touched`` buckets; all other
        buckets are those of the version before."""
        self._write(version, tables, touched, self._listed(version - 1))

    def _write(self, version: int, tables: Mapping[str, DataFrame], touched: Iterable[int], listed: dict) -> None:
        touched = list(touched)

        def write(name: str) -> None:
            dealt = tables[name].withColumn("bucket", self.bucket_of(listed["buckets"])).repartition("bucket")
            dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self._folder(version)}/{name}")

        at_once(self.store.spark, *[partial(write, name) for name in tables])
        for name in tables:
            target = f"{self._folder(version)}/{name}"
            written = {int(d.split("=")[1]) for d in self.store.fs.list_dirs(target) if d.startswith("bucket=")}
            held = {b: v for b, v in listed["tables"][name].items() if int(b) not in touched}
            listed["tables"][name] = held | {str(b): version for b in written}
            self._made |= {f"{target}/bucket={b}" for b in written}
        self.store.fs.write_text(f"{self._folder(version)}/{BUCKET_LIST}", json.dumps(listed))

    def drop_unused(self, oldest: int, newest: int) -> int:
        """Remove buckets that this object has written and that no version from
        ``oldest`` to ``newest`` refers to; returns how many. Readers must have left
        the versions before ``oldest``."""
        used = {
            f"{self._folder(v)}/{name}/bucket={b}"
            for version in range(oldest, newest + 1)
            if self.exists(version)
            for name, held in self._listed(version)["tables"].items()
            for b, v in held.items()
        }
        unused = self._made - used
        for path in unused:
            self.store.fs.delete(path)
        self._made &= used
        return len(unused)
