"""From raw events to the current-state staging table.

* ``flatten_evaluations`` reads the 26 typed fields of every raw event.
* ``latest_per_evaluation`` keeps one version per evaluation.
* ``merge_latest`` upserts those versions into staging, latest version wins.

Scale notes. The latest-version step is an aggregation, not a window: each map
task reduces its rows to one per evaluation before the shuffle, so an
evaluation holding a large share of all rows (a probe, a runaway producer)
costs one row per map task in the exchange instead of one giant sort group.
The merge is a key-partitioned full outer join; when the change set is small
and its size is known, only the touched keys are joined and every other target
row flows through a broadcast anti-join without being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.casts import safe_double, safe_long, safe_timestamp
from creditflow.functions.json import json_scalar, once, parse_json_text
from creditflow.functions.time import instant
from creditflow.schemas import EVALUATION_COLUMNS, EVALUATION_FIELDS, STAGING_COLUMNS

DEFAULT_AS_OF = datetime.fromisoformat("2026-07-01T00:00:00+00:00")

def typed_value(text: Column, kind: str) -> Column:
    """A field's JSON scalar text as its type, NULL where it can't be read as one."""
    if kind == "string":
        return text
    if kind == "timestamp":
        return safe_timestamp(text)
    if kind == "double":
        return safe_double(text)
    if kind == "bigint":
        return safe_long(text)
    raise ValueError(f"unknown field type {kind}")


def evaluation_fields(v: Column, prefix: str = "$.payload.") -> list[Column]:
    """The 26 typed evaluation columns read from a parsed envelope ``v``."""
    return [
        typed_value(json_scalar(v, prefix + path), kind).alias(name) for name, path, kind in EVALUATION_FIELDS
    ]


def flatten_evaluations(
    raw: DataFrame,
    text_col: str = "payload",
    keep: Sequence[str] = ("event_id", "published_at"),
    keep_envelope: bool = False,
) -> DataFrame:
    """One row per raw event: the kept columns, then the 26 evaluation fields
    (and the parsed ``_envelope`` VARIANT when ``keep_envelope``).

    The envelope text is parsed once, in its own projection; every field is
    then read from that VARIANT (schema on read: missing, null or mistyped
    values give NULL)."""
    parsed = raw.select(*keep, once(parse_json_text(F.col(text_col))).alias("_envelope"))
    extra = ["_envelope"] if keep_envelope else []
    return parsed.select(*keep, *evaluation_fields(F.col("_envelope")), *extra)


def version_order(
    published_col: str = "published_at", event_col: str = "event_id"
) -> Column:
    """Ascending sort key of a version: the latest version sorts first.

    update_timestamp and source_timestamp descending with NULLs last, then
    the earliest arrival, then the smallest event id as text."""
    ut, st = F.col("update_timestamp"), F.col("source_timestamp")
    return F.struct(
        ut.isNull().alias("_ut_missing"),
        (-F.unix_micros(ut)).alias("_ut_desc"),
        st.isNull().alias("_st_missing"),
        F.bitwise_not(st).alias("_st_desc"),
        F.col(published_col).alias("_published"),
        F.col(event_col).alias("_event"),
    )


def latest_versions(
    versions: DataFrame,
    key: str = "evaluation_id",
    columns: Sequence[str] = tuple(EVALUATION_COLUMNS),
    carry: Sequence[str] = (),
    published_col: str = "published_at",
    event_col: str = "event_id",
) -> DataFrame:
    """One row per non-NULL ``key``: the first version by ``version_order``.

    A single grouped ``min`` over (order, row) picks the winner; ties on the
    whole row are exact repeats. Columns in ``carry`` ride along."""
    payload_cols = [c for c in columns if c != key] + [c for c in carry if c not in columns]
    best = F.min(
        F.struct(
            version_order(published_col, event_col).alias("_order"),
            *[F.col(c) for c in payload_cols],
        )
    ).alias("_best")
    # NULL keys are dropped after the aggregation through an aggregated flag:
    # a filter on the key itself would be pushed below the flatten projection
    # and parse every JSON document a second time.
    keyed = F.max(F.col(key).isNotNull()).alias("_keyed")
    reduced = versions.groupBy(key).agg(best, keyed).filter(F.col("_keyed"))
    return reduced.select(
        key, *[F.col(f"_best.{c}").alias(c) for c in payload_cols]
    ).select(*[c for c in columns], *[c for c in carry if c not in columns])


def latest_per_evaluation(
    versions: DataFrame, as_of: datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Current version of every evaluation, stamped ``ingested_at = as_of``."""
    latest = latest_versions(versions)
    return latest.select(*EVALUATION_COLUMNS, instant(as_of).alias("ingested_at"))


def _greater_null_lowest(a: Column, b: Column) -> Column:
    return (a.isNotNull() & b.isNull()) | F.coalesce(a > b, F.lit(False))


def is_newer(source: str, target: str, nulls: str = "sql") -> Column:
    """Whether the ``source`` row replaces the ``target`` row.

    ``nulls='sql'``: greater update_timestamp, or equal with a greater
    source_timestamp; any comparison with NULL is false, so NULL timestamps
    never update. ``nulls='lowest'``: the same order with NULL lower than any
    value; equal pairs keep the stored row."""
    s_ut, t_ut = F.col(f"{source}.update_timestamp"), F.col(f"{target}.update_timestamp")
    s_st, t_st = F.col(f"{source}.source_timestamp"), F.col(f"{target}.source_timestamp")
    if nulls == "sql":
        return F.coalesce((s_ut > t_ut) | ((s_ut == t_ut) & (s_st > t_st)), F.lit(False))
    if nulls == "lowest":
        return _greater_null_lowest(s_ut, t_ut) | (
            s_ut.eqNullSafe(t_ut) & _greater_null_lowest(s_st, t_st)
        )
    raise ValueError("nulls must be 'sql' or 'lowest'")


def merge_latest(
    target: DataFrame,
    source: DataFrame,
    nulls: str = "sql",
    key: str = "evaluation_id",
    small_source: bool = False,
) -> DataFrame:
    """Upsert ``source`` (one row per key, 27 staging columns) into ``target``.

    A matched target row is replaced whole (NULLs included) when the source
    row is newer (``is_newer``); new keys are inserted; every other target row,
    NULL-key rows included, is kept unchanged. Idempotent.

    With ``small_source`` (the caller has bounded the source's size) the
    source is broadcast: untouched target rows pass through a broadcast
    anti-join and only touched rows are joined, so the target is never
    shuffled."""
    cols = STAGING_COLUMNS
    target = target.select(*cols)
    source = source.select(*cols)
    keyed = target.filter(F.col(key).isNotNull())
    unkeyed = target.filter(F.col(key).isNull())
    if small_source:
        src = F.broadcast(source)
        keys = F.broadcast(source.select(key))
        untouched = keyed.join(keys, key, "left_anti")
        touched = keyed.join(keys, key, "left_semi")
        merged = _merge_join(touched, src, nulls, key)
        return untouched.unionByName(merged).unionByName(unkeyed)
    return _merge_join(keyed, source, nulls, key).unionByName(unkeyed)


def _merge_join(target: DataFrame, source: DataFrame, nulls: str, key: str) -> DataFrame:
    joined = target.alias("t").join(
        source.alias("s"), F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer"
    )
    has_target = F.col(f"t.{key}").isNotNull()
    has_source = F.col(f"s.{key}").isNotNull()
    take_source = has_source & (~has_target | is_newer("s", "t", nulls))
    return joined.select(
        *[
            F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            for c in STAGING_COLUMNS
        ]
    )


def merge_actions(
    target: DataFrame, source: DataFrame, nulls: str = "sql", key: str = "evaluation_id"
) -> DataFrame:
    """What merging ``source`` into ``target`` does to each non-NULL key.

    action: 'insert' (source key absent from target), 'update' (source newer
    than a target row; any repeated target row updating is enough), 'stale'
    (matched, not newer) or 'unmatched' (target key absent from source)."""
    t = target.filter(F.col(key).isNotNull()).select(key, "update_timestamp", "source_timestamp")
    s = source.select(key, "update_timestamp", "source_timestamp")
    joined = t.alias("t").join(s.alias("s"), F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    has_t = F.col(f"t.{key}").isNotNull()
    has_s = F.col(f"s.{key}").isNotNull()
    rank = (
        F.when(~has_t, F.lit(3))
        .when(~has_s, F.lit(0))
        .when(is_newer("s", "t", nulls), F.lit(2))
        .otherwise(F.lit(1))
    )
    per_row = joined.select(
        F.coalesce(F.col(f"t.{key}"), F.col(f"s.{key}")).alias(key),
        rank.alias("_rank"),
        F.col("t.update_timestamp").alias("target_update_timestamp"),
        F.col("s.update_timestamp").alias("source_update_timestamp"),
    )
    # A repeated target key reports its strongest action: update over stale.
    best = per_row.groupBy(key).agg(
        F.max(
            F.struct("_rank", "target_update_timestamp", "source_update_timestamp")
        ).alias("_b")
    )
    action = (
        F.when(F.col("_b._rank") == 3, "insert")
        .when(F.col("_b._rank") == 2, "update")
        .when(F.col("_b._rank") == 1, "stale")
        .otherwise("unmatched")
    )
    return best.select(
        key,
        action.alias("action"),
        F.col("_b.target_update_timestamp").alias("target_update_timestamp"),
        F.col("_b.source_update_timestamp").alias("source_update_timestamp"),
    )


def sequential_merge(
    target: DataFrame,
    versions: DataFrame,
    batch_col: str,
    stamp_col: str,
    key: str = "evaluation_id",
) -> DataFrame:
    """Apply batches of versions to ``target`` one after another, in
    ``batch_col`` order, with ``nulls='sql'`` merges.

    Each batch's latest version of a key is its candidate; a key therefore
    has at most one candidate per batch, whatever its share of the rows
    (the per-batch reduction is a partial aggregation). The candidates of a
    key are folded over the stored row in batch order with a JVM-side
    ``aggregate``, which gives exactly the table that merging the batches one
    at a time would leave, in one pass. Inserted or updated rows take
    ``ingested_at`` from the batch's ``stamp_col``."""
    fields = [c for c in EVALUATION_COLUMNS if c != key]
    best = F.min(
        F.struct(version_order().alias("_order"), *[F.col(c) for c in fields], F.col(stamp_col))
    ).alias("_b")
    per_batch = (
        versions.groupBy(key, batch_col)
        .agg(best, F.max(F.col(key).isNotNull()).alias("_keyed"))
        .filter(F.col("_keyed"))
    )
    candidate = F.struct(
        *[F.col(f"_b.{c}").alias(c) for c in fields], F.col(f"_b.{stamp_col}").alias("ingested_at")
    )
    candidates = per_batch.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(batch_col).alias("_batch"), candidate.alias("_row")))).alias(
            "_cands"
        )
    )
    row_fields = [*fields, "ingested_at"]
    keyed = target.filter(F.col(key).isNotNull()).select(
        key, F.struct(*[F.col(c) for c in row_fields]).alias("_stored")
    )
    unkeyed = target.filter(F.col(key).isNull()).select(*STAGING_COLUMNS)
    joined = keyed.join(candidates, key, "full_outer")

    def step(acc: Column, x: Column) -> Column:
        row = x["_row"]
        newer = F.coalesce(
            (row["update_timestamp"] > acc["update_timestamp"])
            | (
                (row["update_timestamp"] == acc["update_timestamp"])
                & (row["source_timestamp"] > acc["source_timestamp"])
            ),
            F.lit(False),
        )
        return F.when(acc.isNull() | newer, row).otherwise(acc)

    folded = joined.select(
        key,
        F.aggregate(F.coalesce(F.col("_cands"), F.array()), F.col("_stored"), step).alias("_r"),
    )
    merged = folded.select(key, *[F.col(f"_r.{c}").alias(c) for c in row_fields])
    return merged.select(*STAGING_COLUMNS).unionByName(unkeyed)
