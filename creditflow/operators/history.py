"""Version history of evaluations and comparisons between raw and staging.

Numbering the versions of an evaluation needs them in order, and one
evaluation may hold a large share of all rows. ``sequence_by_key`` therefore
numbers rows within (key, day) and adds the number of rows of earlier days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.json import json_scalar, parse_json_text
from creditflow.operators.staging import is_newer, latest_versions, typed_value
from creditflow.schemas import EVALUATION_FIELDS


def sequence_by_key(
    df: DataFrame, key: str, part: Column, order: Sequence[Column], lead_cols: Sequence[str] = ()
) -> DataFrame:
    """Adds ``seq`` (1-based position of the row within its key by ``order``),
    ``is_last`` and, for each column in ``lead_cols``, ``next_<col>`` (the
    value of the next row of the same key, NULL for the last).

    ``df`` must not contain NULL keys. ``part`` must not be NULL and never fall
    along ``order``; only rows of one key and part are sorted together, so a hot
    key is spread over its parts."""
    leads = F.struct(F.lit(True).alias("_there"), *lead_cols)
    inside = Window.partitionBy(key, "_part").orderBy(*order)
    numbered = df.withColumn("_part", part).withColumns(
        {"_place": F.row_number().over(inside), "_next": F.lead(leads).over(inside)}
    )
    parts = numbered.groupBy(key, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by(leads, "_place").alias("_first")
    )
    along = Window.partitionBy(key).orderBy("_part")
    before = F.sum("_rows").over(along.rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select(
        key,
        "_part",
        F.coalesce(before, F.lit(0)).alias("_before"),
        F.lead("_first").over(along).alias("_later"),
    )
    following = F.coalesce("_next", "_later")
    return numbered.join(offsets, [key, "_part"]).select(
        *df.columns,
        (F.col("_before") + F.col("_place")).alias("seq"),
        following.isNull().alias("is_last"),
        *[following[c].alias(f"next_{c}") for c in lead_cols],
    )


def unique_versions(versions: DataFrame, carry: Sequence[str] = ("status",)) -> DataFrame:
    """Flattened raw rows with a non-NULL evaluation_id, one per (event_id,
    payload) keeping the earliest arrival. ``versions`` carries
    ``_payload_hash`` standing in for the payload text."""
    fields = ["published_at", "evaluation_id", "update_timestamp", "source_timestamp", *carry]
    first = versions.groupBy("event_id", "_payload_hash").agg(
        F.min(F.struct(*fields)).alias("_f")
    )
    return first.filter(F.col("_f.evaluation_id").isNotNull()).select(
        "event_id", "_payload_hash", *[F.col(f"_f.{c}").alias(c) for c in fields]
    )


def numbered_versions(
    versions: DataFrame, carry: Sequence[str], lead_cols: Sequence[str]
) -> DataFrame:
    """The distinct versions of each evaluation, oldest first, numbered by ``seq``,
    with the values of ``lead_cols`` in the following version. The newest version is
    the one ``latest_per_evaluation`` keeps."""
    uv = unique_versions(versions, carry)
    ut, st = F.col("update_timestamp"), F.col("source_timestamp")
    # Oldest first: the exact reverse of the latest-version ranking.
    order = [
        ut.isNotNull().asc(),
        F.unix_micros(ut).asc(),
        st.isNotNull().asc(),
        st.asc(),
        F.col("published_at").desc(),
        F.col("event_id").desc(),
        F.col("_payload_hash").desc(),
    ]
    day = F.coalesce(F.unix_date(F.to_date(ut)), F.lit(-(2**31)))
    return sequence_by_key(uv, "evaluation_id", day, order, lead_cols)


def version_history(versions: DataFrame) -> DataFrame:
    """Every distinct version of each evaluation, oldest first: version_no,
    validity end (next version's update time) and whether it is current."""
    seq = numbered_versions(versions, ["status"], ["update_timestamp", "status"])
    return seq.select(
        "evaluation_id",
        F.col("seq").cast("int").alias("version_no"),
        "event_id",
        "update_timestamp",
        "source_timestamp",
        "status",
        F.col("next_update_timestamp").alias("valid_to"),
        F.col("is_last").alias("is_current"),
        F.col("next_status").alias("_next_status"),
    )


def field_changes(raw: DataFrame) -> DataFrame:
    """One row per field that a version of an evaluation changed: the values before
    and after as they were written, the event that brought the change and when.

    Values are compared by type, so 720 and '720' are the same score. Between the
    shuffles a version is only the texts of its fields; types are applied where two
    versions meet."""
    parsed = raw.select(
        "event_id",
        "published_at",
        F.sha2("payload", 256).alias("_payload_hash"),
        parse_json_text(F.col("payload")).alias("_v"),
    )
    texts = F.struct(*[json_scalar(F.col("_v"), f"$.payload.{path}").alias(name) for name, path, _ in EVALUATION_FIELDS])
    written = parsed.select("event_id", "published_at", "_payload_hash", texts.alias("_texts"))
    keys = ["evaluation_id", "update_timestamp", "source_timestamp"]
    versions = written.select(
        "*", *[typed_value(F.col(f"_texts.{n}"), kind).alias(n) for n, _, kind in EVALUATION_FIELDS if n in keys]
    )
    pairs = numbered_versions(versions, ["_texts"], ["event_id", "update_timestamp", "_texts"]).filter(~F.col("is_last"))

    def change(name: str, kind: str) -> Column:
        old, new = F.col(f"_texts.{name}"), F.col(f"next__texts.{name}")
        row = F.struct(F.lit(name).alias("field"), old.alias("old_value"), new.alias("new_value"))
        return F.when(~typed_value(old, kind).eqNullSafe(typed_value(new, kind)), row)

    changes = F.array_compact(F.array(*[change(name, kind) for name, _, kind in EVALUATION_FIELDS[1:]]))
    return pairs.select(
        "evaluation_id",
        (F.col("seq") + 1).cast("int").alias("version_no"),
        F.col("next_event_id").alias("event_id"),
        F.col("next_update_timestamp").alias("changed_at"),
        F.explode(changes).alias("_change"),
    ).select("evaluation_id", "version_no", "_change.*", "event_id", "changed_at")


def status_transitions(history: DataFrame) -> DataFrame:
    pairs = history.filter(~F.col("is_current")).select(
        "evaluation_id",
        F.col("status").alias("from_status"),
        F.col("_next_status").alias("to_status"),
    )
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("evaluation_id").alias("evaluations"),
    )


def time_to_decision(history: DataFrame) -> DataFrame:
    decided = F.col("status").isin("APPROVED", "DENIED")
    per_eval = history.groupBy("evaluation_id").agg(
        F.min(F.struct("version_no", "update_timestamp")).alias("_first"),
        F.min(F.when(decided, F.struct("version_no", "update_timestamp", "status"))).alias("_dec"),
    )
    from creditflow.functions.time import duration_ms

    return per_eval.filter(F.col("_dec").isNotNull()).select(
        "evaluation_id",
        F.col("_first.update_timestamp").alias("first_update"),
        F.col("_dec.update_timestamp").alias("decided_update"),
        F.col("_dec.status").alias("decision"),
        (F.col("_dec.version_no") - 1).cast("int").alias("versions_before"),
        duration_ms("_first.update_timestamp", "_dec.update_timestamp").alias("decision_ms"),
    )


def full_tie_versions(versions: DataFrame) -> DataFrame:
    """(evaluation, update time, source time) groups with several events; at_top
    when the tie decides the evaluation's latest version."""
    keyed = versions.select(
        "evaluation_id", "update_timestamp", "source_timestamp", "event_id", "_payload_hash"
    )
    ties = (
        keyed.filter(
            F.col("update_timestamp").isNotNull() & F.col("source_timestamp").isNotNull()
        )
        .groupBy("evaluation_id", "update_timestamp", "source_timestamp")
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count_distinct("_payload_hash").alias("distinct_payloads"),
        )
        .filter((F.col("events") > 1) & F.col("evaluation_id").isNotNull())
    )
    tops = (
        keyed.filter(F.col("update_timestamp").isNotNull())
        .groupBy("evaluation_id")
        .agg(F.max(F.struct("update_timestamp", "source_timestamp")).alias("_top"))
    )
    joined = ties.join(tops, "evaluation_id", "left")
    at_top = (F.col("_top.update_timestamp") == F.col("update_timestamp")) & (
        F.col("_top.source_timestamp") == F.col("source_timestamp")
    )
    return joined.select(
        "evaluation_id",
        "update_timestamp",
        "source_timestamp",
        "events",
        "distinct_payloads",
        F.coalesce(at_top, F.lit(False)).alias("at_top"),
    )


_COMPARED = [
    "document",
    "issuer_id",
    "status",
    "creation_timestamp",
    "update_timestamp",
    "borrower_cpf",
    "borrower_id",
    "store_city",
    "store_state",
    "retailer_id",
    "retailer_issuer_id",
    "retailer_category_id",
    "store_id",
    "bvs_score",
    "bvs_status",
    "bvs_reason",
    "bvs_timestamp",
    "decision_approved",
    "decision_text",
    "decision_score_code",
    "conventional_score",
    "evaluation_start_ts",
    "evaluation_end_ts",
    "source_uuid",
    "source_timestamp",
]


def staging_drift(staging: DataFrame, latest: DataFrame) -> DataFrame:
    """Keys where staging and the raw log's latest version disagree."""
    s = staging.filter(F.col("evaluation_id").isNotNull())
    joined = s.alias("s").join(
        latest.alias("r"), F.col("s.evaluation_id") == F.col("r.evaluation_id"), "full_outer"
    )
    in_s = F.col("s.evaluation_id").isNotNull()
    in_r = F.col("r.evaluation_id").isNotNull()
    same_order = F.col("s.update_timestamp").eqNullSafe(F.col("r.update_timestamp")) & F.col(
        "s.source_timestamp"
    ).eqNullSafe(F.col("r.source_timestamp"))
    differs = F.lit(False)
    for c in _COMPARED:
        differs = differs | ~F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}"))
    drift = (
        F.when(~in_s, "missing_in_staging")
        .when(~in_r, "missing_in_raw")
        .when(is_newer("r", "s", "lowest"), "staging_older")
        .when(is_newer("s", "r", "lowest"), "staging_newer")
        .when(same_order & differs, "same_order_other_content")
    )
    return joined.select(
        F.coalesce(F.col("s.evaluation_id"), F.col("r.evaluation_id")).alias("evaluation_id"),
        drift.alias("drift"),
        F.col("s.update_timestamp").alias("staging_update_timestamp"),
        F.col("r.update_timestamp").alias("raw_update_timestamp"),
    ).filter(F.col("drift").isNotNull())


def orphan_staging_rows(staging: DataFrame, raw_ids: DataFrame) -> DataFrame:
    """Staging rows whose key is NULL or never appears in the raw log."""
    ids = raw_ids.select("evaluation_id").distinct()
    keyed = staging.filter(F.col("evaluation_id").isNotNull()).join(ids, "evaluation_id", "left_anti")
    unkeyed = staging.filter(F.col("evaluation_id").isNull())
    cols = ["evaluation_id", "update_timestamp", "status", "ingested_at"]
    return keyed.select(*cols).unionByName(unkeyed.select(*cols))


def delete_event_report(versions: DataFrame) -> DataFrame:
    """Evaluations whose current version came from a DELETE event."""
    latest = latest_versions(
        versions,
        columns=["evaluation_id", "update_timestamp", "status"],
        carry=["event_id", "event_type"],
    )
    return latest.filter(F.col("event_type") == "DELETE").select(
        "evaluation_id", "event_id", "update_timestamp", "status"
    )
