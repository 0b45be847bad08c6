"""Reports and compactions over the pipeline's tables.

Every report is a grouped aggregate with partial aggregation before the
shuffle; windows only run over already-aggregated rows (per issuer and day,
per store, per duration value), whose size is bounded by the number of groups
and not by the number of events. Exact percentiles are computed from a value
histogram, so an issuer holding a third of all rows costs one row per distinct
duration, not one row per evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.json import json_node, parse_marked
from creditflow.functions.time import duration_ms, month_start, seconds_between, utc_date, week_start_monday
from creditflow.operators.analytics import count_status
from creditflow.operators.ingest import EVENT_KEY, earliest_per_key
from creditflow.schemas import EVALUATION_FIELDS, KNOWN_PAYLOAD_KEYS, STAGING_COLUMNS

# ------------------------------------------------------------------ compaction


def dedup_raw_log(raw: DataFrame) -> DataFrame:
    """One raw row per event key (null-safe): earliest published_at, then the
    smallest payload, then the earliest event_timestamp (NULL last)."""
    shaped = raw.withColumn("_ts_missing", F.col("event_timestamp").isNull())
    kept = earliest_per_key(
        shaped,
        EVENT_KEY,
        ["published_at", "payload", "_ts_missing", "event_timestamp"],
        [*EVENT_KEY, "event_timestamp", "payload", "published_at"],
    )
    return kept.select(*raw.columns)


def dedup_quarantine(quarantine: DataFrame) -> DataFrame:
    """One quarantine row per (event key, stage), plus the payload when
    event_id is NULL: earliest quarantined_at, smallest message, smallest
    payload."""
    shaped = quarantine.withColumn(
        "_text_key", F.when(F.col("event_id").isNull(), F.col("payload"))
    )
    kept = earliest_per_key(
        shaped,
        [*EVENT_KEY, "error_stage", "_text_key"],
        ["quarantined_at", "error_message", "payload"],
        shaped.columns,
    )
    return kept.select(*quarantine.columns)


def dedup_audit(audit: DataFrame) -> DataFrame:
    """One audit row per (event key, status, stage): earliest created_at, then
    the smallest audit_id."""
    kept = earliest_per_key(
        audit, [*EVENT_KEY, "status", "stage"], ["created_at", "audit_id"], audit.columns
    )
    return kept.select(*audit.columns)


# ------------------------------------------------------------------ summaries


def push_rejection_summary(routed: DataFrame) -> DataFrame:
    return (
        routed.filter(F.col("error_stage").isNotNull())
        .groupBy(
            utc_date("received_at").alias("received_date"), "error_stage", "error_message"
        )
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("event_id").alias("distinct_events"),
        )
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy(
        utc_date("quarantined_at").alias("quarantine_date"), "error_stage", "error_message"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("payload").alias("distinct_payloads"),
    )


def audit_stage_funnel(audit: DataFrame) -> DataFrame:
    return audit.groupBy(utc_date("created_at").alias("audit_date"), "stage", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("distinct_events")
    )


STEP_ORDER = ["raw_insert", "staging_merge", "analytics_refresh", "ml_refresh"]


def audit_incomplete_events(audit: DataFrame) -> DataFrame:
    """Events with a SUCCESS raw_insert but no SUCCESS ml_refresh: the last
    step that succeeded, the latest error message, the first sighting."""
    step_rank = F.coalesce(
        *[F.when(F.col("stage") == s, F.lit(i + 1)) for i, s in enumerate(STEP_ORDER)]
    )
    ok = F.col("status") == "SUCCESS"
    per_event = (
        audit.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.max(F.when(ok & (F.col("stage") == "raw_insert"), 1)).alias("_raw"),
            F.max(F.when(ok & (F.col("stage") == "ml_refresh"), 1)).alias("_ml"),
            F.max(F.when(ok, step_rank)).alias("_last"),
            F.max(
                F.when(
                    F.col("status") == "ERROR",
                    F.struct("created_at", "audit_id", "message"),
                )
            ).alias("_err"),
            F.min(F.struct("created_at", "audit_id", "entity_id")).alias("_first"),
        )
    )
    last_stage = F.element_at(F.array(*[F.lit(s) for s in STEP_ORDER]), F.col("_last"))
    return per_event.filter((F.col("_raw") == 1) & F.col("_ml").isNull()).select(
        "event_id",
        F.col("_first.entity_id").alias("entity_id"),
        last_stage.alias("last_success_stage"),
        F.col("_err.message").alias("error_message"),
        F.col("_first.created_at").alias("first_seen_at"),
    )


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Event keys logged more than once: copies, exact copies, arrival spread
    and distinct payload texts. Full rows are first counted per distinct row
    (null-safe), so each key then aggregates a handful of rows. Payloads are
    compared by their SHA-256, so their texts are not shuffled."""
    hashed = raw.withColumn("payload", F.unhex(F.sha2("payload", 256)))
    full = hashed.groupBy(*raw.columns).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("published_at").alias("_first"),
        F.max("published_at").alias("_last"),
    )
    per_key = full.groupBy(*EVENT_KEY).agg(
        F.sum("_n").alias("copies"),
        (F.sum("_n") - F.count(F.lit(1))).alias("exact_copies"),
        F.min("_first").alias("first_published_at"),
        F.max("_last").alias("last_published_at"),
        F.count_distinct("payload").alias("distinct_payloads"),
    )
    return per_key.filter(F.col("copies") > 1).select(
        *EVENT_KEY,
        F.col("copies").cast("bigint").alias("copies"),
        F.col("exact_copies").cast("bigint").alias("exact_copies"),
        "first_published_at",
        "last_published_at",
        "distinct_payloads",
    )


# ---------------------------------------------------------- raw-log profiling

_TYPED_FIELDS = [(n, p, k) for n, p, k in EVALUATION_FIELDS if k != "string"]


def cast_failure_report(versions: DataFrame) -> DataFrame:
    """Per typed field: rows, values present (non-null JSON), values present
    but unreadable as the field's type, and values parsed.

    ``versions`` is the flattened raw log including a ``_envelope`` VARIANT
    column, so the presence test and the typed value share one parse."""
    sums = []
    for name, path, _ in _TYPED_FIELDS:
        node = json_node(F.col("_envelope"), f"$.payload.{path}")
        present = node.isNotNull() & ~F.coalesce(F.is_variant_null(node), F.lit(False))
        sums.append(F.count(F.when(present, 1)).alias(f"{name}__present"))
        sums.append(F.count(F.when(present & F.col(name).isNull(), 1)).alias(f"{name}__failed"))
    totals = versions.agg(F.count(F.lit(1)).alias("_rows"), *sums)
    stack_args = ", ".join(
        f"'{n}', `{n}__present`, `{n}__failed`" for n, _, _ in _TYPED_FIELDS
    )
    long = totals.selectExpr(
        "_rows", f"stack({len(_TYPED_FIELDS)}, {stack_args}) as (field, present, failed)"
    )
    return long.select(
        "field",
        F.col("_rows").alias("rows"),
        F.col("present").cast("bigint").alias("present"),
        F.col("failed").cast("bigint").alias("failed"),
        (F.col("present") - F.col("failed")).cast("bigint").alias("parsed"),
    )


def schema_drift_keys(raw: DataFrame) -> DataFrame:
    """Top-level keys of the business payload: rows carrying each key, JSON
    nulls, whether the schema knows it, and its first appearance."""
    v = parse_marked(F.col("payload"))
    inner = F.try_variant_get(v, "$.payload", "map<string,variant>")
    entries = raw.select(
        "published_at",
        F.explode(F.when(F.schema_of_variant(json_node(v, "$.payload")).startswith("OBJECT"), inner)).alias(
            "key_name", "_value"
        ),
    )
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.is_variant_null("_value"), 1)).alias("null_values"),
        F.col("key_name").isin(*KNOWN_PAYLOAD_KEYS).alias("known"),
        F.min("published_at").alias("first_seen_at"),
    )


def late_arrival_rows(versions: DataFrame) -> DataFrame:
    """Flattened raw rows with an update time, one per (event_id, payload)
    keeping the earliest arrival; adds ``lag_seconds``. ``versions`` carries
    ``_payload_hash`` (SHA-256 of the payload text) standing in for the text,
    so the shuffle moves 32 bytes per row instead of the document."""
    first = versions.groupBy("event_id", "_payload_hash").agg(
        F.min(F.struct("published_at", "update_timestamp")).alias("_f"),
        F.max(F.col("update_timestamp").isNotNull()).alias("_has_update"),
    )
    rows = first.filter(F.col("_has_update")).select(
        "event_id",
        F.col("_f.published_at").alias("published_at"),
        F.col("_f.update_timestamp").alias("update_timestamp"),
    )
    return rows.withColumn("lag_seconds", seconds_between("update_timestamp", "published_at"))


def late_arrival_profile(rows: DataFrame) -> DataFrame:
    lag_micros = F.unix_micros("published_at") - F.unix_micros("update_timestamp")
    return rows.groupBy(utc_date("published_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lag_micros > F.lit(3_600_000_000), 1)).alias("late_1h"),
        F.count(F.when(lag_micros > F.lit(86_400_000_000), 1)).alias("late_1d"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


# ------------------------------------------------------------ staging reports


def borrower_evaluation_counts(staging: DataFrame) -> DataFrame:
    return (
        staging.filter(F.col("document").isNotNull())
        .groupBy("document")
        .agg(
            F.count(F.lit(1)).alias("evaluations"),
            count_status("APPROVED").alias("approved"),
            count_status("DENIED").alias("denied"),
            F.count_distinct("issuer_id").alias("issuers"),
            F.max("update_timestamp").alias("last_update"),
        )
    )


def top_borrowers(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` documents with most evaluations (ties by document)."""
    top = counts.orderBy(F.col("evaluations").desc(), F.col("document").asc()).limit(k)
    # The window runs over at most k rows.
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("evaluations").desc(), F.col("document").asc())),
    )
    return ranked.select("rank", "document", "evaluations", "approved", "denied")


def top_denial_reasons(staging: DataFrame, top: int = 3) -> DataFrame:
    counts = (
        staging.filter((F.col("status") == "DENIED") & F.col("bvs_reason").isNotNull())
        .groupBy("issuer_id", "bvs_reason")
        .agg(F.count(F.lit(1)).alias("denials"))
    )
    w = Window.partitionBy("issuer_id")
    ranked = counts.withColumn(
        "rank", F.row_number().over(w.orderBy(F.col("denials").desc(), F.col("bvs_reason")))
    ).withColumn("_total", F.sum("denials").over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "issuer_id",
        "rank",
        "bvs_reason",
        "denials",
        (F.col("denials") / F.col("_total")).alias("share"),
    )


def store_approval_ranking(staging: DataFrame) -> DataFrame:
    stores = (
        staging.filter(F.col("store_id").isNotNull())
        .groupBy("store_state", "store_id")
        .agg(F.count(F.lit(1)).alias("evaluations"), count_status("APPROVED").alias("approved"))
        .withColumn("approval_rate", F.col("approved") / F.col("evaluations"))
    )
    w = Window.partitionBy("store_state").orderBy(F.col("approval_rate").desc())
    return stores.withColumn("rank", F.dense_rank().over(w))


def category_mix(staging: DataFrame) -> DataFrame:
    return staging.groupBy("retailer_category_id").agg(
        F.count(F.lit(1)).alias("evaluations"),
        count_status("APPROVED").alias("approved"),
        (count_status("APPROVED") / F.count(F.lit(1))).alias("approval_rate"),
        F.avg(F.col("bvs_score").cast("double")).alias("avg_bvs_score"),
    )


def identity_mismatch_report(staging: DataFrame) -> DataFrame:
    return staging.groupBy("issuer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("document").eqNullSafe(F.col("borrower_cpf")), 1)).alias(
            "doc_mismatch"
        ),
        F.count(F.when(~F.col("issuer_id").eqNullSafe(F.col("retailer_issuer_id")), 1)).alias(
            "issuer_mismatch"
        ),
    )


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, percents: Sequence[int]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: for p, the value at position
    ceil(p/100 * n) of the ascending values. Computed on a (group, value)
    histogram with integer arithmetic, so a huge group costs one row per
    distinct value."""
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    cum = hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cum = cum.withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
    aggs = [
        F.count(F.lit(1)).alias("_distinct"),
        F.max("_n").alias("n"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
    for p in percents:
        position = F.call_function("div", F.col("_n") * F.lit(p) + F.lit(99), F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= position, F.col(value))).alias(f"p{p}"))
    return cum.groupBy(group).agg(*aggs).drop("_distinct")


def duration_by_issuer(staging: DataFrame) -> DataFrame:
    durations = staging.select(
        "issuer_id", duration_ms("evaluation_start_ts", "evaluation_end_ts").alias("d")
    ).filter(F.col("d").isNotNull())
    pct = nearest_rank_percentiles(durations, "issuer_id", "d", [50, 90, 99])
    return pct.select(
        "issuer_id",
        F.col("n").cast("bigint").alias("n"),
        F.col("min_value").alias("min_ms"),
        "p50",
        "p90",
        "p99",
        F.col("max_value").alias("max_ms"),
    )


def duration_outliers(staging: DataFrame) -> DataFrame:
    rows = staging.filter(F.col("evaluation_id").isNotNull()).select(
        "evaluation_id",
        "issuer_id",
        duration_ms("evaluation_start_ts", "evaluation_end_ts").alias("duration_ms"),
    )
    p99 = duration_by_issuer(staging).select("issuer_id", F.col("p99").alias("issuer_p99"))
    # One row per issuer: small, and joined null-safely on the issuer.
    joined = rows.join(F.broadcast(p99), rows["issuer_id"].eqNullSafe(p99["issuer_id"]), "left").drop(
        p99["issuer_id"]
    )
    reason = F.when(F.col("duration_ms") < 0, "negative").when(
        F.col("duration_ms") > F.col("issuer_p99"), "above_p99"
    )
    return joined.select(
        "evaluation_id", "issuer_id", "duration_ms", "issuer_p99", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def approval_rate_rolling_7d(staging: DataFrame) -> DataFrame:
    daily = (
        staging.filter(F.col("update_timestamp").isNotNull())
        .groupBy("issuer_id", utc_date("update_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"), count_status("APPROVED").alias("_a"))
        .withColumn("_dn", F.unix_date("day"))
    )
    w = Window.partitionBy("issuer_id").orderBy("_dn").rangeBetween(-6, 0)
    return daily.select(
        "issuer_id",
        "day",
        F.sum("_n").over(w).cast("bigint").alias("evaluations_7d"),
        F.sum("_a").over(w).cast("bigint").alias("approved_7d"),
    ).withColumn("approval_rate_7d", F.col("approved_7d") / F.col("evaluations_7d"))


def score_drift_psi(
    staging: DataFrame, baseline_start: str = "2026-01-01", baseline_end: str = "2026-01-29"
) -> DataFrame:
    """Weekly PSI of the bureau score (10 bins of 100, the last closed at
    1000) against the baseline weeks; shares smoothed by (count + 0.5) /
    (total + 5)."""
    scored = staging.filter(
        F.col("bvs_score").between(0, 1000) & F.col("update_timestamp").isNotNull()
    ).select(
        week_start_monday("update_timestamp").alias("week_start"),
        utc_date("update_timestamp").alias("_day"),
        F.least(F.call_function("div", F.col("bvs_score"), F.lit(100)), F.lit(9)).alias("bin"),
    )
    weekly = scored.groupBy("week_start", "bin").agg(F.count(F.lit(1)).alias("c"))
    # At most ten rows: baseline counts per bin.
    base = (
        scored.filter(
            (F.col("_day") >= F.lit(baseline_start).cast("date"))
            & (F.col("_day") < F.lit(baseline_end).cast("date"))
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("bc"))
    )
    weeks = weekly.groupBy("week_start").agg(F.sum("c").alias("rows"))
    grid = weeks.select("week_start", "rows", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    cells = (
        grid.join(weekly, ["week_start", "bin"], "left")
        .join(F.broadcast(base), "bin", "left")
        .fillna(0, ["c", "bc"])
        .withColumn("bt", F.sum("bc").over(Window.partitionBy("week_start")))
    )
    ws = (F.col("c") + 0.5) / (F.col("rows") + 5)
    bs = (F.col("bc") + 0.5) / (F.col("bt") + 5)
    return cells.groupBy("week_start").agg(
        F.first("rows").alias("rows"),
        F.sum((ws - bs) * F.log(ws / bs)).alias("psi"),
    ).select("week_start", F.col("rows").cast("bigint").alias("rows"), "psi")


def monthly_issuer_rollup(staging: DataFrame) -> DataFrame:
    rolled = (
        staging.select(month_start("update_timestamp").alias("month"), "issuer_id", "status")
        .rollup("month", "issuer_id")
        .agg(
            F.grouping_id().alias("_g"),
            F.count(F.lit(1)).alias("total_evaluations"),
            count_status("APPROVED").alias("total_approved"),
            count_status("DENIED").alias("total_denied"),
        )
    )
    level = F.when(F.col("_g") == 0, "month_issuer").when(F.col("_g") == 1, "month").otherwise("all")
    return rolled.select(
        level.alias("level"),
        "month",
        "issuer_id",
        "total_evaluations",
        "total_approved",
        "total_denied",
        (F.col("total_approved") / F.col("total_evaluations")).alias("approval_rate"),
    )


def _comparable_text(df: DataFrame, column: str) -> Column:
    """Text that is equal for equal values of ``column``."""
    kind = df.schema[column].dataType.typeName()
    value = F.col(column)
    if kind == "timestamp":
        value = F.unix_micros(value)
    elif kind == "double":
        value = value + F.lit(0.0)
    return value.cast("string")


def null_profile(df: DataFrame, columns: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """Per column: ordinal, rows, NULLs and exact distinct non-NULL values.

    Rows become (ordinal, value) pairs that are counted before they are
    shuffled, so no wide row is copied and a frequent value is one row."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("ordinal"), _comparable_text(df, c).alias("value")) for i, c in enumerate(columns, 1)])
    )
    counted = df.select(pairs.alias("p")).groupBy("p.ordinal", "p.value").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("ordinal").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame(list(enumerate(columns, 1)), "ordinal int, column_name string")
    return names.join(totals, "ordinal", "left").select(
        "column_name",
        "ordinal",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")],
    )
