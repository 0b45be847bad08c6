"""The push consumer as a Structured Streaming job.

``PushConsumer.process_batch`` is the ``foreachBatch`` body. For each
micro-batch, in order:

1. decode and route every delivery; record its outcome;
2. quarantine and audit rejections (deduplicated against earlier batches);
3. append accepted events that are new to the raw log (null-safe anti-join
   against the keys delivered so far) and audit ``raw_insert``;
4. merge the batch's latest versions into staging (NULL timestamps lowest,
   ties keep the stored row, ``ingested_at`` = arrival), and audit
   ``staging_merge``;
5. maintain the daily analytics and KPI state incrementally from the merge's
   changes (the old row leaves its group, the new row joins its group) and
   audit ``analytics_refresh``;
6. bring the ML tables up to date with staging and audit ``ml_refresh``.

Cost. The delivered keys, staging and the tables with a row for each evaluation are
split into buckets by key. A batch reads and writes only the buckets that its events
belong to, never the raw log or a whole table. Buckets that a newer version has
replaced are removed once neither a reader nor a replay can need them. Writes that do not
need one another run at the same time; a step is audited when all its writes have ended.

Replay safety. Every write of batch ``b`` goes to a folder or version named
by ``b`` and is overwritten when ``b`` is replayed after a failure; the
anti-joins that decide what is new exclude batch ``b``'s own folders; staging
version ``b + 1`` is always computed from version ``b``. A replayed batch
therefore rewrites exactly what its first run wrote, and audit ids (hashes of
the delivery and step) are the same. Progress is checkpointed by Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from creditflow.functions.time import duration_ms, utc_date
from creditflow.operators import ingest as ig
from creditflow.operators import staging as st
from creditflow.operators.analytics import analytics_detail
from creditflow.operators.features import ml_features, ml_online, ml_training
from creditflow.schemas import (
    AUDIT_SCHEMA,
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
    REQUEST_SCHEMA,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    SUCCESS_STEPS,
)
from creditflow.sources.buckets import BucketedTables
from creditflow.sources.codecs import decode_push_requests
from creditflow.sources.tables import TableStore, at_once

ROUTE_COLUMNS = [
    "request_id",
    "received_at",
    "event_id",
    "entity_id",
    "event_type",
    "error_stage",
    "error_message",
]
OUTCOME_SCHEMA = StructType([REQUEST_SCHEMA["request_id"], REQUEST_SCHEMA["received_at"]] + [
    StructField(c, RAW_SCHEMA["event_id"].dataType, True)
    for c in ROUTE_COLUMNS[2:]
])

DAILY_KEYS = ["reference_date", "issuer_id", "store_state", "store_city", "status"]
DAILY_SUMS = [
    ("total_evaluations", LongType()),
    ("total_approved", LongType()),
    ("total_denied", LongType()),
    ("bvs_sum", LongType()),
    ("bvs_n", LongType()),
    ("conv_sum", DoubleType()),
    ("conv_n", LongType()),
    ("dur_sum", LongType()),
    ("dur_n", LongType()),
]


def _contributions(row: str, sign: int) -> list[Column]:
    """Daily-group key and signed measures of a staging row held in struct
    column ``row``."""
    def r(c: str) -> Column:
        return F.col(f"{row}.{c}")

    dur = duration_ms(r("evaluation_start_ts"), r("evaluation_end_ts"))
    s = F.lit(sign)
    return [
        utc_date(r("update_timestamp")).alias("reference_date"),
        r("issuer_id").alias("issuer_id"),
        r("store_state").alias("store_state"),
        r("store_city").alias("store_city"),
        r("status").alias("status"),
        s.cast("bigint").alias("total_evaluations"),
        (F.when(r("status") == "APPROVED", s).otherwise(0)).cast("bigint").alias("total_approved"),
        (F.when(r("status") == "DENIED", s).otherwise(0)).cast("bigint").alias("total_denied"),
        (F.coalesce(r("bvs_score"), F.lit(0)) * s).cast("bigint").alias("bvs_sum"),
        F.when(r("bvs_score").isNotNull(), s).otherwise(0).cast("bigint").alias("bvs_n"),
        (F.coalesce(r("conventional_score"), F.lit(0.0)) * s).cast("double").alias("conv_sum"),
        F.when(r("conventional_score").isNotNull(), s).otherwise(0).cast("bigint").alias("conv_n"),
        (F.coalesce(dur, F.lit(0)) * s).cast("bigint").alias("dur_sum"),
        F.when(dur.isNotNull(), s).otherwise(0).cast("bigint").alias("dur_n"),
    ]


def daily_state_from_staging(staging: DataFrame) -> DataFrame:
    """Additive daily state (counts and sums) of a staging table."""
    rows = staging.select(F.struct(*STAGING_COLUMNS).alias("_row"))
    return add_deltas(None, rows.select(*_contributions("_row", 1)))


def add_deltas(state: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Group deltas by daily key and add them to ``state`` (null-safe keys);
    groups left with no evaluation disappear."""
    grouped = deltas.groupBy(*DAILY_KEYS).agg(*[F.sum(c).alias(c) for c, _ in DAILY_SUMS])
    if state is not None:
        cond = None
        for k in DAILY_KEYS:
            c = state[k].eqNullSafe(grouped[k])
            cond = c if cond is None else cond & c
        joined = state.alias("a").join(grouped.alias("b"), cond, "full_outer")
        grouped = joined.select(
            *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in DAILY_KEYS],
            *[
                (F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0)))
                .cast(t)
                .alias(c)
                for c, t in DAILY_SUMS
            ],
        )
    return grouped.filter(F.col("total_evaluations") != 0).select(
        *DAILY_KEYS, *[F.col(c).cast(t).alias(c) for c, t in DAILY_SUMS]
    )


def avg(total: str, count: str) -> Column:
    """Mean from an additive (sum, count) pair; NULL when the count is 0."""
    return F.when(F.col(count) > 0, F.col(total) / F.col(count)).cast("double")


def daily_from_state(state: DataFrame) -> DataFrame:
    """analytics_daily rows from the additive state."""
    return state.select(
        *DAILY_KEYS,
        "total_evaluations",
        "total_approved",
        "total_denied",
        avg("bvs_sum", "bvs_n").alias("avg_bvs_score"),
        avg("conv_sum", "conv_n").alias("avg_conventional_score"),
        avg("dur_sum", "dur_n").alias("avg_duration_ms"),
    )


def kpis_from_state(state: DataFrame, generated_at: Column) -> DataFrame:
    """The analytics_kpis row from the additive daily state."""
    t = state.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c, _ in DAILY_SUMS])
    return t.select(
        generated_at.alias("generated_at"),
        F.col("total_evaluations").cast("bigint").alias("total_evaluations"),
        F.col("total_approved").cast("bigint").alias("total_approved"),
        F.col("total_denied").cast("bigint").alias("total_denied"),
        F.when(
            F.col("total_evaluations") > 0, F.col("total_approved") / F.col("total_evaluations")
        ).alias("approval_rate"),
        avg("bvs_sum", "bvs_n").alias("avg_bvs_score"),
        avg("conv_sum", "conv_n").alias("avg_conventional_score"),
        avg("dur_sum", "dur_n").alias("avg_duration_ms"),
    )


DAILY_STATE_SCHEMA = StructType(
    [
        StructField("reference_date", DateType(), True),
        *[StructField(k, STAGING_SCHEMA[k].dataType, True) for k in DAILY_KEYS[1:]],
        *[StructField(c, t, True) for c, t in DAILY_SUMS],
    ]
)


KEY_SCHEMA = StructType([RAW_SCHEMA[k] for k in ig.EVENT_KEY])


def _detail_tables(staging: DataFrame) -> dict[str, DataFrame]:
    return {"analytics_detail": analytics_detail(staging)}


def _ml_tables(staging: DataFrame) -> dict[str, DataFrame]:
    features = ml_features(staging)
    return {
        "ml_features": features,
        "ml_training": ml_training(features),
        # Buckets go by evaluation, which the online features have too.
        "ml_online": ml_online(features),
    }


class PushConsumer:
    """State and per-batch logic of the push consumer (see module doc)."""

    def __init__(
        self,
        spark: SparkSession,
        store: TableStore,
        base_raw: DataFrame,
        base_staging: DataFrame,
        fail_after: Callable[[int, str], bool] | None = None,
    ):
        self.spark = spark
        self.store = store
        self.fail_after = fail_after
        self.delivered = BucketedTables(store, "delivered", ig.EVENT_KEY)
        self.staging = BucketedTables(store, "staging", ["evaluation_id"])
        self.detail = BucketedTables(store, "detail", ["evaluation_id"])
        self.ml = BucketedTables(store, "ml", ["evaluation_id"])
        # Version 1 holds the starting state; batch b reads v=b+1 and writes v=b+2.
        missing = []
        if not self.delivered.exists(1):
            missing.append(lambda: self._create_delivered(base_raw))
        if not self.ml.exists(1):
            missing.append(lambda: self._create_state(base_staging))
        at_once(spark, *missing)

    def _create_delivered(self, base_raw: DataFrame) -> None:
        self.delivered.create({"keys": base_raw.select(*ig.EVENT_KEY).distinct()}, base_raw.count())

    def _create_state(self, base_staging: DataFrame) -> None:
        rows = base_staging.count()
        self.staging.create({"staging": base_staging.select(*STAGING_COLUMNS)}, rows)
        staging = self.staging.read("staging", STAGING_SCHEMA, 1)
        daily = {"data": (daily_state_from_staging(staging), None)}
        at_once(
            self.spark,
            lambda: self.store.write_versions_at("daily_state", 1, daily),
            lambda: self.detail.create(_detail_tables(staging), rows),
        )
        # Written last: it shows that all the others are there.
        self.ml.create(_ml_tables(staging), rows)

    # ---------------------------------------------------------- helpers
    def _log_without(self, name: str, schema: StructType, batch_id: int) -> DataFrame:
        """Log rows written by batches before ``batch_id`` (all folders whose
        batch label starts with a smaller number)."""
        layout_df = self.store.read_log_with_batch(name, schema)
        return layout_df.filter(F.col("_batch_no") < F.lit(batch_id)).select(*schema.fieldNames())

    def _check(self, batch_id: int, step: str) -> None:
        if self.fail_after is not None and self.fail_after(batch_id, step):
            raise RuntimeError(f"injected failure after {step} in batch {batch_id}")

    def _audit(self, batch_id: int, step: str, rows: DataFrame) -> None:
        self.store.append("audit", rows, "created_at", f"{batch_id:012d}-{step}")

    # ------------------------------------------------------- the batch
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        # Cached rows would otherwise keep one part, most of them empty, for each shuffle
        # partition, and every later write of the batch would run a task for each part.
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        routed = (
            ig.route_messages(decode_push_requests(batch.select(*REQUEST_SCHEMA.fieldNames())))
            .drop("_v")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        tag = f"{batch_id:012d}"
        held: list[DataFrame] = []
        try:
            store.append("outcomes", routed.select(*ROUTE_COLUMNS), "received_at", tag)
            self._check(batch_id, "outcomes")

            # Rejections: deduplicated within the batch and against earlier batches.
            rejected = ig.quarantine_rows(routed.filter(F.col("error_stage").isNotNull()))
            earlier_q = self._log_without("quarantine", QUARANTINE_SCHEMA, batch_id).withColumn(
                "_text_key", F.when(F.col("event_id").isNull(), F.col("payload"))
            )
            rejected_new = ig.null_safe_anti_join(
                rejected.withColumn("_text_key", F.when(F.col("event_id").isNull(), F.col("payload"))),
                earlier_q,
                [*ig.EVENT_KEY, "error_stage", "_text_key"],
            ).drop("_text_key").persist(StorageLevel.MEMORY_AND_DISK)
            held.append(rejected_new)

            # Accepted events new to the raw log.
            valid = routed.filter(F.col("error_stage").isNull())
            key_buckets = self.delivered.touched(batch_id + 1, valid)
            seen = self.delivered.read("keys", KEY_SCHEMA, batch_id + 1, key_buckets)
            accepted = ig.dedup_deliveries(valid, seen).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(accepted)
            raw_rows = ig.raw_rows(accepted)

            def quarantine() -> None:
                store.append("quarantine", rejected_new.drop("request_id"), "quarantined_at", tag)
                self._audit(batch_id, "errors", ig.error_audit_rows(rejected_new))

            at_once(self.spark, quarantine, lambda: store.append("raw", raw_rows, "published_at", tag))
            self._check(batch_id, "quarantine")

            # Staging: version batch_id + 1 -> batch_id + 2.
            source = (
                st.latest_versions(st.flatten_evaluations(raw_rows), carry=["published_at"])
                .withColumnRenamed("published_at", "ingested_at")
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            held.append(source)
            buckets: list[int] = []

            def raw_insert() -> None:
                keys = seen.unionByName(accepted.select(*ig.EVENT_KEY))
                self.delivered.rewrite(batch_id + 2, {"keys": keys}, key_buckets)
                self._audit(batch_id, "raw_insert", ig.success_audit_rows(accepted, SUCCESS_STEPS[:1]))

            # Finding the buckets also computes the source, which needs only the raw rows.
            at_once(self.spark, raw_insert, lambda: buckets.extend(self.staging.touched(batch_id + 1, source)))
            self._check(batch_id, "raw_insert")

            target = self.staging.read("staging", STAGING_SCHEMA, batch_id + 1, buckets)
            merged, changes = merge_with_changes(target, source)
            self.staging.rewrite(batch_id + 2, {"staging": merged}, buckets)
            staging = self.staging.read("staging", STAGING_SCHEMA, batch_id + 2, buckets)
            self._audit(batch_id, "staging_merge", ig.success_audit_rows(accepted, SUCCESS_STEPS[1:2]))
            self._check(batch_id, "staging_merge")

            # Analytics: incremental daily state, then daily and KPIs.
            at_once(
                self.spark,
                lambda: self._refresh_daily(batch_id, routed, changes),
                lambda: self.detail.rewrite(batch_id + 2, _detail_tables(staging), buckets),
            )
            self._audit(batch_id, "analytics_refresh", ig.success_audit_rows(accepted, SUCCESS_STEPS[2:3]))
            self._check(batch_id, "analytics_refresh")

            # ML tables of the evaluations that the batch may have changed.
            self.ml.rewrite(batch_id + 2, _ml_tables(staging), buckets)
            self._audit(batch_id, "ml_refresh", ig.success_audit_rows(accepted, SUCCESS_STEPS[3:4]))
            self._check(batch_id, "ml_refresh")

            # A replay of this batch reads the version before its own.
            for tables in (self.delivered, self.staging, self.detail, self.ml):
                tables.drop_unused(batch_id + 1, batch_id + 2)
            for group in ("daily_state", "analytics"):
                store.drop_versions(group, batch_id + 1)
        except Exception as failure:
            self.record_failure(batch_id, routed, str(failure))
            raise
        finally:
            for cached in (routed, *held):
                cached.unpersist()

    def _refresh_daily(self, batch_id: int, routed: DataFrame, changes: DataFrame) -> None:
        """Move the changed evaluations between the daily groups, then derive the daily
        and KPI tables."""
        store = self.store
        state = store.read_snapshot("daily_state", DAILY_STATE_SCHEMA, batch_id + 1)
        old = changes.filter(F.col("_old").isNotNull()).select(*_contributions("_old", -1))
        new = changes.select(*_contributions("_new", 1))
        new_state = add_deltas(state, old.unionByName(new))
        store.write_versions_at("daily_state", batch_id + 2, {"data": (new_state, None)})
        state_now = store.read_snapshot("daily_state", DAILY_STATE_SCHEMA, batch_id + 2)
        last_arrival = routed.agg(F.max("received_at")).first()[0]
        if batch_id > 0:
            before = self.spark.read.parquet(f"{store.path('analytics')}/v={batch_id + 1}/analytics_kpis")
            last_arrival = max(filter(None, [last_arrival, before.first()["generated_at"]]), default=None)
        kpis = kpis_from_state(state_now, F.lit(last_arrival).cast("timestamp"))
        store.write_versions_at(
            "analytics",
            batch_id + 2,
            {"analytics_daily": (daily_from_state(state_now), None), "analytics_kpis": (kpis, None)},
        )

    def record_failure(self, batch_id: int, routed: DataFrame, message: str) -> None:
        """A failed step quarantines and audits the batch's accepted
        deliveries as ``processing`` errors; earlier writes stay, and the
        exception is re-raised so the batch is replayed from the checkpoint."""
        failed = routed.filter(F.col("error_stage").isNull()).select(
            *[c for c in routed.columns if c not in ("error_stage", "error_message")],
            F.lit("processing").alias("error_stage"),
            F.lit(message).alias("error_message"),
        )
        rows = ig.quarantine_rows(failed)
        tag = f"{batch_id:012d}"
        at_once(
            self.spark,
            lambda: self.store.append("failures", rows.drop("request_id"), "quarantined_at", tag),
            lambda: self.store.append("failure_audit", ig.error_audit_rows(rows), "created_at", tag),
        )


def merge_with_changes(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a micro-batch ``source`` into ``target`` (NULL timestamps
    lowest) and return the rows that changed as
    ``(_old, _new)`` structs (``_old`` NULL for an insert)."""
    merged = st.merge_latest(target, source, nulls="lowest")
    keys = source.select("evaluation_id")
    touched = target.filter(F.col("evaluation_id").isNotNull()).join(keys, "evaluation_id", "left_semi")
    joined = touched.alias("t").join(
        source.alias("s"), F.col("t.evaluation_id") == F.col("s.evaluation_id"), "right"
    )
    has_t = F.col("t.evaluation_id").isNotNull()
    take = ~has_t | st.is_newer("s", "t", "lowest")
    changes = joined.filter(take).select(
        F.when(has_t, F.struct(*[F.col(f"t.{c}").alias(c) for c in STAGING_COLUMNS])).alias("_old"),
        F.struct(*[F.col(f"s.{c}").alias(c) for c in STAGING_COLUMNS]).alias("_new"),
    )
    return merged, changes


def read_push_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Push deliveries landed as Parquet files, read as a stream with the
    fixed request schema (no inference)."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_push_consumer(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    base_raw: DataFrame,
    base_staging: DataFrame,
    files_per_batch: int | None = None,
    fail_after: Callable[[int, str], bool] | None = None,
) -> PushConsumer:
    """Consume everything landed so far (``availableNow``) and stop. Rerun
    with the same checkpoint to resume."""
    consumer = PushConsumer(spark, store, base_raw, base_staging, fail_after)
    query = (
        read_push_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(consumer.process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return consumer


def consumer_tables(store: TableStore) -> dict[str, DataFrame]:
    """The consumer's outputs as they stand: outcomes, appended raw,
    quarantine and audit rows, current staging and derived tables."""
    out = {
        "outcomes": store.read_log("outcomes", OUTCOME_SCHEMA),
        "raw": store.read_log("raw", RAW_SCHEMA),
        "quarantine": store.read_log("quarantine", QUARANTINE_SCHEMA),
        "audit": store.read_log("audit", AUDIT_SCHEMA),
    }
    empty = store.spark.createDataFrame([], STAGING_SCHEMA)
    for group, tables in {"staging": {"staging": empty}, "detail": _detail_tables(empty), "ml": _ml_tables(empty)}.items():
        held = BucketedTables(store, group, ["evaluation_id"])
        version = held.current_version()
        out |= {name: held.read(name, df.schema, version) for name, df in tables.items()}
    a = store.current_version("analytics")
    if a is not None:
        base = f"{store.path('analytics')}/v={a}"
        out["analytics_daily"] = store.spark.read.parquet(f"{base}/analytics_daily")
        out["analytics_kpis"] = store.spark.read.parquet(f"{base}/analytics_kpis")
    return out


__all__ = [
    "PushConsumer",
    "consumer_tables",
    "daily_from_state",
    "kpis_from_state",
    "merge_with_changes",
    "read_push_stream",
    "run_push_consumer",
]
