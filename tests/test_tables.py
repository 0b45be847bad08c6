"""Checks over the smallest test tables."""

import os

from pyspark.sql import functions as F

from creditflow.jobs import analytics as ja
from creditflow.jobs import reports as jr
from creditflow.jobs import staging as js
from creditflow.operators.analytics import analytics_kpis
from creditflow.schemas import STAGING_SCHEMA
from creditflow.sources.tables import TableStore, new_run_folder


def test_kpis_of_empty_staging(spark):
    row = analytics_kpis(spark.createDataFrame([], STAGING_SCHEMA)).first()
    assert (row["total_evaluations"], row["total_approved"], row["total_denied"]) == (0, 0, 0)
    assert row["approval_rate"] is None and row["avg_bvs_score"] is None


def test_daily_totals_add_up_to_kpis(spark, tables_dir):
    daily = ja.analytics_daily(spark, tables_dir)
    kpis = ja.analytics_kpis(spark, tables_dir).first()
    sums = daily.agg(F.sum("total_evaluations"), F.sum("total_approved"), F.sum("total_denied")).first()
    assert tuple(sums) == (kpis["total_evaluations"], kpis["total_approved"], kpis["total_denied"])


def test_latest_has_one_row_per_key_and_merge_is_idempotent(spark, tables_dir):
    latest = js.latest_per_evaluation(spark, tables_dir)
    assert latest.count() == latest.select("evaluation_id").distinct().count()
    merged = js.merge_staging(spark, tables_dir)
    staging = spark.read.parquet(f"{tables_dir}/staging_state.parquet")
    keys = staging.select("evaluation_id").union(latest.select("evaluation_id"))
    assert merged.filter(F.col("evaluation_id").isNotNull()).select("evaluation_id").distinct().count() == (
        keys.filter(F.col("evaluation_id").isNotNull()).distinct().count()
    )


def test_training_is_a_subset_of_features(spark, tables_dir):
    features = ja.ml_features(spark, tables_dir)
    training = ja.ml_training(spark, tables_dir)
    assert training.subtract(features).count() == 0
    assert training.filter(F.col("target_approved").isNull()).count() == 0


def test_version_history_ends_with_the_latest_version(spark, tables_dir):
    history = jr.version_history(spark, tables_dir)
    current = history.filter("is_current").select("evaluation_id", "event_id")
    latest = js.latest_per_evaluation(spark, tables_dir)
    assert current.count() == latest.count()


def area_under_curve(rows) -> float:
    """Share of (approved, denied) pairs in which the approved row has the
    higher probability; ties count half."""
    yes = [r["probability"] for r in rows if r["target_approved"] == 1]
    no = [r["probability"] for r in rows if r["target_approved"] == 0]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_approval_model_ranks_unseen_evaluations(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    held_out = jr.approval_model_training(spark, tables).collect()
    assert all(0 <= r["probability"] <= 1 for r in held_out)
    assert area_under_curve(held_out) >= 0.78
    labels = ja.ml_features(spark, tables).select("evaluation_id", "target_approved")
    later = jr.approval_scoring(spark, tables).join(labels, "evaluation_id").collect()
    assert area_under_curve(later) >= 0.75


def test_a_log_batch_has_one_file_for_each_date(spark):
    store = TableStore(spark, new_run_folder(spark, "log-files"))
    rows = spark.range(0, 400, 1, 16).selectExpr("id", "timestamp_seconds(id % 5 * 86400) AS at")
    target = store.append("log", rows, "at", 0).removeprefix("file:")
    files = [name for _, _, names in os.walk(target) for name in names if name.endswith(".parquet")]
    assert len(files) == 5 and store.read_log("log", rows.schema).count() == 400
