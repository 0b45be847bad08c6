import json

from creditflow.jobs import analytics, ingest, staging


def test_incremental_merge_keeps_rows_without_new_events(spark, tables_dir):
    before = spark.read.parquet(f"{tables_dir}/staging_state.parquet")
    after = ingest.incremental_staging_merge(spark, tables_dir)
    assert before.select("evaluation_id").subtract(after.select("evaluation_id")).count() == 0
    assert after.count() > before.count()
