"""Each query with a DuckDB statement of its result is compared with it."""

import math
import os
from pathlib import Path

import duckdb
import pytest

from creditflow.jobs import analytics as ja
from creditflow.jobs import reports as jr

SQL_DIR = Path(__file__).resolve().parent.parent / "creditflow" / "jobs" / "sql"
JOBS = {
    "analytics_daily": ja.analytics_daily,
    "analytics_kpis": ja.analytics_kpis,
    "audit_stage_funnel": jr.audit_stage_funnel,
    "quarantine_summary": jr.quarantine_summary,
    "identity_mismatch_report": jr.identity_mismatch_report,
    "category_mix": jr.category_mix,
    "borrower_evaluation_counts": jr.borrower_evaluation_counts,
    "dedup_audit": jr.dedup_audit,
}
TABLES = ["staging_state", "audit_log", "quarantine_log", "raw_log"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_duckdb(spark, tables_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_dir, t)}.parquet'")
    expected = con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    df = JOBS[name](spark, tables_dir)
    ts_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "timestamp"]
    got = df.selectExpr(
        *[f"cast({c} as timestamp_ntz) as {c}" if c in ts_cols else c for c in df.columns]
    ).collect()
    assert _rows(got) == _rows(expected)
