from datetime import datetime, timezone

from pyspark.sql import functions as F

from creditflow.functions.casts import safe_double, safe_long, safe_timestamp
from creditflow.functions.json import json_scalar, parse_json_text
from creditflow.functions.time import day_of_week, duration_ms, hour_of_day, month_of_year

UTC = timezone.utc


def _one(spark, expr_fn, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr_fn(F.col("v")).alias("r")).first()["r"]


def micros(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    return df.select(F.unix_micros(safe_timestamp(F.col("v")))).first()[0]


def test_safe_timestamp_accepts_offsets_and_defaults_to_utc(spark):
    base = int(datetime(2026, 4, 2, 12, 35, 33, tzinfo=UTC).timestamp() * 1_000_000)
    assert micros(spark, "2026-04-02 12:35:33+00") == base
    assert micros(spark, "2026-04-02T12:35:33Z") == base
    assert micros(spark, "2026-04-02 12:35:33") == base
    assert micros(spark, "2026-04-02 09:35:33-03") == base
    assert micros(spark, "2026-04-02 12:35:33.123456+00") == base + 123456
    assert micros(spark, "2026-04-02 12:35") == base - 33_000_000
    assert micros(spark, "2026-04-02") == int(datetime(2026, 4, 2, tzinfo=UTC).timestamp() * 1e6)


def test_safe_timestamp_rejects_partial_or_impossible_text(spark):
    for bad in ["12:35:33", "2026", "2026-04", "not-a-date", "", " 2026-04-02", "2026-02-30 10:00:00",
                "2026-04-02 12:35:33+0530"]:
        assert micros(spark, bad) is None, bad


def test_safe_long_and_double(spark):
    assert _one(spark, safe_long, "910") == 910
    assert _one(spark, safe_long, "-7") == -7
    for bad in ["9.5", "n/a", "1e3", " 1", "99999999999999999999"]:
        assert _one(spark, safe_long, bad) is None, bad
    assert _one(spark, safe_double, "0.81") == 0.81
    assert _one(spark, safe_double, "1e3") == 1000.0
    for bad in ["n/a", "NaN", "1.5d", "Infinity"]:
        assert _one(spark, safe_double, bad) is None, bad


def test_json_scalar_returns_text_of_scalars_only(spark):
    doc = '{"s":"txt","n":1000000006336,"b":true,"z":null,"o":{"x":1},"a":[{"id":"21"}],"t":"{x"}'
    df = spark.createDataFrame([(doc,)], "v string").select(parse_json_text(F.col("v")).alias("v"))
    row = df.select(
        *[json_scalar(F.col("v"), f"$.{k}").alias(k) for k in "snbzoat"],
        json_scalar(F.col("v"), "$.a[0].id").alias("first"),
        json_scalar(F.col("v"), "$.a[3].id").alias("missing"),
    ).first()
    assert row["s"] == "txt" and row["n"] == "1000000006336" and row["b"] == "true"
    assert row["z"] is None and row["o"] is None and row["a"] is None
    assert row["t"] == "{x"
    assert row["first"] == "21" and row["missing"] is None


def test_calendar_fields_are_utc(spark):
    ts = datetime(2026, 4, 5, 2, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(hour_of_day("t"), day_of_week("t"), month_of_year("t")).first()
    assert tuple(row) == (2, 1, 4)


def test_duration_truncates_toward_zero(spark):
    start = datetime(2026, 1, 1, 12, 0, 0, tzinfo=UTC)
    end = datetime(2026, 1, 1, 11, 59, 59, 998500, tzinfo=UTC)
    df = spark.createDataFrame([(start, end)], "s timestamp, e timestamp")
    assert df.select(duration_ms("s", "e")).first()[0] == -1
