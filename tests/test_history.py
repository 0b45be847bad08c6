import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from creditflow.operators.history import sequence_by_key


def test_sequence_by_key_matches_window_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 50), i) for i in range(400)]
    rows += [(f"k{i % 30}", rnd.randint(0, 50), 1000 + i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    order = [F.col("t").asc(), F.col("v").asc()]
    got = sequence_by_key(df, "k", F.floor(F.col("t") / 10), order, lead_cols=["v"])
    w = Window.partitionBy("k").orderBy(*order)
    expected = df.select(
        "k", "t", "v",
        F.row_number().over(w).cast("long").alias("seq"),
        (F.row_number().over(w) == F.count(F.lit(1)).over(Window.partitionBy("k"))).alias("is_last"),
        F.lead("v").over(w).alias("next_v"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_large_numbers_and_extreme_years_survive_numbering(spark):
    rows = [
        ("a", "0001-01-01 00:00:00", 9007199254740993),
        ("a", "9999-12-31 00:00:00", None),
        ("a", "2026-01-01 00:00:00", 5),
    ]
    df = spark.createDataFrame(rows, "k string, t string, n long").withColumn("t", F.to_timestamp("t"))
    day = F.unix_date(F.to_date("t"))
    got = sequence_by_key(df, "k", day, [F.col("t")], lead_cols=["n"]).orderBy("seq")
    assert [tuple(r) for r in got.select(F.year("t"), "n", "seq", "is_last", "next_n").collect()] == [
        (1, 9007199254740993, 1, False, 5),
        (2026, 5, 2, False, None),
        (9999, None, 3, True, None),
    ]
