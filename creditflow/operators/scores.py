"""How well credit scores separate approved from refused evaluations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.time import month_start


def score_power_by_month(training: DataFrame) -> DataFrame:
    """Per month of ``update_timestamp`` and score: approved and refused rows, AUC
    (chance that an approved row scores higher than a refused one, ties half) and KS
    (largest distance of both cumulative shares). Rows without the score don't count;
    without one of both outcomes AUC and KS are NULL.

    Rows are first counted per score. Counts are then summed along the scores in
    ranges, so no task sorts all scores of a month. Whole scores are never turned into
    doubles, and pairs are counted exactly."""

    def score(name: str, whole: Column, real: Column) -> Column:
        return F.struct(F.lit(name).alias("score_name"), whole.alias("_whole"), real.alias("_real"))

    no_whole, no_real = F.lit(None).cast("long"), F.lit(None).cast("double")
    scores = F.array(
        score("bvs_score", F.col("bvs_score"), no_real),
        score("conventional_score", no_whole, F.nanvl("conventional_score", no_real)),
    )
    key = ["month", "score_name"]
    counts = (
        training.filter(F.col("update_timestamp").isNotNull())
        .select(month_start("update_timestamp").alias("month"), "target_approved", F.inline(scores))
        .filter(F.col("_whole").isNotNull() | F.col("_real").isNotNull())
        .groupBy(*key, "_whole", "_real")
        .agg(F.count_if(F.col("target_approved") == 1).alias("_a"), F.count_if(F.col("target_approved") == 0).alias("_r"))
        .withColumn("_range", F.coalesce(F.shiftright("_whole", 6), F.floor("_real")))
    )
    along = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*key, "_range").agg(F.sum("_a").alias("_in_a"), F.sum("_r").alias("_in_r"))
    ranges = ranges.select(
        *key,
        "_range",
        F.coalesce(F.sum("_in_a").over(along), F.lit(0)).alias("_before_a"),
        F.coalesce(F.sum("_in_r").over(along), F.lit(0)).alias("_before_r"),
        F.sum("_in_a").over(Window.partitionBy(*key)).alias("_all_a"),
        F.sum("_in_r").over(Window.partitionBy(*key)).alias("_all_r"),
    )
    inside = Window.partitionBy(*key, "_range").orderBy("_whole", "_real").rowsBetween(Window.unboundedPreceding, 0)
    exact = lambda c: c.cast("decimal(18,0)")
    up_to_a, up_to_r = F.col("_before_a") + F.sum("_a").over(inside), F.col("_before_r") + F.sum("_r").over(inside)
    summed = counts.join(ranges, [*key, "_range"]).withColumns({"_up_to_a": up_to_a, "_up_to_r": up_to_r})
    # Twice the pairs that the approved rows of this score win.
    won = exact(F.col("_a")) * exact(2 * F.col("_up_to_r") - F.col("_r"))
    apart = F.abs(
        exact(F.col("_up_to_a")) * exact(F.col("_all_r")) - exact(F.col("_up_to_r")) * exact(F.col("_all_a"))
    )
    result = summed.groupBy(*key).agg(
        F.sum("_a").alias("approved"), F.sum("_r").alias("refused"), F.sum(won).alias("_won"), F.max(apart).alias("_apart")
    )
    pairs = F.col("approved").cast("double") * F.col("refused")

    def share(part: Column) -> Column:
        return F.when(pairs > 0, part.cast("double") / pairs)

    return result.select(*key, "approved", "refused", (share(F.col("_won")) / 2).alias("auc"), share(F.col("_apart")).alias("ks"))
