"""What was known about each evaluation at every moment, from the raw log alone.

Events arrive late and out of order, so the latest version of an evaluation
depends on when one asks. ``known_versions`` gives each version the period during
which it was the latest to have arrived; the reports here build on it.

Scale notes. One evaluation or borrower may hold a large share of all rows.
Running values along a key are therefore taken within parts of it (days) and
joined with those of the earlier parts, so that no task sorts a whole key. Counting
what held at a moment doesn't pair every moment with every period: periods are cut
into aligned blocks of moments, summed up per block, and a moment looks up the few
blocks that it lies in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.time import utc_date
from creditflow.operators.features import approval_label, ml_features
from creditflow.operators.history import sequence_by_key
from creditflow.operators.staging import version_order
from creditflow.schemas import EVALUATION_COLUMNS
from creditflow.sources.tables import materialise

_COMBINE = {
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
}


def running_values(
    df: DataFrame, keys: Sequence[str], part: Column, order: Sequence[Column], measures: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Adds to each row aggregates of the rows before it with the same ``keys``.

    ``measures`` names them: ``{name: ("min" | "max" | "sum", column)}``. Column
    ``all_<name>`` has the aggregate of all rows of the keys. A minimum or maximum
    of no rows is NULL, a sum 0. NULL keys are equal. ``order`` should be unique
    within the keys. ``part`` must not be NULL and never fall along ``order``; only
    rows of one part are sorted together."""
    inputs = {f"_m_{name}": column for name, (_, column) in measures.items()}
    dealt = df.withColumns({"_part": part, **inputs})
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    along = Window.partitionBy(*[f"_k_{k}" for k in keys])
    earlier = along.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    total = {name: _COMBINE[kind][0] for name, (kind, _) in measures.items()}
    parts = dealt.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_part").alias("_p")).agg(
        *[total[name](f"_m_{name}").alias(f"_t_{name}") for name in measures]
    )
    parts = parts.withColumns(
        {f"_before_{name}": total[name](f"_t_{name}").over(earlier) for name in measures}
        | {f"all_{name}": total[name](f"_t_{name}").over(along) for name in measures}
    )
    within = dealt.withColumns({f"_within_{name}": total[name](f"_m_{name}").over(inside) for name in measures})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], F.col("_part") == F.col("_p"))
    return within.join(parts, same).select(
        *df.columns,
        *[_COMBINE[kind][1](F.col(f"_before_{n}"), F.col(f"_within_{n}")).alias(n) for n, (kind, _) in measures.items()],
        *[f"all_{name}" for name in measures],
    )


def arrivals(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Of the versions of an evaluation that arrived at one instant, the latest:
    ``evaluation_id, published_at``, its rank ``_order`` and ``columns``. Rows
    without an evaluation_id are left out."""
    first = F.min(F.struct(version_order().alias("_order"), *columns)).alias("_v")
    # The flag keeps the test for NULL above the parse of the raw events.
    keyed = F.max(F.col("evaluation_id").isNotNull()).alias("_keyed")
    best = versions.groupBy("evaluation_id", "published_at").agg(first, keyed).filter("_keyed")
    return best.select("evaluation_id", "published_at", "_v._order", *[f"_v.{c}" for c in columns])


def known_versions(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The versions that were an evaluation's latest for some time, with
    ``known_from``, the arrival that made them so, and ``known_to``, the arrival
    that ended it (NULL for the current one).

    ``versions`` are flattened raw events. Of all that has arrived, the latest is
    the one that ``latest_per_evaluation`` keeps. Redelivered events and versions
    that arrive after a newer one change nothing."""
    arrived = materialise(arrivals(versions, columns), "arrivals")
    day = F.unix_date(utc_date("published_at"))
    earlier = running_values(arrived, ["evaluation_id"], day, [F.col("published_at")], {"best": ("min", F.col("_order"))})
    newer = earlier.filter(F.col("best").isNull() | (F.col("_order") < F.col("best")))
    newer = materialise(newer.select("evaluation_id", "published_at", *columns), "known-versions")
    numbered = sequence_by_key(newer, "evaluation_id", day, [F.col("published_at")], lead_cols=["published_at"])
    return numbered.select(
        "evaluation_id", *columns, F.col("published_at").alias("known_from"), F.col("next_published_at").alias("known_to")
    )


def features_history(versions: DataFrame) -> DataFrame:
    """Every evaluation's feature row with the period in which it was the known
    one, ``known_from`` up to but not including ``known_to``.

    The rows that hold at a moment are the feature table as it would have been built
    then, so a training set joined on them sees nothing that came later. Versions
    that leave all features as they were extend the period."""
    known = known_versions(versions, [c for c in EVALUATION_COLUMNS if c != "evaluation_id"])
    features = ml_features(known.withColumn("ingested_at", F.col("known_from")))
    features = features.withColumnRenamed("ingested_at", "known_from").select("*", F.struct(*features.columns[1:-1]).alias("_all"))
    features = materialise(features, "features")
    # Latest first, so the following row is the one before in time.
    day = F.unix_date(utc_date("known_from"))
    backwards = sequence_by_key(features, "evaluation_id", -day, [F.desc("known_from")], lead_cols=["_all"])
    changed = backwards.filter(F.col("is_last") | ~F.col("_all").eqNullSafe(F.col("next__all")))
    changed = materialise(changed.select(*features.columns[:-1]), "changed-features")
    periods = sequence_by_key(changed, "evaluation_id", day, [F.col("known_from")], lead_cols=["known_from"])
    return periods.select(*changed.columns, F.col("next_known_from").alias("known_to"))


def daily_state_history(versions: DataFrame) -> DataFrame:
    """Evaluations per issuer and status as known at the end of every UTC day,
    from the first arrival to the last, days without arrivals included.

    ``evaluations`` counts those in the group, ``entered`` those that weren't in it
    a day earlier. Each evaluation adds a row where its group changes: one into the
    new group, one out of the old. Their running sum gives the counts, so a day's
    rows never change once it is over."""
    state = F.struct(version_order().alias("_order"), "issuer_id", "status")
    daily = versions.groupBy("evaluation_id", utc_date("published_at").alias("_day")).agg(F.min(state).alias("_best"))
    daily = materialise(daily, "daily-states")
    last = daily.agg(F.max("_day")).first()[0]
    # One row for each day on which an evaluation had arrivals.
    so_far = Window.partitionBy("evaluation_id").orderBy("_day")
    now = daily.filter("evaluation_id is not null").withColumn("_now", F.min("_best").over(so_far))
    group = F.struct("_now.issuer_id", "_now.status")
    moved = now.select("_day", group.alias("_to"), F.lag(group).over(so_far).alias("_from")).filter("not _to <=> _from")
    steps = F.array(F.struct(F.col("_to").alias("g"), F.lit(1).alias("n")), F.struct(F.col("_from").alias("g"), F.lit(-1).alias("n")))
    changes = (
        moved.select("_day", F.inline(steps))
        .filter("g is not null")
        .groupBy("g", "_day")
        .agg(F.sum("n").alias("_change"), F.count_if(F.col("n") > 0).alias("_entered"))
    )
    along = Window.partitionBy("g").orderBy("_day")
    until = F.coalesce(F.date_sub(F.lead("_day").over(along), 1), F.lit(last))
    counted = changes.select("g", "_day", "_entered", F.sum("_change").over(along).alias("evaluations"), until.alias("_until"))
    days = counted.filter("evaluations > 0").withColumn("snapshot_date", F.explode(F.sequence("_day", "_until")))
    entered = F.when(F.col("snapshot_date") == F.col("_day"), F.col("_entered")).otherwise(0)
    return days.select("snapshot_date", "g.issuer_id", "g.status", "evaluations", entered.alias("entered"))


def merge_history(staging: DataFrame, versions: DataFrame) -> DataFrame:
    """What merging every arrival into ``staging`` at once would have done: per
    evaluation and arrival date the merges that inserted it, updated it or left it
    alone (``inserts, updates, stale``).

    The rule is that of the SQL merge: a later ``update_timestamp`` replaces the
    stored row, or an equal one with a greater ``source_timestamp``; a comparison
    with NULL is false. So the stored row always has the greatest time seen so far,
    and among equal times only the first and the greatest ``source_timestamp``
    matter. Both are running values, and no merge has to wait for the one before.
    If ``staging`` repeats a key, a merge is an update if it replaces any of its
    rows."""
    merges = materialise(arrivals(versions, ["update_timestamp", "source_timestamp"]), "arrivals").drop("_order")
    ut, st = F.col("update_timestamp"), F.col("source_timestamp")
    at = F.col("published_at")
    day = F.unix_date(utc_date("published_at"))
    earlier = running_values(
        merges, ["evaluation_id"], day, [at], {"latest": ("max", ut), "inserted": ("min", F.struct(at, ut.alias("ut")))}
    )
    earlier = running_values(
        earlier.drop("all_latest", "all_inserted"),
        ["evaluation_id", "update_timestamp"],
        day,
        [at],
        {"tied": ("min", F.struct(at, st.alias("st"))), "top": ("max", st)},
    )
    stored = staging.filter("evaluation_id is not null").groupBy(F.col("evaluation_id").alias("_id"))
    stored = stored.agg(F.collect_set(F.struct(ut.alias("ut"), st.alias("st"))).alias("_stored"))
    joined = earlier.join(stored, F.col("evaluation_id") == F.col("_id"), "left")

    def replaces(latest: Column, first: Column, top: Column) -> Column:
        """Whether the merge beats a row with the time ``latest``, given the first and
        the greatest source time that were stored with it."""
        return F.coalesce((ut > latest) | ((ut == latest) & first.isNotNull() & (st > top)), F.lit(False))

    def replaces_stored(row: Column) -> Column:
        at_once = row["ut"] == ut
        first = F.when(at_once, row["st"]).otherwise(F.col("tied.st"))
        top = F.when(at_once, F.greatest(row["st"], F.col("top"))).otherwise(F.col("top"))
        return row["ut"].isNotNull() & replaces(F.greatest(row["ut"], F.col("latest")), first, top)

    inserts = F.col("_stored").isNull() & F.col("inserted").isNull()
    after_insert = F.col("inserted.ut").isNotNull() & replaces(F.col("latest"), F.col("tied.st"), F.col("top"))
    updates = ~inserts & F.when(F.col("_stored").isNull(), after_insert).otherwise(F.exists("_stored", replaces_stored))
    judged = joined.select("evaluation_id", utc_date(at).alias("arrival_date"), inserts.alias("_i"), updates.alias("_u"))
    return judged.groupBy("evaluation_id", "arrival_date").agg(
        F.count_if("_i").alias("inserts"), F.count_if("_u").alias("updates"), F.count_if(~F.col("_i") & ~F.col("_u")).alias("stale")
    )


HISTORY_COLUMNS = [
    "document",
    "issuer_id",
    "status",
    "creation_timestamp",
    "update_timestamp",
    "bvs_score",
    "decision_approved",
]


def borrower_history(versions: DataFrame) -> DataFrame:
    """For each current evaluation with a document and a creation time, what was
    known about the borrower's other evaluations at that time.

    Only events that had arrived before count, each evaluation by its latest version
    among them, if that names the same document. Used as features, these columns
    hold nothing that a score at creation could not have known."""
    known = materialise(known_versions(versions, HISTORY_COLUMNS), "known-versions")
    asked = known.filter("known_to is null and document is not null and creation_timestamp is not null").select(
        "evaluation_id", "document", "creation_timestamp", approval_label(F.col("decision_approved")).alias("target_approved")
    )
    covering, asked_at = _covered_moments(known.filter("document is not null"), asked)
    blocks = _blocks(covering).groupBy("document", "level", "block").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "APPROVED").alias("approved"),
        F.count_if(F.col("status") == "DENIED").alias("denied"),
        F.sum("bvs_score").alias("score"),
        F.count("bvs_score").alias("scored"),
        F.max("update_timestamp").alias("latest"),
        F.collect_set("issuer_id").alias("issuers"),  # the lenders that one borrower deals with
    )
    levels = F.explode(F.expr("sequence(0, cast(floor(log2(moments)) as int))")).alias("level")
    inside = asked_at.select("evaluation_id", "document", "moment", levels).withColumn("block", F.expr("shiftright(moment, level)"))
    found = inside.join(materialise(blocks, "history-blocks"), ["document", "level", "block"]).groupBy("evaluation_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "approved", "denied", "score", "scored")],
        F.max("latest").alias("latest"),
        F.size(F.array_distinct(F.flatten(F.collect_list("issuers")))).cast("long").alias("issuers"),
    )
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    return asked.join(found, "evaluation_id", "left").select(
        *asked.columns,
        count("n", "prior_evaluations"),
        count("approved", "prior_approved"),
        count("denied", "prior_denied"),
        count("issuers", "prior_issuers"),
        F.try_divide("score", "scored").cast("double").alias("prior_avg_score"),
        F.col("latest").alias("last_prior_update"),
    )


def _covered_moments(known: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The creation times of a document's evaluations, numbered from 0 as its
    ``moment``s, and for each known version the range ``[low, high)`` of moments at
    which it was known, without that of its own evaluation."""
    begins = known.select("document", F.col("known_from").alias("at"), F.lit(1).alias("kind"), "evaluation_id", "known_from")
    ends = known.filter("known_to is not null").select(
        "document", F.col("known_to").alias("at"), F.lit(2).alias("kind"), "evaluation_id", "known_from"
    )
    # An event that arrives at the very moment isn't known yet: moments come first.
    moments = asked.select(
        "document", F.col("creation_timestamp").alias("at"), F.lit(0).alias("kind"), "evaluation_id", F.lit(None).cast("timestamp").alias("known_from")
    )
    points = materialise(moments.unionByName(begins).unionByName(ends), "moments")
    order = [F.col(c) for c in ("at", "kind", "evaluation_id", "known_from")]
    is_moment = (F.col("kind") == 0).cast("long")
    placed = running_values(points, ["document"], F.unix_date(utc_date("at")), order, {"moment": ("sum", is_moment)})
    placed = materialise(placed.withColumnRenamed("all_moment", "moments"), "placed-moments")
    asked_at = placed.filter("kind = 0").select("evaluation_id", "document", "moment", "moments")
    # A version that is still known covers all later moments.
    high = F.coalesce(F.max(F.when(F.col("kind") == 2, F.col("moment"))), F.max("moments"))
    ranges = placed.filter("kind > 0").groupBy("evaluation_id", "known_from").agg(F.min("moment").alias("low"), high.alias("high"))
    own = asked_at.select("evaluation_id", "document", F.col("moment").alias("_own"))
    covering = known.join(ranges.filter("low < high"), ["evaluation_id", "known_from"]).join(own, ["evaluation_id", "document"], "left")
    both = F.expr(
        "if(_own >= low and _own < high, array(struct(low, _own as high), struct(_own + 1 as low, high)), array(struct(low, high)))"
    )
    values = ["document", "issuer_id", "status", "update_timestamp", "bvs_score"]
    return covering.select(*values, F.inline(both)).filter("low < high"), asked_at


def _blocks(ranges: DataFrame) -> DataFrame:
    """Cuts ``[low, high)`` into as few aligned blocks as possible: block ``b`` of
    level ``k`` holds the numbers from ``b * 2^k`` up to the next block. At each
    level a range has at most one block at either end."""
    levels = ranges.withColumn("level", F.explode(F.expr("sequence(0, cast(floor(log2(high)) as int))")))
    first = F.expr("shiftright(low + shiftleft(1L, level) - 1, level)")
    cut = levels.withColumns({"_first": first, "_end": F.expr("shiftright(high, level)")}).filter("_first < _end")
    ends = F.expr("filter(array(if(_first % 2 = 1, _first, null), if(_end % 2 = 1, _end - 1, null)), b -> b is not null)")
    return cut.select("*", F.explode(ends).alias("block")).drop("_first", "_end", "low", "high")
