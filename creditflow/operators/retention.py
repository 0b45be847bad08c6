"""What the raw event log has to keep, and what its readers may see.

* ``split_raw_log`` tells events that a replay still needs from those that can go
  into an archive.
* ``pseudonymise_raw_log`` replaces taxpayer ids by tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.json import is_json_string, json_number, json_scalar, json_text
from creditflow.functions.time import instant
from creditflow.operators.staging import flatten_evaluations, version_order
from creditflow.schemas import RAW_SCHEMA
from creditflow.sources.codecs import single_json_value

RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Where the business payload holds a person's taxpayer id.
TAXPAYER_IDS = [("payload", "document"), ("payload", "evaluation_request", "borrower", "cpf")]


def split_raw_log(raw: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Every raw row with ``archived``, false if the active log must keep it.

    That holds for rows published at or after ``cutoff`` and for the latest version of
    each evaluation before it, all copies included. The latest versions at any time
    from ``cutoff`` on are then the same with and without the archived rows.

    Rows meet their evaluation's latest version by id and rank together, so the many
    versions of one busy evaluation are spread over all tasks."""
    recent = F.coalesce(F.col("published_at") >= instant(cutoff), F.lit(False))
    ranked = (
        flatten_evaluations(raw.filter(F.col("published_at") < instant(cutoff)), keep=RAW_COLUMNS)
        .select(*RAW_COLUMNS, "evaluation_id", version_order().alias("_rank"))
    )
    latest = ranked.groupBy(F.col("evaluation_id").alias("_id")).agg(F.min("_rank").alias("_latest"))
    old = ranked.join(
        latest, (F.col("evaluation_id") == F.col("_id")) & (F.col("_rank") == F.col("_latest")), "left"
    ).select(*RAW_COLUMNS, F.col("_id").isNull().alias("archived"))
    kept = raw.filter(recent).select(*RAW_COLUMNS, F.lit(False).alias("archived"))
    undated = raw.filter(F.col("published_at").isNull()).select(*RAW_COLUMNS, F.lit(True).alias("archived"))
    return kept.unionByName(old).unionByName(undated)


def _with_value(node: Column, path: Sequence[str], use: Callable[[Column], Column]) -> Column:
    """The parsed ``node`` with ``use(value)`` at ``path``, unchanged where there is none."""
    if not path:
        return use(node)
    entries = F.try_variant_get(node, "$", "map<string,variant>")
    new = F.transform_values(
        entries, lambda key, value: F.when(key == path[0], _with_value(value, path[1:], use)).otherwise(value)
    )
    return F.coalesce(F.to_variant_object(new), node)


def pseudonymise_raw_log(raw: DataFrame, salt: str) -> DataFrame:
    """The raw log with each taxpayer id replaced by the SHA-256 of ``salt`` and the id.

    Equal ids get equal tokens, whether written as text or as a number. A value that
    can't be an id (a boolean, an object, an array) becomes null. All else stays as it
    was written. A payload that is not one JSON object becomes NULL."""

    def token(value: Column) -> Column:
        digest = F.sha2(F.concat(F.lit(salt), json_scalar(value, "$")), 256)
        return F.when(is_json_string(value) | json_number(value).isNotNull(), digest).cast("variant")

    envelope = single_json_value(F.col("payload"))
    parsed = raw.withColumn("_v", F.when(F.try_variant_get(envelope, "$", "map<string,variant>").isNotNull(), envelope))
    for path in TAXPAYER_IDS:
        parsed = parsed.withColumn("_v", _with_value(F.col("_v"), path, token))
    return parsed.select(*[json_text(F.col("_v")).alias(c) if c == "payload" else c for c in RAW_COLUMNS])
