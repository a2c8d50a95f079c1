"""Replaying staged history day by day, as one set-based job per layer.

Running the gated load after each day is a loop whose cost grows with the
number of days times the table sizes. Because loads insert only and test
keys with SQL ``NOT IN``, the outcome of the whole sequence of runs can be
stated per row, which lets each layer's additions for all days be computed at
once:

A sequence of ``NOT IN`` loads into a target ``T0``, where candidate rows
arrive at ordered times, adds a candidate row ``r`` with key ``k`` arriving
at ``a`` exactly when

* ``T0`` holds no NULL key, and
* ``k`` is not NULL, ``k`` is not in ``T0``, and ``a`` is the earliest arrival
  of any candidate with key ``k`` (all candidates sharing that key and that
  arrival are added together; later ones find the key present);

except that an empty ``T0`` accepts everything arriving first, NULL keys
included, and if one of those keys is NULL the target then holds a NULL key
and accepts nothing more. Rows not added when they arrive can never be added
later, since the target only grows.

The runs chain: a day runs only when bronze adds a row that day (the gate);
the first such day is when rows already in bronze (or silver) first meet the
next layer; rows added on a day reach the next layer that same day. Gold
numbers its additions by day, then in tracker order, after the initial
largest tracker, which is the same as numbering each day after the previous
day's largest tracker.

Each layer's additions are written as one load split into one folder per
day, and gold is exported once at the end, which leaves the same export as
re-exporting after every day with new rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.functions import short_id
from stratiform.operators import number_rows
from stratiform.plans import transforms
from stratiform.plans.layers import LayerStore
from stratiform.plans.loads import utc_day
from stratiform.sources import export as csv_export

DAY = "__day"
_KEY = "__key"
_FIRST_FOR_KEY = "__first_for_key"


def loads_in_sequence(candidates: DataFrame, key: Column, target: DataFrame, target_key: str) -> DataFrame:
    """Candidates (with arrival column ``__day``) a sequence of NOT IN loads would add.

    One shuffle of the candidates by key serves both the earliest-arrival
    aggregate and the anti join with the target's keys; all statistics are
    single rows.
    """
    tagged = candidates.withColumn(_KEY, key)
    target_keys = target.select(F.col(target_key).alias("__target_key"))
    target_stats = target_keys.agg(
        F.count(F.lit(1)).alias("__rows"), F.count("__target_key").alias("__keys")
    )
    arrival_stats = tagged.agg(
        F.min(DAY).alias("__first"), F.min(F.when(F.col(_KEY).isNull(), F.col(DAY))).alias("__first_null")
    )
    first_for_key = (
        tagged.where(F.col(_KEY).isNotNull()).groupBy(_KEY).agg(F.min(DAY).alias(_FIRST_FOR_KEY))
    )
    known = target_keys.where(F.col("__target_key").isNotNull()).distinct().withColumnRenamed("__target_key", _KEY)
    fresh = tagged.join(known, _KEY, "left_anti").join(first_for_key, _KEY, "left")
    stats = target_stats.crossJoin(arrival_stats)
    # A target that starts empty accepts everything arriving first, NULL keys
    # included; if one of those keys is NULL nothing is accepted afterwards.
    empty_with_null_first = (F.col("__rows") == 0) & (F.col("__first_null") == F.col("__first"))
    added = fresh.crossJoin(F.broadcast(stats)).where(
        (F.col("__rows") == F.col("__keys"))
        & F.when(empty_with_null_first, F.col(DAY) == F.col("__first")).otherwise(
            F.col(_KEY).isNotNull() & (F.col(DAY) == F.col(_FIRST_FOR_KEY))
        )
    )
    return added.drop(_KEY, _FIRST_FOR_KEY, "__rows", "__keys", "__first", "__first_null")


def _with_first_gated_day(table: DataFrame, first_gated: DataFrame) -> DataFrame:
    """Rows already in a layer, arriving at the next layer on the first gated day (if any)."""
    return (
        table.crossJoin(F.broadcast(first_gated))
        .where(F.col("__first_gated").isNotNull())
        .select(*schemas.PROFILE_COLUMNS, F.col("__first_gated").alias(DAY))
    )


def replay_days(store: LayerStore, history: DataFrame, export_path: str | None = None) -> DataFrame:
    """Replay ``history`` (staged rows) one UTC day at a time from the store's layers.

    Returns ``(day, layer, rows_added)`` for every day of the history and each
    of the three layers; staging ends up holding the whole history.
    """
    spark = store.spark
    dated = history.select("raw", "file_name", "loaded_at", utc_day("loaded_at").alias(DAY))
    staged = store.append("staging", dated, partition=DAY)

    bronze0 = store.scan("bronze")
    bronze_new = loads_in_sequence(staged.rows, transforms.staged_key(), bronze0, "id")
    bronze = store.append("bronze", transforms.type_staged(bronze_new, keep=[DAY]), partition=DAY)

    first_gated = bronze.rows.agg(F.min(DAY).alias("__first_gated"))
    silver0 = store.scan("silver")
    bronze_candidates = _with_first_gated_day(bronze0, first_gated).unionByName(bronze.rows)
    silver_new = loads_in_sequence(bronze_candidates, short_id(F.col("id")), silver0, "id")
    silver = store.append("silver", transforms.cleanse(silver_new, keep=[DAY]), partition=DAY)

    gold0 = store.scan("gold")
    silver_candidates = _with_first_gated_day(silver0, first_gated).unionByName(silver.rows)
    gold_new = loads_in_sequence(silver_candidates, F.col("id"), gold0, "id")
    start = gold0.agg(F.coalesce(F.max(schemas.TRACKER), F.lit(0)).cast("long"))
    numbered = number_rows(
        gold_new.select(*schemas.PROFILE_COLUMNS, DAY),
        [F.col(DAY).asc(), *transforms.gold_order()],
        schemas.TRACKER,
        start,
    )
    gold = store.append("gold", numbered, partition=DAY)

    if export_path and gold.rows_added:
        csv_export.export_csv(store.scan("gold"), export_path)

    layers = spark.createDataFrame([("bronze", 0), ("silver", 1), ("gold", 2)], "layer string, __order int")
    grid = staged.rows.select(DAY).distinct().crossJoin(F.broadcast(layers))
    added = (
        bronze.rows.select(DAY, F.lit("bronze").alias("layer"))
        .unionByName(silver.rows.select(DAY, F.lit("silver").alias("layer")))
        .unionByName(gold.rows.select(DAY, F.lit("gold").alias("layer")))
        .groupBy(DAY, "layer")
        .agg(F.count(F.lit(1)).alias("rows_added"))
    )
    return (
        grid.join(added, [DAY, "layer"], "left")
        .select(
            F.col(DAY).alias("day"),
            "layer",
            F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
            "__order",
        )
        .orderBy("day", "__order")
        .drop("__order")
    )
