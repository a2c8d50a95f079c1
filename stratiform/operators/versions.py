"""Versions of slowly changing values: unbroken runs of equal values per key.

A window over each key would put all rows of a hot key into one task. Instead
the rows are dealt out in order of key and position, so that a hot key fills
several tasks; each finds the runs in its part, and one row for each key and
part tells how many runs the parts before had, and whether the last of them
goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratiform.session import new_work_folder


def value_versions(df: DataFrame, key: str, order: str, values: list[str], time: str) -> DataFrame:
    """One row for each unbroken run of equal ``values`` of a ``key``, in ``order``, which has no ties.

    Returns the key, version (from 1), the values, first and last (the run's
    ends in ``order``), rows, since (``time`` of its first row) and current,
    which the key's last version is. Nulls equal nulls. Rows without a key are
    left out.
    """
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(order).alias("at"), F.struct(*values).alias("values"), F.col(time).alias("since"))
    folder = new_work_folder(spark, "versions")
    # Written, so that every use of the parts sees the same borders.
    dealt.repartitionByRange(tasks, "key", "at").withColumn("part", F.spark_partition_id()).write.parquet(folder)
    parts = spark.read.parquet(folder)

    in_part = Window.partitionBy("part", "key").orderBy("at")
    before = F.lag(F.struct("values")).over(in_part)
    runs = (
        parts.withColumn("starts", (before.isNull() | ~before.getField("values").eqNullSafe(F.col("values"))).cast("long"))
        .withColumn("run", F.sum("starts").over(in_part))
        .groupBy("key", "part", "run", "values").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("rows"), F.min_by("since", "at").alias("since"))
    )
    by_part = Window.partitionBy("key").orderBy("part")
    ends = runs.groupBy("key", "part").agg(
        F.max("run").alias("runs"), F.struct(F.min_by("values", "run").alias("values")).alias("opening"), F.struct(F.max_by("values", "run").alias("values")).alias("closing")
    )
    goes_on = F.coalesce(F.lag("closing").over(by_part).eqNullSafe(F.col("opening")), F.lag("closing").over(by_part).isNotNull()).cast("long")
    placed = ends.withColumn("new", F.col("runs") - goes_on).select(
        "key", "part", (F.sum("new").over(by_part) - F.col("runs")).alias("earlier"), F.sum("new").over(Window.partitionBy("key")).alias("versions")
    )
    merged = runs.join(placed, ["key", "part"]).groupBy("key", (F.col("earlier") + F.col("run")).alias("version"), "versions", "values").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"), F.min_by("since", "first").alias("since")
    )
    return merged.select(F.col("key").alias(key), "version", "values.*", "first", "last", "rows", "since", (F.col("version") == F.col("versions")).alias("current"))
