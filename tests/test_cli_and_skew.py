"""The command-line entry, and how numbering spreads a hot key over partitions."""

import os

from pyspark.sql import functions as F

from stratiform.__main__ import job_names, main
from stratiform.operators import number_rows, total_order
from tests.conftest import data_folder


def test_cli_lists_and_runs_jobs(spark, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "first_load_gold" in listed and listed == job_names()
    out = os.path.join(scratch, "pending")
    assert main(["pending_count", data_folder("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_a_hot_key_is_split_across_range_partitions(spark):
    # Made-up rows: one key holds a third of all rows, all of them identical.
    hot = spark.range(3000).select(F.lit("hot").alias("k"))
    cold = spark.range(6000).select(F.format_string("k%05d", "id").alias("k"))
    rows = hot.unionByName(cold)
    order = total_order(["k"])
    ranged = rows.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(
        8, *order, F.col("__tie")
    )
    sizes = [r[1] for r in ranged.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 3000  # no task holds the whole hot key
    numbered = number_rows(rows, order, "n", partitions=8)
    got = numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n"), F.count(F.lit(1))).first()
    assert tuple(got) == (1, 9000, 9000, 9000)
