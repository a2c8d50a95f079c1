"""Consecutive numbering: exact, gap-free and independent of partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratiform.operators import high_water_mark, not_in, number_rows, total_order

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "ab", "Zoë", ""]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(0, 3)), max_size=40), st.integers(1, 7), st.integers(0, 5))
def test_number_rows_matches_row_number(spark, rows, partitions, start):
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    order = total_order(["k", "v"])
    got = number_rows(df, order, "n", start, partitions=partitions)
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)) + start).select("n", "k", "v")
    assert sorted(got.collect()) == sorted(want.collect())


def test_number_rows_after_high_water_mark(spark):
    gold = spark.createDataFrame([(7,), (3,)], "customer_tracker long")
    df = spark.createDataFrame([("b",), ("a",)], "k string")
    got = number_rows(df, total_order(["k"]), "customer_tracker", high_water_mark(gold))
    assert sorted(got.collect()) == [(8, "a"), (9, "b")]
    empty = spark.createDataFrame([], "customer_tracker long")
    assert high_water_mark(empty).first()[0] == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(keys, max_size=12), st.lists(keys, max_size=6))
def test_not_in_matches_sql(spark, source, target):
    src = spark.createDataFrame([(k,) for k in source], "k string")
    tgt = spark.createDataFrame([(k,) for k in target], "id string")
    got = sorted((r[0] for r in not_in(src, F.col("k"), tgt, "id").collect()), key=str)
    src.createOrReplaceTempView("src")
    tgt.createOrReplaceTempView("tgt")
    want = sorted((r[0] for r in spark.sql("SELECT k FROM src WHERE k NOT IN (SELECT id FROM tgt)").collect()), key=str)
    assert got == want
