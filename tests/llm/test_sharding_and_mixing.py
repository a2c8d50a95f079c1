from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratiform.llm.mixing import fit_lengths, knapsack, mix_sources, source_targets
from stratiform.llm.sharding import assign_shards, fill_table


def test_slots_are_even_and_stay_when_a_shard_goes():
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 10_007), fill_table(names[:-1], 10_007)
    shares = Counter(before)
    assert max(shares.values()) - min(shares.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.05 * 10_007


def test_table_needs_a_prime_and_distinct_names():
    for names, size in ((["a"], 10), (["a", "a"], 11), ([], 11), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            fill_table(names, size)


def test_rows_keep_their_columns_and_equal_keys_their_shard(spark):
    rows = [(i % 50 if i % 7 else None, f"t{i}", "old") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, text string, Shard string")
    got = assign_shards(df, "id", ["a", "b", "c"], 101)
    assert got.columns == ["id", "text", "shard"]
    assert sorted(r["text"] for r in got.collect()) == sorted(r[1] for r in rows)
    assert got.groupBy("id").agg(F.countDistinct("shard").alias("n")).filter("n > 1").isEmpty()
    assert assign_shards(df.limit(0), "id", ["a"], 2).count() == 0
    text_keys = assign_shards(df.withColumn("id", F.col("id").cast("string")), "id", ["a", "b", "c"], 101)
    assert text_keys.exceptAll(got.withColumn("id", F.col("id").cast("string"))).isEmpty()


def test_excess_is_shared_until_no_target_is_above_its_limit():
    sizes, weights = {"a": 10, "b": 100, "c": 1_000, "d": 0}, {"a": 5, "b": 5, "c": 1, "d": 2}
    got = source_targets(sizes, weights, 1_000, 2)
    assert got == {"a": 20.0, "b": 200.0, "c": 780.0, "d": 0.0}


def test_knapsack_finds_the_largest_sum():
    lengths, counts = [7, 11, 13], [3, 2, 5]
    sums = {7 * a + 11 * b + 13 * c for a in range(4) for b in range(3) for c in range(6)}
    for budget in range(0, 110):
        taken = knapsack(lengths, counts, budget)
        assert all(taken.get(n, 0) <= c for n, c in zip(lengths, counts, strict=True))
        assert sum(n * c for n, c in taken.items()) == max(s for s in sums if s <= budget)


def test_lengths_fit_large_budgets():
    lengths, counts = list(range(1, 3_000, 7)), [50] * 429
    size = sum(n * 50 for n in lengths)
    for target in (0.3 * size, 1.7 * size, 2.0 * size):
        repeats, taken = fit_lengths(lengths, counts, target)
        assert all(0 <= taken[n] <= 50 for n in lengths)
        assert abs(repeats * size + sum(n * c for n, c in taken.items()) - target) <= 1


def test_mix_meets_targets_with_odd_rows(spark):
    # A third of all documents are equal copies of one source; ids repeat, and some texts, ids and sources are null.
    rows = [(i, "a b c d", "hot") for i in range(100)] + [(i % 90 + 100, "w x " * (i % 13), f"s{i % 3}") for i in range(200)]
    rows += [(None, "x y", "s1"), (7, None, None), (8, "one\x0btwo", None), (9, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("other"))
    got = [r.asDict() for r in mix_sources(docs, [5, 2, 1], 1.5, 2).collect()]
    again = [r.asDict() for r in mix_sources(docs.repartition(3), [5, 2, 1], 1.5, 2).collect()]
    order = lambda r: (r["source_size"], r["target"], r["doc_id"] or -1, r["size"], r["taken"])
    assert sorted(got, key=order) == sorted(again, key=order)
    assert len(got) == len(rows)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    for target in {r["target"] for r in got}:
        assert abs(sum(r["taken"] for r in got if r["target"] == target) - target * len({r["source_size"] for r in got if r["target"] == target})) <= 13
    assert next(r["size"] for r in got if r["doc_id"] == 8 and r["size"] == 2) == 2
    assert mix_sources(docs.limit(0), [1]).count() == 0
