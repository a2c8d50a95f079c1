"""Loads that start early and end late, break off or are repeated, and large inputs."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.functions import cleanse
from stratiform.functions.json_fields import is_json_document, is_json_object
from stratiform.operators import not_in, number_rows, total_order
from stratiform.plans import loads
from stratiform.plans.layers import LayerStore
from stratiform.plans.transforms import cleanse as cleanse_rows
from stratiform.streaming.ingest import ingest_batch
from tests.test_incremental_loads import doc, stage


def test_numbers_are_exact_beyond_the_range_sample(spark):
    # Columns outside the sort key make the counting and the numbering plans differ.
    rows = spark.range(0, 400_000, 1, 16).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"), F.lit("x" * 20).alias("text"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = number_rows(rows, total_order(["k"]), "n", partitions=16)
        got = numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n"), F.count("*")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (1, 400_000, 400_000, 400_000)


def test_a_load_that_ends_late_still_reaches_gold(spark, scratch):
    store = LayerStore(spark, scratch).create()
    stage(store, doc("aaaaa1"))
    late = store.path("staging") + "/" + sorted(n for n in os.listdir(scratch + "/staging") if n.startswith("load-"))[-1]
    os.rename(late + "/_SUCCESS", scratch + "/kept")  # as if that load were still writing
    stage(store, doc("bbbbb1"))
    assert [n for _, n in loads.medallion_run(store).rows()] == [1, 1, 1]
    os.rename(scratch + "/kept", late + "/_SUCCESS")
    assert [n for _, n in loads.medallion_run(store).rows()] == [1, 1, 1]
    assert [n for _, n in loads.medallion_run(store).rows()] == [0, 0, 0]


def test_a_repeated_ingest_batch_stages_each_file_once(spark, scratch, monkeypatch):
    store = LayerStore(spark, scratch).create()
    files = spark.createDataFrame([("customer_details/a.json", None, 2, "{}"), ("customer_details/b.json", None, 1, "{")], schemas.LANDED_OBJECT)
    append = store.append

    def failing(table, *args, **kwargs):
        if table == "load_log":
            raise OSError("lost")
        return append(table, *args, **kwargs)

    monkeypatch.setattr(store, "append", failing)
    with pytest.raises(OSError):
        ingest_batch(store, files, key="batch 0")
    monkeypatch.setattr(store, "append", append)
    ingest_batch(store, files, key="batch 0")
    ingest_batch(store, files, key="batch 0")
    assert store.scan("staging").count() == 1
    assert store.scan("load_log").count() == 2


def test_only_one_strict_document_counts(spark):
    # Deliberately malformed text.
    cases = {
        '{"a":1}': (True, True), ' \n\t{"a":1} \n': (True, True), "[1]": (True, False), "null": (True, False), '{"a":1}{"b":2}': (False, False),
        '{"a":1} x': (False, False), "{'a':1}": (False, False), '{"a":1},{"b":2}': (False, False), "1],[2": (False, False),
        '1},{"b":2': (False, False), '1,"b":2': (False, False), "": (False, False), '{"a":': (False, False), None: (False, False),
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", is_json_document("t"), is_json_object("t"))
    assert {r[0]: (r[1], r[2]) for r in df.collect()} == cases


@pytest.mark.parametrize("rule, text", [
    (cleanse.cast_coordinate, "12d"), (cleanse.cast_coordinate, "1.5F "), (cleanse.cast_coordinate, "north"),
    (cleanse.timestamp_to_minute, " 2024-03-01T10:00:00Z"), (cleanse.timestamp_to_minute, "2024-03-01T10:00:00Z "),
])
def test_text_that_is_no_value_fails(spark, rule, text):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(text,)], "t string").select(rule("t")).collect()


def test_cleansed_rows_as_expected(spark):
    given = dict.fromkeys(schemas.PROFILE_COLUMNS) | {
        "id": "ab12cd34", "gender": "female", "email": "a@example.com,b@example.com", "latitude": "-1.50", "longitude": "1e2", "id_name": "",
        "dob": "1980-10-20T23:59:59.999Z", "registered_date": "2014-04-23T18:22:20+05:30", "phone": "(555) 010-0199", "age": 44, "country": "Norway, Oslo, None",
    }
    other = given | {"id": "abc", "gender": "FEMALE", "phone": "+44 20 7946 0958", "id_name": "SSN", "email": None, "latitude": None, "dob": None}
    got = cleanse_rows(spark.createDataFrame([tuple(x.values()) for x in (given, other)], schemas.BRONZE)).collect()
    want = given | {
        "id": "ab12c", "gender": "Female", "email": "a@yahoo.com,b@yahoo.com", "latitude": -1.5, "longitude": 100.0, "id_name": "NULL",
        "dob": "1980-10-20 23:59", "registered_date": "2014-04-23 18:22", "phone": "+15550100199",
    }
    assert got[0].asDict() == want
    assert got[1].asDict() == want | {"id": "abc", "gender": "FEMALE", "phone": "442079460958", "id_name": "SSN", "email": None, "latitude": None, "dob": None}


def bulk_folder(spark, folder, contents):
    rows = [(f"customer_details/{i}.json", None, len(c), c) for i, c in enumerate(contents)]
    spark.createDataFrame(rows, schemas.LANDED_OBJECT).write.parquet(folder + "/landed_objects.parquet")
    spark.createDataFrame([], schemas.LAYER_TABLES["load_log"]).write.parquet(folder + "/load_log.parquet")
    return folder


def test_a_hot_key_is_split_in_not_in(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        key = F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 3 == 1, F.col("id").cast("string"))
        source = spark.range(0, 200_000, 1, 12).select(key.alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        target = spark.range(1000).select(F.col("id").cast("string").alias("id"))
        kept = not_in(source, F.col("k"), target)
        assert len(kept.collect()) == 200_000 - 66_666 - 333
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
