"""Multi-run scenarios of the gated loads, on documents built here."""

import json
import os

from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans import loads
from stratiform.plans.layers import LayerStore


def doc(identifier, email="p@example.com", **extra):
    # Made-up profile documents for the scenario.
    fields = {
        "id": identifier,
        "first_name": "Ann",
        "last_name": "Lee",
        "gender": "female",
        "country": "Norway, Oslo, Oslo",
        "address": "1 Main Road",
        "post_code": 1234,
        "latitude": "59.9",
        "longitude": "10.7",
        "timezone": "+1:00, Oslo",
        "email": email,
        "username": f"user_{identifier}",
        "id_name": "",
        "id_value": None,
        "dob": "1980-10-20T20:40:01.339Z",
        "age": 44,
        "registered_date": "2014-04-23T18:22:20.753Z",
        "phone": "(555) 010-0199",
        "picture": "https://img.example.org/1.jpg",
        "nationality": "NO",
    }
    fields.update(extra)
    return json.dumps(fields)


def stage(store, *docs):
    rows = [(d, "customer_details/x.json", None) for d in docs]
    store.append("staging", store.spark.createDataFrame(rows, schemas.STAGING))


def gold_ids(store):
    return [(r[0], r[1]) for r in store.scan("gold").orderBy("customer_tracker").select("customer_tracker", "id").collect()]


def counts(report):
    return (report.bronze, report.silver, report.gold)


def test_four_runs(spark, scratch):
    store = LayerStore(spark, scratch).create()
    stage(store, doc("bbbbb1"), doc("aaaaa1"), doc("aaaaa1"))
    assert counts(loads.medallion_run(store)) == (3, 3, 3)
    assert gold_ids(store) == [(1, "aaaaa"), (2, "aaaaa"), (3, "bbbbb")]

    stage(store, doc("bbbbb1", email="new@example.com"))
    assert counts(loads.medallion_run(store)) == (0, 0, 0)

    stage(store, doc("bbbbb2"), doc("000001"))
    assert counts(loads.medallion_run(store)) == (2, 1, 1)
    assert gold_ids(store)[-1] == (4, "00000")

    stage(store, doc(None), doc("ccccc1"))
    assert counts(loads.medallion_run(store)) == (1, 1, 1)
    assert gold_ids(store)[-1] == (5, "ccccc")
    silver = store.scan("silver").collect()
    assert {r["email"] for r in silver} == {"p@yahoo.com"}
    assert {r["id_name"] for r in silver} == {"NULL"}
    assert {r["phone"] for r in silver} == {"+15550100199"}


def test_null_id_in_first_load_blocks_later_loads(spark, scratch):
    store = LayerStore(spark, scratch).create()
    stage(store, doc(None), doc("aaaaa1"))
    assert counts(loads.medallion_run(store)) == (2, 2, 2)
    assert gold_ids(store) == [(1, "aaaaa"), (2, None)]
    stage(store, doc("bbbbb1"))
    assert loads.pending_rows(store).count() == 0
    assert counts(loads.medallion_run(store)) == (0, 0, 0)


def test_second_run_adds_nothing(spark, scratch):
    store = LayerStore(spark, scratch).create()
    stage(store, *[doc(f"{i:05d}x") for i in range(40)])
    first = loads.medallion_run(store)
    assert counts(first) == (40, 40, 40)
    assert counts(loads.medallion_run(store)) == (0, 0, 0)
    trackers = [r[0] for r in store.scan("gold").select("customer_tracker").collect()]
    assert sorted(trackers) == list(range(1, 41))


def test_truncate_keeps_schema_and_restarts_trackers(spark, scratch):
    store = LayerStore(spark, scratch).create()
    stage(store, doc("aaaaa1"), doc("bbbbb1"))
    loads.medallion_run(store)
    files_before = sorted(os.listdir(store.path("gold")))
    store.truncate("gold")
    assert store.scan("gold").count() == 0
    assert set(files_before) < set(os.listdir(store.path("gold")))  # nothing deleted
    assert LayerStore(spark, scratch).scan("gold").count() == 0  # a new reader sees the truncation
    assert store.scan("gold").schema == schemas.GOLD
    added = loads.load_gold(store)
    assert added.rows_added == 2
    assert gold_ids(store) == [(1, "aaaaa"), (2, "bbbbb")]


def test_positional_append_renames_to_table_columns(spark, scratch):
    store = LayerStore(spark, scratch).create()
    df = spark.createDataFrame([tuple(["k1"] + [None] * 19)], ", ".join(
        f"{'key_id' if n == 'id' else n} {'bigint' if n == 'age' else 'string'}" for n in schemas.PROFILE_COLUMNS
    ))
    store.append("bronze", df)
    assert store.scan("bronze").columns == schemas.PROFILE_COLUMNS
    assert store.scan("bronze").first()["id"] == "k1"


def test_incremental_runs_equal_full_scans(spark, scratch):
    batches = [
        [doc("bbbbb1"), doc("aaaaa1"), doc("aaaaa1")],
        [doc("bbbbb1", email="new@example.com")],
        [doc("bbbbb2"), doc("000001")],
        [doc(None), doc("ccccc1")],
        [doc("ddddd1"), doc("ccccc9")],
    ]
    incremental = LayerStore(spark, f"{scratch}/incremental").create()
    full = LayerStore(spark, f"{scratch}/full").create()
    for batch in batches:
        stage(incremental, *batch)
        stage(full, *batch)
        assert counts(loads.medallion_run(incremental)) == counts(loads.medallion_run(full, incremental=False))
    for table in ("bronze", "silver", "gold"):
        a, b = incremental.scan(table), full.scan(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # An incremental run reads only the staging loads it has not read yet.
    through = incremental.progress("bronze", "staging")
    rows, _ = incremental.newer_loads("staging", through)
    assert rows.count() == 0


def test_truncating_gold_makes_the_next_load_read_all_of_silver(spark, scratch):
    store = LayerStore(spark, scratch).create()
    stage(store, doc("aaaaa1"), doc("bbbbb1"))
    loads.medallion_run(store)
    assert store.progress("gold", "silver") is not None
    store.truncate("gold")
    assert store.progress("gold", "silver") is None
    assert loads.load_gold(store).rows_added == 2


def test_tracker_mark_is_used_only_while_gold_is_unchanged(spark, scratch):
    from stratiform.plans.loads import _tracker_mark

    store = LayerStore(spark, scratch).create()
    stage(store, doc("aaaaa1"), doc("bbbbb1"))
    loads.medallion_run(store)
    assert _tracker_mark(store) == 2
    # A row appended to gold outside the gold load makes the record stale.
    extra = store.scan("gold").limit(1).withColumn("customer_tracker", F.lit(10).cast("long"))
    store.append("gold", extra)
    assert _tracker_mark(store) is None
    stage(store, doc("ccccc1"))
    loads.medallion_run(store)
    assert max(r[0] for r in store.scan("gold").select("customer_tracker").collect()) == 11
