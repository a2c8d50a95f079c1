"""Customers kept from the topic, profiles set aside, and growth by country."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans import jobs
from stratiform.plans.quarantine import with_problems
from stratiform.streaming.customers import CustomerTable
from tests.conftest import data_folder
from tests.test_people_and_growth import strict_object

# Made-up profiles: two people of one short id, a change, values that no load can read, and no profiles.
PROFILES = [
    {"id": "aaaaa1", "username": "a", "email": "a@example.com", "age": "44.6", "latitude": "1.5"},
    {"id": "aaaaa2", "username": "a", "phone": "(555) 123-4567", "dob": "1990-01-02T03:04:05Z"},
    {"id": "bad", "username": "b", "latitude": "0x1p3", "age": "old", "registered_date": "2024-1-5"},
    {"id": "aaaaa1", "username": "a", "gender": "male"},
    {"ID": "x", "longitude": "NaN"},
    {"id": "ccccc1", "username": "c"},
    {"id": "aaaaa1", "username": "a2", "email": ""},
]
VALUES = [json.dumps(p).encode() for p in PROFILES] + [b"\xff{}", b"", b"{'id': 'q'}", b"[1]", None]


def messages(spark, values=VALUES, first=10):
    rows = [(first + i, 0, "profiles", None, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGE)


def test_customers_are_the_same_in_any_batches(spark, scratch):
    whole = CustomerTable(spark, f"{scratch}/whole")
    whole.update(messages(spark), "all")
    want = sorted(map(tuple, whole.current().collect()))
    assert [(r[0], r[1], r[-2], r[-1]) for r in want] == [(1, "aaaaa1", 3, 16), (2, "aaaaa2", 1, 11), (3, "ccccc1", 1, 15)]
    first, second = (dict(zip(whole.current().columns, row, strict=True)) for row in want[:2])
    assert first["gender"] is None and first["email"] == "" and first["username"] == "a2" and first["age"] is None
    assert second["phone"] == "+15551234567" and second["dob"] == "1990-01-02 03:04"
    assert whole.store.scan("set_aside").count() == 7
    parts = CustomerTable(spark, f"{scratch}/parts")
    for start, end in ((0, 3), (0, 3), (3, 3), (3, 12)):  # the first batch is repeated, as after a failure
        parts.update(messages(spark, VALUES[start:end], 10 + start), f"{start}-{end}")
    assert sorted(map(tuple, parts.current().collect())) == want
    assert parts.store.scan("set_aside").count() == 7


def test_following_resumes_where_it_stopped(spark, scratch):
    stream = lambda: spark.readStream.schema(schemas.TOPIC_MESSAGE).parquet(f"{scratch}/topic")
    messages(spark, VALUES[:3]).write.parquet(f"{scratch}/topic")
    CustomerTable(spark, f"{scratch}/table").follow(stream(), f"{scratch}/checkpoint")
    messages(spark, VALUES[3:], 13).write.mode("append").parquet(f"{scratch}/topic")
    table = CustomerTable(spark, f"{scratch}/table")
    table.follow(stream(), f"{scratch}/checkpoint")
    assert {r["id"]: (r["customer_tracker"], r["messages"]) for r in table.current().collect()} == {"aaaaa1": (1, 3), "aaaaa2": (2, 1), "ccccc1": (3, 1)}


def test_every_problem_is_reported_and_the_rest_staged(spark, scratch):
    folder = f"{scratch}/tables"
    messages(spark).write.parquet(f"{folder}/profile_messages.parquet")
    text = F.col("value").cast("string")
    documents = messages(spark, VALUES[:7] + VALUES[2:3]).select(text.alias("raw"), F.lit("f").alias("file_name"), F.lit(None).cast("timestamp").alias("loaded_at"))
    documents.write.parquet(f"{folder}/staged_docs.parquet")
    documents.limit(0).selectExpr("raw content", "file_name path").write.parquet(f"{folder}/landed_objects.parquet")
    got = defaultdict(list)
    for source, location, problem in jobs.quarantine_profiles(spark, folder).collect():
        got[source, location].append(problem)
    unread = ["age", "latitude", "registered_date"]
    want = {("topic", "12"): unread, ("topic", "14"): ["id", "longitude", "username"], ("staging", "f"): sorted([*unread, *unread, "id", "longitude"])}
    want |= {("topic", str(offset)): ["json"] for offset in range(17, 22)}
    assert {key: sorted(problems) for key, problems in got.items()} == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_customers_and_problems_add_up(spark, folder):
    customers = jobs.current_customers(spark, data_folder(folder)).collect()
    problems = jobs.quarantine_profiles(spark, data_folder(folder)).where("source = 'topic' and problem <> 'username'").select("location").distinct().count()
    topic = spark.read.parquet(data_folder(folder) + "/profile_messages.parquet").collect()
    assert sum(r["messages"] for r in customers) + problems == len(topic)
    assert sorted(r["customer_tracker"] for r in customers) == list(range(1, len(customers) + 1))
    latest = {}
    for row in sorted(topic, key=lambda r: r["offset"]):
        try:
            profile = strict_object(bytes(row["value"] or b"").decode())
        except UnicodeDecodeError:
            continue
        if profile.get("id") is not None:
            latest[profile["id"]] = (re.sub("example.com", "yahoo.com", profile["email"]) if profile.get("email") else profile.get("email"), row["offset"])
    assert {r["id"]: (r["email"], r["last_offset"]) for r in customers} == latest


def test_growth_of_a_few_customers(spark):
    from stratiform.plans.growth import customer_growth

    rows = [("A, x, y", "2024-01-31 10:00"), ("A", "2024-03-01 00:00"), (None, "2024-02-29 23:59"), ("B", "2024-02-30 10:00"), ("B", None), ("A", "2024-03-01")]
    got = sorted(((str(r[0]), r[1].month, *r[2:]) for r in customer_growth(spark.createDataFrame(rows, "country string, registered_date string")).collect()))
    assert got == [("A", 1, 1, 1, 1.0), ("A", 2, 0, 1, 0.5), ("A", 3, 1, 2, 2 / 3), ("None", 1, 0, 0, 0.0), ("None", 2, 1, 1, 0.5), ("None", 3, 0, 1, 1 / 3)]


def test_filters_on_problems_do_not_parse_again(spark):
    rows = spark.createDataFrame([("{}",)], "raw string")
    found = with_problems(rows, F.col("raw")).where(F.size("problems") > 0)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [r["problems"] for r in found.collect()] == [["id"]]
