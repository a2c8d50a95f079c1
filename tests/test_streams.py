"""Streaming jobs on small inputs built here: drain, auto-ingest and publish."""

import datetime as dt
import json
import os
import uuid

import pytest

from stratiform import schemas
from stratiform.plans import jobs
from stratiform.sources.topic import FileTopic, with_username
from stratiform.streaming import drain, ingest, produce
from tests.conftest import data_folder

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def message(offset, value):
    return (offset, 0, "profiles", None, value, T0)


def profile(username, n):
    # Made-up flat profile message.
    return json.dumps({"id": f"id-{username}-{n}", "username": username, "n": n}).encode()


def write_topic(spark, folder, rows):
    spark.createDataFrame(rows, schemas.TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def topic_stream(spark, folder):
    return spark.readStream.schema(schemas.TOPIC_MESSAGE).option("maxFilesPerTrigger", 1).parquet(folder)


def test_publish_then_drain_from_recorded_responses(spark, scratch):
    # Made-up API responses: two successes for one username, one failure, one empty result.
    body = lambda user, n: json.dumps({"results": [{"login": {"uuid": f"u{n}", "username": user}, "dob": {"age": "40"}}]})
    rows = [
        (1, 200, body("a", 1), T0),
        (2, 503, '{"error": "down"}', T0),
        (3, 200, '{"results": []}', T0),
        (4, 200, body("a", 4), T0),
    ]
    folder = os.path.join(scratch, "recorded")
    spark.createDataFrame(rows, schemas.API_RESPONSES).coalesce(1).write.parquet(folder)
    topic = FileTopic(spark, f"{scratch}/topic").create()
    produce.produce(produce.recorded_responses_stream(spark, folder, "*.parquet"), topic, f"{scratch}/cp")
    published = topic.read().orderBy("offset").collect()
    assert [r["offset"] for r in published] == [0, 1]
    values = [json.loads(r["value"].decode()) for r in published]
    assert [v["id"] for v in values] == ["u1", "u4"]
    assert len(values[0]) == 20 and values[0]["country"] == "None, None, None" and values[0]["age"] == 40


def test_drain_reports_messages_handled(spark, scratch):
    topic = os.path.join(scratch, "topic")
    write_topic(spark, topic, [message(1, profile("a", 1)), message(2, profile("a", 2)), message(3, profile("b", 3))])
    runner = drain.Drain(f"{scratch}/landing", f"{scratch}/manifest", f"{scratch}/checkpoint")
    runner.run(topic_stream(spark, topic))
    assert (runner.handled, runner.objects) == (3, 2)
    runner.run(topic_stream(spark, topic))  # a second drain with nothing new
    assert runner.report(spark).first()["handled"] == 3


def streamed_rows(messages):
    counts = []
    query = messages.writeStream.foreachBatch(lambda batch, _: counts.append(batch.count())).trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(counts)


def test_streams_read_tables_of_one_file_and_of_many(spark, scratch):
    given = data_folder("sf0.001")
    for name, parts in (("landed_objects", 3), ("profile_messages", 3), ("load_log", 1)):
        spark.read.parquet(f"{given}/{name}.parquet").repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    staged = rows(jobs.auto_ingest_landing(spark, given))
    assert staged and rows(jobs.auto_ingest_landing(spark, scratch)) == staged
    count = lambda folder: streamed_rows(jobs.recorded_topic_stream(spark, folder))
    assert count(given) == count(scratch) == spark.read.parquet(f"{given}/profile_messages.parquet").count()


def test_messages_come_from_tables_of_many_files_too(spark, scratch):
    table = spark.read.parquet(data_folder("odd") + "/api_responses.parquet")
    table.repartition(5).write.parquet(f"{scratch}/api_responses.parquet")
    many, one = (sorted(r["value"] for r in jobs.produce_profiles(spark, folder).collect()) for folder in (scratch, data_folder("odd")))
    assert many == one and one
    many, one = (jobs.fetch_profiles(spark, folder) for folder in (scratch, data_folder("odd")))
    assert many.exceptAll(one).isEmpty() and many.count() == one.count() == table.count()


def test_filters_on_usable_messages_do_not_parse_again(spark):
    messages = spark.createDataFrame([message(1, profile("a", 1)), message(2, b"{}"), message(3, b"[")], schemas.TOPIC_MESSAGE)
    usable = with_username(messages).where("usable")
    plain, marked = (df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") for df in (with_username(messages), usable))
    assert marked == plain > 0
    assert [(r["username"], r["profile_id"]) for r in usable.collect()] == [("a", "id-a-1")]
