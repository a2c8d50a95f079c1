"""Publish API profiles to the topic, as a bounded and rate-limited stream.

Each micro-batch keeps the successful responses, flattens their first result
into the 20-field profile and publishes it as an unkeyed JSON message, in
request order. The request id travels as a message header. The rate is set
by the source (``maxFilesPerTrigger`` on recorded responses, the request
count per batch on the live API) and the trigger interval; the run is
bounded by a time budget or, on recorded input, by the data available.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.sources import api
from stratiform.sources.topic import FileTopic


def publish_responses(topic: FileTopic, responses: DataFrame) -> None:
    """Publish the flat profile of every successful response to ``topic``."""
    messages = api.profile_messages(responses)
    topic.publish(messages, order=["request_id"], headers=["request_id"])


def publish_to_kafka(responses: DataFrame, bootstrap_servers: str, topic: str = schemas.TOPIC_NAME) -> None:
    """The same messages written to Kafka with Spark's Kafka sink (key NULL)."""
    messages = api.profile_messages(responses)
    (
        messages.select(
            F.lit(None).cast("binary").alias("key"),
            F.encode("value", "UTF-8").alias("value"),
            F.array(F.struct(F.lit("request_id").alias("key"), F.col("request_id").cast("string").cast("binary").alias("value"))).alias("headers"),
        )
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("includeHeaders", "true")
        .save()
    )


def recorded_responses_stream(spark: SparkSession, folder: str, pattern: str = "api_responses*.parquet", files_per_trigger: int = 1) -> DataFrame:
    """Recorded API responses under ``folder`` as a stream, ``files_per_trigger`` files per batch."""
    return (
        spark.readStream.schema(schemas.API_RESPONSES)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def produce(
    responses: DataFrame,
    topic: FileTopic,
    checkpoint: str,
    interval: str = "3 seconds",
    budget_seconds: float | None = None,
):
    """Run the producer over a streaming ``responses`` DataFrame.

    With ``budget_seconds`` the query runs on a fixed interval until the
    source has nothing more (a bounded source such as the API stream with
    ``maxRequests``) or the budget is spent, whichever comes first; without
    it, it processes what is available and ends.
    """
    writer = responses.writeStream.foreachBatch(lambda batch, _: publish_responses(topic, batch)).option(
        "checkpointLocation", checkpoint
    )
    if budget_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=interval).start()
        timer = threading.Timer(budget_seconds, query.stop)
        timer.start()
        try:
            query.processAllAvailable()
        except Exception:
            if query.isActive:
                raise
        finally:
            timer.cancel()
            query.stop()
    return query
