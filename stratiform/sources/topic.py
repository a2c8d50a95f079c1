"""The profiles topic: decoding messages, and a file-backed topic.

A message value is meant to be a flat profile as UTF-8 JSON. Values that are
not valid UTF-8, not a JSON object, or lack a username are still messages:
readers either mark them (``ok``), skip them, or stop at the first one (the
drain).

On a cluster the topic is Kafka (``kafka_stream``); the same transforms run
over a file-backed topic (``FileTopic``), a folder of Parquet files with the
columns of Spark's Kafka source, which also serves tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.functions import flat_profile_columns, is_json_object, json_struct
from stratiform.operators import latest_per_key, number_rows, total_order, worked_out_once


def value_text(value="value") -> Column:
    """The message value as text when it is valid UTF-8, else NULL."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_messages(messages: DataFrame, strict_age: bool = True) -> DataFrame:
    """``offset``, ``ok`` and the 20 typed profile fields of every message.

    ``ok`` is true when the value is valid UTF-8 holding one JSON object;
    fields are NULL when missing or when the message is not ok.
    """
    text = value_text()
    ok = text.isNotNull() & is_json_object(text)
    parsed = json_struct(F.when(ok, text))
    return messages.select(
        "offset", ok.alias("ok"), *flat_profile_columns(parsed, strict_age=strict_age)
    )


def with_username(messages: DataFrame) -> DataFrame:
    """Messages with ``text`` (the value as text), ``username`` and ``usable``.

    A message is usable when its value is UTF-8 JSON holding an object with a
    non-null top-level username.
    """
    checked = messages.select("*", value_text().alias("text")).withColumn("__object", is_json_object("text"))
    parsed = checked.withColumn("__document", F.try_parse_json(F.when(F.col("__object"), F.col("text"))))
    fields = F.struct(*[F.try_variant_get("__document", f"$.{name}", "string").alias(name) for name in ("id", "username")])
    found = worked_out_once(parsed.withColumn("__fields", fields).drop("__object", "__document"), "__fields")
    return found.select(
        *messages.columns,
        "text",
        F.col("__fields.id").alias("profile_id"),
        F.col("__fields.username").alias("username"),
        F.col("__fields.username").isNotNull().alias("usable"),
    )


def latest_per_username(messages: DataFrame) -> DataFrame:
    """For each username, the offset and value text of its highest-offset message."""
    usable = with_username(messages).where("usable")
    latest = latest_per_key(usable.select("username", "offset", "text"), "username", "offset")
    return latest.select("username", "offset", F.col("text").alias("value"))


def shared_usernames(messages: DataFrame) -> DataFrame:
    """Usernames carried by at least two distinct profile ids, with message counts."""
    usable = with_username(messages).where("usable")
    return (
        usable.groupBy("username")
        .agg(
            F.count_distinct("profile_id").alias("ids"),
            F.count(F.lit(1)).alias("messages"),
        )
        .where(F.col("ids") >= 2)
        .select("username", F.col("ids").cast("long"), F.col("messages").cast("long"))
    )


def first_unusable_offset(messages: DataFrame) -> DataFrame:
    """One row: the lowest offset whose message is not usable (NULL if none)."""
    marked = with_username(messages)
    return marked.agg(F.min(F.when(~F.col("usable"), F.col("offset"))).alias("first_bad"))


def counted_messages(messages: DataFrame) -> DataFrame:
    """The usable messages before the first unusable one, in any order.

    The cut-off is one aggregated row, broadcast to every task.
    """
    marked = with_username(messages)
    cut = first_unusable_offset(messages)
    return (
        marked.crossJoin(F.broadcast(cut))
        .where(F.col("first_bad").isNull() | (F.col("offset") < F.col("first_bad")))
        .drop("first_bad")
    )


def drain_summary(messages: DataFrame) -> DataFrame:
    """One row: messages handled by a drain, objects it leaves, and whether it was empty."""
    counted = counted_messages(messages)
    return counted.agg(
        F.count(F.lit(1)).cast("long").alias("handled"),
        F.count_distinct("username").cast("long").alias("objects"),
    ).withColumn("empty_run", F.col("handled") == 0)


# ---------------------------------------------------------------------------
# Topics.


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = schemas.TOPIC_NAME, **options) -> DataFrame:
    """A stream of the topic from Kafka, from the earliest offset on first start."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


class FileTopic:
    """A single-partition topic kept as Parquet files of messages under ``root``."""

    def __init__(self, spark: SparkSession, root: str, topic: str = schemas.TOPIC_NAME, new: bool = False):
        """``new=True`` declares a topic folder that does not exist yet (nothing published)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.topic = topic
        self._unpublished = new

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.PUBLISHED_MESSAGE).option(
            "recursiveFileLookup", "true"
        ).parquet(self.root)

    def stream(self, files_per_trigger: int = 1000) -> DataFrame:
        return (
            self.spark.readStream.schema(schemas.PUBLISHED_MESSAGE)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{self.root}/*")
        )

    def create(self) -> "FileTopic":
        """Start an empty topic (one empty batch holding the schema)."""
        self.spark.createDataFrame([], schemas.PUBLISHED_MESSAGE).write.mode("append").parquet(
            f"{self.root}/batch-{_stamp()}"
        )
        return self

    def _next_offset(self) -> DataFrame | int:
        if self._unpublished:
            return -1
        return self.read().agg(F.coalesce(F.max("offset"), F.lit(-1)).alias("last"))

    def publish(self, values: DataFrame, order: list[str], headers: list[str] = ()) -> None:
        """Append ``values`` (a ``value`` text or binary column) in ``order``, unkeyed.

        The topic must exist (see ``create``) or be declared new. Offsets continue after the
        topic's last one without gaps. Columns named
        in ``headers`` travel as message headers, as the Kafka sink allows.
        """
        numbered = number_rows(values, total_order(order), "offset", self._next_offset())
        message = numbered.select(
            "offset",
            F.lit(0).alias("partition"),
            F.lit(self.topic).alias("topic"),
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.current_timestamp().alias("timestamp"),
            F.array(
                *[
                    F.struct(F.lit(h).alias("key"), F.col(h).cast("string").cast("binary").alias("value"))
                    for h in headers
                ]
            ).alias("headers"),
        )
        message.write.mode("append").parquet(f"{self.root}/batch-{_stamp()}")
        self._unpublished = False


def header_value(name: str) -> Column:
    """The text of the first header called ``name``."""
    match = F.filter(F.col("headers"), lambda h: h.getField("key") == F.lit(name))
    return F.get(match, 0).getField("value").cast("string")


def _stamp() -> str:
    import time
    import uuid

    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
