"""One current row per person, kept up to date from the topic.

Each micro-batch appends one row for each person in it: the profile of their
latest usable message there, how many messages they had, and their number if
they are new. The current table folds those rows by id. So a batch never
rewrites the table, one person's messages are counted before they are
shuffled, and a person who sends much costs one row a batch. Both tables
know a batch by its name, so one that is repeated after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.functions import flat_profile_columns, json_struct
from stratiform.operators import high_water_mark, number_rows, total_order, worked_out_once
from stratiform.plans.layers import LayerStore
from stratiform.plans.quarantine import with_problems
from stratiform.plans.transforms import cleanse
from stratiform.session import written
from stratiform.sources.topic import value_text

CHANGES = T.StructType([*schemas.GOLD.fields, T.StructField("messages", T.LongType()), T.StructField("last_offset", T.LongType())])
SET_ASIDE = T.StructType([*schemas.TOPIC_MESSAGE.fields, T.StructField("problems", T.ArrayType(T.StringType()))])


class CustomerTable:
    """The customers under ``root``, by their whole profile id, and the messages set aside."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = LayerStore(spark, root, tables={"changes": CHANGES, "set_aside": SET_ASIDE}).create()

    def update(self, messages: DataFrame, batch: str) -> None:
        """Take in the messages of the batch named ``batch``; those that can't be used are set aside."""
        checked = with_problems(messages.select(*schemas.TOPIC_MESSAGE.names), value_text())
        self.store.append("set_aside", checked.where(F.size("problems") > 0), key=batch)
        usable = worked_out_once(checked.where(F.size("problems") == 0).select(json_struct(value_text()).alias("profile"), "offset"), "profile")
        people = usable.groupBy(F.col("profile.id").alias("key")).agg(
            F.max_by("profile", "offset").alias("profile"), F.count("*").alias("messages"),
            F.max("offset").alias("last_offset"), F.min("offset").alias("first_offset"),
        )
        more = ["key", "messages", "last_offset", "first_offset"]
        rows = cleanse(people.select(*flat_profile_columns(F.col("profile")), *more), keep=more).withColumn("id", F.col("key")).drop("key")
        rows = written(rows, "people")  # new and known people are told apart below, and need the messages read once
        changes = self.store.scan("changes")
        known = changes.where(F.col(schemas.TRACKER).isNotNull()).select("id")  # one row each
        new = number_rows(rows.join(known, "id", "left_anti"), total_order(["first_offset"]), start=high_water_mark(changes))
        seen = rows.join(known, "id", "left_semi").withColumn(schemas.TRACKER, F.lit(None).cast("long"))
        self.store.append("changes", new.unionByName(seen).select(*CHANGES.names), key=batch)

    def follow(self, messages: DataFrame, checkpoint: str) -> None:
        """Take in everything that the stream ``messages`` has, from where ``checkpoint`` says the last run stopped."""
        writer = messages.writeStream.foreachBatch(lambda batch, number: self.update(batch, f"{checkpoint}#{number}"))
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    def current(self) -> DataFrame:
        """One row per person: number, the cleansed profile of their latest message, count of messages, last offset."""
        values = F.struct(*[name for name in schemas.PROFILE_COLUMNS if name != "id"])
        folded = self.store.scan("changes").groupBy("id").agg(
            F.max(schemas.TRACKER).alias(schemas.TRACKER), F.max_by(values, "last_offset").alias("latest"),
            F.sum("messages").alias("messages"), F.max("last_offset").alias("last_offset"),
        )
        return folded.select(schemas.TRACKER, "id", "latest.*", "messages", "last_offset")
