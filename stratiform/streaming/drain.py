"""Drain the profiles topic into the landing area, one object per username.

The drain is a Structured Streaming query over the topic (Kafka, or a
file-backed topic) with ``foreachBatch``. For each micro-batch it:

1. finds the lowest offset whose message is not usable (not UTF-8 JSON
   holding an object with a username): one aggregated row;
2. keeps the usable messages below that offset and, per username, the one
   with the highest offset (a partial aggregate, so a hot username costs one
   row per task);
3. keeps only messages newer than the object already landed for that
   username (the manifest records the offset each object holds), so a batch
   that arrives out of offset order can never replace a newer object;
4. writes one object per username from the executors, replacing older ones,
   and records ``(username, offset)`` in the manifest for the batch;
5. if an unusable message was found, ends the query with ``DrainStopped``.

The checkpoint commits a batch only after its objects are written, so a
restart resumes from the last committed offset. A failed batch is replayed
whole and writes the same objects again, so nothing is lost or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratiform.operators import latest_per_key
from stratiform.sources import landing
from stratiform.sources.folders import stamp, versioned, versions
from stratiform.sources.topic import with_username

STOP_MARKER = "DRAIN_STOPPED_AT_OFFSET="
_MANIFEST = "username string, offset long, batch_id long"


class DrainStopped(RuntimeError):
    """The drain reached a message it cannot decode; earlier messages were landed."""

    def __init__(self, offset: int):
        super().__init__(f"{STOP_MARKER}{offset}")
        self.offset = offset


@dataclass
class Drain:
    """Where a drain keeps its objects, manifest and checkpoint.

    ``handled`` accumulates the messages landed by this drain's batches
    (overwritten ones included) and ``objects`` the objects each batch wrote.
    Every ``compact_every`` batches the manifest is folded into one snapshot
    (one row per username), so reading it stays proportional to the number
    of usernames rather than to the number of batches.
    """

    landing_root: str
    manifest_root: str
    checkpoint: str
    compact_every: int = 100
    handled: int = 0
    objects: int = 0
    batches: list = field(default_factory=list)

    def land_batch(self, batch: DataFrame, batch_id: int) -> None:
        marked = with_username(batch)
        first_bad = marked.agg(F.min(F.when(~F.col("usable"), F.col("offset"))).alias("o")).first()["o"]
        counted = marked.where(F.col("usable"))
        if first_bad is not None:
            counted = counted.where(F.col("offset") < F.lit(first_bad))
        observation = Observation(f"drain_batch_{batch_id}_{stamp()}")
        counted = counted.observe(observation, F.count(F.lit(1)).alias("handled"))
        latest = latest_per_key(counted.select("username", "offset", "text"), "username", "offset")
        landed = self._landed_offsets(batch.sparkSession)
        latest = latest.join(landed, "username", "left").where(
            F.col("__landed").isNull() | (F.col("offset") > F.col("__landed"))
        ).drop("__landed")
        # Both writes read the batch's latest messages; keep them for the batch
        # only (a lost block is recomputed from the batch's source offsets).
        latest = latest.persist()
        try:
            landing.write_objects(latest.select("username", F.col("text").alias("content")), self.landing_root)
            # A replayed batch writes a second entry; readers take the largest offset.
            latest.select("username", "offset", F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
                "errorifexists"
            ).parquet(versioned(self.manifest_root, "batch"))
            handled = int(observation.get.get("handled", 0) or 0)
            written = latest.count()
        finally:
            latest.unpersist()
        self.handled += handled
        self.objects += written
        self.batches.append((batch_id, handled, written))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession)
        if first_bad is not None:
            raise DrainStopped(first_bad)

    def run(self, messages: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Run the drain over a streaming ``messages`` DataFrame until it has read everything.

        Raises ``DrainStopped`` when an undecodable message ended the run.
        """
        self._start_manifest(messages.sparkSession)
        writer = (
            messages.writeStream.foreachBatch(self.land_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "3 seconds")
        query = writer.start()
        try:
            query.awaitTermination()
        except Exception as error:
            text = str(error)
            if STOP_MARKER in text:
                offset = int(text.split(STOP_MARKER, 1)[1].split()[0].rstrip("'\").,"))
                raise DrainStopped(offset) from None
            raise

    def _landed_offsets(self, spark: SparkSession) -> DataFrame:
        """``(username, __landed)``: the offset each landed object holds."""
        return self.manifest(spark).withColumnRenamed("offset", "__landed")

    def _start_manifest(self, spark: SparkSession) -> None:
        """Make sure the manifest can be read before the first batch (an empty part)."""
        spark.createDataFrame([], _MANIFEST).write.mode("errorifexists").parquet(
            versioned(self.manifest_root, "batch")
        )

    def compact(self, spark: SparkSession) -> None:
        """Fold the manifest into one snapshot; entries before it are no longer read."""
        snapshot = self.manifest(spark).select("username", "offset", F.lit(-1).cast("long").alias("batch_id"))
        snapshot.write.mode("errorifexists").parquet(versioned(self.manifest_root, "compact"))

    def report(self, spark: SparkSession) -> DataFrame:
        """One row for the run: messages handled, objects written, and whether it found nothing."""
        return spark.createDataFrame(
            [(self.handled, self.objects, self.handled == 0)],
            "handled bigint, objects bigint, empty_run boolean",
        )

    def manifest(self, spark: SparkSession) -> DataFrame:
        """``(username, offset)`` of the message each object holds now."""
        found = versions(spark, self.manifest_root, ("batch", "compact")) or []
        cut = max((i for i, (kind, _) in enumerate(found) if kind == "compact"), default=0)
        folders = [folder for _, folder in found[cut:]]
        if not folders:
            return spark.createDataFrame([], "username string, offset long")
        entries = spark.read.option("recursiveFileLookup", "true").schema(_MANIFEST).parquet(*folders)
        return entries.groupBy("username").agg(F.max("offset").alias("offset"))

    def landed(self, spark: SparkSession) -> DataFrame:
        """``path``, ``content`` and ``offset`` of every landed object."""
        objects = landing.read_objects(spark, self.landing_root)
        entries = self.manifest(spark).select(landing.object_key("username").alias("path"), "offset")
        return objects.join(entries, "path", "left").select("path", "content", "offset")
