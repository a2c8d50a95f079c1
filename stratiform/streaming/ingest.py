"""Auto-ingest: load newly landed files into staging as they arrive.

A file stream over the landing folder (``binaryFile``, contents as bytes)
feeds ``foreachBatch``. Each micro-batch keeps files the load log has never
recorded, stages those that parse as one JSON document, and appends one audit
row per file, good or bad, so a malformed file is skipped and counted rather
than stopping the stream. The checkpoint remembers which files were read, so
a restart does not load a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans import loads
from stratiform.plans.layers import LayerStore
from stratiform.sources import landing, staging


def landing_stream(spark: SparkSession, root: str, files_per_trigger: int = 1000) -> DataFrame:
    """New files under ``root`` as landed-object rows (path, modification_time, content)."""
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(root)
    )
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(
        landing.object_key(landing.username_from_file_name(name)).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length").cast("long").alias("length"),
        F.col("content").cast("string").alias("content"),
    )


def ingest_batch(store: LayerStore, files: DataFrame, only_unlogged: bool = True, pipe_name: str | None = schemas.DEFAULT_PIPE, key: str | None = None):
    """Stage one batch of landed files leniently and log every file; returns the staging load.

    ``key`` names the batch: if it is repeated after a failure, what its first
    try has staged or logged is not added again.
    """
    log = store.scan("load_log")
    chosen = staging.new_files(files, log) if only_unlogged else staging.pending_files(files, log)
    classified = staging.classify(chosen).persist()
    try:
        at = staging.load_time()
        staged = store.append("staging", staging.staged_rows(classified, at), key=key)
        store.append("load_log", staging.log_rows(classified, at, pipe_name=pipe_name), key=key)
    finally:
        classified.unpersist()
    return staged


def auto_ingest(
    store: LayerStore,
    files: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    load_layers: bool = False,
    export_path: str | None = None,
):
    """Run the auto-ingest over a streaming ``files`` DataFrame (see ``landing_stream``).

    With ``load_layers`` each micro-batch is followed by the gated bronze,
    silver and gold loads (and the gold export to ``export_path``), so landed
    files flow on to gold as they arrive.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(store, batch, key=f"{checkpoint}#{batch_id}")
        if load_layers:
            loads.medallion_run(store, export_path)

    writer = files.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query.awaitTermination()
    return query
