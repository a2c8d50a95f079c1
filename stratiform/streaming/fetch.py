"""Fetch profiles from the web API and log the outcome of every call.

The calls are a stream whose offsets are request ids. Its file sink commits a
batch's rows together with the batch, so a run that stops at any point goes on
with the calls that are missing, and each has one row in the log. Failed calls
are logged, not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratiform.sources import api, landing


def log_calls(calls: DataFrame, log: str, checkpoint: str) -> None:
    """Add the outcomes of all ``calls``, a stream, to the folder ``log``."""
    outcomes = api.call_outcomes(calls).writeStream.format("parquet").option("path", log).option("checkpointLocation", checkpoint)
    outcomes.trigger(availableNow=True).start().awaitTermination()


def fetch_calls(
    spark: SparkSession, url: str, first: int, last: int, partitions: int,
    source: str = "profile_api", per_batch: int | None = None, progress: str | None = None,
) -> DataFrame:
    """The calls numbered ``first`` to ``last`` as a stream, made by the API source.

    With ``progress``, a folder of the stream's own, a batch makes ``per_batch`` calls.
    """
    landing.register(spark)
    options = {"url": url, "firstRequestId": first, "maxRequests": last - first + 1, "partitions": partitions}
    if progress:
        options |= {"progress": progress, "requestsPerBatch": per_batch or last - first + 1}
    return spark.readStream.format(source).options(**options).load()
