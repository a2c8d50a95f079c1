"""Questions about the load history and the state of the landing ingest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.sources.staging import staging_log


def lookback_start(as_of: Column, hours: int = 1) -> Column:
    """``as_of`` less ``hours`` hours."""
    return F.timestamp_add("HOUR", F.lit(-hours), as_of)


def instant(value: datetime | str | None) -> Column:
    """A timestamp literal; text must carry its zone (e.g. '2024-03-31T12:00:00Z')."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value).cast("timestamp")


def recent_loads(
    load_log: DataFrame,
    table_name: str = schemas.STAGING_TABLE_NAME,
    as_of: datetime | str | None = None,
    hours: int = 1,
) -> DataFrame:
    """Loads into ``table_name`` in the ``hours`` before ``as_of`` (now by default), bounds included."""
    end = instant(as_of)
    return load_log.where(
        (F.col("table_name") == table_name)
        & (F.col("last_load_time") >= lookback_start(end, hours))
        & (F.col("last_load_time") <= end)
    )


def loads_by_pipe(load_log: DataFrame, pipe_name: str = schemas.DEFAULT_PIPE) -> DataFrame:
    """Every load made by the named pipe, at any time (a NULL pipe never matches)."""
    return load_log.where(F.col("pipe_name") == pipe_name)


def loads_newest_first(load_log: DataFrame) -> DataFrame:
    """The load history, newest load first, then by file name."""
    return load_log.orderBy(F.col("last_load_time").desc_nulls_last(), F.col("file_name").asc_nulls_last())


def ingest_status(landing: DataFrame, load_log: DataFrame, table_name: str = schemas.STAGING_TABLE_NAME) -> DataFrame:
    """One row: landed files loaded in their current version, files pending, last load time."""
    log = staging_log(load_log, table_name)
    versions = log.select(
        F.col("file_name").alias("path"), F.col("file_modified").alias("modification_time"),
        F.lit(True).alias("__loaded"),
    ).distinct()
    files = landing.select("path", "modification_time").join(versions, ["path", "modification_time"], "left")
    counts = files.agg(
        F.count_if(F.col("__loaded").isNotNull()).cast("long").alias("files_loaded"),
        F.count_if(F.col("__loaded").isNull()).cast("long").alias("files_pending"),
    )
    last = log.agg(F.max("last_load_time").alias("last_load_time"))
    return counts.crossJoin(last)
