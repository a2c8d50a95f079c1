"""Data-quality reports over the layers and the load history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.functions import json_struct, short_id
from stratiform.plans.loads import utc_day


def short_id_collisions(bronze: DataFrame) -> DataFrame:
    """Short ids that two or more distinct full ids share in bronze.

    Silver keys rows by the five-character short id, so across loads only the
    first of such people reaches silver. One row per colliding short id:
    ``short_id``, ``ids`` (distinct full ids) and ``rows`` (bronze rows).
    The grouping is a partial aggregate, so a hot id costs one row per task.
    """
    keyed = bronze.where(F.col("id").isNotNull()).select(short_id("id").alias("short_id"), "id")
    return (
        keyed.groupBy("short_id")
        .agg(F.count_distinct("id").cast("long").alias("ids"), F.count(F.lit(1)).cast("long").alias("rows"))
        .where(F.col("ids") >= 2)
    )


def load_outcomes_by_day(load_log: DataFrame) -> DataFrame:
    """Per UTC day of loading and table: files, rows loaded, rows rejected, failed files."""
    return load_log.groupBy(utc_day("last_load_time").alias("day"), "table_name").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("row_count").cast("long").alias("rows_loaded"),
        F.sum("error_count").cast("long").alias("rows_rejected"),
        F.count_if(F.col("status") == "LOAD_FAILED").cast("long").alias("failed_files"),
    )


def ignored_updates(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Staged documents for ids already in bronze whose email or phone no bronze row of that id has.

    Loads insert only, so these changes never reach the layers. Output: id,
    username, email, phone, file_name, loaded_at of each such staged row. Both
    joins are on the id; the comparison of email and phone is NULL-safe.
    """
    doc = json_struct("raw", schemas.FLAT_TEXT)
    typed = staged.select(
        doc.getField("id").alias("id"),
        doc.getField("username").alias("username"),
        doc.getField("email").alias("email"),
        doc.getField("phone").alias("phone"),
        "file_name",
        "loaded_at",
    )
    known = bronze.where(F.col("id").isNotNull()).select(
        F.col("id").alias("b_id"), F.col("email").alias("b_email"), F.col("phone").alias("b_phone")
    )
    present = typed.join(known.select("b_id").distinct(), typed["id"] == F.col("b_id"), "left_semi")
    same = (
        (present["id"] == known["b_id"])
        & present["email"].eqNullSafe(known["b_email"])
        & present["phone"].eqNullSafe(known["b_phone"])
    )
    return present.join(known, same, "left_anti")
