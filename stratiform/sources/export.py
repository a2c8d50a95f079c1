"""The gold export: gzip CSV parts in tracker order, and plain CSV from them.

The dialect: UTF-8, comma separated, a header, fields enclosed in double
quotes when needed with inner quotes doubled, NULL written as ``\\N`` and no
trimming, so NULL, '' and the text 'NULL' all survive a round trip.

The export is sorted globally (range-partitioned on the tracker), so reading
the parts in name order gives the rows in tracker order. ``read_csv_in_order``
recovers that order on read with the file path, the split start and the
position in the split, without funnelling rows through one task.

Each export is written into a new ``export-<time>`` folder under the export
path and readers take the newest, so a new export replaces the previous one
without anything being deleted; plain copies work the same way (``plain-<time>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.operators import number_rows
from stratiform.sources.folders import latest, versioned

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

GOLD_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.GOLD.fields])


class ExportMissingError(FileNotFoundError):
    """No export parts were found where the export should be."""


def export_csv(gold: DataFrame, path: str) -> str:
    """Replace the export at ``path`` with gzip CSV parts of ``gold`` in tracker order.

    Returns the folder holding the new parts.
    """
    target = versioned(path, "export")
    (
        gold.orderBy(F.col(schemas.TRACKER).asc_nulls_last())
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("compression", "gzip")
        .csv(target)
    )
    return target


def current_export(spark: SparkSession, path: str, kind: str = "export") -> str:
    """The folder of the newest export (or plain copy) under ``path``; raises if there is none."""
    folder = latest(spark, path, kind)
    if folder is None:
        raise ExportMissingError(f"no {kind} at {path}")
    return folder


def export_parts(spark: SparkSession, path: str, pattern: str = "part-*") -> DataFrame:
    """The part files of the current export at ``path`` (listing only)."""
    folder = current_export(spark, path)
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "length")


def read_csv_in_order(spark: SparkSession, path: str, header: bool, schema: T.StructType = GOLD_TEXT) -> DataFrame:
    """Rows of the CSV parts under ``path`` with ``position``: 1-based in file order.

    Files are taken in name order; within a file, rows keep their order via
    the split start and the row's place in its split.
    """
    rows = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("__file"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__row"),
        )
    )
    numbered = number_rows(rows, [F.col("__file"), F.col("__block"), F.col("__row")], "position")
    return numbered.select("position", *schema.names)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The current gzip export read back with positions over all parts in name order."""
    if export_parts(spark, path).isEmpty():
        raise ExportMissingError(f"the export at {path} has no parts")
    return read_csv_in_order(spark, current_export(spark, path), header=True)


def decompress_export(spark: SparkSession, export_path: str, out_path: str) -> str:
    """Write every gzip part of the current export as plain CSV parts under ``out_path``.

    The output has one header, at the start of the first part, so the parts
    concatenated in name order form one CSV file; rows follow the numeric
    tracker. Raises ``ExportMissingError`` when there is no export. Returns
    the folder of the plain parts.
    """
    if export_parts(spark, export_path).isEmpty():
        raise ExportMissingError(f"the export at {export_path} has no parts")
    source = current_export(spark, export_path)
    target = versioned(out_path, "plain")
    rows = (
        spark.read.schema(GOLD_TEXT)
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("multiLine", "true")
        .csv(source)
    )
    data = rows.select(
        F.lit(1).alias("__is_row"), F.col(schemas.TRACKER).cast("long").alias("__tracker"), *GOLD_TEXT.names
    )
    header = rows.sparkSession.range(1).select(
        F.lit(0).alias("__is_row"), F.lit(None).cast("long").alias("__tracker"),
        *[F.lit(n).alias(n) for n in GOLD_TEXT.names],
    )
    (
        header.unionByName(data)
        .orderBy("__is_row", F.col("__tracker").asc_nulls_last())
        .drop("__is_row", "__tracker")
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("header", "false")
        .csv(target)
    )
    return target


def read_plain(spark: SparkSession, path: str) -> DataFrame:
    """The newest plain CSV written by ``decompress_export``, with positions; the header is checked and dropped."""
    ordered = read_csv_in_order(spark, current_export(spark, path, "plain"), header=False)
    first = ordered.where(F.col("position") == 1).select(*GOLD_TEXT.names)
    expected = [r for r in first.collect()]
    if not expected or list(expected[0]) != GOLD_TEXT.names:
        raise ValueError(f"{path} does not start with the gold header")
    return ordered.where(F.col("position") > 1).withColumn("position", F.col("position") - 1)
