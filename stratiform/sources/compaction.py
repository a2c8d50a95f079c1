"""Packing the landing area's small files into few JSON Lines files.

Each line is an object with the landed file's path and modification time and,
last, its document, as it was but for line ends between its parts. So staging
reads large files, and still knows where each document came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What stands between a line's path and time and its document. Quotes within the path are escaped, so it can't be there.
_BEFORE_DOCUMENT = ',"document":'


def pack(classified: DataFrame, folder: str) -> None:
    """Write the files that parse as JSON Lines under ``folder``, in files of the size that Spark's adaptive plans aim at."""
    head = F.to_json(F.struct("path", F.unix_micros("modification_time").alias("modified")))
    # JSON has line ends only between its parts; inside texts they are escaped.
    document = F.translate("content", "\r\n", "  ")
    line = F.concat(F.expr("substring(head, 1, length(head) - 1)"), F.lit(_BEFORE_DOCUMENT), document, F.lit("}"))
    packed = classified.where("ok").withColumn("head", head).select(line.alias("value"))
    packed.hint("rebalance").write.text(folder)


def unpack(spark: SparkSession, folder: str) -> DataFrame:
    """The packed files as path, modification_time and content, read line by line."""
    lines = spark.read.text(folder)
    head = F.from_json(F.concat(F.substring_index("value", _BEFORE_DOCUMENT, 1), F.lit("}")), "path string, modified long")
    start = F.locate(_BEFORE_DOCUMENT, F.col("value")) + len(_BEFORE_DOCUMENT)
    return lines.select(
        head.getField("path").alias("path"), F.timestamp_micros(head.getField("modified")).alias("modification_time"),
        F.substring(F.col("value"), start, F.length("value") - start).alias("content"),
    )
