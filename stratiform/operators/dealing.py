"""Joins of rows with what they were grouped to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dealt_anew(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined by ``keys`` with ``groups``, which were grouped by these.

    Spark would leave the groups where they are and bring all rows of a key to
    one task. With a hash as one more key it deals out both sides anew, and can
    split a key that very many rows share.
    """
    hashed = F.xxhash64(*keys)
    return rows.withColumn("__hash", hashed).join(groups.withColumn("__hash", hashed), [*keys, "__hash"], how).drop("__hash")
