"""Profiles that would stop or block a load, found before one runs into them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform.functions import age_from_text, cast_or_null, is_json_object, json_struct
from stratiform.functions.cleanse import DECIMAL, ISO_8601
from stratiform.operators import worked_out_once

# Fields that may be missing, but fail a load if they can't be read.
_READ_AS = {
    "age": lambda c: age_from_text(c, strict=False),
    "latitude": lambda c: cast_or_null(c, "double", DECIMAL),
    "longitude": lambda c: cast_or_null(c, "double", DECIMAL),
    "dob": lambda c: cast_or_null(c, "timestamp_ntz", ISO_8601),
    "registered_date": lambda c: cast_or_null(c, "timestamp_ntz", ISO_8601),
}


def with_problems(rows: DataFrame, text: Column, username: bool = False) -> DataFrame:
    """``rows`` with ``problems``, the reasons why the profile in ``text`` would stop or block a load.

    ``json``: it is no JSON object, and nothing else is checked. ``id`` (and
    ``username``, if asked for): missing or null. ``age``, ``latitude``,
    ``longitude``, ``dob``, ``registered_date``: a value that can't be read.
    """
    required = ["username", "id"] if username else ["id"]
    fields = ", ".join(f"{name} string" for name in [*required, *_READ_AS])
    parsed = rows.withColumn("__object", is_json_object(text)).withColumn("__profile", json_struct(F.when(F.col("__object"), text), fields))
    field = F.col("__profile").getField
    found = [F.when(field(name).isNull(), F.lit(name)) for name in required]
    found += [F.when(field(name).isNotNull() & read(field(name)).isNull(), F.lit(name)) for name, read in _READ_AS.items()]
    problems = F.when(F.col("__object"), F.array_compact(F.array(*found))).otherwise(F.array(F.lit("json")))
    return worked_out_once(parsed.withColumn("problems", problems).drop("__object", "__profile"), "problems")


def set_aside(sources: dict[str, tuple[DataFrame, str]], path: str) -> DataFrame:
    """Write the rows with problems whole, a folder for each source; returns one row for each of their problems.

    ``sources`` gives for each name its rows (see ``with_problems``) and the
    column that tells where a row is.
    """
    reports = []
    for source, (rows, location) in sources.items():
        rows.where(F.size("problems") > 0).write.parquet(f"{path}/{source}")
        kept = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{source}")
        reports.append(kept.select(F.lit(source).alias("source"), F.col(location).cast("string").alias("location"), F.explode("problems").alias("problem")))
    return reduce(DataFrame.unionByName, reports)
