"""Expressions that cost too much to be worked out more than once a row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def worked_out_once(df: DataFrame, column: str) -> DataFrame:
    """``df``, where later filters on ``column`` read its value.

    Spark would copy the column's expression into each of them, for every time
    that it is mentioned there. Filters don't move past an explode.
    """
    return df.select(*[F.explode(F.array(c)).alias(c) if c == column else c for c in df.columns])
