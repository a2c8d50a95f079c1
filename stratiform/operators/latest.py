"""Keep the latest row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str, columns=None) -> DataFrame:
    """One row per ``key``: the values of the row with the largest ``order``.

    ``max_by`` over a struct is a declarative aggregate, so each map task
    combines its rows first and a hot key (one user sending a third of all
    messages) reaches the reducer as one partial row per task, not as a group
    of raw rows.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    packed = F.struct(*[F.col(c) for c in columns])
    latest = df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("__latest"))
    return latest.select(key, *[F.col("__latest").getField(c).alias(c) for c in columns])
