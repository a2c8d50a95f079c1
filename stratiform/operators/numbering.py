"""Consecutive numbering in a total order, without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY id)`` with no partition clause sends every row
to one task. ``number_rows`` gives the same numbers with the work spread over
many tasks:

1. every row gets a unique tie-breaker from its position in the input, so
   rows that are equal in every column (which the load keeps, each with its
   own number) still have distinct sort keys;
2. the rows are range-partitioned on the full sort key, so one hot key, even
   one holding a third of all rows, is split across partitions by the sampled
   range bounds instead of landing in one task;
3. each partition is sorted locally and numbers its rows from 0;
4. a running sum over the per-partition row counts (one row per partition,
   so its size is bounded by the partition count, not by the data) gives each
   partition's offset, which is broadcast and added.

The sorted partitions are written once to the session's shared folder, and both
the counts and the numbers come from what was written. Planned twice, the range
shuffle could sample different bounds for each, and numbers would repeat.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratiform.session import new_work_folder

_TIE = "__tie"
_PART = "__part"
_POS = "__pos"
_ROWS = "__rows"
_OFFSET = "__offset"
_START = "__start"


def total_order(columns) -> list[Column]:
    """Ascending sort orders over ``columns`` with NULLs last."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]


def high_water_mark(table: DataFrame, column: str = "customer_tracker", name: str = "last_tracker") -> DataFrame:
    """One row: the largest ``column`` value, or 0 when the table is empty."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("long").alias(name))


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str = "customer_tracker",
    start: DataFrame | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``, without gaps.

    ``start`` is a number or a one-row, one-column DataFrame (such as
    ``high_water_mark``), which is broadcast. Rows tied on every sort key are
    numbered in input order. The new column comes first.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    original = df.columns
    sort = [*order, F.col(_TIE).asc()]
    ranged = df.withColumn(_TIE, F.monotonically_increasing_id()).repartitionByRange(
        partitions, *sort
    )
    placed = (
        ranged.sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
        .drop(_TIE)
    )
    folder = new_work_folder(spark, "numbering")
    placed.write.parquet(folder)
    local = spark.read.schema(placed.schema).parquet(folder)
    counts = local.groupBy(_PART).agg(F.count(F.lit(1)).alias(_ROWS))
    offsets = counts.select(
        _PART,
        (F.sum(_ROWS).over(Window.orderBy(_PART)) - F.col(_ROWS)).alias(_OFFSET),
    )
    numbered = local.join(F.broadcast(offsets), _PART)
    if isinstance(start, DataFrame):
        first = start.select(F.col(start.columns[0]).cast("long").alias(_START))
        numbered = numbered.crossJoin(F.broadcast(first))
        base = F.col(_START)
    else:
        base = F.lit(int(start)).cast("long")
    number = (base + F.col(_OFFSET) + F.col(_POS) + F.lit(1)).cast("long").alias(name)
    return numbered.select(number, *[F.col(c) for c in original])
