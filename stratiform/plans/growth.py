"""How the customer base grew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratiform.functions import cast_or_null

_MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def customer_growth(gold: DataFrame) -> DataFrame:
    """New and total customers, and the share of all, for each country and month of registration.

    The country is what comes before the first ``', '``; NULL is one of its
    own. Each country has a row for every month from the table's first to its
    last. Rows without a readable registration date don't count. Customers are
    counted first, so all that follows handles one row per country and month.
    """
    month = F.trunc(cast_or_null("registered_date", "timestamp_ntz", _MINUTE).cast("date"), "month")
    counted = gold.select(F.substring_index("country", ", ", 1).alias("country"), month.alias("month")).where("month is not null")
    new = counted.groupBy("country", "month").agg(F.count("*").alias("new_customers"))
    span = counted.agg(F.min("month").alias("first"), F.max("month").alias("last"))  # one row
    months = new.select("country").distinct().crossJoin(F.broadcast(span)).select(
        "country", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"), F.lit(0).cast("long").alias("new_customers")
    )
    filled = new.unionByName(months).groupBy("country", "month").agg(F.sum("new_customers").alias("new_customers"))
    so_far = Window.partitionBy("country").orderBy("month")
    totals = filled.withColumn("total_customers", F.sum("new_customers").over(so_far))
    return totals.withColumn("share", F.col("total_customers") / F.sum("total_customers").over(Window.partitionBy("month")))
