"""Reading the current tables of a deployment from one folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType | str) -> DataFrame:
    """The table ``name`` as a stream, be it a single file or a folder of part files."""
    # As a pattern, since a stream takes the plain path of a folder only.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")
