"""stratiform: incremental, layered processing of person profiles on Spark.

Profiles arrive as nested JSON from a web API, travel through a message topic
into a landing area of one JSON object per username, are staged one document
per row, and are then loaded incrementally into three layered tables:

* bronze: the staged documents typed into 20 columns,
* silver: cleansed values with a five-character short id,
* gold: silver rows numbered with a consecutive ``customer_tracker``,

with an audit trail of file loads and a sorted, gzip-compressed CSV export.

Every transform is a function over DataFrames or Columns, so batch jobs and
Structured Streaming micro-batches share the same code.
"""

__all__ = ["schemas"]
