"""Declared schemas of every table and message the library reads or writes.

Nothing is inferred: JSON is read with these types, tables are created with
them, and appends are checked against them.
"""

from pyspark.sql import types as T

# The 20 fields of a flat profile, in table order, with their bronze types.
PROFILE_FIELDS = [
    ("id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("gender", T.StringType()),
    ("country", T.StringType()),
    ("address", T.StringType()),
    ("post_code", T.StringType()),
    ("latitude", T.StringType()),
    ("longitude", T.StringType()),
    ("timezone", T.StringType()),
    ("email", T.StringType()),
    ("username", T.StringType()),
    ("id_name", T.StringType()),
    ("id_value", T.StringType()),
    ("dob", T.StringType()),
    ("age", T.LongType()),
    ("registered_date", T.StringType()),
    ("phone", T.StringType()),
    ("picture", T.StringType()),
    ("nationality", T.StringType()),
]

PROFILE_COLUMNS = [name for name, _ in PROFILE_FIELDS]

BRONZE = T.StructType([T.StructField(n, t) for n, t in PROFILE_FIELDS])

SILVER = T.StructType(
    [
        T.StructField(n, T.DoubleType() if n in ("latitude", "longitude") else t)
        for n, t in PROFILE_FIELDS
    ]
)

TRACKER = "customer_tracker"

GOLD = T.StructType([T.StructField(TRACKER, T.LongType()), *SILVER.fields])

# Every profile field read as text; numbers keep their JSON text.
FLAT_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in PROFILE_COLUMNS])

STAGING = T.StructType(
    [
        T.StructField("raw", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LOAD_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("pipe_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("last_load_time", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# A message on the profiles topic: the columns of Spark's Kafka source that
# the library uses, plus headers (which the Kafka sink also carries).
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

HEADER = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
)

PUBLISHED_MESSAGE = T.StructType(
    [*TOPIC_MESSAGE.fields, T.StructField("headers", T.ArrayType(HEADER))]
)

# One landed object, as Spark's binaryFile listing presents it but with the
# content as text.
LANDED_OBJECT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

# The nested API profile; every leaf is read as text so that numbers given as
# strings (and strings given as numbers) both survive.
_S = T.StringType()


def _struct(*names):
    return T.StructType([T.StructField(n, _S) for n in names])


NESTED_PROFILE = T.StructType(
    [
        T.StructField("login", _struct("uuid", "username")),
        T.StructField("name", _struct("first", "last")),
        T.StructField("gender", _S),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("country", _S),
                    T.StructField("state", _S),
                    T.StructField("city", _S),
                    T.StructField("street", _struct("number", "name")),
                    T.StructField("postcode", _S),
                    T.StructField("coordinates", _struct("latitude", "longitude")),
                    T.StructField("timezone", _struct("offset", "description")),
                ]
            ),
        ),
        T.StructField("email", _S),
        T.StructField("id", _struct("name", "value")),
        T.StructField("dob", _struct("date", "age")),
        T.StructField("registered", _struct("date")),
        T.StructField("phone", _S),
        T.StructField("picture", _struct("large")),
        T.StructField("nat", _S),
    ]
)


# How far a layer's load has read its source: the newest source load it
# considered, recorded after each load.
PROGRESS = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("through", T.StringType()),
        T.StructField("recorded", T.StringType()),
    ]
)

LAYER_TABLES = {
    "staging": STAGING,
    "bronze": BRONZE,
    "silver": SILVER,
    "gold": GOLD,
    "load_log": LOAD_LOG,
    "progress": PROGRESS,
}

# Names the layered tables carry in the load history.
STAGING_TABLE_NAME = "customer_details_json_stage"
DEFAULT_PIPE = "profiles_pipe"
TOPIC_NAME = "profiles"
LANDING_PREFIX = "customer_details/"
