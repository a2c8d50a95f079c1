"""Pure DataFrame transforms from staging to bronze, silver and gold.

Nothing here reads or writes storage, so batch jobs, previews and streaming
micro-batches all share these definitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.functions import (
    blank_to_sentinel,
    cast_coordinate,
    flat_profile_columns,
    json_struct,
    normalize_phone,
    null_to_sentinel,
    recode_gender,
    replace_domain,
    short_id,
    timestamp_to_minute,
)
from stratiform.operators import not_in, number_rows, present_in, total_order


_ID_ONLY = T.StructType([T.StructField("id", T.StringType())])


def staged_key(raw="raw"):
    """The top-level JSON ``id`` of a staged document as text (case-sensitive).

    Only the ``id`` field is materialized; the rest of the document is skipped.
    """
    return json_struct(raw, _ID_ONLY).getField("id")


def type_staged(staged: DataFrame, raw: str = "raw", first_name: str = "id", keep=()) -> DataFrame:
    """Type staged JSON documents into the 20 bronze columns, one row per document.

    Each column reads the top-level key of its name; JSON numbers for text
    columns keep their text; ``age`` is an integer (a fraction is truncated,
    other text fails the job). The first column can be named ``key_id`` as in
    the preview form. Columns named in ``keep`` follow unchanged.
    """
    parsed = json_struct(raw)
    return staged.select(*flat_profile_columns(parsed, first_name=first_name), *keep)


def cleanse(
    bronze: DataFrame, id_name_sentinel: str | None = "NULL", phone_name: str = "phone", keep=()
) -> DataFrame:
    """Apply the silver rules to every bronze row, keeping row count and order of columns.

    ``id_name_sentinel=None`` gives the preview's real NULL for an empty
    ``id_name``; ``phone_name='phone_number'`` names the phone as the preview does.
    Columns named in ``keep`` follow unchanged.
    """
    c = F.col
    cols = {
        "id": short_id(c("id")),
        "first_name": c("first_name"),
        "last_name": c("last_name"),
        "gender": recode_gender(c("gender")),
        "country": c("country"),
        "address": c("address"),
        "post_code": c("post_code"),
        "latitude": cast_coordinate(c("latitude"), "latitude"),
        "longitude": cast_coordinate(c("longitude"), "longitude"),
        "timezone": c("timezone"),
        "email": replace_domain(c("email")),
        "username": c("username"),
        "id_name": blank_to_sentinel(c("id_name"), id_name_sentinel),
        "id_value": null_to_sentinel(c("id_value")),
        "dob": timestamp_to_minute(c("dob"), "dob"),
        "age": c("age"),
        "registered_date": timestamp_to_minute(c("registered_date"), "registered_date"),
        "phone": normalize_phone(c("phone")),
        "picture": c("picture"),
        "nationality": c("nationality"),
    }
    return bronze.select(
        *[cols[n].alias(phone_name if n == "phone" else n) for n in schemas.PROFILE_COLUMNS], *keep
    )


def gold_order() -> list:
    """Tracker order: id ascending, ties by the other columns in table order, NULLs last."""
    return total_order(schemas.PROFILE_COLUMNS)


def new_staged_rows(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Staged rows whose JSON id is not in bronze (SQL NOT IN semantics)."""
    return not_in(staged, staged_key(), bronze, "id")


def new_bronze_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows whose short id is not in silver (SQL NOT IN semantics)."""
    return not_in(bronze, short_id(F.col("id")), silver, "id")


def skipped_bronze_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows whose short id is already a (non-null) silver id."""
    return present_in(bronze, short_id(F.col("id")), silver, "id")


def new_silver_rows(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver rows whose id is not in gold (SQL NOT IN semantics)."""
    return not_in(silver, F.col("id"), gold, "id")


def number_for_gold(rows: DataFrame, start: DataFrame | int = 0) -> DataFrame:
    """Gold rows: trackers start + 1 .. start + n in tracker order, then the silver columns."""
    return number_rows(rows.select(*schemas.PROFILE_COLUMNS), gold_order(), schemas.TRACKER, start)
