"""Column functions: cleansing rules and JSON field extraction.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from stratiform.functions.cleanse import (
    blank_to_sentinel,
    cast_coordinate,
    cast_or_null,
    normalize_phone,
    null_to_sentinel,
    recode_gender,
    replace_domain,
    short_id,
    strict_cast,
    timestamp_to_minute,
)
from stratiform.functions.json_fields import (
    age_from_text,
    compose_text,
    flat_profile_columns,
    is_json_document,
    is_json_object,
    json_struct,
    profile_json,
)

__all__ = [
    "age_from_text",
    "blank_to_sentinel",
    "cast_coordinate",
    "cast_or_null",
    "compose_text",
    "flat_profile_columns",
    "is_json_document",
    "is_json_object",
    "json_struct",
    "normalize_phone",
    "null_to_sentinel",
    "profile_json",
    "recode_gender",
    "replace_domain",
    "short_id",
    "strict_cast",
    "timestamp_to_minute",
]
