"""The silver cleansing rules as Column expressions.

Every rule maps NULL to NULL. Casts that must fail on bad input fail the same
way whatever the session's ANSI setting, by raising explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_ID_LENGTH = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Decimal numbers, and ISO-8601 dates with or without a time and an offset. Spark's casts take more than these.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
ISO_8601 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"


def cast_or_null(c, data_type: str, form: str | None = None) -> Column:
    """``c`` as ``data_type``; NULL for text that does not convert or lacks the pattern ``form``."""
    c = _col(c)
    converted = c.try_cast(data_type)
    return F.when(F.rlike(c.cast("string"), F.lit(form)), converted) if form else converted


def strict_cast(c, data_type: str, what: str, form: str | None = None) -> Column:
    """Cast ``c`` to ``data_type``; non-null text that does not convert fails the job.

    So does text without the pattern ``form``, though Spark would convert it.
    """
    c = _col(c)
    converted = cast_or_null(c, data_type, form)
    return F.when(
        c.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what} from "), F.to_json(F.array(c)))),
    ).otherwise(converted)


def short_id(c, length: int = SHORT_ID_LENGTH) -> Column:
    """First ``length`` characters (not bytes); shorter values stay whole."""
    return F.substring(_col(c), 1, length)


def recode_gender(c) -> Column:
    """Exactly 'male' -> 'Male' and 'female' -> 'Female'; anything else unchanged."""
    c = _col(c)
    return F.when(c == "male", F.lit("Male")).when(c == "female", F.lit("Female")).otherwise(c)


def cast_coordinate(c, what: str = "coordinate") -> Column:
    """Decimal text to the nearest 64-bit double; text that is not a number fails."""
    return strict_cast(c, "double", what, DECIMAL)


def replace_domain(c, old: str = "example.com", new: str = "yahoo.com") -> Column:
    """Replace every literal occurrence of ``old`` (not a pattern; case matters)."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def blank_to_sentinel(c, sentinel: str | None = "NULL") -> Column:
    """Exactly '' becomes ``sentinel`` (the text 'NULL' by default, or a real NULL)."""
    c = _col(c)
    replacement = F.lit(None).cast("string") if sentinel is None else F.lit(sentinel)
    return F.when(c == "", replacement).otherwise(c)


def null_to_sentinel(c, sentinel: str | None = None) -> Column:
    """A missing value stays NULL unless a sentinel is asked for.

    The load compares the value with NULL using '=', which is never true, so by
    default the value passes through unchanged.
    """
    c = _col(c)
    return c if sentinel is None else F.coalesce(c, F.lit(sentinel))


def timestamp_to_minute(c, what: str = "timestamp") -> Column:
    """ISO-8601 text printed as 'yyyy-MM-dd HH:mm' on its own wall clock.

    A cast to TIMESTAMP_NTZ keeps the written date and time and ignores a
    trailing 'Z' or numeric offset, so neither the session zone nor a
    daylight-saving gap can move the value. Seconds and fractions are dropped,
    not rounded. Text that is not ISO-8601 fails the job.
    """
    wall_clock = strict_cast(c, "timestamp_ntz", what, ISO_8601)
    return F.substring(wall_clock.cast("string"), 1, 16)


def normalize_phone(c) -> Column:
    """Keep ASCII digits only; prefix '+1' when exactly ten remain."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(digits) == 10, F.concat(F.lit("+1"), digits)).otherwise(digits)
