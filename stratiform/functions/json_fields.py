"""Reading and writing profile JSON with declared schemas.

Documents are parsed once per row with ``from_json`` against a declared
struct, which is case-sensitive on keys, keeps the last of repeated keys and
prints a JSON number given for a text field as its text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.functions.cleanse import strict_cast


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Strict JSON: Spark's reader would otherwise accept single-quoted names and values.
STRICT_JSON = {"allowSingleQuotes": "false"}


def json_struct(text, schema=schemas.FLAT_TEXT) -> Column:
    """Parse JSON text into ``schema``; invalid JSON gives NULL fields."""
    return F.from_json(_col(text), schema, STRICT_JSON)


def is_json_document(text) -> Column:
    """True when the text is one well-formed JSON document (strict syntax), else false.

    Documents that repeat a key are rejected too, as is text after the document:
    Spark's parser stops there, but not inside brackets. Either kind of bracket
    alone could be closed by the text itself.
    """
    t = _col(text)
    listed = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"document":'), t, F.lit("}")))
    one = F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.coalesce(one & named.isNotNull(), F.lit(False))


def is_json_object(text) -> Column:
    """True when the text is one well-formed JSON object, else false (never NULL)."""
    t = _col(text)
    return is_json_document(t) & F.coalesce(F.rlike(t, F.lit(r"^[ \t\r\n]*\{")), F.lit(False))


def age_from_text(c, strict: bool = True) -> Column:
    """An integer age from text: digits as they are, a fraction truncated toward zero.

    Other text fails the job when ``strict``, else gives NULL.
    """
    c = _col(c)
    whole = c.try_cast("bigint")
    truncated = c.try_cast("decimal(38,9)").cast("bigint")
    lenient = F.coalesce(whole, truncated)
    if not strict:
        return lenient
    return F.when(c.isNotNull() & lenient.isNull(), strict_cast(c, "bigint", "age")).otherwise(
        lenient
    )


def flat_profile_columns(parsed: Column, strict_age: bool = True, first_name: str = "id"):
    """The 20 bronze columns from a parsed flat-text struct, in table order."""
    cols = []
    for name, _ in schemas.PROFILE_FIELDS:
        field = parsed.getField(name)
        if name == "age":
            cols.append(age_from_text(field, strict=strict_age).alias("age"))
        else:
            cols.append(field.alias(first_name if name == "id" else name))
    return cols


def compose_text(*parts, sep: str = ", ") -> Column:
    """Join parts with ``sep``, printing a missing part as 'None'."""
    return F.concat_ws(sep, *[F.coalesce(_col(p), F.lit("None")) for p in parts])


def profile_json(columns=None) -> Column:
    """A flat profile as JSON text with every key present (NULL as JSON null)."""
    columns = columns or schemas.PROFILE_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
