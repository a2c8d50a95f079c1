"""Edge values of the cleansing rules and JSON typing, on rows built here."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stratiform.functions import (
    age_from_text,
    blank_to_sentinel,
    cast_coordinate,
    compose_text,
    is_json_document,
    is_json_object,
    normalize_phone,
    null_to_sentinel,
    recode_gender,
    replace_domain,
    short_id,
    timestamp_to_minute,
)
from stratiform.plans import transforms


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_short_id_counts_characters(spark):
    assert one_column(spark, ["abcde123-0000", "abc", "Zoë-xyz", None], short_id) == ["abcde", "abc", "Zoë-x", None]


def test_recode_gender_exact_match_only(spark):
    values = ["male", "female", "MALE", "Female", " male", "", None]
    assert one_column(spark, values, recode_gender) == ["Male", "Female", "MALE", "Female", " male", "", None]


def test_cast_coordinate_is_64_bit_and_strict(spark):
    assert one_column(spark, ["-12.3456", "47.7503", None], cast_coordinate) == [-12.3456, 47.7503, None]
    with pytest.raises(PySparkException):
        one_column(spark, ["north"], cast_coordinate)


def test_replace_domain_is_literal_and_repeated(spark):
    values = ["example.com@example.com", "a@exampleXcom", "a@EXAMPLE.COM", "a@example.org", None]
    expected = ["yahoo.com@yahoo.com", "a@exampleXcom", "a@EXAMPLE.COM", "a@example.org", None]
    assert one_column(spark, values, replace_domain) == expected


def test_blank_and_null_sentinels(spark):
    assert one_column(spark, ["", " ", None, "TAX"], blank_to_sentinel) == ["NULL", " ", None, "TAX"]
    assert one_column(spark, ["", None], lambda c: blank_to_sentinel(c, None)) == [None, None]
    assert one_column(spark, [None, "V1"], null_to_sentinel) == [None, "V1"]


def test_timestamp_to_minute_keeps_wall_clock(spark):
    values = [
        "1975-03-09T07:05:59.999Z",
        "2001-02-03T23:45:59+05:30",
        "2021-03-14T02:30:00Z",
        None,
    ]
    expected = ["1975-03-09 07:05", "2001-02-03 23:45", "2021-03-14 02:30", None]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one_column(spark, values, timestamp_to_minute) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_timestamp_with_stray_spaces_fails(spark):
    with pytest.raises(PySparkException):
        one_column(spark, ["1975-03-09T07: 05: 59.999Z"], timestamp_to_minute)


def test_normalize_phone(spark):
    values = ["(555) 010-0199", "01-23-45-67-89", "+1 555 010 0199", "n/a", "٣٣٣", None]
    expected = ["+15550100199", "+10123456789", "15550100199", "", "", None]
    assert one_column(spark, values, normalize_phone) == expected


def test_age_from_text(spark):
    assert one_column(spark, ["44", "44.6", "-3.9", None], age_from_text) == [44, 44, -3, None]
    with pytest.raises(PySparkException):
        one_column(spark, ["forty"], age_from_text)
    assert one_column(spark, ["forty"], lambda c: age_from_text(c, strict=False)) == [None]


def test_compose_text_prints_missing_parts_as_none(spark):
    df = spark.createDataFrame([("A", None, "C"), (" a ", "", None)], "a string, b string, c string")
    assert [r[0] for r in df.select(compose_text("a", "b", "c")).collect()] == ["A, None, C", " a , , None"]


def test_json_validity(spark):
    # Made-up documents: valid, truncated, single-quoted, array, empty, repeated key.
    values = ['{"a": 1}', '{"a": 1', "{'a': 1}", "[1, 2]", "", '{"a": 1, "a": 2}', None]
    assert one_column(spark, values, is_json_document) == [True, False, False, True, False, False, False]
    assert one_column(spark, values, is_json_object) == [True, False, False, False, False, False, False]


def test_typing_reads_top_level_keys(spark):
    # Made-up staged documents with numbers for text, text for numbers and odd keys.
    docs = [
        '{"id": "x1", "post_code": 123, "age": "44", "latitude": "1.5"}',
        '{"ID": "x2", "age": 44.6, "id_value": null, "extra": {"k": 1}}',
        '{"id": "x3", "age": 30, "first_name": "Zoë", "last_name": "  padded  "}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "raw string")
    rows = transforms.type_staged(df).collect()
    assert [r["id"] for r in rows] == ["x1", None, "x3"]
    assert rows[0]["post_code"] == "123" and rows[0]["age"] == 44 and rows[0]["latitude"] == "1.5"
    assert rows[1]["age"] == 44 and rows[1]["id_value"] is None
    assert rows[2]["first_name"] == "Zoë" and rows[2]["last_name"] == "  padded  "
    preview = transforms.type_staged(df, first_name="key_id")
    assert preview.columns[0] == "key_id"


def test_numbers_and_times_in_other_forms_fail(spark):
    from stratiform.functions import cast_coordinate, timestamp_to_minute

    def fails(column):
        try:
            spark.range(1).select(column).collect()
        except PySparkException:
            return True
        return False

    assert all(fails(cast_coordinate(F.lit(text))) for text in ("0x1p3", "NaN", "Infinity", "1d", "", "1,5"))
    assert all(fails(timestamp_to_minute(F.lit(text))) for text in ("2024-1-5 3:4", "2024-01-05T3:04", "2024", "now", " 2024-01-05"))
    row = spark.range(1).select(
        cast_coordinate(F.lit("-1.5e1")), timestamp_to_minute(F.lit("2024-01-05T03:04:59.999Z")), timestamp_to_minute(F.lit("2024-01-05T23:04:05+05:30"))
    ).head()
    assert tuple(row) == (-15.0, "2024-01-05 03:04", "2024-01-05 23:04")
