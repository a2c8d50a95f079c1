"""The gzip CSV export and its plain-CSV form, on gold rows built here."""

import os
from contextlib import contextmanager

import pytest

from stratiform import schemas
from stratiform.sources import export


def gold_rows(spark, n=60):
    # Made-up gold rows with the awkward values the dialect must survive.
    awkward = ["a, b", 'say "hi"', "Zoë", "  padded  ", "", "NULL", None, "line\nbreak"]
    rows = []
    for i in range(n):
        text = awkward[i % len(awkward)]
        rows.append((
            (n - i) * 3, f"{i:05d}", text, "Lee", "Male", "Norway, Oslo, Oslo", text, "0150",
            -12.3456 + i, 1e-4 * i, "+1:00, Oslo", "a@yahoo.com", f"user{i}", "NULL", None,
            "1980-10-20 20:40", 44, "2014-04-23 18:22", "+15550100199", "https://x/1.jpg", "NO",
        ))
    return spark.createDataFrame(rows, schemas.GOLD).repartition(5)


@contextmanager
def several_parts(spark):
    """Keep small test exports in several parts (adaptive execution would merge them)."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def test_export_reads_back_in_tracker_order_with_values_intact(spark, scratch):
    gold = gold_rows(spark)
    path = os.path.join(scratch, "export")
    with several_parts(spark):
        folder = export.export_csv(gold, path)
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) > 1 and all(p.endswith(".csv.gz") for p in parts)
    back = export.read_export(spark, path).orderBy("position").collect()
    expected = sorted(gold.collect(), key=lambda r: r["customer_tracker"])
    assert [r["position"] for r in back] == list(range(1, len(expected) + 1))
    for got, want in zip(back, expected):
        assert int(got["customer_tracker"]) == want["customer_tracker"]
        assert got["first_name"] == want["first_name"]
        assert got["address"] == want["address"]
        assert float(got["longitude"]) == want["longitude"]
        assert got["id_value"] is None and got["id_name"] == "NULL"


def test_second_export_replaces_the_first_without_deleting_it(spark, scratch):
    path = os.path.join(scratch, "export")
    first = export.export_csv(gold_rows(spark, 60), path)
    export.export_csv(gold_rows(spark, 10), path)
    assert export.read_export(spark, path).count() == 10
    assert os.path.isdir(first)


def test_decompress_writes_one_header_and_keeps_order(spark, scratch):
    path, plain = os.path.join(scratch, "export"), os.path.join(scratch, "plain")
    with several_parts(spark):
        export.export_csv(gold_rows(spark), path)
        folder = export.decompress_export(spark, path, plain)
    files = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    text = "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in files)
    assert text.startswith(",".join(schemas.GOLD.names) + "\n")
    assert text.count("customer_tracker") == 1
    back = export.read_plain(spark, plain).orderBy("position").collect()
    trackers = [int(r["customer_tracker"]) for r in back]
    assert trackers == sorted(trackers) and len(trackers) == 60


def test_missing_export_fails(spark, scratch):
    with pytest.raises(export.ExportMissingError):
        export.decompress_export(spark, os.path.join(scratch, "nothing"), os.path.join(scratch, "plain"))
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(export.ExportMissingError):
        export.read_export(spark, os.path.join(scratch, "empty"))
