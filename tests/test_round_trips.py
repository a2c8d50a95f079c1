"""Jobs without reference SQL, checked by exact round trips and brute force in Python."""

import json
import math

import pandas as pd
import pytest

from stratiform import schemas
from stratiform.plans import jobs
from tests.conftest import data_folder

FOLDERS = ["sf0.001", "odd"]


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_roundtrip_decodes_exactly(spark, folder):
    path = data_folder(folder)
    flat = rows_by(jobs.flatten_profiles(spark, path), "request_id")
    trip = jobs.json_roundtrip(spark, path).collect()
    assert len(trip) == len(flat)
    for row in trip:
        encoded = json.loads(bytes(row["encoded"]).decode("utf-8"))
        assert set(encoded) == set(schemas.PROFILE_COLUMNS)
        decoded = {c: row[c] for c in schemas.PROFILE_COLUMNS}
        want = {c: flat[row["request_id"]][c] for c in schemas.PROFILE_COLUMNS}
        assert decoded == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_values_are_the_flat_profiles(spark, folder):
    path = data_folder(folder)
    flat = rows_by(jobs.flatten_profiles(spark, path), "request_id")
    published = jobs.produce_profiles(spark, path).collect()
    assert sorted(r["request_id"] for r in published) == sorted(flat)
    for row in published:
        value = json.loads(row["value"])
        assert value == {c: flat[row["request_id"]][c] for c in schemas.PROFILE_COLUMNS}


def brute_force_is_json(text):
    try:
        json.loads(text, object_pairs_hook=_reject_repeated_keys)
        return True
    except (ValueError, TypeError):
        return False


def _reject_repeated_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_history_counts_match_brute_force(spark, folder):
    path = data_folder(folder)
    landed = pd.read_parquet(f"{path}/landed_objects.parquet")
    want = {p: (1 if brute_force_is_json(c) else 0) for p, c in zip(landed.path, landed.content)}
    got = {r["file_name"]: (r["row_count"], r["error_count"], r["status"]) for r in jobs.load_history(spark, path).collect()}
    assert set(got) == set(want)
    for name, ok in want.items():
        assert got[name] == (ok, 1 - ok, "LOADED" if ok else "LOAD_FAILED")


def gold_as_text(path):
    gold = pd.read_parquet(f"{path}/gold_details.parquet").sort_values("customer_tracker")
    return gold


@pytest.mark.parametrize("job", ["export_gold_csv", "decompress_export"])
@pytest.mark.parametrize("folder", FOLDERS)
def test_export_round_trip_is_exact(spark, folder, job):
    path = data_folder(folder)
    gold = gold_as_text(path)
    back = sorted(getattr(jobs, job)(spark, path).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in back] == list(range(1, len(gold) + 1))
    for row, (_, want) in zip(back, gold.iterrows()):
        assert int(row["customer_tracker"]) == want["customer_tracker"]
        for column in schemas.GOLD.names[1:]:
            value, expected = row[column], want[column]
            if expected is None or (isinstance(expected, float) and math.isnan(expected)):
                assert value is None, column
            elif column in ("latitude", "longitude"):
                assert float(value) == expected, column
            elif column == "age":
                assert int(value) == expected, column
            else:
                assert value == expected, column
