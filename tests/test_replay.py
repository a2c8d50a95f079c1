"""The set-based day replay equals running the gated load after every day."""

import datetime as dt
import json

import pytest

from stratiform import schemas
from stratiform.plans import loads, replay
from stratiform.plans.layers import LayerStore
from tests.conftest import data_folder

LAYER_SOURCES = {"bronze": "bronze_details", "silver": "silver_details", "gold": "gold_details"}


def stores(spark, scratch, folder):
    made = []
    for name in ("loop", "replay"):
        store = LayerStore(spark, f"{scratch}/{name}").create()
        if folder:
            for table, source in LAYER_SOURCES.items():
                store.restore(table, spark.read.parquet(f"{folder}/{source}.parquet"))
        made.append(store)
    return made


def assert_same_tables(a, b):
    for table in ("bronze", "silver", "gold"):
        x, y = a.scan(table), b.scan(table)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, table


def run_both(spark, scratch, history, folder=None):
    loop, replayed = stores(spark, scratch, folder)
    stepwise = sorted(loads.daily_runs(loop, history))
    at_once = sorted(tuple(r) for r in replay.replay_days(replayed, history).collect())
    assert at_once == stepwise
    assert_same_tables(loop, replayed)
    return at_once


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_matches_loop_on_given_tables(spark, scratch, name):
    folder = data_folder(name)
    history = spark.read.parquet(f"{folder}/staged_docs.parquet")
    run_both(spark, scratch, history, folder)


def staged(spark, rows):
    # Made-up staged documents: (id, day of March 2024).
    data = [
        (json.dumps({"id": i, "dob": "1980-01-01T00:00:00Z", "registered_date": "2000-01-01T00:00:00Z"}),
         "f.json", dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc))
        for i, day in rows
    ]
    return spark.createDataFrame(data, schemas.STAGING)


def test_replay_from_empty_layers_with_repeats_and_collisions(spark, scratch):
    history = staged(spark, [("bbbbb1", 1), ("aaaaa1", 1), ("aaaaa1", 1), ("bbbbb1", 2),
                             ("bbbbb2", 3), ("000001", 3), (None, 4), ("ccccc1", 4), ("aaaaa1", 5)])
    counts = run_both(spark, scratch, history)
    by_day = {(d.day, layer): n for d, layer, n in counts}
    assert by_day[(1, "gold")] == 3 and by_day[(3, "silver")] == 1 and by_day[(5, "bronze")] == 0


def test_replay_with_null_id_on_the_first_day(spark, scratch):
    history = staged(spark, [(None, 1), ("aaaaa1", 1), ("bbbbb1", 2)])
    counts = run_both(spark, scratch, history)
    assert [n for d, layer, n in counts if d.day == 2] == [0, 0, 0]
