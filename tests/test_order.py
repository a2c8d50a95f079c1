"""Jobs whose order is part of the result return rows in that order."""

import pytest

from stratiform.plans import jobs
from tests.conftest import data_folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gold_in_tracker_order(spark, folder):
    rows = jobs.sort_gold_by_tracker(spark, data_folder(folder)).collect()
    trackers = [r["customer_tracker"] for r in rows]
    assert trackers == sorted(trackers) and len(rows) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_newest_first(spark, folder):
    rows = jobs.loads_newest_first(spark, data_folder(folder)).collect()
    keys = [(r["last_load_time"], r["file_name"]) for r in rows]
    for (t1, f1), (t2, f2) in zip(keys, keys[1:]):
        assert t1 > t2 or (t1 == t2 and (f1 or "") <= (f2 or ""))


def test_export_positions_follow_trackers(spark):
    rows = jobs.export_gold_csv(spark, data_folder("odd")).orderBy("position").collect()
    trackers = [int(r["customer_tracker"]) for r in rows]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert trackers == sorted(trackers)
