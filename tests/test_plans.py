"""Plan checks: no Python evaluation in the transforms and no window over the data."""

import re

import pytest

from stratiform.plans import jobs
from tests.conftest import data_folder

READ_ONLY_JOBS = [
    "bronze_preview",
    "silver_cleanse",
    "silver_preview",
    "new_staged_rows",
    "new_bronze_rows",
    "new_silver_rows",
    "pending_count",
    "gold_preview",
    "assign_trackers",
    "first_load_gold",
    "flatten_profiles",
    "read_topic",
    "latest_per_username",
    "shared_usernames",
    "drain_run_summary",
    "ingest_status",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation_and_no_global_window(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_folder("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for window in re.findall(r"Window \[(.*)", plan):
        # The only window sums per-partition row counts (one row per partition).
        assert "__rows" in window, window


def test_scans_read_only_needed_columns(spark):
    plan = jobs.short_ids(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string>" in plan or "struct<id:string>" in plan
