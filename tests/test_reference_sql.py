"""Every job that has reference SQL gives the same rows as DuckDB running it."""

import pytest

from stratiform.plans import jobs
from stratiform.plans.sql import reference_sql
from tests.conftest import compare_with_sql, data_folder

JOB_FOR = {"recode_gender": jobs.recoded_genders}
SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, scratch, name, folder):
    job = JOB_FOR.get(name) or getattr(jobs, name)
    path = data_folder(folder)
    missing, extra, got, expected = compare_with_sql(job(spark, path), SQL[name], path, scratch)
    assert (missing, extra) == (0, 0), f"{name}: {got} rows vs {expected}"
