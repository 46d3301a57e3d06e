"""Check each job that has a reference SQL query against that query, using edge-case data."""

import pytest

from foldwise.cli import get_jobs
from foldwise.plans import get_result_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {name: job for name, job in get_jobs().items() if get_result_sql(job)}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, odd_data, name):
    assert_matches_sql(spark, JOBS_WITH_SQL[name], odd_data)
