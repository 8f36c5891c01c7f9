"""Every job that has a DuckDB statement of its result must agree with it.

Run over the smallest feeds and over the folder of odd rows (nulls,
repeated lines, repeated keys).
"""

import os

import pytest

from claimflow import jobs
from claimflow.plans.reference_sql import available, reference_sql

from compare import diff


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    problems = diff(getattr(jobs, name)(spark, root), reference_sql(name), root)
    assert not problems, "\n".join(problems)
