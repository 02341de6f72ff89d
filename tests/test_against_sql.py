"""Every job that has a SQL statement of its result must match it exactly.

The SQL lives beside the jobs (``sensorflow/plans/sql``) and runs in DuckDB
over the same Parquet inputs; the job runs on Spark.
"""

from __future__ import annotations

import pytest

from sensorflow.plans import jobs
from sensorflow.plans.sql import statements
from tests.compare import diff

SQL = statements()


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, SQL[name], folder)
    assert problem is None, problem
