"""Every job with a DuckDB statement of its result returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir
from windrose import jobs
from windrose.oracles import oracle_sql

# Queries whose job function lives in the library; staged queries are checked elsewhere.
CASES = sorted((k, v) for k, v in oracle_sql().items() if hasattr(jobs, k))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(spark, folder, name, sql):
    path = data_dir(folder)
    got = getattr(jobs, name)(spark, path)
    assert_same_rows(got, duckdb_result(sql, path))
