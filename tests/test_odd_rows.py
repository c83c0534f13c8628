"""The reference-SQL comparison again, on the small tables holding nulls,
repeated rows and repeated keys, where tie-breaking and null handling show."""

from __future__ import annotations

import os

import pytest

from tests.oracle import DuckOracle, assert_same
from tests.test_oracle_sql import _pairs


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


@pytest.fixture(scope="module")
def odd_oracle(odd) -> DuckOracle:
    return DuckOracle(odd)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, odd_oracle, job, sql):
    assert_same(job(spark, odd), odd_oracle, sql)
