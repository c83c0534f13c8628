"""Every job that has a reference SQL constant (``<JOB>_SQL`` beside it) returns the
same rows as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import strata.plans
from tests.oracle import assert_same


def _pairs():
    out = []
    for info in pkgutil.iter_modules(strata.plans.__path__):
        mod = importlib.import_module(f"strata.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, sf, oracle, job, sql):
    assert_same(job(spark, sf), oracle, sql)
