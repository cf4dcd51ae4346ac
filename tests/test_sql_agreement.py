"""Every job that has a ``<JOB>_SQL`` constant beside it must agree with DuckDB on that SQL.

Runs on the sf0.01 tables and on the small table copy with NULLs, repeats and repeated keys.
"""

import importlib
import os

import pytest

from tests.oracle import assert_same_rows, duck

MODULES = ["telemetry", "members", "bugs", "links", "video", "modelling", "ingest", "documents", "orders"]


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"tablelens.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if fn is not None and getattr(mod, name):
                    yield pytest.param(mod, fn.__name__, getattr(mod, name), id=f"{m}.{fn.__name__}")


@pytest.mark.parametrize("mod,job,sql", list(_pairs()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, mod, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = duck(path).execute(sql).df()
    assert_same_rows(getattr(mod, job)(spark, path), expected)
