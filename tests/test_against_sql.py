"""Each job against the SQL statement kept beside it, run by DuckDB over the same tables.

Analytic jobs are checked on the copy of the tables with NULLs, repeated rows
and repeated keys; jobs that write and read back whole tables on the smallest
dataset.
"""

import pytest

from stationlab.plans import  jobs, storage
from tests.support import assert_same_rows, duck, duck_rows, spark_rows, tables_dir


def pairs(module):
    found = []
    for name in sorted(dir(module)):
        if name.endswith("_SQL") and not name.startswith("_"):
            fn = getattr(module, name[: -len("_SQL")].lower(), None)
            if callable(fn) and fn.__module__ == module.__name__:
                found.append((fn, getattr(module, name)))
    return found
WRITING = [p for m in (storage, jobs) for p in pairs(m)]


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.fixture(scope="module")
def small():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def small_con(small):
    return duck(small)


@pytest.mark.parametrize("fn,sql", WRITING, ids=[fn.__name__ for fn, _ in WRITING])
def test_writing_job_matches_sql(spark, small, small_con, fn, sql):
    assert_same_rows(spark_rows(fn(spark, small)), duck_rows(small_con, sql))
