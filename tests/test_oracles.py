"""Jobs against their result SQL (DuckDB over the same tables)."""

import datetime as dt
import glob
import importlib
import os
from collections import Counter

import duckdb
import pytest

from feedmerge.plans.oracles import oracle_queries

MODULES = ["scan", "normalize", "facts", "related", "reports", "sync", "hiring", "people", "changes", "streams"]


def job(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(f"feedmerge.plans.{m}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_result_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    try:
        fn = job(name)
    except LookupError:
        pytest.skip(f"no job named {name}")
    got = Counter(tuple(_norm(x) for x in r) for r in fn(spark, data_dir).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in duck(data_dir, oracle_queries()[name]))
    assert got == want
