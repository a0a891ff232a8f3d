"""Approximate and chunked jobs against exact answers computed by DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from feedmerge.plans import reports


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con.execute(sql).fetchall()


APPS = """
WITH recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos, unnest(json_extract(body, '$.data[*]')) AS r
  FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = '{entity}' AND json_type(body, '$.data') = 'ARRAY'
)
SELECT * FROM (
  SELECT source, r ->> 'id' AS id, r AS rec,
         row_number() OVER (PARTITION BY source, r ->> 'id'
                            ORDER BY timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                     page_id DESC, pos DESC) AS rn
  FROM recs) z WHERE rn = 1
"""


def test_distinct_people_within_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact_sql = f"""
    WITH apps AS ({APPS.format(entity='job_application')}), cands AS ({APPS.format(entity='candidate')})
    SELECT a.source, strftime(timezone('UTC', try_cast(a.rec -> 'attributes' ->> 'created-at' AS TIMESTAMPTZ)), '%Y-%m') AS month,
           count(DISTINCT nullif(lower(regexp_replace(c.rec -> 'attributes' ->> 'email', '^\\s+|\\s+$', '', 'g')), '')) AS people
    FROM apps a JOIN cands c ON c.source = a.source AND c.id = (a.rec -> 'relationships' -> 'candidate' -> 'data' ->> 'id')
    WHERE nullif(lower(regexp_replace(c.rec -> 'attributes' ->> 'email', '^\\s+|\\s+$', '', 'g')), '') IS NOT NULL
      AND try_cast(a.rec -> 'attributes' ->> 'created-at' AS TIMESTAMPTZ) IS NOT NULL
    GROUP BY 1, 2
    """
    exact = {(s, m): n for s, m, n in _duck(data_dir, exact_sql)}
    got = {(r["source"], r["month"]): r["people"] for r in reports.approx_distinct_candidates(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2)


def test_days_to_hire_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    days = {}
    for r in reports.hires(reports.landing(spark, data_dir)).select("source", "days").collect():
        days.setdefault(r["source"], []).append(r["days"])
    for r in reports.approx_days_to_hire_quantiles(spark, data_dir).collect():
        values = sorted(days[r["source"]])
        n = len(values)
        assert r["hires"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            exact_rank = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = values[max(exact_rank - slack, 1) - 1], values[min(exact_rank + slack, n) - 1]
            assert lo <= got <= hi
