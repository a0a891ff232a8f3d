"""Live extraction against hand-written responses (made up for the test)."""

import datetime as dt
import json
import re

import pytest
from feed import write_feed

from feedmerge.plans.common import landing
from feedmerge.plans.live import live_sync
from feedmerge.plans.sync import LOADS, sync_run
from feedmerge.sources.api import land_links, land_scans, scan_requests
from feedmerge.sources.client import Client
from feedmerge.sources.scans import read_pages


@pytest.fixture
def client(tmp_path):
    return Client("scripted_api:answers", str(tmp_path), max_retries=2, backoff=0.0)


def test_a_first_page_that_fails_once_does_not_shorten_the_scan(spark, tmp_path, client):
    plan = spark.createDataFrame([("s1", "job"), ("s1", "candidate")], "source string, entity string")
    rows = land_scans(plan, "http://api", f"{tmp_path}/pages", client).collect()
    jobs = sorted((r["page"], r["http_status"]) for r in rows if r["entity"] == "job")
    assert jobs == [(1, 200), (1, 503), (2, 200), (3, 200)]
    assert [r["http_status"] for r in rows if r["entity"] == "candidate"] == [500] * 3  # a failed scan, not one page
    assert len({r["page_id"] for r in rows}) == len(rows)
    assert len(open(f"{tmp_path}/asked").readlines()) == len(rows)  # landed once, however often it is read


def test_pages_are_read_in_ranges(spark, tmp_path, client):
    scan = {"scan_id": 7, "source": "s1", "entity": "job", "url": "http://api/jobs", "params": {}, "paged": True, "first": 2, "last": 8}
    pages = read_pages(spark, [scan], client, pages_per_partition=3)
    pages.write.parquet(f"{tmp_path}/pages")
    rows = spark.read.parquet(f"{tmp_path}/pages").collect()
    assert pages.rdd.getNumPartitions() == 3
    assert sorted(r["page"] for r in rows) == list(range(2, 9)) and {r["scan_id"] for r in rows} == {7}
    assert len(open(f"{tmp_path}/asked").readlines()) == 7


def test_ids_grow_from_run_to_run_and_marks_are_sent(spark):
    plan = spark.createDataFrame([("s1", "job"), ("s2", "job")], "source string, entity string")
    marks = spark.createDataFrame([("job", "s1", dt.datetime(2024, 5, 1, 8))], "entity string, source string, _mark timestamp")
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    first, later = (scan_requests(plan, "http://api", t, marks).collect() for t in (at, at + dt.timedelta(minutes=1)))
    assert max(r["scan_id"] for r in first) < min(r["scan_id"] for r in later)
    bounds = {r["source"]: r["params"].get("filter[updated-at][from]") for r in first}
    assert re.match(r"2024-05-01T\d\d:00:00.000\+00:00", bounds["s1"]) and bounds["s2"] is None


def test_activity_links_ask_for_users_and_every_page(spark, tmp_path, client):
    links = spark.createDataFrame([("s1", "http://api/c/1/activities", True)] * 2 + [("s1", "http://api/a/1/stage", False)], "source string, url string, paged boolean")
    rows = land_links(links, f"{tmp_path}/links", client).collect()
    assert sorted((r["url"][-5:], r["page"]) for r in rows if r["page"]) == [("ities", 1), ("ities", 2)] and len(rows) == 3
    asked = [json.loads(line) for line in open(f"{tmp_path}/asked")]
    assert all(p.get("include") == ("user" if "activities" in u else None) for u, p in asked)


def test_live_sync_lands_merges_and_names_what_waits(spark, tmp_path, client):
    feed = write_feed(spark, tmp_path / "feed")
    run = sync_run(landing(spark, feed), "test-live", LOADS["FULL"])
    got = {r["entity"]: r["inserted"] for r in live_sync(run, "http://api", client).collect()}
    assert (got["job"], got["job_application"], got["stages"], got["candidate"]) == (3, 1, 1, 0)
    [log] = spark.read.parquet(run.log).collect()
    assert log["log_type"] == "ERROR" and "candidate of s1" in log["log_message"] and "job of" not in log["log_message"]
