"""Landing responses of the live API: paged scans and the links that records point to.

All requests run on executors.  A scan's first page is fetched and landed first; its page
count then tells which pages remain, and those are spread over tasks.  A first page that
never succeeds lands its errors, and the scan counts as incomplete: it is never taken for a
scan of one page.

Non-200 responses are landed too: 429 and 5xx are retried with growing pauses, any other
status ends that page.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.functions import jstr
from feedmerge.sinks.shipping import ship_packages
from feedmerge.sinks.writers import read_back
from feedmerge.sources.client import PAGE_SCHEMA, SCAN_BITS, Client
from feedmerge.sources.entities import ENTITIES
from feedmerge.sources.scans import read_pages

LINK_SCHEMA = "response_id bigint, source string, url string, page int, fetched_at timestamp, http_status int, body string"
EPOCH = _dt.datetime(2020, 1, 1, tzinfo=_dt.timezone.utc)


def page_count(body: str) -> int:
    """Announced number of pages; 1 for a body that doesn't say."""
    try:
        return int(json.loads(body)["meta"]["page-count"])
    except (ValueError, KeyError, TypeError):
        return 1


def scan_requests(plan: DataFrame, base_url: str, started: _dt.datetime, marks: DataFrame | None = None) -> DataFrame:
    """First request of each scan of ``plan`` (``source``, ``entity``).

    ``marks`` (``entity``, ``source``, ``_mark``) asks a fact scan only for what changed since.
    Scan ids grow from run to run, given that runs start at least a minute apart.
    """
    minute = int((started - EPOCH).total_seconds() // 60)
    known = {(r["entity"], r["source"]): r["_mark"] for r in marks.collect()} if marks is not None else {}
    rows = []
    for n, r in enumerate(plan.select("source", "entity").distinct().orderBy("source", "entity").collect()):
        if n >> SCAN_BITS:
            raise ValueError(f"more than {1 << SCAN_BITS} scans in one run")
        spec = ENTITIES[r["entity"]]
        params = {k: v for k, v in (("include", spec.include), ("sort", spec.sort), *spec.extra_params) if v}
        mark = known.get((r["entity"], r["source"]))
        if mark is not None:
            params["filter[updated-at][from]"] = mark.astimezone(_dt.timezone.utc).isoformat(timespec="milliseconds")
        rows.append((minute << SCAN_BITS | n, r["source"], r["entity"], f"{base_url.rstrip('/')}/{spec.endpoint}", params, spec.paged))
    schema = "scan_id bigint, source string, entity string, url string, params map<string,string>, paged boolean"
    return plan.sparkSession.createDataFrame(rows, schema)


def land_scans(plan: DataFrame, base_url: str, folder: str, client: Client = Client(), marks: DataFrame | None = None) -> DataFrame:
    """Fetch every scan of ``plan`` once, write the responses to ``folder`` and return them."""
    spark = plan.sparkSession
    scans = [r.asDict() | {"first": 1, "last": 1} for r in scan_requests(plan, base_url, _dt.datetime.now(_dt.timezone.utc), marks).collect()]
    read_pages(spark, scans, client).write.parquet(folder)
    pages = F.get_json_object("body", "$.meta.page-count").cast("int")
    counts = read_back(spark, folder, PAGE_SCHEMA).filter("http_status = 200").groupBy("scan_id").agg(F.max(pages).alias("pages"))
    last = {r["scan_id"]: r["pages"] or 1 for r in counts.collect()}  # one row for each scan
    rest = [s | {"first": 2, "last": last.get(s["scan_id"], 1)} for s in scans if s["paged"] and last.get(s["scan_id"], 1) > 1]
    if rest:
        read_pages(spark, rest, client).write.mode("append").parquet(folder)
    return read_back(spark, folder, PAGE_SCHEMA)


def land_links(links: DataFrame, folder: str, client: Client = Client()) -> DataFrame:
    """Fetch each distinct ``(source, url, paged)`` link once, write every response and return them.

    Activity links are read page by page, with the user of each activity; stage links once.
    ``response_id`` grows with time.
    """
    spark = links.sparkSession
    ship_packages(spark, *client.packages())

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, url, paged in batch[["source", "url", "paged"]].itertuples(index=False):
                page, count = 1, 1
                while page <= count:
                    for _, at, status, body in client.responses(url, {"include": "user"} if paged else {}, source, page if paged else None):
                        if status == 200 and paged:
                            count = page_count(body)
                        yield pd.DataFrame([(source, url, page if paged else None, at, status, body)], columns=[
                            "source", "url", "page", "fetched_at", "http_status", "body"])
                    page += 1

    fetched = links.select("source", "url", "paged").distinct().repartition("source", "url").mapInPandas(
        fetch, "source string, url string, page int, fetched_at timestamp, http_status int, body string")
    # Milliseconds above 22 bits of hash: later answers have greater ids.
    number = F.shiftleft(F.unix_millis("fetched_at"), 22).bitwiseOR(F.pmod(F.xxhash64("source", "url", "page"), F.lit(1 << 22)))
    fetched.select(number.alias("response_id"), "*").write.parquet(folder)
    return read_back(spark, folder, LINK_SCHEMA)


def related_links(api_records: DataFrame) -> DataFrame:
    """Stage links of applications that have one, and activity links of candidates."""
    stage = api_records.filter(F.col("entity") == "job_application").select(
        "source", jstr("rec", "relationships", "stage", "links", "related").alias("url"), F.lit(False).alias("paged")
    )
    acts = api_records.filter(F.col("entity") == "candidate").select(
        "source", jstr("rec", "relationships", "activities", "links", "related").alias("url"), F.lit(True).alias("paged")
    )
    return stage.unionByName(acts).filter(F.col("url").isNotNull())
