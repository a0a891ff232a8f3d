"""A small made-up feed: landed pages, tenants and warehouse tables written as Parquet."""

import datetime as dt
import json

PAGE = "page_id bigint, scan_id bigint, source string, entity string, page int, fetched_at timestamp, http_status int, body string"
LINK = "response_id bigint, source string, url string, page int, fetched_at timestamp, http_status int, body string"
NOON = dt.datetime(2024, 6, 1, 12)
TABLES = {"job": "current_jobs", "job_application": "current_applications", "candidate": "current_candidates", "activities": "current_activities"}


def record(id, at="2024-05-01T10:00:00.000+02:00", **attributes):
    return {"id": id, "type": "t", "attributes": {"updated-at": at, **attributes}}


def body(records, pages=1):
    return json.dumps({"data": records, "meta": {"page-count": pages, "record-count": len(records)}})


def page(number, source, entity, text, page=1, scan=None, status=200):
    return (number, scan or number, source, entity, page, NOON + dt.timedelta(minutes=number), status, text)


def write_feed(spark, folder, pages=(), next_pages=(), sources=("s1",), **targets):
    """``targets``: rows per entity as dicts of text columns; ``id`` and ``source`` at least."""
    folder = str(folder)
    tables = {
        "tenants": ([(s, f"Land of {s}", "Y", i) for i, s in enumerate(sources)], "source string, country string, isactive string, sort int"),
        "api_pages": (list(pages), PAGE), "next_pages": (list(next_pages), PAGE), "link_pages": ([], LINK), "next_links": ([], LINK),
    }
    for entity, table in TABLES.items():
        columns = ["id", "source", "candidate_id" if entity == "activities" else "attributes_updated_at", "country", "creation_dtm"]
        rows = targets.get(entity, [])
        columns += sorted({c for r in rows for c in r} - set(columns))
        tables[table] = ([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
