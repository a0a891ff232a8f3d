"""A stand-in for the remote API with a few hand-written responses (made up for the tests).

It stands alone, because executors import it by itself.
"""

import json


def record(id):
    return {"id": id, "type": "t", "attributes": {"updated-at": "2024-05-01T10:00:00.000+02:00"}}


def body(records, pages=1):
    return json.dumps({"data": records, "meta": {"page-count": pages}})


def answers(url, params, source, folder):
    """Three pages of jobs whose first request fails once; candidates fail for good; one candidate link."""
    page = int(params.get("page[number]", 1))
    with open(f"{folder}/asked", "a+") as log:
        log.write(json.dumps([url, params]) + "\n")
        log.seek(0)
        times = sum(json.loads(line)[0] == url and json.loads(line)[1].get("page[number]", 1) == page for line in log)
    if url.endswith("/jobs"):
        return (503, "busy") if page == 1 and times == 1 else (200, body([record(str(page))], pages=3))
    if url.endswith("/candidates"):
        return 500, "down"
    if url.endswith("/stage"):
        return 200, '{"data": {"id": "s9", "attributes": {"name": "Offer", "stage-type": "offer"}}}'
    if url.endswith("/activities"):
        return 200, body([{"id": str(page), "attributes": {"code": "stage"}}], pages=2)
    if url.endswith("/job-applications"):
        app = record("a1")
        app["relationships"] = {"stage": {"links": {"related": "http://api/job-applications/a1/stage"}, "data": {"id": "s9"}}}
        return 200, body([app])
    return 200, body([])
