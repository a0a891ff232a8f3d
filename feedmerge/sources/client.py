"""Single requests to the live API, with retries.

Requests go through a *transport*, a function ``(url, params, source, context) -> (status,
body)`` named as ``"module:function"`` so executors can import it; ``context`` is one text
handed to it.  The default transport uses the standard library and reads ``context`` as a
headers provider (also ``"module:function"``, ``source -> dict``), asked for each tenant's
credentials on the executor, so credentials never travel through options, plans or logs.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

PAGE_SCHEMA = (
    "page_id bigint, scan_id bigint, source string, entity string, page int, "
    "fetched_at timestamp, http_status int, body string"
)

RETRYABLE = {429, 500, 502, 503, 504}
#: Bits of an id for the scan's number in its run, the page and the attempt; the minute of the run stands above.
SCAN_BITS, PAGE_BITS, ATTEMPT_BITS = 15, 21, 3


def load_callable(spec: str) -> Callable:
    """Import ``"package.module:function"``."""
    mod, _, fn = spec.partition(":")
    return getattr(importlib.import_module(mod), fn)


def http_transport(url: str, params: dict | None, source: str, headers_provider: str | None = None,
                   timeout: float = 60.0) -> tuple[int, str]:  # context: the headers provider
    """GET with the standard library; headers come from ``headers_provider(source)``."""
    import urllib.error
    import urllib.parse
    import urllib.request

    headers = load_callable(headers_provider)(source) if headers_provider else {}
    full = url + ("?" + urllib.parse.urlencode(params) if params else "")
    req = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class Client:
    """How to ask: transport, its context, page size and retries (7 at most)."""

    transport: str = "feedmerge.sources.client:http_transport"
    context: str | None = None
    page_size: int = 30
    max_retries: int = 5
    backoff: float = 1.0

    def packages(self) -> list[str]:
        """What executors must be able to import."""
        return sorted({"feedmerge", self.transport.partition(":")[0].split(".")[0]})

    def responses(self, url: str, params: dict, source: str, page: int | None) -> Iterator[tuple[int, _dt.datetime, int, str]]:
        """Every response of one request, ``(attempt, time, status, body)``, until one is final."""
        asked = dict(params) if page is None else {**params, "page[number]": page, "page[size]": self.page_size}
        for attempt in range(min(self.max_retries, (1 << ATTEMPT_BITS) - 1) + 1):
            status, body = load_callable(self.transport)(url, asked, source, self.context)
            yield attempt, _dt.datetime.now(_dt.timezone.utc), status, body
            if status not in RETRYABLE:
                return
            time.sleep(min(self.backoff * 2**attempt, 30.0))
