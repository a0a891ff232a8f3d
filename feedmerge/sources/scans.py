"""Spark data source for paged scans of the live API: ``spark.read.format("feed_pages")``.

A partition is a range of one scan's pages, so Spark spreads, retries and commits them like those
of any other source.  Options: ``scans``, a JSON list of requests with their first and last
page; ``client``, how to ask, as JSON; ``pages_per_partition``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedmerge.sinks.shipping import ship_packages
from feedmerge.sources.client import ATTEMPT_BITS, PAGE_BITS, PAGE_SCHEMA, Client


@dataclass
class PageRange(InputPartition):
    """Pages ``first`` to ``last`` of one scan."""

    scan: dict
    first: int
    last: int


class PageReader(DataSourceReader):
    def __init__(self, scans: list[dict], client: Client, pages_per_partition: int) -> None:
        self.scans, self.client, self.size = scans, client, pages_per_partition

    def partitions(self) -> Sequence[PageRange]:
        return [PageRange(s, at, min(at + self.size - 1, s["last"])) for s in self.scans for at in range(s["first"], s["last"] + 1, self.size)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        """Every response to every page of the range; one page is held at a time."""
        s = partition.scan
        for page in range(partition.first, partition.last + 1):
            for attempt, at, status, body in self.client.responses(s["url"], s["params"], s["source"], page if s["paged"] else None):
                page_id = (s["scan_id"] << PAGE_BITS | page) << ATTEMPT_BITS | attempt
                yield page_id, s["scan_id"], s["source"], s["entity"], page, at, status, body


class FeedPages(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feed_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> PageReader:
        return PageReader(json.loads(self.options["scans"]), Client(**json.loads(self.options.get("client", "{}"))), int(self.options.get("pages_per_partition", 20)))


def read_pages(spark: SparkSession, scans: list[dict], client: Client, pages_per_partition: int = 20) -> DataFrame:
    """Responses to the pages that ``scans`` ask for.  Each evaluation asks the API again, so write them first."""
    ship_packages(spark, *client.packages())
    spark.dataSource.register(FeedPages)
    if not scans:
        return spark.createDataFrame([], PAGE_SCHEMA)
    options = {"scans": json.dumps(scans), "client": json.dumps(asdict(client)), "pages_per_partition": str(pages_per_partition)}
    return spark.read.format(FeedPages.name()).options(**options).load()
