"""Landed API responses: parse once, classify, explode into records.

A landed response is a row with an HTTP status and a body.  It is *good* when the
status is 200 and the body parses as JSON.  Parsing happens once per row with
``try_parse_json`` (malformed bodies give NULL instead of failing the job), and all
later reads work on the binary VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.json import records_of


#: The largest body that Spark's VARIANT can hold, in bytes.
LARGEST_BODY = 128 << 20


def allow_repeated_keys(spark: SparkSession) -> None:
    """A JSON object may name a key twice; like most readers, take the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed_body(body: Column) -> Column:
    """The body as an array of one VARIANT, or of none when it isn't exactly one JSON value.

    The parser stops after the first value and would accept text behind it, so the body is
    read as the only element of a list.
    """
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    return F.flatten(F.filter(F.array(values), lambda v: F.size(v) == 1))


def parse_responses(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed body, NULL when it does not parse) and ``good``."""
    allow_repeated_keys(responses.sparkSession)
    doc = F.get(parsed_body(F.col(body)), F.lit(0))
    return responses.withColumn("doc", doc).withColumn(
        "good", (F.col("http_status") == 200) & F.col("doc").isNotNull()
    )


def good_responses(responses: DataFrame, body: str = "body") -> DataFrame:
    """Responses with status 200 whose body parses; ``doc`` holds the parsed body.

    The NULL check is a generator (zero or one row per response), not a filter:
    Catalyst would push a predicate on the parsed body below the projection and parse
    every body twice.
    """
    ok = responses.filter(F.col("http_status") == 200)
    allow_repeated_keys(responses.sparkSession)
    return ok.select(*[c for c in ok.columns if c != body], F.explode_outer(parsed_body(F.col(body))).alias("doc")).filter("doc is not null")


def explode_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per resource of each parsed response: ``keep`` columns, ``position``, ``rec``.

    ``position`` is the 0-based index in ``data`` (0 for a single object).
    """
    return parsed.select(*keep, F.posexplode(records_of("doc")).alias("position", "rec"))


_API_COLS = ["page_id", "scan_id", "source", "entity", "page", "fetched_at"]


def api_records(api_pages: DataFrame, entities: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Resources of good api_pages rows, optionally of some entities only.

    The entity filter is applied before parsing, so it reaches the Parquet scan.
    """
    df = api_pages
    if entities is not None:
        df = df.filter(F.col("entity").isin(list(entities)))
    return explode_records(good_responses(df), _API_COLS)


def _link_parent(url: Column, kind: str) -> Column:
    return F.regexp_extract(url, rf"/([^/]+)/{kind}$", 1)


def activity_records(link_pages: DataFrame) -> DataFrame:
    """Activities of good candidate activity pages: ``response_id, source, candidate_id, position, rec``."""
    df = link_pages.filter(F.col("url").endswith("/activities"))
    parsed = good_responses(df).withColumn("candidate_id", _link_parent(F.col("url"), "activities"))
    return explode_records(parsed, ["response_id", "source", "url", "page", "fetched_at", "candidate_id"])


def stage_responses(link_pages: DataFrame) -> DataFrame:
    """Good application stage responses: ``response_id, source, application_id, doc``."""
    df = link_pages.filter(F.col("url").endswith("/stage"))
    return good_responses(df).withColumn("application_id", _link_parent(F.col("url"), "stage"))
