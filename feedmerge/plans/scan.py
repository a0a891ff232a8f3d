"""Scanning landed responses: which sources and entities to extract, which responses
are usable, and the records of each scan taken once per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.functions import jget, jstr, paris_text
from feedmerge.functions.json import is_object
from feedmerge.operators import latest_per_key
from feedmerge.plans.common import active_sources as _active, landing
from feedmerge.sinks import new_run_dir, write_table
from feedmerge.sources.pages import LARGEST_BODY
from feedmerge.sources import ENTITIES, entities_for, good_responses, parse_responses


def active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources to extract, numbered in configured run order (sort, NULL last, then source)."""
    L = landing(spark, data_dir)
    # The tenant list is configuration: a handful of rows, ordered in one small task.
    w = Window.orderBy(F.col("sort").asc_nulls_last(), F.col("source").asc())
    return (
        L.tenants.filter(F.col("isactive") == "Y")
        .select("source", "country", F.row_number().over(w).cast("int").alias("run_order"))
    )


def entity_options(spark: SparkSession, entities: tuple[str, ...]) -> DataFrame:
    """Request options of each entity as a small table (from the entity presets)."""
    rows = [
        (e, ENTITIES[e].entity_class, ENTITIES[e].incremental, ENTITIES[e].include, ENTITIES[e].sort, ENTITIES[e].paged)
        for e in entities
    ]
    return spark.createDataFrame(
        rows, "entity string, entity_class string, incremental boolean, include string, sort string, paged boolean"
    )


def extraction_plan_for(spark: SparkSession, data_dir: str, load_type: str = "FULL") -> DataFrame:
    """Each active source paired with the entities of ``load_type`` and their request options."""
    entities = entities_for(load_type)
    L = landing(spark, data_dir)
    pairs = _active(L.tenants).select("source").withColumn(
        "entity", F.explode(F.array(*[F.lit(e) for e in entities]))
    )
    opts = entity_options(spark, entities)
    return pairs.join(F.broadcast(opts), "entity").select(
        "source", "entity", "entity_class", "incremental", "include", "sort", "paged"
    )


def extraction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FULL extraction plan: active sources x all nine entities."""
    return extraction_plan_for(spark, data_dir, "FULL")


def _data_list(doc) -> F.Column:
    return F.try_variant_get(doc, "$.data", "array<variant>")


def chosen_pages(api_pages: DataFrame) -> DataFrame:
    """Per (scan_id, page) the good response with a data list, latest fetched_at, then page_id."""
    good = good_responses(api_pages).select(
        "scan_id", "source", "entity", "page", "fetched_at", "page_id", jget("doc", "meta", "page-count", as_type="int").alias("page_count"),
        F.transform(_data_list(F.col("doc")), lambda rec: F.struct(jstr(rec, "id").alias("id"), jstr(rec, "type").alias("type"))).alias("data"),
    ).filter(F.size("data") >= 0)
    return latest_per_key(good, ["scan_id", "page"], [F.col("fetched_at").desc(), F.col("page_id").desc()])


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed paged scan as one row per resource, each page taken once."""
    L = landing(spark, data_dir)
    recs = chosen_pages(L.api_pages).select("scan_id", "source", "entity", "page", "page_count", F.posexplode("data").alias("position", "rec"))
    return recs.select(
        "scan_id", "source", "entity", "page", F.col("position").cast("int").alias("position"),
        "rec.id", "rec.type", "page_count",
    )


def page_limit(spark: SparkSession, data_dir: str, max_pages: int = 9) -> DataFrame:
    """Records of the first ``max_pages`` pages of each job_application scan, whatever the page count says."""
    L = landing(spark, data_dir)
    src = L.api_pages.filter((F.col("entity") == "job_application") & (F.col("page") <= max_pages))
    recs = chosen_pages(src).select("scan_id", "source", "page", F.posexplode("data").alias("position", "rec"))
    return recs.select("scan_id", "source", "page", F.col("position").cast("int").alias("position"), "rec.id")


def singleton_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unpaged company response of each source as one row per source."""
    L = landing(spark, data_dir)
    good = good_responses(L.api_pages.filter(F.col("entity") == "company"))
    good = good.withColumn("data", F.try_variant_get("doc", "$.data", "variant")).filter(is_object(F.col("data")))
    one = latest_per_key(good, ["source"], [F.col("fetched_at").desc(), F.col("page_id").desc()])
    return one.select(
        "source", jstr("data", "id").alias("company_id"), jstr("data", "attributes", "name").alias("name"),
        jstr("data", "attributes", "website").alias("website"), jstr("data", "attributes", "locale").alias("locale"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every landed response with its outcome ('http_error', 'oversized', 'malformed' or 'ok'), record
    count, whether it parsed, and its announced page count (1 for a good body without
    meta).  The body is parsed once; the input columns are kept."""
    p = parse_responses(responses)
    data = F.try_variant_get("doc", "$.data", "variant")
    arr = _data_list(F.col("doc"))
    is_doc = is_object(F.col("doc")) & data.isNotNull()
    outcome = F.when(F.col("http_status") != 200, "http_error").when(
        F.col("doc").isNull() & (F.octet_length("body") > LARGEST_BODY), "oversized").when(~is_doc | F.col("doc").isNull(), "malformed").otherwise("ok")
    n = F.when(arr.isNotNull(), F.size(arr)).when(is_object(data), F.lit(1)).otherwise(F.lit(0))
    count = F.coalesce(
        jget("doc", "meta", "page-count", as_type="int"),
        F.when(F.col("doc").isNotNull() & jget("doc", "meta").isNull(), F.lit(1)),
    )
    return p.select(
        *responses.columns, "good", F.col("doc").isNotNull().alias("parsed"), outcome.alias("outcome"),
        F.when(outcome == "ok", n).cast("int").alias("n_records"), F.when(F.col("good"), count).alias("page_count"),
    )


def tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response classified; rejected ones are written aside with their reason."""
    L = landing(spark, data_dir)
    classified = classify_responses(L.api_pages)
    rejects_path = new_run_dir(spark, "tolerant_scan") + "/rejects"
    write_table(
        classified.filter(F.col("outcome") != "ok").select(
            "page_id", "source", "entity", "http_status", F.col("outcome").alias("reason"), "body"
        ),
        rejects_path,
    )
    return classified.select("page_id", "source", "entity", "outcome", "n_records")


# Only the relationships' order-sensitive link is read through from_json: a JSON map keeps
# the body's key order, which the variant (sorted keys) does not.
_REL = "map<string, struct<links: struct<related: string>>>"
_DATA_LIST = f"struct<data: array<struct<relationships: {_REL}>>>"
_DATA_ONE = f"struct<data: struct<relationships: {_REL}>>"


def _first_related(rel):
    return F.get(F.filter(F.map_values(rel), lambda r: r["links"]["related"].isNotNull()), 0)["links"]["related"]


def json_paths_of(responses: DataFrame, origin: str, row_id: str) -> DataFrame:
    """Page count, record count, first related link and error status read straight from bodies."""
    parsed = responses.select(
        row_id, F.try_parse_json("body").alias("doc"),
        F.from_json("body", _DATA_LIST)["data"].alias("as_list"), F.from_json("body", _DATA_ONE)["data"].alias("as_one"),
    )
    first_in_list = F.get(F.filter(F.transform("as_list", lambda e: _first_related(e["relationships"])), lambda x: x.isNotNull()), 0)
    first = F.coalesce(first_in_list, _first_related(F.col("as_one")["relationships"]))
    return parsed.select(
        F.lit(origin).alias("origin"), F.col(row_id).cast("bigint").alias("row_id"),
        F.try_variant_get("doc", '$.meta["page-count"]', "int").alias("page_count"),
        F.try_variant_get("doc", '$.meta["record-count"]', "int").alias("record_count"),
        F.when(F.col("doc").isNotNull(), first).alias("first_related"),
        F.try_variant_get("doc", "$.errors[0].status", "string").alias("error_status"),
    )


def json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page count, record count, first related link and error status of every landed response."""
    L = landing(spark, data_dir)
    return json_paths_of(L.api_pages, "api", "page_id").unionByName(json_paths_of(L.link_pages, "link", "response_id"))


def completeness(summary: DataFrame, materialize: bool = True) -> DataFrame:
    """Per scan, from response summaries: pages announced, arrived intact, errors, repeats.

    The per-page table (one row per page, small next to the bodies) is checkpointed:
    both the per-scan totals and the count of intact pages read it, and the bodies
    behind it are parsed once.  Pass ``materialize=False`` when ``summary`` is already
    a written table.
    """
    from feedmerge.sinks.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(summary.sparkSession)
    per_page = summary.groupBy("scan_id", "page").agg(
        F.first("source").alias("source"), F.first("entity").alias("entity"),
        F.count_if(F.col("good")).alias("good_n"),
        F.max("page_count").alias("pc"),
        F.count_if(F.col("http_status") != 200).alias("http_errors"),
        F.count_if((F.col("http_status") == 200) & ~F.col("parsed")).alias("broken"),
    )
    if materialize:
        per_page = per_page.checkpoint()
    per_scan = per_page.groupBy("scan_id").agg(
        F.first("source").alias("source"), F.first("entity").alias("entity"),
        F.max("pc").alias("page_count"),
        F.sum("http_errors").alias("http_errors"), F.sum("broken").alias("broken"),
        F.sum(F.greatest(F.col("good_n") - 1, F.lit(0))).alias("repeats"),
    )
    ok = (
        per_page.filter(F.col("good_n") > 0)
        .join(per_scan.select("scan_id", "page_count"), "scan_id")
        .filter((F.col("page") >= 1) & (F.col("page") <= F.col("page_count")))
        .groupBy("scan_id").agg(F.count(F.lit(1)).alias("pages_ok"))
    )
    out = per_scan.join(ok, "scan_id", "left")
    pages_ok = F.when(F.col("page_count").isNotNull(), F.coalesce("pages_ok", F.lit(0)))
    return out.select(
        "scan_id", "source", "entity", F.col("page_count").cast("int").alias("page_count"),
        pages_ok.cast("int").alias("pages_ok"),
        (F.col("page_count") - pages_ok).cast("int").alias("pages_missing"),
        F.col("http_errors").cast("bigint").alias("http_errors"), F.col("broken").cast("bigint").alias("broken"),
        F.col("repeats").cast("bigint").alias("repeats"),
        ((F.col("page_count") - pages_ok) == 0).alias("complete"),
    )


def page_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed scan: announced pages, pages that arrived intact, retries, repeats and broken bodies."""
    api_pages = landing(spark, data_dir).api_pages.drop("fetched_at")
    return completeness(classify_responses(api_pages))


def local_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing time of every response as Paris wall-clock text, milliseconds truncated."""
    L = landing(spark, data_dir)
    return L.api_pages.select("page_id", paris_text("fetched_at").alias("local_text"))
