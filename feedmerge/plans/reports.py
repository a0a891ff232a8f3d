"""Analytics over the synced recruiting data: funnels, hiring times, rejection and
referral mixes, version history and freshness of the targets, identity clusters,
run-log health and the application report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.functions import (
    display_name as name_expr, instant, jstr, normalized_email, normalized_phone, null_if_spelled, referring_host,
)
from feedmerge.functions.instants import days_between, utc_text, wall_clock
from feedmerge.functions.json import has_member, variant_type
from feedmerge.operators import latest_per_key
from feedmerge.operators.components import connected_components
from feedmerge.plans.common import (
    FACT_ENTITIES, active_sources, entity_records, landing, latest_entity, latest_target_row, target_keys,
    target_versions, with_entities,
)
from feedmerge.sinks import new_run_dir, replace_table
from feedmerge.sources import Landing, stage_responses

# The report prototype keeps applications created from this instant on.
REPORT_SINCE = "2024-01-01T00:00:00Z"


def _nonempty_text(v) -> F.Column:
    s = F.try_variant_get(v, "$", "string")
    return (variant_type(v) == "STRING") & (s != "")


def latest_applications(L: Landing) -> DataFrame:
    """Latest application per (source, id) with the attributes reports use."""
    return latest_entity(
        L.api_pages, "job_application",
        job_id=jstr("rec", "relationships", "job", "data", "id"),
        candidate_id=jstr("rec", "relationships", "candidate", "data", "id"),
        reject_reason_id=jstr("rec", "relationships", "reject-reason", "data", "id"),
        rejected=F.coalesce(_nonempty_text(F.try_variant_get("rec", '$.attributes["rejected-at"]', "variant")), F.lit(False)),
        created_at=instant(jstr("rec", "attributes", "created-at")),
        changed_stage_at=instant(jstr("rec", "attributes", "changed-stage-at")),
        has_stage=has_member("rec", "relationships", "stage"),
        referring_site=jstr("rec", "attributes", "referring-site"),
        sourced=jstr("rec", "attributes", "sourced"),
        cover_letter_chars=F.length(jstr("rec", "attributes", "cover-letter")),
    )


def current_stage_types(L: Landing) -> DataFrame:
    """Stage type of each application's latest good stage-link response (NULL when data is null)."""
    responses = stage_responses(L.link_pages).select(
        "source", F.col("application_id").alias("id"), "response_id",
        F.try_variant_get("doc", '$.data.attributes["stage-type"]', "string").alias("resp_stage_type"),
    )
    return latest_per_key(responses, ["source", "id"], [F.col("response_id").desc()]).drop("response_id")


def applications_with_stage(L: Landing) -> DataFrame:
    apps = latest_applications(L).join(current_stage_types(L), ["source", "id"], "left")
    st = F.when(F.col("has_stage"), F.coalesce("resp_stage_type", F.lit("none"))).otherwise(F.lit("none"))
    return apps.withColumn("stage_type", st)


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per source by current stage type, with how many are rejected."""
    apps = applications_with_stage(landing(spark, data_dir))
    return apps.groupBy("source", "stage_type").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if("rejected").alias("rejected")
    )


def hires(L: Landing) -> DataFrame:
    """Hired applications with readable dates and their days to hire."""
    apps = applications_with_stage(L).filter(
        (F.col("stage_type") == "hired") & F.col("created_at").isNotNull() & F.col("changed_stage_at").isNotNull()
    )
    return apps.withColumn("days", days_between("created_at", "changed_stage_at"))


def time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, shortest and longest days from application to hire, per job."""
    h = hires(landing(spark, data_dir))
    return h.groupBy("source", "job_id").agg(
        F.count(F.lit(1)).alias("hires"), F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"),
    )


def approx_days_to_hire_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to hire per source (rank error 1/10000)."""
    h = hires(landing(spark, data_dir))
    return h.groupBy("source").agg(
        F.count(F.lit(1)).alias("hires"),
        F.percentile_approx("days", 0.5, 10_000).alias("p50_days"),
        F.percentile_approx("days", 0.9, 10_000).alias("p90_days"),
    )


def with_share(counts: DataFrame, count_col: str, group: str = "source") -> DataFrame:
    """Add ``share``: the row's count over its group's total.

    The totals are one row per group (partial aggregation) and are broadcast back, so a
    group with very many rows is never gathered into one task.
    """
    totals = counts.groupBy(group).agg(F.sum(count_col).alias("_total"))
    return counts.join(F.broadcast(totals), group).withColumn("share", F.col(count_col) / F.col("_total")).drop("_total")


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected applications per source and reject reason, with the reason text and share."""
    L = landing(spark, data_dir)
    rej = latest_applications(L).filter("rejected").select("source", "reject_reason_id")
    counts = rej.groupBy("source", "reject_reason_id").agg(F.count(F.lit(1)).alias("rejected"))
    landed = entity_records(L.api_pages, ["reject_reasons"]).select(
        "source", F.col("id").alias("reject_reason_id"), "page_id", "position", jstr("rec", "attributes", "reason").alias("reason"))
    reasons = latest_per_key(landed, ["source", "reject_reason_id"], [F.col("page_id").desc(), F.col("position").desc()]).select(
        "source", "reject_reason_id", "reason")
    out = with_share(counts.join(reasons, ["source", "reject_reason_id"], "left"), "rejected")
    return out.select("source", "reject_reason_id", "reason", "rejected", "share")


def application_hosts(L: Landing) -> DataFrame:
    apps = latest_applications(L)
    return apps.select("source", referring_host("referring_site").alias("host"))


def referral_site_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per source and referring host, with the host's share of the source."""
    counts = application_hosts(landing(spark, data_dir)).groupBy("source", "host").agg(F.count(F.lit(1)).alias("applications"))
    return with_share(counts, "applications").select("source", "host", "applications", "share")


def approx_top_referring_sites(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent referring hosts over all sources.

    Counts come from one aggregation pass with map-side combining, so they are exact
    (an exact count is within any approximation bound) and the shuffle carries one
    row per task and host.
    """
    hosts = application_hosts(landing(spark, data_dir)).filter(F.col("host") != "(none)")
    counts = hosts.groupBy("host").agg(F.count(F.lit(1)).alias("est_applications"))
    top = counts.orderBy(F.col("est_applications").desc(), F.col("host").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("est_applications").desc(), F.col("host").asc()))
    return top.select("host", "est_applications", rank.cast("int").alias("rank"))


def latest_candidates(L: Landing) -> DataFrame:
    return latest_entity(
        L.api_pages, "candidate", email=jstr("rec", "attributes", "email"),
        first_name=jstr("rec", "attributes", "first-name"), last_name=jstr("rec", "attributes", "last-name"))


def approx_distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people (normalised emails) per source and month of application."""
    L = landing(spark, data_dir)
    apps = latest_applications(L).select("source", "candidate_id", utc_text("created_at", "yyyy-MM").alias("month"))
    cands = latest_candidates(L).select(
        "source", F.col("id").alias("candidate_id"), normalized_email("email").alias("email")
    )
    j = apps.join(cands, ["source", "candidate_id"]).filter(F.col("email").isNotNull() & F.col("month").isNotNull())
    return j.groupBy("source", "month").agg(F.approx_count_distinct("email", 0.01).alias("people"))


def created_since(spark: SparkSession, data_dir: str, bound: str = REPORT_SINCE) -> DataFrame:
    """Latest applications created at or after ``bound`` (read with their own offsets)."""
    apps = latest_applications(landing(spark, data_dir))
    return apps.filter(F.col("created_at") >= F.try_to_timestamp(F.lit(bound))).select("source", "id", "created_at")


def job_feed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest jobs of any status published on the public or internal feed."""
    jobs = latest_entity(
        landing(spark, data_dir).api_pages, "job", status=jstr("rec", "attributes", "status"), feed=jstr("rec", "attributes", "feed"))
    return jobs.filter(F.col("feed").isin("public", "internal")).select("source", "id", "status", "feed")


def latest_jobs(L: Landing) -> DataFrame:
    """Latest job per (source, id) among target rows and landed pages (a page wins ties)."""
    pages = entity_records(L.api_pages, ["job"]).select(
        "source", "id", "updated_at", F.lit(1).alias("origin_rank"), F.col("page_id").alias("tiebreak"),
        F.lit(None).cast("string").alias("stamp"),
        jstr("rec", "attributes", "title").alias("title"), jstr("rec", "attributes", "status").alias("status"),
    )
    tgt = L.current_jobs.select(
        "source", "id", instant("attributes_updated_at").alias("updated_at"), F.lit(0).alias("origin_rank"),
        F.lit(None).cast("bigint").alias("tiebreak"), F.col("creation_dtm").alias("stamp"),
        F.col("attributes_title").alias("title"), F.col("attributes_status").alias("status"),
    )
    return latest_per_key(
        pages.unionByName(tgt), ["source", "id"],
        [F.col("updated_at").desc_nulls_last(), F.col("origin_rank").desc(), F.col("tiebreak").desc_nulls_last(),
         F.col("stamp").desc_nulls_last()],
    )


def job_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: title, status and counts of applications, rejected and still open."""
    L = landing(spark, data_dir)
    jobs = latest_jobs(L).select("source", F.col("id").alias("job_id"), "title", "status")
    counts = latest_applications(L).groupBy("source", "job_id").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if("rejected").alias("rejected")
    )
    out = jobs.join(counts, ["source", "job_id"], "left")
    apps = F.coalesce("applications", F.lit(0)).cast("bigint")
    rej = F.coalesce("rejected", F.lit(0)).cast("bigint")
    return out.select("source", "job_id", "title", "status", apps.alias("applications"), rej.alias("rejected"), (apps - rej).alias("open"))


def recruiter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stage moves per user and source, with distinct candidates moved."""
    from feedmerge.plans.related import stage_activities

    acts = stage_activities(landing(spark, data_dir).link_pages).select(
        "source", "candidate_id", "user_id", utc_text("created_at", "yyyy-MM").alias("month"),
    ).filter(F.col("user_id").isNotNull() & F.col("month").isNotNull())
    return acts.groupBy("source", "user_id", "month").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("candidate_id").alias("candidates")
    )


def candidate_stage_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's stage moves in time order (ties by numeric activity id)."""
    from feedmerge.plans.related import stage_activities

    acts = stage_activities(landing(spark, data_dir).link_pages).select(
        "source", "candidate_id", "created_at",
        F.expr("try_cast(activity_id AS BIGINT)").alias("act"),
        "stage_id",
    )
    # The path is the output row itself, so it is built per candidate.
    g = acts.groupBy("source", "candidate_id").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "act", "stage_id"))).alias("moves"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
    )
    return g.select(
        "source", "candidate_id", F.transform("moves", lambda m: m["stage_id"]).alias("stage_path"),
        F.size("moves").cast("int").alias("n_moves"), "first_at", "last_at",
    )


def candidate_versions(L: Landing) -> DataFrame:
    """Every candidate version of targets and pages with its instant, origin and contacts."""
    pages = entity_records(L.api_pages, ["candidate"]).select(
        "source", "id", "updated_at", F.lit("page").alias("origin"), F.lit(1).alias("origin_rank"),
        F.col("page_id").alias("tiebreak"), F.lit(None).cast("string").alias("stamp"),
        jstr("rec", "attributes", "email").alias("email"), jstr("rec", "attributes", "phone").alias("phone"),
    )
    tgt = L.current_candidates.select(
        "source", "id", instant("attributes_updated_at").alias("updated_at"), F.lit("target").alias("origin"),
        F.lit(0).alias("origin_rank"), F.lit(None).cast("bigint").alias("tiebreak"), F.col("creation_dtm").alias("stamp"),
        F.col("attributes_email").alias("email"), F.col("attributes_phone").alias("phone"),
    )
    return pages.unionByName(tgt)


def current_candidates(L: Landing) -> DataFrame:
    """Newest version per candidate key; unreadable instants lose, a page beats a target row on ties."""
    return latest_per_key(
        candidate_versions(L), ["source", "id"],
        [F.col("updated_at").desc_nulls_last(), F.col("origin_rank").desc(), F.col("tiebreak").desc_nulls_last(),
         F.col("stamp").desc_nulls_last()],
    )


def latest_version_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every candidate from target and landed versions together, no watermark."""
    return current_candidates(landing(spark, data_dir)).select("source", "id", "updated_at", "origin")


def person_clusters(contacts: DataFrame) -> DataFrame:
    """``(source, id, cluster_id, cluster_size)``: records grouped through shared values of ``email`` or ``phone``."""
    links = contacts.select(
        F.struct("source", "id").alias("node"),
        F.explode(F.array(F.concat(F.lit("e:"), "email"), F.concat(F.lit("p:"), "phone"))).alias("key"),
    )
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("node.source").alias("source"), F.col("node.id").alias("id"),
        F.concat(F.col("label.source"), F.lit(":"), F.col("label.id")).alias("cluster_id"), "cluster_size",
    )


def candidate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate records of all sources grouped into persons through shared emails or phones."""
    return person_clusters(current_candidates(landing(spark, data_dir)).select(
        "source", "id", normalized_email("email").alias("email"), normalized_phone("phone").alias("phone")))


_SUMMARY = r"^Number of rows inserted: (\d+) / Updated: (\d+)$"


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health of the sync from its run log."""
    log = landing(spark, data_dir).run_log.distinct()
    ok = F.col("log_message").rlike(_SUMMARY)
    secs = F.expr("timestampdiff(MICROSECOND, _s, _e)") / 1e6
    rows = log.select(
        F.substring("start_dtm", 1, 10).alias("day"), "log_type", ok.alias("ok"),
        F.when(ok, F.regexp_extract("log_message", _SUMMARY, 1).cast("bigint")).alias("ins"),
        F.when(ok, F.regexp_extract("log_message", _SUMMARY, 2).cast("bigint")).alias("upd"),
        wall_clock("start_dtm").alias("_s"), wall_clock("end_dtm").alias("_e"),
    ).withColumn("secs", secs)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("log_type") == "ERROR").alias("errors"),
        F.count_if((F.col("log_type") == "SUCCESS") & ~F.col("ok")).alias("misreported"),
        F.coalesce(F.sum("ins"), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.sum("upd"), F.lit(0)).cast("bigint").alias("updated"),
        F.avg("secs").alias("avg_seconds"),
    )


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every known application version (targets and landed pages)."""
    L = landing(spark, data_dir)
    pages = entity_records(L.api_pages, ["job_application"]).select("source", "id", "updated_at")
    tgt = L.current_applications.select("source", "id", instant("attributes_updated_at").alias("updated_at"))
    versions = pages.unionByName(tgt).filter(F.col("updated_at").isNotNull()).distinct()
    w = Window.partitionBy("source", "id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "source", "id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
        F.row_number().over(w).cast("int").alias("version_no"), nxt.isNull().alias("is_current"),
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each active source's fact targets lag behind what has landed."""
    L = landing(spark, data_dir)
    marks = target_versions(L).groupBy("entity", "source").agg(F.max("updated_at").alias("mark"))
    landed = entity_records(L.api_pages, FACT_ENTITIES).groupBy("entity", "source").agg(
        F.max("updated_at").alias("newest_landed")
    )
    fetched = L.api_pages.filter(F.col("entity").isin(*FACT_ENTITIES)).groupBy("entity", "source").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    base = with_entities(active_sources(L.tenants).select("source"), FACT_ENTITIES)
    out = base.join(F.broadcast(marks), ["entity", "source"], "left").join(
        F.broadcast(landed), ["entity", "source"], "left"
    ).join(F.broadcast(fetched), ["entity", "source"], "left")
    lag = (F.unix_micros("newest_landed") - F.unix_micros("mark")) / F.lit(3_600_000_000.0)
    return out.select("source", "entity", "mark", "newest_landed", lag.alias("lag_hours"), "last_fetched_at")


def stale_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed fact records the incremental filter would drop, and those older than the stored version."""
    from feedmerge.functions import default_mark

    L = landing(spark, data_dir)
    recs = entity_records(L.api_pages, FACT_ENTITIES).filter(F.col("updated_at").isNotNull())
    tk = target_keys(L).withColumnRenamed("updated_at", "stored")
    marks = tk.groupBy("entity", "source").agg(F.max("stored").alias("mark"))
    j = recs.join(F.broadcast(marks), ["entity", "source"], "left").join(tk, ["entity", "source", "id"], "left")
    mark = F.coalesce("mark", default_mark())
    return j.groupBy("entity", "source").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("updated_at") < mark).alias("below_mark"),
        F.count_if(F.col("updated_at") < F.col("stored")).alias("older_than_stored"),
        F.count_if(F.col("updated_at") < default_mark()).alias("pre_2020"),
    )


def report_rows(L: Landing, since: str = REPORT_SINCE) -> DataFrame:
    """Recent applications with their candidate id and display name."""
    apps = latest_applications(L).filter(F.col("created_at") >= F.try_to_timestamp(F.lit(since)))
    page_names = latest_candidates(L).select(
        "source", F.col("id").alias("candidate_id"), F.lit(1).alias("_from_page"),
        F.col("first_name").alias("p_first"), F.col("last_name").alias("p_last"),
    )
    tgt_names = latest_target_row(L.current_candidates).select(
        "source", F.col("id").alias("candidate_id"),
        F.col("attributes_first_name").alias("t_first"), F.col("attributes_last_name").alias("t_last"),
    )
    j = apps.select("source", "id", "candidate_id").join(page_names, ["source", "candidate_id"], "left").join(
        tgt_names, ["source", "candidate_id"], "left"
    )
    first = F.when(F.col("_from_page") == 1, F.col("p_first")).otherwise(F.col("t_first"))
    last = F.when(F.col("_from_page") == 1, F.col("p_last")).otherwise(F.col("t_last"))
    name = name_expr(null_if_spelled(first), null_if_spelled(last))
    return j.select(
        "source", F.col("id").alias("job_application_id"), "candidate_id", name.alias("candidate_name")
    )


def application_report(spark: SparkSession, data_dir: str, table: str = "application_report") -> DataFrame:
    """Recent applications with candidate id and display name, saved as a table."""
    L = landing(spark, data_dir)
    location = new_run_dir(spark, "application_report") + "/" + table
    return replace_table(spark, report_rows(L), table, location)


def snapshot_replace(spark: SparkSession, data_dir: str, table: str = "application_report_snapshot") -> DataFrame:
    """The application report written over any earlier table of the same name, read back."""
    L = landing(spark, data_dir)
    rows = report_rows(L)
    replace_table(spark, rows, table, new_run_dir(spark, "snapshot_replace") + "/" + table)
    return replace_table(spark, rows, table, new_run_dir(spark, "snapshot_replace") + "/" + table)
