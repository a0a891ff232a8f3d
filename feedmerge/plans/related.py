"""Related records reached through links: application stages, candidate activities,
and lookups of an application's candidate and job.  On Spark these are equi-joins
on (source, id) between entity tables, never a request per parent row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions import has_member, instant, jstr, null_if_spelled
from feedmerge.functions.json import is_object
from feedmerge.operators import latest_per_key, merge, merge_actions
from feedmerge.plans.common import (
    KEY, entity_records, landing, latest_entity, latest_records, latest_target_row, only_active,
)
from feedmerge.plans.facts import fact_batch
from feedmerge.plans.normalize import RUN_TIME, stamp_lineage
from feedmerge.sinks import new_run_dir, overwrite_partitions, append_partitioned, read_back, write_table
from feedmerge.sources import Landing, activity_records, stage_responses


def _as_bigint(c):
    return F.expr(f"try_cast({c} AS BIGINT)") if isinstance(c, str) else c.try_cast("bigint")


# ---------------------------------------------------------------- activities

def all_activities(link_pages: DataFrame) -> DataFrame:
    """Distinct (source, candidate_id, activity_id) of activity pages; a repeated page adds nothing."""
    acts = activity_records(link_pages).select(
        "source", "candidate_id", "response_id", "position", jstr("rec", "id").alias("activity_id"),
        jstr("rec", "attributes", "code").alias("code"), jstr("rec", "attributes", "created-at").alias("created_text"),
        *[jstr("rec", "relationships", name, "data", "id").alias(f"{name}_id") for name in ("stage", "job", "user")],
    )
    return latest_per_key(
        acts, ["source", "candidate_id", "activity_id"], [F.col("response_id").desc(), F.col("position").desc()]
    )


def stage_activities(link_pages: DataFrame) -> DataFrame:
    """Activities whose attributes.code is exactly 'stage', with their instant."""
    return all_activities(link_pages).filter(F.col("code") == "stage").withColumn("created_at", instant("created_text"))


def stage_activity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-change activities of candidates' activity pages."""
    return stage_activities(landing(spark, data_dir).link_pages).select("source", "candidate_id", "activity_id", "created_at")


def candidate_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All activities of each landed candidate, tagged with the candidate id."""
    L = landing(spark, data_dir)
    cands = entity_records(L.api_pages, ["candidate"]).select("source", F.col("id").alias("candidate_id")).distinct()
    acts = all_activities(L.link_pages).join(cands, ["source", "candidate_id"], "left_semi")
    return acts.select("source", "candidate_id", "activity_id", "code", "user_id")


def latest_stage_activity(link_pages: DataFrame, tenants: DataFrame | None = None) -> DataFrame:
    """Per (source, candidate_id), the stage activity with the greatest numeric id; ``tenants`` limits it to active sources."""
    acts = stage_activities(link_pages)
    acts = (only_active(acts, tenants) if tenants is not None else acts).withColumn("activity_id", _as_bigint(F.col("activity_id")))
    acts = acts.filter(F.col("activity_id").isNotNull())
    return latest_per_key(acts, ["source", "candidate_id"], [F.col("activity_id").desc()]).select(
        "source", "candidate_id", "activity_id", "created_at", "stage_id", "job_id", "user_id", "code", "created_text", "response_id")


ACTIVITY_COLUMNS = (
    "id", "type", "attributes_code", "attributes_created_at", "relationships_user_data_id",
    "relationships_stage_data_id", "relationships_job_data_id", "candidate_id", "country", "source", "creation_dtm",
)


def activity_staging_rows(extracted: DataFrame, tenants: DataFrame, run_time: str = RUN_TIME) -> DataFrame:
    """Extracted activities in the staging layout of the activity target (all text)."""
    stamped = stamp_lineage(extracted, tenants, run_time)
    return stamped.select(
        F.col("activity_id").cast("string").alias("id"), F.lit("activities").alias("type"),
        F.col("code").alias("attributes_code"),
        F.col("created_text").alias("attributes_created_at"),
        F.col("user_id").alias("relationships_user_data_id"), F.col("stage_id").alias("relationships_stage_data_id"),
        F.col("job_id").alias("relationships_job_data_id"), "candidate_id", "country", "source", "creation_dtm",
    )


def activity_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stage activity per candidate; replaces those sources' staged activities and
    merges into the activity target on (id, source), keeping earlier winners."""
    L = landing(spark, data_dir)
    extracted = latest_stage_activity(L.link_pages, L.tenants)
    run = new_run_dir(spark, "activity_extraction")
    staged = activity_staging_rows(extracted, L.tenants)
    overwrite_partitions(staged, f"{run}/staging/api_activities")
    batch = read_back(spark, f"{run}/staging/api_activities", staged.schema)
    merged = merge.upsert(latest_target_row(L.current_activities), batch, ["id", "source"], order_by=[F.col("candidate_id")])
    write_table(merged, f"{run}/targets/current_activities", ("source",))
    return extracted.select("source", "candidate_id", "activity_id", "created_at", "stage_id", "job_id", "user_id")


def latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate, the kept stage activity with the highest numeric id across earlier runs."""
    L = landing(spark, data_dir)
    rows = L.current_activities.distinct().withColumn("activity_id", _as_bigint("id")).filter(F.col("activity_id").isNotNull())
    top = latest_per_key(rows, ["source", "candidate_id"], [F.col("activity_id").desc(), F.col("creation_dtm").desc()])
    return top.select("source", "candidate_id", "activity_id", instant("attributes_created_at").alias("created_at"))


def staging_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged activities after replacing, source by source, those present in the new batch."""
    L = landing(spark, data_dir)
    run = new_run_dir(spark, "staging_overwrite")
    path = f"{run}/staging/api_activities"
    write_table(L.current_activities.select("id", "candidate_id", "source"), path, ("source",))
    batch = latest_stage_activity(L.link_pages, L.tenants).select(
        F.col("activity_id").cast("string").alias("id"), "candidate_id", "source"
    )
    overwrite_partitions(batch, path)
    return read_back(spark, path, batch.schema).select("source", "id", "candidate_id").distinct()


def upsert_mapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity upsert whose batch names its keys differently (act_key->id, tenant->source)."""
    L = landing(spark, data_dir)
    target = latest_target_row(L.current_activities, ["id", "source"]).select("id", "source", "candidate_id")
    batch = latest_stage_activity(L.link_pages, L.tenants).select(
        F.col("activity_id").cast("string").alias("act_key"), F.col("source").alias("tenant"), "candidate_id"
    )
    m = merge_actions(target, batch, ["id", "source"], batch_keys=["act_key", "tenant"])
    cand = F.when(F.col("action") == "keep", F.col("t_candidate_id")).otherwise(F.col("b_candidate_id"))
    return m.select("id", "source", cand.alias("candidate_id"), "action")


# ---------------------------------------------------------------- stages

def stage_records(link_pages: DataFrame) -> DataFrame:
    """Stage objects of good stage-link responses (data null gives nothing)."""
    resp = stage_responses(link_pages).withColumn("data", F.try_variant_get("doc", "$.data", "variant"))
    return resp.filter(is_object(F.col("data"))).select(
        "source", "application_id", "response_id", jstr("data", "id").alias("stage_id"), jstr("data", "attributes", "name").alias("name"),
        jstr("data", "attributes", "stage-type").alias("stage_type"),
        F.try_variant_get("data", '$.attributes["row-order"]', "int").alias("row_order"),
        jstr("data", "relationships", "job", "data", "id").alias("job_id"),
    )


def latest_stages(stages: DataFrame) -> DataFrame:
    """Each stage once; if copies differ, the one answered last."""
    return latest_per_key(stages, ["source", "stage_id"], [F.col("response_id").desc()])


def stage_extraction(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Distinct stages of active sources reached through application stage links, appended to staging."""
    L = landing(spark, data_dir)
    out = latest_stages(only_active(stage_records(L.link_pages), L.tenants)).select(
        "source", "stage_id", "name", "stage_type", "row_order", "job_id")
    run = new_run_dir(spark, "stage_extraction")
    append_partitioned(stamp_lineage(out, L.tenants, run_time), f"{run}/staging/api_stages")
    return out


def stage_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages of the current application batch, deduplicated, without application columns."""
    L = landing(spark, data_dir)
    batch = fact_batch(L, ["job_application"]).select(
        *KEY, "updated_at", "page_id", "position", has_member("rec", "relationships", "stage").alias("has_stage"))
    apps = latest_records(batch).filter("has_stage").select("source", F.col("id").alias("application_id"))
    stages = stage_records(L.link_pages).join(apps, ["source", "application_id"], "left_semi")
    return latest_stages(stages).select("source", "stage_id", "name", "stage_type")


def has_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest applications that carry a stage relationship, with its stage id."""
    apps = latest_entity(
        landing(spark, data_dir).api_pages, "job_application", has_stage=has_member("rec", "relationships", "stage"),
        stage_id=jstr("rec", "relationships", "stage", "data", "id"))
    return apps.filter("has_stage").select("source", "id", "stage_id")


# ---------------------------------------------------------------- lookups

def application_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest application with its candidate (found or not) and its job's title."""
    L = landing(spark, data_dir)
    apps = latest_entity(
        L.api_pages, "job_application", candidate_id=jstr("rec", "relationships", "candidate", "data", "id"),
        job_id=jstr("rec", "relationships", "job", "data", "id")).select("source", "id", "candidate_id", "job_id")
    page_cands = entity_records(L.api_pages, ["candidate"]).select("source", F.col("id").alias("candidate_id"))
    known = page_cands.unionByName(L.current_candidates.select("source", F.col("id").alias("candidate_id"))).distinct()
    known = known.withColumn("candidate_found", F.lit(True))
    # Both job tables become one first: a second join on the same key would leave a hot job in one task.
    page_jobs = latest_entity(L.api_pages, "job", title=jstr("rec", "attributes", "title")).select("source", "id", "title", F.lit(1).alias("rank"))
    target_jobs = latest_target_row(L.current_jobs).select("source", "id", F.col("attributes_title").alias("title"), F.lit(0).alias("rank"))
    titles = page_jobs.unionByName(target_jobs).filter("title is not null").groupBy("source", F.col("id").alias("job_id")).agg(
        F.max_by("title", "rank").alias("job_title"))
    out = apps.join(known, ["source", "candidate_id"], "left").join(titles, ["source", "job_id"], "left")
    return out.select("source", "id", "candidate_id", F.coalesce("candidate_found", F.lit(False)).alias("candidate_found"), "job_id", "job_title")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications pointing to a candidate or job that no landed page or target holds for that source."""
    L = landing(spark, data_dir)
    page_apps = entity_records(L.api_pages, ["job_application"]).select(
        "source", "id", "updated_at", F.lit(1).alias("origin_rank"), F.col("page_id").alias("tiebreak"),
        F.lit(None).cast("string").alias("stamp"),
        jstr("rec", "relationships", "candidate", "data", "id").alias("candidate_id"),
        jstr("rec", "relationships", "job", "data", "id").alias("job_id"),
    )
    tgt_apps = L.current_applications.select(
        "source", "id", instant("attributes_updated_at").alias("updated_at"), F.lit(0).alias("origin_rank"),
        F.lit(None).cast("bigint").alias("tiebreak"), F.col("creation_dtm").alias("stamp"),
        F.col("relationships_candidate_data_id").alias("candidate_id"), F.col("relationships_job_data_id").alias("job_id"),
    )
    apps = latest_per_key(
        page_apps.unionByName(tgt_apps), ["source", "id"],
        [F.col("updated_at").desc_nulls_last(), F.col("origin_rank").desc(), F.col("tiebreak").desc_nulls_last(),
         F.col("stamp").desc_nulls_last()],
    )
    refs = apps.select(
        "source", F.col("id").alias("application_id"),
        F.explode(F.array(
            F.struct(F.lit("candidate").alias("relationship"), null_if_spelled("candidate_id").alias("target_id")),
            F.struct(F.lit("job").alias("relationship"), null_if_spelled("job_id").alias("target_id")),
        )).alias("r"),
    ).select("source", "application_id", "r.relationship", "r.target_id").filter(F.col("target_id").isNotNull())
    def known(entity: str, table: DataFrame) -> DataFrame:
        pages = entity_records(L.api_pages, [entity]).select("source", F.col("id").alias("target_id"))
        return pages.unionByName(table.select("source", F.col("id").alias("target_id"))).withColumn(
            "relationship", F.lit("candidate" if entity == "candidate" else "job")
        )
    known_all = known("candidate", L.current_candidates).unionByName(known("job", L.current_jobs)).distinct()
    return refs.join(known_all, ["source", "relationship", "target_id"], "left_anti").select(
        "source", "application_id", "relationship", "target_id"
    )
