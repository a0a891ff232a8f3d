"""Normalising landed records for staging: flattening, conforming, stringifying,
stamping lineage, aligning with targets; plus text-level fixes of old targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.functions import display_name as name_expr
from feedmerge.functions import jget, jstr, null_if_spelled, paris_text
from feedmerge.functions.instants import AUDIT_ZONE
from feedmerge.functions.json import variant_type
from feedmerge.operators.conform import blank_paths, conform_paths, leaf_value
from feedmerge.operators.flatten import flatten_long, staging_name
from feedmerge.plans.common import TARGETS, landing, latest_entity, only_active
from feedmerge.sources import activity_records, api_records

# Audit time of one run, used where a job stamps rows.
RUN_TIME = "2025-01-06T08:00:00Z"


def _paths(names: dict[str, str]) -> dict[str, list[str]]:
    return {k: v.split(".") for k, v in names.items()}


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed resource as dot-joined leaf paths with text values, in long form."""
    L = landing(spark, data_dir)
    recs = api_records(L.api_pages).withColumn("id", jstr("rec", "id"))
    flat = flatten_long(recs, ["page_id", "position", "source", "entity", "id"])
    return flat.select(
        "page_id", F.col("position").cast("int").alias("position"), "source", "entity", "id", "path", "value"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and source, how many record occurrences carry each flattened path."""
    L = landing(spark, data_dir)
    recs = api_records(L.api_pages)
    flat = flatten_long(recs, ["page_id", "position", "source", "entity"])
    # One aggregation over the leaves; records are counted by their first leaf.  The
    # totals window runs over the aggregated table, which holds one row per path (the
    # schema's width) per entity and source, so nothing is parsed twice.
    with_path = flat.groupBy("entity", "source", "path").agg(
        F.count(F.lit(1)).alias("records_with_path"), F.count_if("first_leaf").alias("_firsts")
    )
    out = with_path.withColumn("records", F.sum("_firsts").over(Window.partitionBy("entity", "source")))
    return out.select(
        "entity", "source", "path", "records_with_path", "records",
        (F.col("records_with_path") < F.col("records")).alias("partial"),
    )


def relationship_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys carried in every landed resource's relationships (related records are never read)."""
    from feedmerge.operators import latest_per_key

    L = landing(spark, data_dir)
    recs = api_records(L.api_pages).select(
        "source", "entity", "page_id", "position", jstr("rec", "id").alias("id"),
        F.try_variant_get("rec", "$.relationships", "map<string,variant>").alias("relationships"))
    latest = latest_per_key(recs, ["source", "entity", "id"], [F.col("page_id").desc(), F.col("position").desc()])
    rels = latest.select(
        "source", "entity", "id",
        F.explode("relationships").alias("relationship", "rv"),
    )
    with_data = rels.filter(jget("rv", "data").isNotNull())
    return with_data.select(
        "source", "entity", "id", "relationship",
        jstr("rv", "data", "id").alias("target_id"), jstr("rv", "data", "type").alias("target_type"),
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every good job_application page with the union of their columns, NULL where missing."""
    L = landing(spark, data_dir)
    recs = api_records(L.api_pages, ["job_application"])
    return recs.select(
        "page_id", F.col("position").cast("int").alias("position"), jstr("rec", "id").alias("id"),
        leaf_value("rec", ["relationships", "stage", "data", "id"]).alias("stage_id"),
        leaf_value("rec", ["relationships", "reject-reason", "data", "id"]).alias("reject_reason_id"),
        F.length(leaf_value("rec", ["attributes", "cover-letter"])).cast("int").alias("cover_letter_len"),
    )


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All job records of active sources as one merge input, whatever columns each source has."""
    L = landing(spark, data_dir)
    recs = only_active(api_records(L.api_pages, ["job"]), L.tenants)
    return recs.select(
        "page_id", F.col("position").cast("int").alias("position"), "source", jstr("rec", "id").alias("id"),
        leaf_value("rec", ["relationships", "role", "data", "id"]).alias("role_id"),
    )


# Job columns added as '' when a source's whole batch lacks them, by output name.
JOB_CONFORM = {
    "location_id": "relationships.location.data.id",
    "role_id": "relationships.role.data.id",
    "internal_url": "links.careersite-job-internal-url",
    "department_id": "relationships.department.data.id",
    "role_data": "relationships.role.data",
    "role_type": "relationships.role.data.type",
}


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job records with the listed columns, '' where a source's batch lacks them entirely."""
    L = landing(spark, data_dir)
    recs = api_records(L.api_pages, ["job"]).withColumn("id", jstr("rec", "id"))
    out = conform_paths(recs, _paths(JOB_CONFORM))
    return out.select("page_id", F.col("position").cast("int").alias("position"), "source", "id", *JOB_CONFORM)


def blank_columns(spark: SparkSession, data_dir: str, blanked: tuple[str, ...] = ("relationships.reject-reason.data.type",)) -> DataFrame:
    """Applications with the reject-reason type blanked wherever a source's batch has it."""
    L = landing(spark, data_dir)
    recs = api_records(L.api_pages, ["job_application"]).withColumn("id", jstr("rec", "id"))
    names = {staging_name(p): p.split(".") for p in blanked}
    out = blank_paths(recs, names)
    return out.select(
        "page_id", F.col("position").cast("int").alias("position"), "source", "id",
        jstr("rec", "relationships", "reject-reason", "data", "id").alias("reject_reason_id"),
        F.col(staging_name("relationships.reject-reason.data.type")).alias("reject_reason_type"),
    )


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate values as staging text: NULL stays NULL, booleans and lists become JSON text."""
    L = landing(spark, data_dir)
    recs = api_records(L.api_pages, ["candidate"])
    return recs.select(
        "page_id", F.col("position").cast("int").alias("position"), "source", jstr("rec", "id").alias("id"),
        leaf_value("rec", ["attributes", "sourced"]).alias("sourced"),
        leaf_value("rec", ["attributes", "tags"]).alias("tags"),
        leaf_value("rec", ["attributes", "phone"]).alias("phone"),
        leaf_value("rec", ["attributes", "email"]).alias("email"),
    )


def stamp_lineage(records: DataFrame, tenants: DataFrame, run_time: str, zone: str = AUDIT_ZONE) -> DataFrame:
    """Add the source's country (NULL if unknown) and one run time as audit text."""
    countries = tenants.select("source", "country").dropDuplicates(["source"])
    return records.join(F.broadcast(countries), "source", "left").withColumn(
        "creation_dtm", paris_text(F.try_to_timestamp(F.lit(run_time)), zone)
    )


def lineage_stamp(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Every landed record stamped with source, country and the run's audit time."""
    L = landing(spark, data_dir)
    recs = api_records(L.api_pages)
    out = stamp_lineage(recs, L.tenants, run_time)
    return out.select("page_id", F.col("position").cast("int").alias("position"), "source", "country", "creation_dtm")


def align_columns(spark: SparkSession, data_dir: str, entity: str = "job") -> DataFrame:
    """Staged columns of an entity matched to its target's columns by exact name."""
    L = landing(spark, data_dir)
    recs = api_records(L.api_pages, [entity])
    flat = flatten_long(recs, [])
    staged_names = F.regexp_replace("path", r"[.\-]", "_")
    staged = flat.select(staged_names.alias("column_name")).union(
        spark.createDataFrame([("country",), ("source",), ("creation_dtm",)], "column_name string")
    ).distinct().withColumn("_s", F.lit(True))
    target_cols = L.table(TARGETS[entity]).columns
    target = spark.createDataFrame([(c,) for c in target_cols], "column_name string").withColumn("_t", F.lit(True))
    j = staged.join(target, "column_name", "full_outer")
    side = F.when(F.col("_s") & F.col("_t"), "both").when(F.col("_s"), "staged_only").otherwise("target_only")
    return j.select("column_name", side.alias("side"))


def null_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing candidate target rows with 'None', 'nan' and '' turned into real NULLs."""
    L = landing(spark, data_dir)
    cols = {
        "first_name": "attributes_first_name", "last_name": "attributes_last_name", "email": "attributes_email",
        "phone": "attributes_phone", "user_id": "relationships_user_data_id",
    }
    return L.current_candidates.select(
        "id", "source", "creation_dtm", *[null_if_spelled(src).alias(out) for out, src in cols.items()]
    )


def numeric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and candidate ids as 64-bit integers (NULL for text that is not an integer)."""
    L = landing(spark, data_dir)
    acts = activity_records(L.link_pages)
    return acts.select(
        "response_id", F.col("position").cast("int").alias("position"), "source",
        F.expr("try_cast(variant_get(rec, '$.id', 'string') AS BIGINT)").alias("activity_id"),
        F.expr("try_cast(candidate_id AS BIGINT)").alias("candidate_id"),
    )


def _text_or_blank(rec: str, *keys: str):
    v = jget(rec, *keys)
    s = F.try_variant_get(v, "$", "string")
    return F.when((variant_type(v) == "STRING") & (s != ""), s).otherwise(F.lit(""))


def blank_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest applications with empty or missing date and referrer attributes as ''."""
    L = landing(spark, data_dir)
    attrs = {
        "created_at": "created-at", "referring_site": "referring-site", "rejected_at": "rejected-at",
        "updated_at": "updated-at", "changed_stage_at": "changed-stage-at",
    }
    texts = {f"_{n}": _text_or_blank("rec", "attributes", a) for n, a in attrs.items()}
    return latest_entity(L.api_pages, "job_application", **texts).select("source", "id", *[F.col(f"_{n}").alias(n) for n in attrs])


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every candidate's latest version."""
    L = landing(spark, data_dir)
    cands = latest_entity(
        L.api_pages, "candidate", first=jstr("rec", "attributes", "first-name"), last=jstr("rec", "attributes", "last-name"))
    return cands.select("source", "id", name_expr("first", "last").alias("display_name"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged application rows without exact repeats (NULLs equal; 'None', 'nan', '' differ)."""
    return landing(spark, data_dir).current_applications.distinct()


# Fact targets audited for duplicate keys.
AUDITED_TARGETS = {
    "job": "current_jobs", "job_application": "current_applications", "candidate": "current_candidates",
    "activities": "current_activities",
}


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once in the fact targets, and whether copies differ only in their stamp."""
    L = landing(spark, data_dir)
    parts = []
    for entity, table in AUDITED_TARGETS.items():
        t = L.table(table)
        others = [c for c in t.columns if c not in ("creation_dtm",)]
        # Copies are compared by two hashes of the row, so the shuffle carries no texts.
        row = F.struct(F.xxhash64(*others), F.hash(*others))
        g = t.groupBy("source", "id").agg(
            F.count(F.lit(1)).alias("copies"), F.when(F.min(row) == F.max(row), 1).otherwise(2).alias("_variants"),
        )
        parts.append(
            g.filter(F.col("copies") > 1).select(
                F.lit(entity).alias("entity"), "source", "id", "copies", (F.col("_variants") == 1).alias("identical_but_stamp")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
