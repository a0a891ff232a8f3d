"""People behind the records: one master record per person, and the removal of personal data that is no longer needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions import display_name, instant, normalized_email, normalized_phone, null_if_spelled
from feedmerge.plans.common import landing
from feedmerge.plans.hiring import link, newest_records
from feedmerge.plans.reports import person_clusters
from feedmerge.sinks import new_run_dir, write_table
from feedmerge.sources import Landing

#: Candidates without any contact since then lose their personal data.
CONTACT_SINCE = "2023-01-01T00:00:00Z"
PERSONAL = ("attributes_first_name", "attributes_last_name", "attributes_email", "attributes_phone", "attributes_tags")


def persons(L: Landing) -> DataFrame:
    """One row per person: the best known name, email and phone, and a summary of all applications.

    Each contact field comes from the latest updated record that has one.
    """
    records = newest_records(L, "candidate", {
        "first": ("attributes", "first-name"), "last": ("attributes", "last-name"), "email": ("attributes", "email"), "phone": ("attributes", "phone"),
    }).select("source", "id", "updated_at", F.nullif(display_name("first", "last"), F.lit("")).alias("name"),
              normalized_email("email").alias("email"), normalized_phone("phone").alias("phone")).checkpoint()
    applied = newest_records(L, "job_application", {"created_at": ("attributes", "created-at"), "candidate_id": link("candidate")}).groupBy(
        "source", F.col("candidate_id").alias("id")).agg(
        F.count("*").alias("applications"), F.min(instant("created_at")).alias("first"), F.max(instant("created_at")).alias("last"))

    # The smallest of these is the latest update; records without a readable instant come last.
    age = F.coalesce(-F.unix_micros("updated_at"), F.lit((1 << 63) - 1))

    def best(field: str) -> Column:
        return F.min(F.when(F.col(field).isNotNull(), F.struct(age, "source", "id", F.col(field).alias("value"))))["value"].alias(field)

    members = person_clusters(records).withColumnRenamed("cluster_id", "person_id").drop("cluster_size")
    known = members.join(records, ["source", "id"]).join(applied, ["source", "id"], "left")
    return known.groupBy("person_id").agg(
        best("name"), best("email"), best("phone"), F.count("*").alias("records"), F.array_sort(F.collect_set("source")).alias("sources"),
        F.coalesce(F.sum("applications"), F.lit(0)).alias("applications"), F.min("first").alias("first_applied_at"), F.max("last").alias("last_applied_at"))


def person_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person across all sources."""
    return persons(landing(spark, data_dir))


def purge(candidates: DataFrame, applications: DataFrame, activities: DataFrame, since: str = CONTACT_SINCE) -> tuple[DataFrame, DataFrame]:
    """Both targets without the personal data of candidates whose last contact was before ``since``.

    Rows and all other columns stay, so counts don't change; a second purge changes nothing.
    Candidates get the columns ``last_contact_at``, ``expired`` and ``letters_removed``.  One whose
    contacts have no readable time never expires.
    """
    def contacts(rows: DataFrame, owner: str, *times: str) -> DataFrame:
        latest = F.array_max(F.array(*[instant(f"attributes_{t}") for t in times]))
        return rows.select("source", F.col(owner).alias("id"), latest.alias("at"))

    owner = "relationships_candidate_data_id"
    last = contacts(candidates, "id", "created_at", "updated_at").union(
        contacts(applications, owner, "created_at", "updated_at", "changed_stage_at", "rejected_at")).union(
        contacts(activities, "candidate_id", "created_at")).groupBy("source", "id").agg(F.max("at").alias("last_contact_at"))
    # Only keys of candidates matter; the others are contacts of people without a record.
    last = last.join(candidates.select("source", "id"), ["source", "id"], "left_semi").withColumn(
        "expired", F.coalesce(F.col("last_contact_at") < F.try_to_timestamp(F.lit(since)), F.lit(False))).checkpoint()

    gone = last.filter("expired").select("source", F.col("id").alias(owner), F.lit(True).alias("_gone"))
    letter = null_if_spelled("attributes_cover_letter")
    marked = applications.join(gone, ["source", owner], "left")
    removed = marked.filter(F.col("_gone") & letter.isNotNull()).groupBy("source", F.col(owner).alias("id")).agg(F.count("*").alias("letters_removed"))
    kept_letter = F.when(F.col("_gone").isNull() | letter.isNull(), F.col("attributes_cover_letter"))
    purged = candidates.join(last, ["source", "id"], "left").join(removed, ["source", "id"], "left").fillna(0, ["letters_removed"]).fillna(False, ["expired"])
    return (
        purged.withColumns({c: F.when(~F.col("expired"), F.col(c)) for c in PERSONAL}),
        marked.withColumn("attributes_cover_letter", kept_letter).select(applications.columns),
    )


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both targets anew without expired personal data; what became of each candidate row."""
    L = landing(spark, data_dir)
    candidates, applications = purge(L.current_candidates, L.current_applications, L.current_activities)
    run = new_run_dir(spark, "retention_purge")
    write_table(applications, f"{run}/current_applications")
    write_table(candidates.select(L.current_candidates.columns), f"{run}/current_candidates")
    return candidates.select(
        "source", "id", "last_contact_at", "expired", *[F.col(c).alias(c.removeprefix("attributes_")) for c in PERSONAL], "letters_removed")
