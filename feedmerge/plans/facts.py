"""The incremental fact load and what hangs off it: watermarks, the filtered batch,
merge actions and counts, version history and audits of the targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions import DEFAULT_MARK, default_mark
from feedmerge.operators import action_counts, changed_since, merge_actions, merge_message
from feedmerge.operators.sequence import group_sequence
from feedmerge.plans.common import (
    KEY, entity_records, landing, latest_records, only_active, target_keys,
    target_marks, target_versions, with_entities,
)
from feedmerge.sources import FACT_ENTITIES, Landing


# ---------------------------------------------------------------- building blocks

def fact_batch(L: Landing, entities: Sequence[str] = FACT_ENTITIES, marks: DataFrame | None = None) -> DataFrame:
    """Every record of an active source at or after its (entity, source) mark (all versions)."""
    recs = only_active(entity_records(L.api_pages, entities), L.tenants)
    if marks is None:
        marks = target_marks(L, entities)
    return changed_since(recs, marks, keys=("entity",), default=DEFAULT_MARK)


def fact_actions(L: Landing, entities: Sequence[str] = FACT_ENTITIES) -> DataFrame:
    """One row per (entity, source, id) in target or batch with its merge action.

    updated_at is the batch winner's instant, else the target's greatest.
    """
    tkeys = target_keys(L, entities)
    batch = latest_records(fact_batch(L, entities, target_marks(L, entities))).select(*KEY, "updated_at")
    m = merge_actions(tkeys, batch, list(KEY))
    upd = F.when(F.col("action") == "keep", F.col("t_updated_at")).otherwise(F.col("b_updated_at"))
    return m.select(*KEY, upd.alias("updated_at"), "action")


# ---------------------------------------------------------------- jobs

def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest updated-at instant per source in each fact target: the next load's cursor."""
    L = landing(spark, data_dir)
    tv = target_versions(L)
    per = tv.groupBy("entity", "source").agg(F.max("updated_at").alias("mark"), F.lit(True).alias("has_rows"))
    sources = with_entities(L.tenants.select("source").distinct(), FACT_ENTITIES)
    out = sources.join(F.broadcast(per), ["entity", "source"], "left")
    return out.select(
        "entity", "source",
        F.coalesce("mark", default_mark()).alias("mark"),
        F.coalesce("has_rows", F.lit(False)).alias("has_rows"),
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records kept by the incremental filter; dimensions pass unfiltered."""
    L = landing(spark, data_dir)
    recs = entity_records(L.api_pages)
    m = target_marks(L).select("entity", "source", F.col("mark").alias("_mark"))
    # One pass over the records: marks are broadcast, dimensions are exempt from them.
    j = recs.join(F.broadcast(m), ["entity", "source"], "left")
    keep = ~F.col("entity").isin(*FACT_ENTITIES) | (F.col("updated_at") >= F.coalesce("_mark", default_mark()))
    return j.filter(keep).select("page_id", "position", "source", "entity", "id")


def fact_load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure form of the fact load: keys of targets and batch with updated_at and action."""
    return fact_actions(landing(spark, data_dir))


def merge_counts_of(actions: DataFrame, entities: Sequence[str] = FACT_ENTITIES) -> DataFrame:
    """Inserted and updated keys per entity plus an 'all' row, with the summary message.

    An entity without keys has its row, with zeros.
    """
    spark = actions.sparkSession
    counted = action_counts(actions, ["entity"]).select("entity", "inserted", "updated")
    named = spark.createDataFrame([(e,) for e in entities], "entity string")
    per = named.join(counted, "entity", "left").fillna(0, ["inserted", "updated"])
    total = per.agg(F.lit("all").alias("entity"), F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated"))
    both = per.unionByName(total)
    return both.select(
        "entity", F.col("inserted").cast("bigint").alias("inserted"), F.col("updated").cast("bigint").alias("updated"),
        merge_message("inserted", "updated").alias("message"),
    )


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted and updated rows of the fact merge per target and in total, with the message."""
    return merge_counts_of(fact_actions(landing(spark, data_dir)))


def ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's batch numbered in feed order: updated-at, then numeric id, then id text."""
    L = landing(spark, data_dir)
    batch = latest_records(fact_batch(L)).select(*KEY, "updated_at")
    order = [F.col("updated_at").asc(), F.expr("try_cast(id AS BIGINT)").asc_nulls_last(), F.col("id").asc()]
    return group_sequence(batch, ["entity", "source"], order).select(*KEY, "updated_at", "seq")
