"""Building blocks shared by the jobs: active sources, records, versions, targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions import instant, jstr
from feedmerge.operators import latest_by
from feedmerge.sources import FACT_ENTITIES, Landing, api_records

# Warehouse target of each fact entity.
TARGETS = {"job": "current_jobs", "job_application": "current_applications", "candidate": "current_candidates"}

KEY = ("entity", "source", "id")


def landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(spark, data_dir)


def active_sources(tenants: DataFrame) -> DataFrame:
    """Sources whose ``isactive`` is exactly 'Y' (case and spacing matter)."""
    return tenants.filter(F.col("isactive") == "Y").select("source", "country")


def only_active(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Rows of active sources; the tenant list is configuration, so it is broadcast."""
    return df.join(F.broadcast(active_sources(tenants).select("source")), "source", "left_semi")


def entity_records(api_pages: DataFrame, entities: Sequence[str] | None = None) -> DataFrame:
    """Resources of good pages with ``id`` and ``updated_at`` (instant, NULL if unreadable)."""
    r = api_records(api_pages, entities)
    return r.withColumn("id", jstr("rec", "id")).withColumn(
        "updated_at", instant(jstr("rec", "attributes", "updated-at"))
    )


def latest_records(records: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Latest version per key: greatest instant, then greatest page_id, then later position."""
    return latest_by(records, keys, "updated_at", "page_id", "position")


def latest_entity(api_pages: DataFrame, entity: str, **fields: Column) -> DataFrame:
    """Latest version per (source, id) of one entity's records in good pages, with ``fields`` of ``rec``.

    The fields are read before the versions are compared, so the shuffle carries them and
    not whole records.
    """
    records = entity_records(api_pages, [entity]).select(
        "source", "id", "updated_at", "page_id", "position", *[c.alias(name) for name, c in fields.items()])
    return latest_records(records, ("source", "id"))


def target_versions(
    L: Landing, entities: Sequence[str] = FACT_ENTITIES, tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """``(entity, source, id, updated_at)`` of every target row of the fact entities.

    ``tables`` overrides the landed targets per entity (e.g. the previous run's output).
    """
    tables = tables or {}
    parts = [
        (tables[e] if e in tables else L.table(TARGETS[e])).select(
            F.lit(e).alias("entity"), "source", "id", instant("attributes_updated_at").alias("updated_at")
        )
        for e in entities
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_keys(L: Landing, entities: Sequence[str] = FACT_ENTITIES) -> DataFrame:
    """One row per target key with its greatest readable instant."""
    return target_versions(L, entities).groupBy(*KEY).agg(F.max("updated_at").alias("updated_at"))


def target_marks(
    L: Landing, entities: Sequence[str] = FACT_ENTITIES, tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Per (entity, source) the greatest readable instant of the target.

    Aggregated straight from the target rows: the partial aggregation leaves one row
    per task and source to shuffle, instead of every target key.
    """
    return target_versions(L, entities, tables).groupBy("entity", "source").agg(F.max("updated_at").alias("mark"))


def with_entities(df: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Each row once per entity (a generator over a literal list, not a join)."""
    return df.withColumn("entity", F.explode(F.array(*[F.lit(e) for e in entities])))


def latest_target_row(target: DataFrame, keys: Sequence[str] = ("source", "id")) -> DataFrame:
    """One row per key of a target that may hold a key twice: the greatest creation_dtm."""
    return latest_by(target, keys, "creation_dtm")
