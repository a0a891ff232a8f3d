"""What a sync changed, field by field, so that downstream systems take over only that."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions import null_if_spelled
from feedmerge.operators.flatten import staging_name
from feedmerge.plans.common import landing, latest_target_row
from feedmerge.plans.sync import SyncRun, sync_run
from feedmerge.sinks import read_back, write_table
from feedmerge.sources import ENTITIES

#: Columns that identify or stamp a row.
UNCOMPARED = ("id", "source", "country", "creation_dtm")
CHANGES = "source string, id string, field string, action string, old_value string, new_value string, entity string"


def stored_value(column: str) -> Column:
    """A target's text in the form that newly staged text has: NULL, booleans and lists as JSON has them."""
    value = null_if_spelled(column)
    if column == "attributes_sourced":
        return F.when(value.isin("True", "False"), F.lower(value)).otherwise(value)
    if column == "attributes_tags":
        return F.coalesce(F.to_json(F.from_json(value, "array<string>")), value)
    return value


def changed_fields(run: SyncRun, entity: str) -> DataFrame:
    """``(source, id, field, action, old_value, new_value, entity)`` for every field that ``run`` changed in a target.

    The merged rows already hold the new values, so they are compared with the rows that the
    target started with; of copies of a key the one stamped last counts.  Fields are the target's
    own columns, without those that staging always blanks.
    """
    base = run.bases[entity]
    blanked = {staging_name(p) for p in ENTITIES[entity].blank_paths}
    names = [c for c in base.columns if c not in UNCOMPARED and c not in blanked]
    merged = run.tables.read(entity).filter((F.col("run") == run.run_id) & F.col("action").isNotNull())
    new = merged.select("source", "id", "action", F.struct(*[
        (stored_value(c) if c in merged.columns else F.lit(None).cast("string")).alias(c) for c in names]).alias("new"))
    old = latest_target_row(base).select("source", "id", F.struct(*[stored_value(c).alias(c) for c in names]).alias("old"))
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in names])
    differing = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return new.join(old, ["source", "id"], "left").select("source", "id", "action", F.inline(differing)).select(
        "source", "id", "field", "action", "old_value", "new_value", F.lit(entity).alias("entity"))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next landing into the fact targets and append every changed field to a change table."""
    run = sync_run(landing(spark, data_dir), "change_feed", next_landing=True)
    run.run()
    changes = reduce(DataFrame.unionByName, [changed_fields(run, e) for e in run.entities])
    folder = write_table(changes, f"{run.run_dir}/changes", ("entity",), mode="append")
    return read_back(spark, folder, CHANGES).select("entity", "source", "id", "field", "action", "old_value", "new_value")
