"""Streaming jobs over landed responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmerge.functions import default_mark, instant, jstr
from feedmerge.plans.common import only_active
from feedmerge.plans.normalize import RUN_TIME
from feedmerge.plans.scan import classify_responses
from feedmerge.plans.sync import staged_rows
from feedmerge.sinks import read_back
from feedmerge.sinks.files import list_names
from feedmerge.sinks.targets import TargetTables
from feedmerge.sources import FACT_ENTITIES, explode_records, parse_responses

_API_COLS = ["page_id", "scan_id", "source", "entity", "page", "fetched_at"]


def landed_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Landed responses as a stream of Parquet files (``files_per_trigger`` files a micro-batch)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def parsed_records(responses: DataFrame) -> DataFrame:
    """Records of good responses (batch or stream): keys, position, ``updated_at`` and ``rec``."""
    good = parse_responses(responses).filter("good")
    recs = explode_records(good, _API_COLS)
    return recs.withColumn("id", jstr("rec", "id")).withColumn(
        "updated_at", instant(jstr("rec", "attributes", "updated-at"))
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Non-200 and unparseable responses with their reason."""
    c = classify_responses(responses)
    return c.filter(F.col("outcome") != "ok").select(
        "page_id", "source", "entity", "http_status", F.col("outcome").alias("reason"), "body"
    )


def _file_sink(df: DataFrame, path: str, checkpoint: str):
    return (
        df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def _changes_sink(df: DataFrame, path: str, checkpoint: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)

    return (
        df.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def run_page_parse(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, files_per_trigger: int = 1) -> str:
    """Parse landed pages as they arrive into ``<out>/records``; rejects go to ``<out>/rejects``.

    Both sinks are file sinks under checkpoints, so a restart neither loses nor repeats
    a micro-batch.  Returns the records path.
    """
    stream = landed_stream(spark, landing_dir, schema, files_per_trigger)
    recs = parsed_records(stream).select(
        "page_id", F.col("position").cast("int").alias("position"), "source", "entity", "id", "updated_at"
    )
    q1 = _file_sink(recs, f"{out_dir}/records", f"{out_dir}/_checkpoints/records")
    q2 = _file_sink(rejected_responses(stream), f"{out_dir}/rejects", f"{out_dir}/_checkpoints/rejects")
    _await(q1, q2)
    return f"{out_dir}/records"


def _version():
    """Version order of a record: instant, then landing page, then position."""
    return F.struct("updated_at", "page_id", "position")


def run_latest_per_key(
    spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, entity: str = "candidate",
    files_per_trigger: int = 1,
) -> str:
    """Maintain the newest version per (source, id) of one entity as pages stream in.

    A streaming aggregation keeps the greatest (updated_at, page_id, position) per key;
    each micro-batch appends the keys it changed.  Returns the change-table path.
    """
    stream = landed_stream(spark, landing_dir, schema, files_per_trigger).filter(F.col("entity") == entity)
    recs = parsed_records(stream)
    agg = recs.groupBy("source", "id").agg(F.max(_version()).alias("v"))
    q = _changes_sink(agg, f"{out_dir}/changes", f"{out_dir}/_checkpoints/latest")
    _await(q)
    return f"{out_dir}/changes"


def latest_from_changes(spark: SparkSession, changes_path: str, keys: Sequence[str] = ("source", "id")) -> DataFrame:
    """Current state from a change table: the greatest version per key (partial aggregation)."""
    ch = spark.read.parquet(changes_path)
    best = ch.groupBy(*keys).agg(F.max("v").alias("v"))
    return best.select(*keys, "v.updated_at", "v.page_id", "v.position")


def run_source_counts(
    spark: SparkSession, api_landing: str, api_schema: StructType, link_landing: str, link_schema: StructType,
    out_dir: str, files_per_trigger: int = 1,
) -> str:
    """Hourly response and error counts per source from both landed streams.

    No watermark: nothing is dropped as late.  The state holds one row per source and
    hour.  Each micro-batch appends the windows it changed with their running totals.
    """
    cols = ["source", "fetched_at", "http_status"]
    a = landed_stream(spark, api_landing, api_schema, files_per_trigger).select(*cols)
    b = landed_stream(spark, link_landing, link_schema, files_per_trigger).select(*cols)
    both = a.unionByName(b)
    agg = both.groupBy("source", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("http_status") != 200).alias("errors")
    )
    changes = agg.select("source", F.col("w.start").alias("window_start"), "responses", "errors")
    q = _changes_sink(changes, f"{out_dir}/changes", f"{out_dir}/_checkpoints/counts")
    _await(q)
    return f"{out_dir}/changes"


def counts_from_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    """Final hourly counts: running totals only grow, so the largest per window is the last."""
    ch = spark.read.parquet(changes_path)
    return ch.groupBy("source", "window_start").agg(
        F.max("responses").alias("responses"), F.max("errors").alias("errors")
    )


def run_fact_sync(
    spark: SparkSession, landing_dir: str, schema: StructType, tenants: DataFrame, targets: TargetTables, out_dir: str,
    files_per_trigger: int = 1, run_time: str = RUN_TIME,
) -> None:
    """The fact load as a stream: each micro-batch is parsed, staged as text and merged into ``targets``.

    Marks are taken when the stream first starts and do not move; a restart finds them in
    ``<out>/marks``.  A landed version replaces an earlier one only if it is newer, and the targets
    remember the last micro-batch they took, so a repeated one changes nothing.  Unparseable and
    non-200 responses go to ``<out>/rejects``.
    """
    kept = "entity string, source string, _mark timestamp"
    if not list_names(spark, f"{out_dir}/marks"):
        targets.marks(FACT_ENTITIES).write.parquet(f"{out_dir}/marks")
    marks = read_back(spark, f"{out_dir}/marks", kept)

    def merge(pages: DataFrame, batch_id: int) -> None:
        facts = only_active(parsed_records(pages), tenants).join(F.broadcast(marks), ["entity", "source"], "left")
        facts = facts.filter(F.col("updated_at") >= F.coalesce("_mark", default_mark())).drop("_mark").persist()
        try:
            rows, columns = staged_rows(facts, tenants, run_time)
            targets.merge(rows, FACT_ENTITIES, f"stream-{batch_id}", columns, stream=(out_dir, batch_id))
        finally:
            facts.unpersist()

    stream = landed_stream(spark, landing_dir, schema, files_per_trigger)
    merged = (
        stream.filter(F.col("entity").isin(*FACT_ENTITIES)).writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/facts").trigger(availableNow=True).start()
    )
    _await(merged, _file_sink(rejected_responses(stream), f"{out_dir}/rejects", f"{out_dir}/_checkpoints/rejects"))
