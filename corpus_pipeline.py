"""From raw documents to training shards, in five stages.

Poor text goes first, then near copies, then documents that hold benchmark items.  What is
left is mixed to the target weights and laid out in shards.  Each stage reads what the one
before it wrote, so a stage that fails can run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.decontamination import drop_contaminated
from feedmerge.llm.jobs import SHARDS, labelled_domains, record_size
from feedmerge.llm.mixing import mix
from feedmerge.llm.near_duplicates import drop_near_duplicates
from feedmerge.llm.quality_cnn import drop_poor_quality
from feedmerge.llm.sharding import shard_by_bytes
from feedmerge.sinks.workspace import new_run_dir
from feedmerge.sources.tables import read_table

#: Poor text is gone by then, and toxic text is not wanted at all.
TARGETS = {"clean": 1.0, "toxic": 0.0}


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    return drop_poor_quality(docs, read_table(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights ask for."""
    return mix(docs, labelled_domains(read_table(spark, sf_dir, "labels")), TARGETS, anchor="clean")


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return shard_by_bytes(docs, SHARDS, F.col("text"), record_size(), F.col("doc_id"))


STAGES = [
    ("quality", quality), ("near_copies", near_copies), ("decontamination", decontamination), ("mixing", mixing), ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's output is written to the shared workspace and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
