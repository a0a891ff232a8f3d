"""The corpus operators applied to the tables of a data directory.

Each job takes ``(spark, data_dir)``, covers its whole table and returns one row for each
document or page, unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.decontamination import contained_items
from feedmerge.llm.labelled import in_fold
from feedmerge.llm.language_id import fit_languages, identify_language
from feedmerge.llm.license_notices import scan_licenses
from feedmerge.llm.line_spread import drop_widespread_lines
from feedmerge.llm.mixing import mixing_rates
from feedmerge.llm.near_duplicates import near_duplicates
from feedmerge.llm.page_text import extract_text
from feedmerge.llm.quality_cnn import fit_quality, score_quality
from feedmerge.llm.quality_rules import judge_quality
from feedmerge.llm.sharding import shard_by_bytes
from feedmerge.llm.url_templates import filter_urls
from feedmerge.sinks.workspace import ensure_checkpoint_dir
from feedmerge.sources.tables import read_table

SHARDS = 40
#: Bytes that a record takes beside its text.
RECORD_BYTES = 16

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Licences that a document may carry as a bare phrase, which is reported apart.
BASE_LICENSES = ("cc-by", "gpl", "reserved")

#: Shares of the tokens of a mixed corpus, by the domains of ``labelled_domains``.
MIX = {"clean": 0.97, "rough": 0.03, "toxic": 0.0}


def record_size(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("bigint")


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)``: toxic documents, rough ones of poor quality, and clean ones."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have near-equal bytes and keep a text's copies together."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", record_size().alias("size"), F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("text_hash")).checkpoint()
    placed = shard_by_bytes(sizes, SHARDS, F.col("text_hash"), F.col("size"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a network that has not seen the held-out third of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = in_fold("doc_id", 3, 1)
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by what its path template has shown."""
    return filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that the corpus has the token shares of ``MIX``."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return mixing_rates(docs, labelled_domains(labels), MIX, anchor="clean")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds: whole, or at least four fifths of it."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts of every document, and whether counts and likelihood under trusted writing keep it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    judged = judge_quality(docs.select("doc_id", "text"), labels.filter("quality = 1 and toxic = 0"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likelihood_ratio")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sources."""
    return drop_widespread_lines(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    known = docs.filter(~held_out)
    found = identify_language(docs.select("doc_id", "text"), fit_languages(docs, known.select("doc_id", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, and where the bare phrases of ``BASE_LICENSES`` stand."""
    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    scanned = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    named = scanned.withColumn("base", F.filter("licenses", lambda x: x["label"].isin(*BASE_LICENSES)))
    return named.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"), F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"), labels(F.col("base")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"))
