"""Rule-based quality filter: surface counts, and how likely a text is under trusted writing.

The likelihood rule compares two models of hashed word n-grams, each a multinomial over the
same buckets: one of trusted documents, one of the whole corpus.  A document's score is the
mean log ratio of its n-grams, so long and short texts compare; below the threshold it goes.
Each document is judged by its own text and the two models alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which separates words.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _count(text: Column, chars: str) -> Column:
    """How many of some ASCII characters a text has."""
    left = text
    for c in chars:
        left = F.replace(left, F.lit(c), F.lit(""))
    return (F.octet_length(text) - F.octet_length(left)).cast("bigint")


def neighbours(hashes: str, distance: int = 1, join=F.xxhash64) -> Column:
    """Hash of each element together with the one ``distance`` further on; the last ones have none."""
    n = F.greatest(F.lit(0), F.size(hashes) - distance)
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, distance + 1, n), lambda a, b: join(a, b))


def surface_counts(docs: DataFrame, text_col: str = "text", window: int = 8) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` are the words in ``window``-word sequences found twice or more in the
    text, the first included.  A NULL text has no words and no lines.  Existing columns of
    these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.drop(*names).withColumns({
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "_bare": F.btrim(text, F.lit(" \t\n\x0b\f\r")), "n_symbols": _count(text, SYMBOLS),
    })
    texts = F.when(F.col("_bare") != "", F.split("_bare", SPACES)).otherwise(F.array().cast("array<string>"))
    split = split.withColumn("_texts", texts).withColumns({
        "_words": F.transform("_texts", lambda w: F.xxhash64(w)), "word_chars": F.length(F.array_join("_texts", "")).cast("bigint"),
    })
    # Each step is a column of its own: what a lambda refers to must not be computed per element.
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("bigint"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
    })
    def repeats(hashes: str) -> Column:
        return F.size(F.array_distinct(hashes)) < F.size(hashes)

    # A window's hash joins those of its two halves.  Most texts repeat no half; they stop there.
    half, width = window // 2, 1
    while width < half:
        hashed = hashed.withColumn("_words", neighbours("_words", min(width, half - width)))
        width += min(width, half - width)
    if window > 1:
        hashed = hashed.withColumn("_words", F.when(repeats("_words"), F.col("_words")))
    while width < window:
        hashed = hashed.withColumn("_words", neighbours("_words", min(width, window - width)))
        width += min(width, window - width)
    hashed = hashed.withColumnRenamed("_words", "_windows")
    # Where a window comes twice, sort (hash, place): equal windows become neighbours.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = hashed.withColumn("_placed", F.when(repeats("_windows"), placed))
    twice = F.filter("_placed", lambda p, k: F.coalesce(
        (F.get("_placed", k - 1)["h"] == p["h"]) | (F.get("_placed", k + 1)["h"] == p["h"]),
        F.get("_placed", k - 1)["h"] == p["h"], F.get("_placed", k + 1)["h"] == p["h"], F.lit(False)))
    found = sorted_.withColumn("_starts", F.sort_array(F.transform(twice, lambda p: p["i"])))
    # A window covers its words up to the next such window's start.
    covers = F.transform("_starts", lambda at, k: F.least(F.lit(window), F.coalesce(F.get("_starts", k + 1) - at, F.lit(window))))
    total = F.aggregate(covers, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).select(*[c for c in docs.columns if c not in names], *names)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of trusted to corpus probability, by n-gram bucket."""

    weights: tuple[float, ...]

    @staticmethod
    def ngrams(docs: DataFrame, text_col: str) -> DataFrame:
        """``docs`` with ``_ngrams``: hashes of the single and paired tokens (words, or runs of other signs)."""
        tokens = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]++"), F.lit(0))
        single = docs.withColumn("_tokens", F.transform(tokens, lambda t: F.hash(t)))
        return single.withColumn("_ngrams", F.concat("_tokens", neighbours("_tokens", join=F.hash))).drop("_tokens")

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = 1 << 14,
        max_trusted: int = 50_000, smoothing: float = 5.0,
    ) -> LikelihoodRatio:
        """Count n-grams over all of ``docs``, and over the trusted ones apart; ``buckets`` is a power of two.

        ``max_trusted`` bounds the trusted sample, taken by a hash of the id.  ``smoothing`` is added
        to how often a bucket came and how often it was to be expected, so rare ones weigh little.
        """
        trusted = trusted_ids.select(F.col(id_col).alias("_id")).filter("_id is not null").distinct().orderBy(F.xxhash64("_id")).limit(max_trusted)
        grams = cls.ngrams(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")), "body")
        # explode_outer: for a plain explode, the optimizer would copy the array into a filter below it.
        counts = (
            grams.join(F.broadcast(trusted), F.col("id") == F.col("_id"), "left").select(F.explode_outer("_ngrams").alias("h"), F.col("_id").isNotNull().alias("t"))
            .filter("h is not null").groupBy(F.col("h").bitwiseAND(F.lit(buckets - 1)).alias("b")).agg(F.count("*").alias("all"), F.count_if("t").alias("trusted")).collect()
        )
        share = sum(c["trusted"] for c in counts) / max(1, sum(c["all"] for c in counts))
        weights = [0.0] * buckets
        for c in counts:
            weights[c["b"]] = math.log((c["trusted"] + smoothing) / (c["all"] * share + smoothing))
        return cls(tuple(weights))

    def score(self, docs: DataFrame, text_col: str = "text", name: str = "likelihood_ratio") -> DataFrame:
        """``docs`` with the mean log ratio of each text's n-grams; 0 for a text without any."""
        weights = F.split(F.lit(",".join(f"{w:.4f}" for w in self.weights)), ",").cast("array<double>")
        total = F.aggregate("_ngrams", F.lit(0.0), lambda s, h: s + F.get(weights, h.bitwiseAND(F.lit(len(self.weights) - 1))))
        mean = total / F.greatest(F.lit(1), F.size("_ngrams"))
        return self.ngrams(docs, text_col).withColumn(name, mean).drop("_ngrams")


def judge_quality(
    docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20,
    max_repeated_percent: int = 30, threshold: float = -0.25,
) -> DataFrame:
    """``docs`` with the surface counts, ``likelihood_ratio``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent`` of them
    in repeated sequences.  Of the rest, documents with a likelihood ratio of ``threshold`` or
    more are kept.  NULL and empty texts fail; every input row has a row in the result.  Without
    trusted documents all ratios come close to a constant of the corpus.
    """
    scored = LikelihoodRatio.fit(docs, trusted_ids, id_col, text_col).score(surface_counts(docs, text_col), text_col)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("likelihood_ratio") >= threshold))
