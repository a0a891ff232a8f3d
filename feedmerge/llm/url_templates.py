"""URL filter: block and allow rules, and a tree of path templates learned from labelled URLs.

For each host the paths form a tree.  A segment that varies from page to page (numbers, hashes,
or simply very many different names at one place) becomes a wildcard.  Sibling branches whose
labelled shares of bad URLs do not differ measurably are merged, so that evidence adds up.
What is left are templates such as ``/en/*``; a template is rejected when its smoothed share of
bad URLs is high.  Without evidence a template passes.

Rules label the URLs that they cover, and words that unwanted sites carry in their names label
the others.  Such a word alone condemns nothing: a health site's page about poker goes with the
clean pages around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.sinks.workspace import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and path after the first "://".
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: A segment that is an identifier by its looks: it holds a digit.
IDENTIFIER = r"[0-9]"
#: Words that mark a URL as an example of an unwanted one.
UNWANTED = (
    "adult ads bet bets betting casino escort escorts gambling jackpot malware phishing pills poker porn roulette sex slots spam tracker "
    "torrent torrents viagra warez xxx").split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path; both empty for NULL and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.regexp_extract(url, PARTS, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path`` -> verdict) that fits, and its verdict; NULL for none.

    A rule fits its host and all subdomains where the URL's path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, prefix = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def rejected_shapes(
    urls: DataFrame, max_names: int = 32, min_share: float = 0.05, min_z: float = 2.0, smoothing: float = 1.0, purity: float = 0.7,
) -> DataFrame:
    """``(host, shape)`` of the paths whose template is mostly bad.

    ``urls`` has ``host``, ``shape`` (array of segments) and ``bad``: true, false, or NULL where
    unlabelled.  A template is split by its next segment as long as it holds both good and bad
    URLs, however deep that is.  At a place with more than ``max_names`` names, those with less
    than ``min_share`` of its URLs become a wildcard.  Branches merge unless their bad shares
    differ by ``min_z`` standard errors; a branch without labels stays alone.  By default two
    URLs without a good one beside them reject a template, and a single one never does.
    """
    sums = [F.sum(c).alias(c) for c in ("n", "labelled", "bad")]
    counted = urls.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    split = counted.withColumn("template", F.lit("")).checkpoint()
    tree, level, at = split.limit(0), 0, ["host", "template", "segment"]
    while not split.isEmpty():
        placed = split.withColumn("segment", F.coalesce(F.get("shape", F.lit(level)), F.lit("")))
        names = placed.groupBy(at).agg(*sums)
        whole = names.groupBy("host", "template").agg(F.count("*").alias("names"), *[F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "bad")])
        rest = F.col("all_labelled") - F.col("labelled")
        share = F.col("all_bad") / F.col("all_labelled")
        error = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / rest))
        apart = F.abs(F.col("bad") / F.col("labelled") - (F.col("all_bad") - F.col("bad")) / rest)
        merged = F.when((F.col("labelled") > 0) & (rest > 0), apart <= min_z * error).otherwise(False)
        rare = (F.col("names") > max_names) & (F.col("n") < min_share * F.col("all_n"))
        mixed = (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_labelled"))
        step = F.when(~mixed | (F.col("segment") == ""), "").when(rare, "/*").when(merged, "/~").otherwise(F.concat(F.lit("/"), "segment"))
        steps = names.join(whole, ["host", "template"]).select(*at, step.alias("step"), mixed.alias("mixed"))
        level += 1
        deeper = F.col("mixed") & (F.size("shape") > level)
        moved = placed.join(steps, at).select("host", "shape", "n", "labelled", "bad", F.concat("template", "step").alias("template"), deeper.alias("deeper")).checkpoint()
        tree = tree.unionByName(moved.filter("not deeper").drop("deeper"))
        split = moved.filter("deeper").drop("deeper")
    evidence = tree.groupBy("host", "template").agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled"))
    bad = evidence.filter((F.col("bad") + smoothing) / (F.col("labelled") + 2 * smoothing) >= purity)
    return tree.join(bad, ["host", "template"], "left_semi").select("host", "shape")


def names_unwanted(host: Column, path: Column) -> Column:
    """Whether a word of ``UNWANTED`` stands in the host or path; NULL without a host."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), "[^a-z]+")
    return F.when(host != "", F.arrays_overlap(words, F.lit(UNWANTED)))


def filter_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A fitting rule decides.  For the others the template tree does, which learns from the rules'
    verdicts and from ``names_unwanted``.  URLs without a host share one empty host and pass.  Every
    row is kept, repeated ones too; existing columns of these names are replaced.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    parsed = pages.withColumns({"_host": host, "_path": path})
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    segments = F.filter(F.split("_path", "/"), lambda s: s != "")
    shape = F.transform(segments, lambda s: F.when(s.rlike(IDENTIFIER), "*").otherwise(s))
    judged = parsed.withColumns({"_rule": rule, "_verdict": verdict, "_shape": shape})
    label = F.coalesce(F.col("_verdict") == "block", names_unwanted(F.col("_host"), F.col("_path")))
    shapes = rejected_shapes(judged.select(F.col("_host").alias("host"), F.col("_shape").alias("shape"), label.alias("bad")))
    bad = shapes.select(F.col("host").alias("_host"), F.col("shape").alias("_shape"), F.lit("block").alias("_learned"))
    return judged.join(bad, ["_host", "_shape"], "left").withColumns({
        "host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule"), "verdict": F.coalesce("_verdict", "_learned", F.lit("allow")),
    }).drop("_host", "_path", "_shape", "_rule", "_verdict", "_learned")
