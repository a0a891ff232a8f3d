"""Removing boilerplate lines: those that stand on many different sites.

How far a line is spread is the number of distinct sites that carry it.  A HyperLogLog
sketch per line hash estimates it in one aggregation, whatever the number of copies.  Only
lines whose estimate lies near the threshold, where the estimate's error matters, get an
exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.sinks.workspace import ensure_checkpoint_dir


def line_hash(line: Column) -> Column:
    """Hash of a line without its outer white space; NULL for a blank one."""
    bare = F.btrim(line, F.lit(" \t\x0b\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int, margin: float = 0.1, log2_registers: int = 12) -> DataFrame:
    """``(line)`` hashes from ``(line, site)`` rows that stand on ``min_sites`` or more distinct sites.

    Estimates within ``margin`` of the threshold are counted exactly; the margin is over four
    standard errors of a sketch of ``2 ** log2_registers`` registers.
    """
    spread = (
        lines.groupBy("line").agg(F.count("site").alias("rows"), F.hll_sketch_agg("site", F.lit(log2_registers)).alias("sketch"))
        .filter(F.col("rows") >= min_sites).select("line", F.hll_sketch_estimate("sketch").alias("sites")).checkpoint()
    )
    low, high = min_sites * (1 - margin) - 1, min_sites * (1 + margin) + 1
    near = spread.filter(F.col("sites").between(low, high)).select("line")
    exact = (
        lines.join(near, "line", "left_semi").select("line", "site").distinct()
        .groupBy("line").agg(F.count("site").alias("sites")).filter(F.col("sites") >= min_sites)
    )
    return spread.filter(F.col("sites") > high).select("line").unionByName(exact.select("line"))


def drop_widespread_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 5,
) -> DataFrame:
    """``docs`` with boilerplate lines cut from the text, and ``n_lines_cut``, their number.

    Lines are split at ``\\n`` and compared without outer white space.  The number of sites alone
    decides, however short a line is; blank lines and lines on fewer than ``min_sites`` sites stay
    as they are.  A NULL site counts as none; a NULL text stays NULL with 0 lines cut; a text of
    boilerplate only becomes empty.  Every row is kept, repeated ones and those with a NULL id
    included.  An existing column ``n_lines_cut`` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = F.split(F.col(text_col), "\n")
    hashes = F.array_compact(F.array_distinct(F.transform(parts, line_hash)))
    # The text's hash beside the id: documents without an id would otherwise share one key.
    key = F.xxhash64(text_col)
    lines = docs.select(F.col(id_col).alias("id"), key.alias("text_hash"), F.col(site_col).alias("site"), F.explode_outer(hashes).alias("line")).filter("line is not null")
    lines = lines.checkpoint()  # ids and hashes only; the texts are split once
    wide = widespread_lines(lines.select("line", "site"), min_sites).checkpoint()
    cuts = lines.join(wide, "line").groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("line").alias("_cuts"))
    kept = F.filter(parts, lambda line: ~F.coalesce(F.array_contains("_cuts", line_hash(line)), F.lit(False)))
    joined = docs.drop("n_lines_cut").join(cuts, docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_hash")), "left")
    cut = F.when(F.col("_cuts").isNotNull() & F.col(text_col).isNotNull(), F.size(parts) - F.size(kept)).otherwise(0)
    text = F.when(F.col("_cuts").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col(text_col))
    others = [c for c in docs.columns if c != "n_lines_cut"]
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in others], cut.alias("n_lines_cut"))
