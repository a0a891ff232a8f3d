"""Bounded labelled samples for fitting small models on the submitting machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_per_class(labels: DataFrame, id_col: str, label_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` ``(id, label)`` rows of each class, or all if it has fewer; NULLs are left out.

    A hash of the id decides, with a share that follows from the class's size.  A repeated id
    counts once, with its smallest label.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("id is not null and label is not null")
    rows = rows.groupBy("id").agg(F.min("label").alias("label"))
    share = rows.groupBy("label").agg((F.lit(per_class) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(share), "label").filter(draw < F.col("share")).select("id", "label")


def labelled_texts(docs: DataFrame, picked: DataFrame, id_col: str, text_col: str, max_bytes: int = 200_000) -> list[tuple[str, object]]:
    """``(text, label)`` of the picked ids, in id order, one text for each id; ``picked`` is a bounded sample.

    Texts of more than ``max_bytes`` are not learned from, so the sample's size is bounded as well.
    Of several texts with one id the smallest counts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.octet_length("text") <= max_bytes)
    rows = texts.join(F.broadcast(picked), "id").groupBy("id").agg(F.min(F.struct("text", "label")).alias("t")).select("id", "t.*").collect()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: r["id"])]


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id, written as text, leaves ``fold``; NULL ids are in no fold."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
