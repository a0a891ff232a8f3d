"""Top-1 per key.

Expressed as ``row_number() = 1`` over a window partitioned by the key: Catalyst
inserts a partial ``WindowGroupLimit`` before the shuffle, so a key with millions of
versions ships at most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (give a total order to break ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_by(df: DataFrame, keys: Sequence[str], ts: str = "updated_at", *tiebreak: str) -> DataFrame:
    """Greatest ``ts`` per key (unreadable instants last), then the greatest ``tiebreak`` columns."""
    order = [F.col(ts).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    return latest_per_key(df, keys, order)
