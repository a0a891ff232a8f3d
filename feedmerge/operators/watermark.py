"""Per-source watermarks and the incremental filter.

The watermark of a source is the greatest ``updated-at`` instant its target holds;
it is a batch cursor, not a streaming watermark: late records are still merged,
they are only not re-requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.instants import DEFAULT_MARK, default_mark


def changed_since(
    records: DataFrame,
    marks: DataFrame,
    keys: Sequence[str] = ("entity",),
    ts: str = "updated_at",
    default: str = DEFAULT_MARK,
) -> DataFrame:
    """Records at or after their ``(*keys, source)`` mark; unknown sources use ``default``.

    ``marks`` has one row per key and source (bounded by the tenant list), so it is
    broadcast; records never shuffle for this filter.  Records without a readable
    instant are dropped.
    """
    m = marks.select(*keys, "source", F.col("mark").alias("_mark"))
    joined = records.join(F.broadcast(m), [*keys, "source"], "left")
    bound = F.coalesce(F.col("_mark"), default_mark(default))
    return joined.filter(F.col(ts) >= bound).drop("_mark")
