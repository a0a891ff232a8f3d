"""Row numbers within groups that stay distributed when one group is huge.

``row_number()`` over a window partitioned by the group puts a whole group in one
task; a source holding a third of all rows would then sort on one core.  Here the
rows are range-partitioned on the full sort key (a hot group spreads over many
partitions), numbered inside each partition, and shifted by the row counts of the
same group in earlier partitions.  The counts table has one row per partition and
group, so it is small and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_sequence(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order within a group (break ties explicitly).  The
    range-partitioned input is checkpointed, so both uses of it see the same rows in
    the same partitions even if a task is retried.
    """
    from feedmerge.sinks.workspace import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc() for g in group] + list(order)
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_part", *group).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = numbered.join(F.broadcast(offsets), ["_part", *group])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_part", "_local", "_offset")
