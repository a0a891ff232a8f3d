"""Sharding by sampled splitters: near-equal bytes, copies of a text side by side.

Rows are ordered by a hash of their text.  A sample of keys, drawn in proportion to the
rows' sizes, gives the quantiles that cut this order into many small ranges.  The exact
bytes of each range are then added up, and a range that came out overfull is sampled and
cut again until none is left.  With exact totals before every range, each row knows its
place in the whole order, and the order is cut into shards of near-equal bytes.

A text's copies stay in one shard unless they alone fill a range, so a text that makes up
a third of the corpus spreads over many shards and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lowest bigint: a splitter that carries it stands before every row with the same text.
FIRST = -(1 << 63)


def _numbers(values: list[int]) -> Column:
    """A constant array; one literal, however long."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(splitters: list[tuple[int, int]], group: Column, tie: Column) -> Column:
    """How many of the sorted splitters are at or below the key, by binary search on the JVM."""
    steps = len(splitters).bit_length()
    padded = splitters + [((1 << 63) - 1, (1 << 63) - 1)] * ((1 << steps) - 1 - len(splitters))
    if not padded:
        return F.lit(0)
    groups, ties = (_numbers([s[i] for s in padded]) for i in (0, 1))

    def step(low: Column, half: Column) -> Column:
        at = (low + half).cast("int")
        g, t = F.element_at(groups, at), F.element_at(ties, at)
        return F.when((g < group) | ((g == group) & (t <= tie)), at).otherwise(low)

    halves = F.array(*[F.lit(1 << i) for i in reversed(range(steps))])
    return F.least(F.aggregate(halves, F.lit(0), step), F.lit(len(splitters)))


def _cut(samples: list, goal: float) -> list[tuple[int, int]]:
    """Splitters at every ``goal`` of sampled weight; inside a text's copies only where they fill a range."""
    cuts, weight = [], 0.0
    for group, tie, w in samples:
        weight += w
        if weight >= goal:
            weight = 0.0
            whole = not cuts or cuts[-1][0] != group
            cuts.append((group, FIRST if whole else tie))
    return cuts


def _next(group: int, tie: int) -> tuple[int, int]:
    """The smallest key behind this one."""
    return (group, tie + 1) if tie < (1 << 63) - 1 else (group + 1, FIRST) if group < (1 << 63) - 1 else (group, tie)


def shard_by_bytes(
    rows: DataFrame, shards: int, group: Column, size: Column, tie: Column, ranges_per_shard: int = 64, samples_per_range: int = 16,
) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``group`` is a value whose rows belong together, ``size`` the bytes of a row and ``tie``
    tells the rows of a group apart.  NULLs in them count as a value or as size 0.  Rows alike in
    all three are interchangeable: one task places them, in as many shards as their bytes fill.  The driver holds about
    ``shards * ranges_per_shard * samples_per_range`` sampled keys, whatever the input's size.
    An existing column named ``shard`` or ``slot`` is replaced; an empty table stays empty.
    """
    keyed = rows.drop("shard", "slot").withColumns({
        "_group": F.xxhash64(group), "_tie": F.xxhash64(tie, group), "_size": F.coalesce(size, F.lit(0)).cast("bigint"),
    })
    names = [c for c in keyed.columns if c not in ("_group", "_tie", "_size")]
    keys = keyed.select("_group", "_tie", "_size")
    total = keys.agg(F.sum("_size")).first()[0] or 0
    goal = max(1.0, total / (shards * ranges_per_shard))  # bytes of a range
    unit = goal / samples_per_range                       # bytes that one sampled key stands for
    splitters: list[tuple[int, int]] = []
    overfull, draw = [0], 0
    while True:
        weight = F.greatest(F.lit(1.0), F.col("_size") / unit)
        chance = F.pmod(F.xxhash64("_group", "_tie", F.lit(draw)), F.lit(1 << 30)) / float(1 << 30)
        place = _range_of(splitters, F.col("_group"), F.col("_tie"))
        drawn = keys.filter((chance < F.col("_size") / unit) & place.isin(overfull)).select("_group", "_tie", weight.alias("w"), place.alias("r"))
        by_range: dict[int, list] = {}
        for r in sorted(drawn.collect()):
            by_range.setdefault(r.r, []).append(r[:3])
        splitters = sorted({*splitters, *(cut for found in by_range.values() for cut in _cut(found, samples_per_range))})
        place = _range_of(splitters, F.col("_group"), F.col("_tie"))
        totals = keys.groupBy(place.alias("r")).agg(
            F.sum("_size").alias("bytes"), F.count("*").alias("n"),
            F.min(F.struct("_group", "_tie")).alias("low"), F.max(F.struct("_group", "_tie")).alias("high")).orderBy("r").collect()
        overfull = [t.r for t in totals if t.bytes > 3 * goal and t.low != t.high]
        draw += 1
        if not overfull:
            break
        # A key that fills a range by itself gets one of its own; there are at most as many as ranges.
        heavy = keys.filter(place.isin(overfull)).groupBy("_group", "_tie").agg(F.sum("_size").alias("bytes")).filter(F.col("bytes") > goal)
        splitters = sorted({*splitters, *(key for h in heavy.collect() for key in ((h._group, h._tie), _next(h._group, h._tie)))})

    own = {t.r: t for t in totals}
    bytes_before, rows_before = [0], [0]
    for r in range(len(splitters) + 1):
        bytes_before.append(bytes_before[-1] + (own[r].bytes if r in own else 0))
        rows_before.append(rows_before[-1] + (own[r].n if r in own else 0))
    order = Window.partitionBy("_range").orderBy("_group", "_tie")
    ranged = keyed.withColumn("_range", place).withColumns({
        "_end": F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)), "_n": F.row_number().over(order) - 1,
    })
    # A text's rows in a range go where their middle byte falls; rows that fill a range alike go one by one.
    copies = Window.partitionBy("_range", "_group")
    alike = [t.r for t in totals if t.low == t.high and t.bytes > 3 * goal]
    begin, end = F.col("_end") - F.col("_size"), F.col("_end")
    middle = F.element_at(_numbers(bytes_before), F.col("_range") + 1) + F.when(F.col("_range").isin(alike), begin + end).otherwise(
        F.min(begin).over(copies) + F.max(end).over(copies)) / 2
    placed = ranged.withColumns({
        "shard": F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int"),
        "_n": F.element_at(_numbers(rows_before), F.col("_range") + 1) + F.col("_n"),
    })
    firsts = F.broadcast(placed.groupBy("shard").agg(F.min("_n").alias("_first")))
    return placed.join(firsts, "shard").select(*names, "shard", (F.col("_n") - F.col("_first")).alias("slot"))
