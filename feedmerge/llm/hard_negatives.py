"""Hard negatives for contrastive training, found by filtering on segment summaries.

A hard negative of an anchor and one of its positives is a row of another label that scores
nearly as high as the positive, but not higher.  Scores are inner products, and most are never
computed: every vector is cut into segments of which mean and deviation are stored.  Over a
segment, the product of the means times its width, plus or minus the product of the
deviations, bounds the inner product.  Candidates whose bounds miss the wanted range of scores
drop out on the summary of the whole vector first, then on ever narrower segments, and only
those still left are scored exactly.  How many that are depends on the data: noise spread evenly
over all components leaves wide bounds.

Rows travel in blocks of a few thousand packed vectors.  Every block of anchors meets every
block of rows once, and what comes out is a few rows for each anchor and task, so neither a
common label nor a large table makes a group that has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.sinks.shipping import ship_packages
from feedmerge.sinks.workspace import ensure_checkpoint_dir

#: Widths of the segments, from the whole vector's start down; each is a multiple of the next.
WIDTHS = (64, 16, 4)
BLOCK_ROWS = 4096
#: Anchors compared with a block of rows at a time.
TILE = 128
#: Squared length, in scaled components, up to which every score is exact in a double.
LONGEST = float(1 << 53)
#: Anchors up to this many components (about 50 MB) are broadcast; more are cut into parts of that size,
#: and every part meets every partition of rows in a task of its own.
PART_COMPONENTS = 1 << 22

PACKED = "ids array<bigint>, labels array<bigint>, size int, components array<int>, means array<double>, deviations array<double>"
#: Anchors also carry the ranges of scores they look for, as many for each.
LOOKING = PACKED + ", lows array<bigint>, highs array<bigint>"


def _summaries(vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation (root of the summed squares about the mean) of every segment."""
    parts = vectors.reshape(len(vectors), -1, width).astype(np.float64)
    means = parts.mean(axis=2)
    return means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def _widened(means: np.ndarray, deviations: np.ndarray, width: int, wider: int) -> tuple[np.ndarray, np.ndarray]:
    """Summaries of segments put together from narrower ones."""
    shape = (len(means), -1, wider // width)
    means, deviations = means.reshape(shape), deviations.reshape(shape)
    mean = means.mean(axis=2)
    return mean, np.sqrt((deviations ** 2 + width * (means - mean[:, :, None]) ** 2).sum(axis=2))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            vectors = block.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            size = -(-max(1, int(sizes.max())) // WIDTHS[0]) * WIDTHS[0]
            dense = np.zeros((len(block), size), np.int32)
            dense[np.arange(size) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
            means, deviations = _summaries(dense, WIDTHS[-1])
            row = {"ids": block.column("id"), "labels": block.column("label"), "components": pa.array(dense.ravel()),
                   "means": pa.array(means.ravel()), "deviations": pa.array(deviations.ravel())}
            for name in ("lows", "highs"):
                if name in block.schema.names:
                    row[name] = block.column(name).flatten()
            lists = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in row.items()}
            lists["size"] = pa.array([size], pa.int32())
            names = [n for n in ("ids", "labels", "size", "components", "means", "deviations", "lows", "highs") if n in lists]
            yield pa.RecordBatch.from_arrays([lists[n] for n in names], names)


class _Block:
    """A packed block as matrices, with its summaries at every width."""

    def __init__(self, row: dict[str, pa.Scalar]):
        def numbers(name: str) -> np.ndarray:
            return row[name].values.to_numpy(zero_copy_only=False)

        self.ids, self.labels = numbers("ids"), numbers("labels")
        n = len(self.ids)
        self.vectors = numbers("components").reshape(n, -1).astype(np.float64)
        finest = numbers("means").reshape(n, -1), numbers("deviations").reshape(n, -1)
        self.levels = [_widened(*finest, WIDTHS[-1], w) for w in WIDTHS[:-1]] + [finest]
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        if "lows" in row:
            self.lows, self.highs = numbers("lows").reshape(n, -1), numbers("highs").reshape(n, -1)


class _Best:
    """The first ``most`` different ``(score, id)`` in every range of a block's anchors: high scores first, then small ids."""

    def __init__(self, anchors: _Block, most: int):
        self.anchors, self.most, self.lows = anchors, most, anchors.lows.copy()
        self.found = np.zeros((3, 0), np.int64)  # range (numbered over all anchors), score, id

    def add(self, ranges: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        found = np.concatenate([self.found, np.stack([ranges, scores, ids])], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        new = np.ones(found.shape[1], bool)
        new[1:] = (found[:, 1:] != found[:, :-1]).any(axis=0)
        found = found[:, new]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.most]
        last = found[:, rank == self.most - 1]  # no row below these is wanted any more
        self.lows.reshape(-1)[last[0]] = last[1]


def _meet(rows: _Block, best: _Best, tile: slice, same_label: bool) -> None:
    """Offer ``best`` the rows that score within a range of the anchors in ``tile``."""
    anchors = best.anchors
    r, a = np.arange(len(rows.ids)), np.arange(len(anchors.ids))[tile]
    left = ((rows.labels[:, None] == anchors.labels[a]) == same_label) & (rows.ids[:, None] != anchors.ids[a])

    def narrowed():
        some_r, some_a = left.any(axis=1), left.any(axis=0)
        return r[some_r], a[some_a], left[np.ix_(some_r, some_a)]

    for width, (means, deviations), (own_means, own_deviations) in zip(WIDTHS, rows.levels, anchors.levels):
        r, a, left = narrowed()
        size = min(means.shape[1], own_means.shape[1])  # what one vector lacks counts as 0
        centre = means[r, :size] @ own_means[a, :size].T * width
        spread = deviations[r, :size] @ own_deviations[a, :size].T
        spread += 1 + 1e-9 * rows.norms[r, None] * anchors.norms[a]
        left &= (centre + spread >= best.lows[a].min(axis=1)) & (centre - spread <= anchors.highs[a].max(axis=1))
    r, a, left = narrowed()
    size = min(rows.vectors.shape[1], anchors.vectors.shape[1])
    scores = rows.vectors[r, :size] @ anchors.vectors[a, :size].T
    for i in range(anchors.lows.shape[1]):
        x, y = np.nonzero(left & (scores >= best.lows[a, i]) & (scores <= anchors.highs[a, i]))
        best.add(a[y] * anchors.lows.shape[1] + i, scores[x, y].astype(np.int64), rows.ids[r[x]])


def _searcher(same_label: bool, most: int):
    """Best rows in each of an anchor's ranges, over all pairs of blocks that a task meets."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, _Best] = {}  # by the first id of a block of anchors
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                rows = _Block({k.removeprefix("row_"): v for k, v in row.items() if k.startswith("row_")})
                first = row["ids"].values[0].as_py()
                if first not in known:
                    known[first] = _Best(_Block({k: v for k, v in row.items() if not k.startswith("row_")}), most)
                for start in range(0, len(known[first].anchors.ids), TILE):
                    _meet(rows, known[first], slice(start, start + TILE), same_label)
        for best in known.values():
            anchor, place = np.divmod(best.found[0], best.lows.shape[1])
            columns = [best.anchors.ids[anchor], place.astype(np.int32), best.found[1], best.found[2]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "range", "score", "id"])

    return search


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``(anchor_id, range, score, id, rank)``: the first ``most`` rows in each of the anchors' ranges."""
    components = anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    parts = 1 + components // PART_COMPONENTS
    packed = anchors.repartition(parts).sortWithinPartitions("label", "id").mapInArrow(_pack, LOOKING)
    packed = F.broadcast(packed) if parts == 1 else packed.hint("shuffle_replicate_nl")
    pairs = rows.select([F.col(c).alias(f"row_{c}") for c in rows.columns]).crossJoin(packed)
    found = pairs.mapInArrow(_searcher(same_label, most), "anchor_id bigint, range int, score bigint, id bigint").distinct()
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the anchors of ``vectors``.

    Components are taken as whole numbers, ``floor(scale * x)``, so scores are exact and ties real;
    higher scores come first, then smaller ids.  An anchor's positives are its first ``positives``
    other rows of the same label.  For each, the first ``negatives`` rows of other labels follow that
    score at least ``least_percent`` percent of it and no more than it; fewer if there are fewer.

    Ids and labels are whole numbers.  Rows with a NULL id, label or vector take no part, nor do
    those with a component that is NULL or not finite, or whose length is beyond 9 * 10^7 once scaled.  A shorter vector
    counts as if filled up with zeros.  Repeated rows count once; of different anchors with one id
    the smallest is taken, and rows that share an anchor's id are never its partners.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_packages(spark, "feedmerge")

    doubles = F.col(vector_col).cast("array<double>")
    squares = F.aggregate(doubles, F.lit(0.0), lambda total, x: total + x * scale * x * scale)  # NULL or NaN if any is
    whole = F.transform(doubles, lambda x: F.floor(x * scale).cast("int"))
    named = vectors.filter(squares < LONGEST).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), whole.alias("vector"), is_anchor.alias("anchor"),
    ).filter("id is not null and label is not null")
    rows = named.select("id", "label", "vector").mapInArrow(_pack, PACKED).checkpoint()
    anchors = named.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.label", "a.vector").checkpoint()

    any_score = [F.array(F.lit(bound).cast("bigint")).alias(name) for name, bound in (("lows", -(1 << 53)), ("highs", 1 << 53))]
    near = _search(rows, anchors.select("*", *any_score), True, positives).checkpoint()
    # One range of scores for each positive; ranges that an anchor lacks are empty.
    by_rank = F.map_from_entries(F.collect_list(F.struct("rank", "score")))
    ranges = near.groupBy(F.col("anchor_id").alias("id")).agg(by_rank.alias("scores"))

    def bounds(bound, missing: int) -> Column:
        return F.array(*[F.coalesce(bound(F.try_element_at("scores", F.lit(r + 1))), F.lit(missing)).cast("bigint") for r in range(positives)])

    def least(score: Column) -> Column:
        return F.ceil(score.cast("decimal(20,0)") * least_percent / 100)

    # A negative score has no range: least_percent of it is more than itself.
    asked = anchors.join(ranges, "id").select(
        "id", "label", "vector", bounds(least, 1).alias("lows"), bounds(lambda s: s, 0).alias("highs"))
    far = _search(rows, asked, False, negatives)
    chosen = near.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(far, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
