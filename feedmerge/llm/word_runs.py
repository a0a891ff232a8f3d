"""Periodic runs of words: passages in which the same words come again and again.

A run is a stretch of words that repeats with a period, and that no neighbouring word
extends.  Word ``i`` and word ``i + p`` are equal all along a run of period ``p``, so a run is
found by asking, at every ``p``-th word, how far the texts from there and from ``p`` words on
agree (their longest common extension).  Summed over all periods, this harmonic grid has about
``n ln n`` points.

Extensions come from a difference cover: of every seven positions three are sampled, such
that any two positions are at most six words before a pair of samples.  Only the samples'
suffixes are sorted, in blocks of seven words; an extension then takes a few word comparisons
to reach the samples, a range minimum over the sorted suffixes' common blocks, and a few
comparisons more.

Many texts are searched at once as one array, with a different end mark behind each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.word_arrays import split_words
from feedmerge.sinks.shipping import ship_packages

#: Every difference of two positions modulo 7 occurs between two of these residues.
BLOCK, COVER = 7, (0, 1, 3)
#: Words searched at a time, unless one text alone has more, and grid points asked at a time.
CHUNK_WORDS, CHUNK_POINTS = 1 << 18, 1 << 20

_SLOT = np.array([COVER.index(r) if r in COVER else -1 for r in range(BLOCK)])
_SHIFT = np.array([
    [next(d for d in range(BLOCK) if (a + d) % BLOCK in COVER and (b + d) % BLOCK in COVER) for b in range(BLOCK)] for a in range(BLOCK)
])


class _Extensions:
    """Longest common extensions of ``words``, an array that ends in unique marks."""

    def __init__(self, words: np.ndarray, text_of: np.ndarray):
        self.words = np.concatenate([words, -np.arange(2, 2 + 2 * BLOCK)])
        blocks = len(words) // BLOCK + 1
        self.samples = (np.arange(blocks)[:, None] * BLOCK + np.array(COVER)).ravel()
        text_of = np.concatenate([text_of, np.full(2 * BLOCK, -1)])
        order, rank = self._name_blocks(text_of[self.samples])
        # Ranks by the first 1, 2, 4 ... blocks; only suffixes that still tie are sorted again.
        levels, tied = [rank], self._tied(rank[order])
        self.repeats = self.samples[order[tied]]
        while len(tied):
            step = len(COVER) << (len(levels) - 1)
            members = order[tied]
            again = np.lexsort((rank[members + step], rank[members]))
            members = members[again]
            order[tied] = members
            first, second = rank[members], rank[members + step]
            new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
            rank = rank.copy()
            rank[members] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
            levels.append(rank)
            tied = tied[self._tied(rank[members])]
        self.rank = rank
        self._minima(order, levels)

    def _name_blocks(self, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the samples by a hash of their first block and text, and equal ranks for equal ones."""
        for seed in range(100):
            odd = np.random.default_rng(seed).integers(0, 1 << 63, BLOCK + 1).astype(np.uint64) * np.uint64(2) + np.uint64(1)
            hashes = text_of.astype(np.uint64) * odd[BLOCK]
            for k in range(BLOCK):
                hashes += self.words[self.samples + k].astype(np.uint64) * odd[k]
            order = np.argsort(hashes)
            same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
            a, b = order[same], order[same + 1]
            true = text_of[a] == text_of[b]
            for k in range(BLOCK):
                true &= self.words[self.samples[a] + k] == self.words[self.samples[b] + k]
            if true.all():
                break
        else:
            raise RuntimeError("no hash tells all blocks of words apart")
        first = np.ones(len(order), bool)
        first[same + 1] = False
        rank = np.empty(len(order), np.int64)
        rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        return order, rank

    @staticmethod
    def _tied(ranks: np.ndarray) -> np.ndarray:
        """Where sorted ``ranks`` equal a neighbour."""
        equal = ranks[1:] == ranks[:-1]
        return np.flatnonzero(np.concatenate([equal, [False]]) | np.concatenate([[False], equal]))

    def _minima(self, order: np.ndarray, levels: list[np.ndarray]) -> None:
        """Sparse table over the number of whole blocks that neighbours in the order share."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(order), np.int32)  # common[i]: of the suffixes in places i - 1 and i
        live = np.flatnonzero(levels[0][a] == levels[0][b])
        a, b = a[live], b[live]
        for k in reversed(range(len(levels))):
            equal = levels[k][a] == levels[k][b]
            common[live + 1] += equal.astype(np.int32) << k
            a += equal * (len(COVER) << k)
            b += equal * (len(COVER) << k)
        self.table = [common]
        while 2 << (len(self.table) - 1) <= len(common):
            last, half = self.table[-1], 1 << (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _matching(self, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal, counted up to ``most``, which is less than a block."""
        found, live = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for k in range(BLOCK - 1):
            live &= (k < most) & (self.words[a + k] == self.words[b + k])
            found += live
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from positions ``a`` and ``b`` (of one text, never the same) on."""
        shift = _SHIFT[a % BLOCK, b % BLOCK]
        found = self._matching(a, b, shift)
        synced = np.flatnonzero(found == shift)
        x, y = a[synced] + shift[synced], b[synced] + shift[synced]
        ranks = [self.rank[len(COVER) * (at // BLOCK) + _SLOT[at % BLOCK]] for at in (x, y)]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks)
        level = np.frexp(high - low + 1)[1] - 1
        blocks = np.zeros(len(synced), np.int64)
        for k in np.unique(level):
            here = level == k
            blocks[here] = np.minimum(self.table[k][low[here]], self.table[k][high[here] - (1 << k) + 1])
        whole = blocks * BLOCK
        found[synced] += whole + self._matching(x + whole, y + whole, BLOCK - 1)
        return found


def find_runs(words: np.ndarray, bounds: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all runs, in this order, in texts of word numbers.

    ``bounds`` are the places where the texts begin, and the end of the last.
    """
    sizes = np.diff(bounds)
    text_of = np.repeat(np.arange(len(sizes)), sizes + 1)
    marked = np.full(len(text_of), -1, np.int64)
    ends = np.cumsum(sizes + 1) - 1
    inside = np.ones(len(marked), bool)
    inside[ends] = False
    marked[inside] = words
    marked[ends] = -2 * BLOCK - 2 - np.arange(len(sizes))
    extension = _Extensions(marked, text_of)
    # A run of min_length words repeats whole blocks; without any, a text has no run.
    texts = np.unique(text_of[extension.repeats]) if min_length * (min_repeats - 1) // min_repeats >= 2 * BLOCK - 1 else np.arange(len(sizes))
    periods = sizes[texts] // min_repeats
    text = np.repeat(texts, periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (sizes[text] - 1) // np.maximum(period, 1)
    found, start = [], 0
    total = np.concatenate([[0], np.cumsum(points)])
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + CHUNK_POINTS, "right")) - 1)
        found.append(_runs_on_grid(extension, ends - sizes, text[start:stop], period[start:stop], points[start:stop], min_length, min_repeats))
        start = stop
    runs = np.concatenate([np.zeros((0, 4), np.int64), *found])
    # Of the same stretch found with several periods, the smallest is its period.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1)])] if len(runs) else runs
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _runs_on_grid(extension, begins, text, period, points, min_length, min_repeats) -> np.ndarray:
    p, t = np.repeat(period, points), np.repeat(text, points)
    at = begins[t] + (np.arange(len(p)) - np.repeat(np.cumsum(points) - points, points)) * p
    equal = extension.words[at] == extension.words[at + p]
    p, t, at = p[equal], t[equal], at[equal]
    end = at + extension(at, at + p)
    # The first grid point of a run lies less than a period behind its start.
    far = end - at > np.maximum((min_repeats - 1) * p, min_length - p) - p
    p, t, at, end = p[far], t[far], at[far], end[far]
    first = np.ones(len(p), bool)
    first[1:] = (p[1:] != p[:-1]) | (t[1:] != t[:-1]) | (end[1:] != end[:-1])
    p, t, at, end = p[first], t[first], at[first], end[first]
    low, high = np.maximum(begins[t], at - p + 1), at.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        reaches = middle + extension(middle, middle + p[open_]) >= at[open_]
        high[open_] = np.where(reaches, middle, high[open_])
        low[open_] = np.where(reaches, low[open_], middle + 1)
    length = end + p - low
    long = length >= np.maximum(min_length, min_repeats * p)
    return np.stack([t, low - begins[t], length, p], axis=1)[long]


def _search(texts: pa.Array, min_length: int, min_repeats: int) -> pa.Array:
    """Runs and collapsed text of every text of a batch."""
    words, bounds = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    found, start = [np.zeros((0, 4), np.int64)], 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + CHUNK_WORDS, "right")) - 1)
        runs = find_runs(codes[bounds[start]:bounds[stop]], bounds[start:stop + 1] - bounds[start], min_length, min_repeats)
        found.append(runs + [start, 0, 0, 0])
        start = stop
    text, begin, length, period = np.concatenate(found).T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, bounds[text] + begin + period, 1)
    np.add.at(change, bounds[text] + begin + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32), words.filter(pa.array(kept)))
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (begin, length, period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), pc.binary_join(lists, " ")], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, text_col: str = "text", min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """``docs`` with ``runs``, an array of ``(start, length, period)`` in words, and the text ``collapsed``.

    A run has at least ``min_length`` words and ``min_repeats`` (2 or more) periods; its period is
    the smallest that fits, and runs are sorted by start, then period.  Words are what stands
    between ASCII white space, numbered from 0.  ``collapsed`` keeps each run's first period only
    and puts one space between words.  A NULL, empty or blank text has no runs and collapses to an
    empty one.  Rows stay as they are, repeated ones and NULL ids included; columns of these two
    names are replaced.  Nothing moves between tasks.
    """
    if min_repeats < 2 or min_length < 2:
        raise ValueError("a run repeats at least once")
    ship_packages(docs.sparkSession, "feedmerge")

    @F.arrow_udf("runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        return _search(texts, min_length, min_repeats)

    names = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.withColumn("_found", search(text_col)).select(*names, "_found.runs", "_found.collapsed")


def summarize_runs(found: DataFrame) -> DataFrame:
    """The result of ``periodic_runs`` in numbers and digests in place of ``text``, ``runs`` and ``collapsed``.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times length by period) are
    those of the run that repeats most often, the first of equal ones, and NULL without runs.  The
    digests tell whether two versions of a corpus have the same runs and the same collapsed text.
    """
    def more(best, run):
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    most = F.aggregate("runs", F.get("runs", F.lit(0)), more)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    names = [c for c in found.columns if c not in ("text", "runs", "collapsed")]
    summed = found.select(
        *names, F.size("runs").cast("bigint").alias("n_runs"), most.alias("_most"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return summed.select(
        *names, "n_runs", "_most.start", "_most.length", "_most.period",
        F.floor(F.col("_most.length") * 1000 / F.col("_most.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
