import random

import numpy as np
import pytest
from helpers import prose, rows_by

from feedmerge.llm.word_runs import find_runs, periodic_runs


def brute_runs(words, min_length, min_repeats):
    """Every maximal stretch of every period; of one stretch the smallest period."""
    best = {}
    for p in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + p < len(words):
            if words[i] != words[i + p]:
                i += 1
                continue
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(min_length, min_repeats * p):
                best.setdefault((i, j + p - i), p)
            i = j
    return sorted((s, n, p) for (s, n), p in best.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [rng.randint(0, rng.choice([1, 3, 40])) for _ in range(rng.randint(1, 30))]
        words += (part * rng.randint(1, 8))[:rng.randint(1, 150)]
    return words


@pytest.mark.parametrize("min_length, min_repeats", [(24, 3), (6, 2), (2, 2), (40, 4)])
def test_runs_equal_brute_force(min_length, min_repeats):
    rng = random.Random(min_length)
    texts = [repetitive(rng) for _ in range(250)]
    texts += [[], [1], [1] * 200, [1, 2] * 60, texts[0], texts[0]]
    bounds = np.cumsum([0, *map(len, texts)])
    got = find_runs(np.array([w for t in texts for w in t], np.int64), bounds, min_length, min_repeats)
    want = [(i, *run) for i, t in enumerate(texts) for run in sorted(brute_runs(t, min_length, min_repeats), key=lambda r: (r[0], r[2]))]
    assert [tuple(r) for r in got.tolist()] == want
    assert want


def test_a_text_keeps_one_period_of_each_run(spark):
    chorus = " ".join(f"w{i}" for i in range(9))
    intro, outro = prose(1, 30), prose(2, 30)
    song = intro + "\n" + "  ".join([chorus] * 4) + " w0\tw1 " + outro
    rows = [(1, song), (2, intro), (3, None), (4, ""), (5, " \n\x0b "), (None, "la " * 50), (1, song), (6, "é x ñ " * 12)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, runs int")
    got = periodic_runs(df)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"] and got.count() == len(rows)
    by_id = rows_by(got, "doc_id")
    assert [tuple(r) for r in by_id[1].runs] == [(30, 38, 9)]
    assert by_id[1].collapsed == f"{intro} {chorus} {outro}"
    assert by_id[2].runs == [] and by_id[2].collapsed == intro
    assert {(len(by_id[i].runs), by_id[i].collapsed) for i in (3, 4, 5)} == {(0, "")}
    assert [tuple(r) for r in by_id[None].runs] == [(0, 50, 1)] and by_id[None].collapsed == "la"
    assert by_id[6].collapsed == "é x ñ"
    assert periodic_runs(df.limit(0)).count() == 0


def test_a_very_long_text_is_searched_whole(spark):
    head, chorus = prose(3, 300_000, 50_000), prose(4, 5000, 50_000)
    text = f"{head} " + " ".join([chorus] * 5)
    run, = periodic_runs(spark.createDataFrame([(1, text)], "doc_id int, text string")).filter("size(runs) > 0").first().runs
    assert run.period == 5000 and run.start <= 300_000 and run.start + run.length == 325_000
