import math
import random

import pytest
from pyspark.sql import functions as F

from feedmerge.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank string"


def brute_negatives(rows, is_anchor, positives, negatives, least):
    """Score every row with every anchor."""
    usable = {(i, lab, tuple(math.floor(256 * x) for x in v)) for i, lab, v in rows
              if i is not None and lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for i, lab, v in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for s, j, _ in [x for x in scored if x[2] == lab][:positives]:
            near = [x for x in scored if x[2] != lab and -least * s <= -100 * x[0] <= -100 * s][:negatives]
            found += [(i, j, rank + 1, k, -s, -t) for rank, (t, k, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("size, labels, few, least", [(64, 4, 5, 80), (70, 3, 2, 50), (5, 40, 3, 95)])
def test_negatives_equal_brute_force(spark, size, labels, few, least):
    rng = random.Random(size)
    centres = [[rng.gauss(0, 0.2) for _ in range(size)] for _ in range(3)]
    rows = [(i, rng.randrange(labels), [round(4 * (c + rng.gauss(0, 0.1))) / 4 for c in rng.choice(centres)]) for i in range(700)]
    rows += [(1000, 0, None), (1010, None, rows[0][2]), (1020, 1, [None] * size), (1030, 1, [math.inf] * size), (1040, 1, [math.nan] * size),
             (None, 1, rows[0][2]), (1050, 1, []), (1060, 2, rows[10][2] * 2), (1070, 2, rows[10][2][:3]), rows[20], rows[21], rows[21]]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(7)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, positives=few, negatives=few, least_percent=least)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_negatives(rows, lambda i: i % 10 == 0, few, few, least)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert want


def test_tables_without_anchors_or_rows(spark):
    df = spark.createDataFrame([(1, 1, [0.5], "x"), (2, 1, [0.5], "x")], SCHEMA)
    assert hard_negatives(df, F.col("vec_id") < 0).count() == 0
    assert hard_negatives(df, F.col("vec_id") > 0).count() == 0
    assert hard_negatives(df.limit(0), F.col("vec_id") > 0).count() == 0
