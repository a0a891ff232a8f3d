import pytest
from helpers import prose
from pyspark.sql import functions as F

from feedmerge.llm.sharding import shard_by_bytes


def shard(df, n, **more):
    return shard_by_bytes(df, n, F.col("text"), F.octet_length("text"), F.col("doc_id"), **more)


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rows = [(i, prose(i // 2, 20 + i % 60)) for i in range(4000)] + [(4000 + i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    out = shard(df, 8).toPandas()
    assert sorted(out.doc_id) == list(range(4005))
    sizes = out.assign(n=out.text.fillna("").str.len()).groupby("shard").n.sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.03 * sizes.mean() and sizes.min() > 0.97 * sizes.mean()
    for _, part in out.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert out.dropna().groupby("text").shard.nunique().max() == 1


def test_a_text_with_a_third_of_all_rows_is_spread(spark):
    df = spark.range(6000).selectExpr("id as doc_id", "if(id % 3 = 0, repeat('copy ', 10), concat('own text ', repeat(id, 8))) as text")
    out = shard(df, 10).toPandas()
    sizes = out.assign(n=out.text.str.len()).groupby("shard").n.sum()
    assert len(sizes) == 10 and sizes.max() < 1.05 * sizes.mean()
    assert out[out.text.str.startswith("copy")].shard.nunique() >= 3


def test_few_repeated_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, None)], "doc_id bigint, text string, shard string")
    out = shard(df, 4)
    assert out.columns == ["doc_id", "text", "shard", "slot"] and out.count() == 3
    assert shard(df.limit(0), 4).count() == 0


@pytest.mark.parametrize("copies", [2, 30, 50, 5000])
def test_one_row_repeated_many_times(spark, copies):
    rows = [(i, prose(i, 20 + i % 200)) for i in range(1500)] + [(7, prose(7, 150))] * copies
    df = spark.createDataFrame(rows, "doc_id int, text string")
    placed = shard_by_bytes(df, 10, F.col("text"), F.length("text"), F.col("doc_id"))
    shards = placed.groupBy("shard").agg(F.sum(F.length("text")).alias("bytes"), F.count("*").alias("n"), F.min("slot"), F.max("slot"), F.count_distinct("slot")).collect()
    assert len(shards) == 10 and sum(r.n for r in shards) == len(rows)
    assert all(tuple(r)[2:] == (r.n, 0, r.n - 1, r.n) for r in shards)
    assert max(r.bytes for r in shards) < 1.1 * min(r.bytes for r in shards)
