"""Finding short test items inside long documents by MinHash containment.

An item is small and a document large, so their similarity as sets says little; what counts
is the share of the item's word shingles that the document holds.  Only items are sketched:
an item's sketch is the smallest hashes of its shingles.  Items are partitioned by size, and
each partition's sketch is one hash larger than the number of shingles an item of that size
may lack.  So a document that holds enough of an item always holds part of its sketch: the
search finds every such pair, and exact shingle containment then decides.

Documents are hashed in place and probe the sketches; their texts are not shuffled for the
search, and only the documents it finds are read again for the exact check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; NULL gives an empty array."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column, n: int, join) -> Column:
    """Every ``n`` neighbouring words, put together by ``join``; fewer words give one shingle of all."""
    starts = F.when(F.size(tokens) > 0, F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(tokens) - (n - 1))))
    return F.coalesce(F.transform(starts, lambda i: join(F.slice(tokens, i, n))), F.array())


def sketch_items(items: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """``(item, n, h)``: an item's shingle count and the hashes of its sketch."""
    hashed = items.select("item", F.sort_array(F.array_distinct(shingles(F.col("_words"), shingle_words, F.xxhash64))).alias("hashes"))
    n = F.size("hashes")
    largest = F.pow(F.lit(2), F.ceil(F.log2(n)))  # of the item's size partition
    missing = F.floor(largest * (1 - threshold) + 1e-9)
    return hashed.filter(n > 0).select("item", n.alias("n"), F.explode(F.slice("hashes", 1, (missing + 1).cast("int"))).alias("h"))


def contained_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
    shingle_words: int = 5, threshold: float = 0.8, broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """``(doc id, item id, containment)`` for each item of which a document holds ``threshold`` or more.

    Texts are compared as lower-case words, so spacing and punctuation don't matter.  NULL and
    empty texts hold nothing and are held by nothing.  An item of fewer than ``shingle_words``
    words is one shingle, and documents are searched for shingles of that length, too.  Repeated rows give one result
    row a pair; rows with a NULL id are left out.  Sketches and found pairs are broadcast up to
    ``broadcast_rows`` rows, items up to a hundredth of that, and joined by a shuffle beyond.
    """
    def small(df: DataFrame, most: int = broadcast_rows) -> DataFrame:
        return F.broadcast(df) if df.limit(most + 1).count() <= most else df

    tests = items.select(F.col(item_id).alias("item_id"), words(F.col(item_text)).alias("_words")).filter(F.col("item_id").isNotNull())
    tests = tests.withColumn("item", F.xxhash64("item_id", "_words")).dropDuplicates(["item"])
    corpus = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body")).filter("doc is not null and body is not null")
    # explode_outer: for a plain explode, the optimizer would copy the array into a filter below it.
    read = corpus.select("doc", words(F.col("body")).alias("_words"))
    short = [r["n"] for r in tests.select(F.size("_words").alias("n")).filter(F.col("n").between(1, shingle_words - 1)).distinct().collect()]

    def every_length(tokens: str, join) -> Column:
        lengths = [shingles(F.col(tokens), n, join) for n in sorted(short)]
        return F.concat(shingles(F.col(tokens), shingle_words, join), *lengths) if short else shingles(F.col(tokens), shingle_words, join)

    probes = read.select("doc", F.explode_outer(every_length("_words", F.xxhash64)).alias("h"))
    found = probes.join(small(sketch_items(tests, shingle_words, threshold)), "h").select("doc", "item").distinct().checkpoint()

    def joined(s: Column) -> Column:
        return F.array_join(s, " ")

    wanted = tests.select("item", "item_id", F.array_distinct(shingles(F.col("_words"), shingle_words, joined)).alias("wanted"))
    held = read.join(small(found.select("doc").distinct()), "doc", "left_semi")
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    return (
        held.select("doc", F.array_distinct(every_length("_words", joined)).alias("held")).join(small(found), "doc")
        .join(small(wanted, broadcast_rows // 100), "item")  # whole texts, so fewer of them
        .select("doc", "item_id", share.alias("containment")).filter(F.col("containment") >= threshold)
        .groupBy("doc", "item_id").agg(F.max("containment").alias("containment")).toDF(id_col, item_id, "containment")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a test item; rows with a NULL id are kept."""
    found = contained_items(docs, items, id_col, text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
