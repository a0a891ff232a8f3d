from feedmerge.llm.labelled import labelled_texts, sample_per_class


def test_a_repeated_id_adds_one_text(spark):
    docs = spark.range(100_000).selectExpr("7L as id", "concat('copy ', id % 3) as text").union(spark.createDataFrame([(8, "other"), (9, "x" * 50), (None, "none")], "id bigint, text string"))
    labels = spark.range(50_000).selectExpr("7L as id", "'a' as label").union(spark.createDataFrame([(8, "b"), (9, "b"), (None, "b"), (8, None)], "id bigint, label string"))
    picked = sample_per_class(labels, "id", "label", 100)
    assert picked.count() == 3
    assert labelled_texts(docs, picked, "id", "text", max_bytes=20) == [("copy 0", "a"), ("other", "b")]
