import corpus_pipeline
from helpers import prose


def test_each_stage_does_its_part(spark, tmp_path):
    def noisy(seed):
        return " ".join(w + " ###" for w in prose(seed, 60).split())

    item = prose(5000, 30)
    docs = [(i, noisy(i) if i % 4 == 0 else prose(i, 90)) for i in range(200)]
    docs = [(i, t + " jackpot freebie" if i % 20 == 1 else t) for i, t in docs]
    docs += [(301, docs[3][1]), (302, docs[7][1].upper()), (303, f"{prose(303, 50)} {item} {prose(304, 50)}")]
    rows = [(i, t, "en", "s", len(t)) for i, t in docs]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 4 != 0), int(i % 20 == 1)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near_copies", "decontamination", "mixing", "sharding"]
    out = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(out.doc_id)
    assert not kept & {301, 302, 303} and {3, 7} <= kept
    assert len(kept & set(range(0, 200, 4))) <= 3 and len(kept & set(range(1, 200, 20))) <= 2
    clean = {i for i in range(200) if i % 4 and i % 20 != 1}
    assert len(kept & clean) >= 0.95 * len(clean)
    assert {"shard", "slot"} <= set(out.columns)
