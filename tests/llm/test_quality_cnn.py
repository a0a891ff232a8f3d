import numpy as np
from helpers import prose, rows_by

from feedmerge.llm.quality_cnn import CHUNK, ByteNetwork, chunk_bytes, drop_poor_quality, fit_quality, score_quality


def noisy(seed, n):
    return " ".join(w + "%%%" if i % 2 else w for i, w in enumerate(prose(seed, n).split()))


def test_chunks_cover_every_byte():
    for n in (0, 1, CHUNK - 1, CHUNK, CHUNK + 1, 333):
        text = "".join(chr(97 + i % 26) for i in range(n))
        chunks = chunk_bytes(text)
        whole = bytes(chunks[0]) + b"".join(bytes(c[-8:]) for c in chunks[1:])
        assert whole.rstrip(b"\0").decode() == text


def test_one_bad_place_at_the_end_of_a_long_text_counts():
    network = ByteNetwork.new(4, 8, 0)
    long = prose(1, 60_000)
    best, at = network.pool(chunk_bytes(long))
    out = network.vectors[chunk_bytes(long)].reshape(len(chunk_bytes(long)), -1) @ network.filters
    assert np.allclose(best, np.maximum(0, out.max(axis=0)), atol=1e-5) and len(at) == 8


def test_held_out_accuracy_and_odd_rows(spark):
    texts = [(i, noisy(i, 60) if i % 3 == 0 else prose(i, 60)) for i in range(360)]
    docs = spark.createDataFrame([*texts, (400, None), (401, ""), (None, "text"), (5, texts[5][1])], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(240)] + [(241, None, 0), (None, 1, 0)], "doc_id bigint, quality int, text int")
    got = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(got) == 364 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in got if r.doc_id and 240 <= r.doc_id < 360]) > 0.95
    kept = rows_by(drop_poor_quality(docs, labels), "doc_id")
    assert len(set(kept) & set(range(0, 360, 3))) < 8 and len(set(kept) & set(range(1, 360, 3))) > 112
    assert score_quality(docs.limit(0), fit_quality(docs, labels.limit(0))).count() == 0
