from collections import Counter

from helpers import prose, rows_by

from feedmerge.llm.quality_rules import judge_quality, surface_counts


def repeated_words(text, window=8):
    words = text.split()
    seen = Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    covered = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
    return len(covered)


def test_counts_equal_brute_force(spark):
    long = prose(3, 5000)
    texts = [
        "", None, "a b", "x " * 30, prose(1, 60), f"{prose(1, 20)} # {prose(2, 9)}\n{prose(1, 20)}", "same line\nother\n\n \nsame line\nsame line",
        "ä$ö% <b>|&* é", f"{long}\n{long}", "a b c d e f g h " * 3 + "i",
    ]
    got = rows_by(surface_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")), "doc_id")
    for i, text in enumerate(texts):
        text = text or ""
        lines = [line for line in text.split("\n") if line.strip()]
        want = (len(text.split()), sum(map(len, text.split())), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated_words(text))
        assert tuple(got[i])[2:] == want, i


def test_text_unlike_trusted_writing_goes(spark):
    good = [(i, prose(i, 80, vocabulary=300)) for i in range(80)]
    noisy = [(100 + i, " ".join(w + " ### $$$" for w in prose(i, 40, vocabulary=300).split())) for i in range(20)]
    docs = spark.createDataFrame([(i, t, True) for i, t in [*good, *noisy, (200, None), (201, "too short")]], "doc_id bigint, text string, kept boolean")
    trusted = spark.createDataFrame([(i,) for i in range(0, 80, 2)] + [(None,)], "doc_id bigint")
    got = rows_by(judge_quality(docs, trusted), "doc_id")
    assert len(got) == 102
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in noisy)
    assert got[200].base_failed and got[201].base_failed and not got[200].kept
    assert judge_quality(docs.limit(0), trusted).count() == 0
