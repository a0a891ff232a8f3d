import random
import re

from helpers import prose, rows_by

from feedmerge.llm.license_notices import NOTICES, Notice, scan_licenses, word_frequencies


def brute_scan(text, notices, tolerance):
    """Compare every notice with every place of the text."""
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for start in range(len(words)):
        for n in notices:
            own = n.text.split()
            there = words[start:start + len(own)]
            if len(there) < len(own):
                continue
            key = (n.key or n.text).split()
            at = next(i for i in range(len(own)) if own[i:i + len(key)] == key)
            same = sum(a == b for a, b in zip(own, there))
            if there[at:at + len(key)] == key and same >= len(own) - int(tolerance * len(own)):
                found.append((n.label, start, same / len(own)))
    return len(words), found


def damaged(rng, notice):
    words = notice.text.split()
    for _ in range(rng.choice([0, 0, 1, 3])):
        words[rng.randrange(len(words))] = rng.choice(["the", "cc", "by", "license", "zebra"])
    return rng.choice([" ", "\n// ", "-", "  "]).join(words).replace("license", rng.choice(["license", "LICENSE"]))


def test_notices_are_found_as_by_comparing_every_place(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice([prose(rng.randrange(99), 6), damaged(rng, rng.choice(NOTICES)), "by cc the of", "Éa1 ü."])
                      for _ in range(rng.randint(0, 12))) for _ in range(400)]
    texts += [None, "", " \n", "CC BY", "cc_by", "cc by cc by", "all rights", "rights reserved all rights reserved."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    got = rows_by(scan_licenses(df), "doc_id")
    total = 0
    for i, text in enumerate(texts):
        n_words, want = brute_scan(text, NOTICES, 0.2)
        assert got[i].n_words == n_words
        assert sorted(tuple(x) for x in got[i].licenses) == sorted(want), text
        total += len(want)
    assert total > 300


def test_own_notices_extra_columns_and_odd_rows(spark):
    own = (Notice("house", "for members of the club only", key="members of the club"),)
    text = "x Only: for MEMBERS of the club, only. For members of a club only. These members of the club only"
    df = spark.createDataFrame([(None, text, "n"), (None, text, "n"), (1, None, "n")], "doc_id int, text string, licenses string")
    got = scan_licenses(df, notices=own)
    assert got.columns == ["doc_id", "text", "n_words", "licenses"]
    assert sorted([[(x.label, x.start, round(x.score, 3)) for x in r.licenses] for r in got.collect()]) == [
        [], *[[("house", 2, 1.0), ("house", 14, round(5 / 6, 3))]] * 2]
    assert scan_licenses(df.limit(0), notices=own).count() == 0
    assert word_frequencies(df, "text", ["club", "only", "zoo"]) == {"club": 2, "only": 2}
