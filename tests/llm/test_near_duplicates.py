import numpy as np
import pytest
import xxhash
from helpers import prose, rows_by

from feedmerge.llm.near_duplicates import drop_near_duplicates, golay_indices, near_duplicate_links, near_duplicates, simhash


def components(prints, bits=2):
    """Brute force: compare every fingerprint with every other."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_simhash_counts_bits_of_every_shingle():
    text = "Tick tock  tick\ttock tick tock Ünï"
    words = text.lower().replace("ü", "ü").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.replace("Ü", "ü"), 3) % (1 << 64) == want
    assert simhash("one two", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash(None, 3) == simhash(" \n", 3) == 0


def test_words_two_bits_apart_share_a_golay_index():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 3000)
    other = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    (a, na), (b, nb) = golay_indices(words), golay_indices(other)
    assert all(set(x[:n]) & set(y[:m]) for x, n, y, m in zip(a, na, b, nb))


@pytest.mark.parametrize("crowd", [64, 2])
@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_connect_as_brute_force(spark, crowd, bits):
    from feedmerge.operators.components import star_components

    rng = np.random.default_rng(3)
    prints = {}
    for start in rng.integers(-(1 << 63), 1 << 63, 12):  # chains and clusters of fingerprints a few bits apart
        value = int(start) % (1 << 64)
        for _ in range(15):
            prints[len(prints)] = value
            for _ in range(int(rng.integers(1, 4))):
                value ^= 1 << int(rng.integers(0, 64))
    distinct = {v: k for k, v in reversed(prints.items())}
    prints = {k: v for v, k in distinct.items()}
    df = spark.createDataFrame([(k, v - (1 << 64) if v >> 63 else v) for k, v in prints.items()], "node bigint, fingerprint bigint")
    got = {r.node: r.label for r in star_components(near_duplicate_links(df, bits, crowd)).collect()}
    assert {k: got.get(k, k) for k in prints} == components(prints, bits)


def test_copies_odd_rows_and_extra_columns(spark):
    text = prose(1, 400)
    edited = (text.rsplit(" ", 1)[0] + f" other{i}" for i in range(1000))
    near = next(t for t in edited if 0 < ((simhash(t, 3) ^ simhash(text, 3)) % (1 << 64)).bit_count() <= 2)
    docs = [(7, text), (3, text.upper()), (9, near), (4, prose(2, 300)), (5, None), (6, ""), (8, " \t"), (None, text), (4, prose(2, 300))]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id bigint, text string, fingerprint string, node int")
    got = [(r.doc_id, r.component_id) for r in near_duplicates(df).collect()]
    assert sorted(got, key=str) == sorted([(7, 3), (3, 3), (9, 3), (4, 4), (4, 4), (5, 5), (6, 5), (8, 5), (None, 3)], key=str)
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [3, 4, 5] and kept.count() == 3
    assert near_duplicates(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (prose(i, 200) for i in range(20, 24))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (3, d), (3, c + " ")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert sorted((r.text.strip(), r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 2), (c, 3), (d, 3)])
    assert drop_near_duplicates(kept.limit(0)).count() == 0


def test_a_large_group_of_copies_is_one_component(spark):
    text = prose(5, 50)
    df = spark.range(3000).selectExpr("id as doc_id", f"if(id % 3 = 0, '{text}', concat('{text} ', id)) as text")
    got = rows_by(near_duplicates(df), "doc_id")
    assert {got[i].component_id for i in range(0, 3000, 3)} == {0}
