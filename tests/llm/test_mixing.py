import numpy as np
from helpers import prose, rows_by

from feedmerge.llm.mixing import domain_rates, missed_targets, mix, mixing_rates


def corpus(spark):
    words = {"law": "court appeal statute", "food": "bread butter kettle", "spam": "jackpot freebie"}
    rows, labels = [], []
    for i in range(600):
        domain = ("law", "law", "law", "food", "spam")[i % 5]
        rows.append((i, f"{prose(i, 40)} {words[domain]}", "x"))
        if i % 2:
            labels.append((i, domain))
    return spark.createDataFrame(rows, "doc_id bigint, text string, rate string"), spark.createDataFrame(labels, "doc_id bigint, domain string")


def test_rates_solve_the_least_squares_problem():
    rng = np.random.default_rng(0)
    gram = np.diag([5.0, 3.0, 2.0]) + 0.1
    want = np.array([1.0, 2.0, 0.5])
    assert np.allclose(domain_rates(gram, gram @ want), want, atol=1e-3)
    target = np.array([5.0, -4.0, 1.0])
    got = domain_rates(gram, target)
    assert (got >= 0).all()
    error = np.linalg.norm(gram @ got - target)
    assert all(error <= np.linalg.norm(gram @ np.maximum(0, got + rng.normal(0, 0.1, 3)) - target) + 1e-6 for _ in range(200))


def test_missed_targets_are_named():
    gram = np.array([[8.0, 2.0], [2.0, 1.0]])
    assert missed_targets(np.diag([4.0, 1.0]), np.array([1.0, 0.0]), {"clean": 1.0, "toxic": 0.0}) == {}
    assert missed_targets(gram, np.array([1.0, 0.0]), {"clean": 1.0, "toxic": 0.0}) == {"clean": 0.8, "toxic": 0.2}
    assert missed_targets(gram * 0, np.ones(2), {"clean": 1.0, "toxic": 0.0}) == {}


def test_token_shares_meet_the_targets(spark):
    docs, labels = corpus(spark)
    targets = {"law": 0.6, "food": 0.4, "spam": 0.0}
    got = mixing_rates(docs, labels, targets, "law").toPandas()
    assert len(got) == 600
    totals = sum(np.array(p) * t * r for p, t, r in zip(got.posterior, got.tokens, got.rate))
    assert np.allclose(totals / totals.sum(), list(targets.values()), atol=0.03)
    taken = mix(docs, labels, targets, "law")
    assert taken.columns == docs.columns
    counts = taken.toPandas().doc_id.mod(5).value_counts()
    assert counts.get(4, 0) <= 3 and abs(counts[3] - 240) < 15 and sum(counts.get(k, 0) for k in (0, 1, 2)) >= 350


def test_odd_rows(spark):
    docs, labels = corpus(spark)
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (None, "court appeal", None), (902, "court statute", None), (902, "court statute", None)], docs.schema)
    got = mixing_rates(docs.union(odd), labels.union(spark.createDataFrame([(None, "law"), (3, None), (4, "else")], labels.schema)), {"law": 1.0, "spam": 0.0}, "law")
    by_id = rows_by(got, "doc_id")
    assert got.count() == 605 and by_id[900].tokens == by_id[901].tokens == 0
    assert mixing_rates(docs.limit(0), labels.limit(0), {"law": 1.0}, "law").count() == 0
