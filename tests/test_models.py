"""The hire model learns a planted signal (held-out accuracy on rows built here) and scores in any session."""

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedmerge.plans.models import fit_hire_model, held_out_auc


def test_model_finds_planted_signal(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        host = rnd.choice(["referral.example", "board.example", "(none)"])
        # Made-up outcome: referrals are mostly hired, the rest mostly rejected.
        p = 0.85 if host == "referral.example" else 0.1
        label = 1.0 if rnd.random() < p else 0.0
        rows.append((rnd.choice(["a", "b"]), str(i), host, f"a/{rnd.randint(1, 5)}", rnd.choice(["true", "false"]),
                     rnd.random(), rnd.random(), 1.0, label))
    df = spark.createDataFrame(rows, "source string, id string, host string, job_key string, sourced string, "
                                     "cover_letter_chars double, age_days double, stage_known double, label double")
    assert held_out_auc(df) > 0.8


def test_model_scores_after_metrics_were_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}

    # Made-up applications: referrals were hired, the others rejected; the last two are open.
    rows = [("a", str(i), "referral.example" if i % 2 else "board.example", "a/1", "false", 0.0, 0.0, 1.0,
             float(i % 2) if i < 40 else None) for i in range(42)]
    df = spark.createDataFrame(rows, "source string, id string, host string, job_key string, sourced string, "
                                     "cover_letter_chars double, age_days double, stage_known double, label double")
    scored = fit_hire_model(df).transform(df.filter("label is null"))
    assert {r["id"]: r["prediction"] for r in scored.collect()} == {"40": 0.0, "41": 1.0}
