"""Scoring open applications: how likely each one is to end hired.

Applications whose outcome is known train a logistic regression (hired = 1: current
stage type 'hired'; rejected = 0: a non-empty rejected-at), and every open
application (neither) is scored.  Training and scoring are Spark ML stages, so both
run distributed; categorical features are hashed, so no dictionary of values passes
through the driver.  The current stage is not a feature: for decided applications it
gives the answer away.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions import referring_host
from feedmerge.plans.common import landing
from feedmerge.plans.reports import applications_with_stage
from feedmerge.sinks import new_run_dir

CATEGORICAL = ["source", "host", "job_key", "sourced"]
NUMERIC = ["cover_letter_chars", "age_days", "stage_known"]


def application_features(apps: DataFrame) -> DataFrame:
    """Model inputs of each application, its label when decided, and whether it is open."""
    # Age is counted from the newest application, so that a later run sees the same ages.
    newest = apps.agg(F.max("created_at")).first()[0]
    return apps.select(
        "source", "id",
        referring_host("referring_site").alias("host"),
        F.concat_ws("/", "source", F.coalesce("job_id", F.lit("none"))).alias("job_key"),
        F.coalesce("sourced", F.lit("none")).alias("sourced"),
        F.coalesce(F.log1p("cover_letter_chars"), F.lit(0.0)).cast("double").alias("cover_letter_chars"),
        F.coalesce(F.datediff(F.lit(newest).cast("date"), F.col("created_at").cast("date")) / 365.0,
                   F.lit(0.0)).cast("double").alias("age_days"),
        F.col("has_stage").cast("double").alias("stage_known"),
        F.when(F.col("stage_type") == "hired", 1.0).when(F.col("rejected"), 0.0).alias("label"),
    )


def hire_pipeline(num_features: int = 1 << 12, reg: float = 0.01) -> Pipeline:
    hashed = FeatureHasher(inputCols=CATEGORICAL, outputCol="cat", numFeatures=num_features)
    assembled = VectorAssembler(inputCols=["cat", *NUMERIC], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[hashed, assembled, lr])


def fit_hire_model(features: DataFrame) -> PipelineModel:
    """The model learned from the decided applications, saved in a fresh run folder and loaded from there.

    A model just fitted holds a summary of its training, and with it the Spark session.  Once
    that session has observed metrics of any DataFrame, as merges do, it can't be sent to
    tasks, nor can the model.  A loaded model has no such summary.
    """
    path = new_run_dir(features.sparkSession, "hire_model") + "/model"
    hire_pipeline().fit(features.filter(F.col("label").isNotNull())).save(path)
    return PipelineModel.load(path)


def held_out_auc(features: DataFrame, seed: int = 7) -> float:
    """Area under ROC on a 20% hold-out of the decided applications."""
    decided = features.filter(F.col("label").isNotNull())
    train, test = decided.randomSplit([0.8, 0.2], seed=seed)
    model = fit_hire_model(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def hire_outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of ending hired for every open application, learned from decided ones."""
    feats = application_features(applications_with_stage(landing(spark, data_dir)))
    model = fit_hire_model(feats)
    open_apps = feats.filter(F.col("label").isNull())
    scored = model.transform(open_apps)
    return scored.select("source", "id", F.get(vector_to_array("probability"), 1).alias("p_hired"))
