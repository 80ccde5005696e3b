"""Default-probability model trained on the loan application fact with Spark ML.

Logistic regression over the fact's numeric risk measures plus one-hot score
band, loan type and purpose.  Rows with applicant_id % 5 = 0 are held out: the
model never sees their labels, and the reported quality is measured on them.
Training and scoring are distributed Spark ML jobs; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.plans.silver import CleaningOptions, build_silver
from lendscope.plans.star import fact_with_attributes
from lendscope.session import checkpoint_root
from lendscope.sources.parquet import sink_table

NUMERIC_FEATURES = ["credit_score", "debt_to_income_ratio", "LTV", "loan_to_income_ratio", "rate_of_interest",
                    "loan_amount"]
CATEGORICAL_FEATURES = ["credit_score_band", "loan_type", "loan_purpose"]
LABEL = "previous_default_flag"
HOLDOUT_MODULUS = 5


def training_frame(facts: DataFrame) -> DataFrame:
    """Features, label and the hold-out marker; missing or NaN measures become 0 with a flag."""
    cols = [F.col("applicant_id"), F.col(LABEL).cast("double").alias("label"),
            ((F.col("applicant_id") % HOLDOUT_MODULUS) == 0).alias("held_out")]
    for c in NUMERIC_FEATURES:
        v = F.col(c).cast("double")
        bad = v.isNull() | F.isnan(v)
        cols += [F.when(bad, F.lit(0.0)).otherwise(v).alias(c), bad.cast("double").alias(f"{c}_missing")]
    cols += [F.coalesce(F.col(c), F.lit("MISSING")).alias(c) for c in CATEGORICAL_FEATURES]
    return facts.select(*cols)


def model_stages() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    inputs = NUMERIC_FEATURES + [f"{c}_missing" for c in NUMERIC_FEATURES] + [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    assembler = VectorAssembler(inputCols=inputs, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


@dataclass(frozen=True)
class TrainedModel:
    model: PipelineModel
    frame: DataFrame


def train(facts: DataFrame) -> TrainedModel:
    """Fit on the rows that are not held out.

    The feature frame is checkpointed once (to the shared checkpoint folder) so
    the several passes of fitting read stored rows instead of recomputing the
    fact from the raw tables each time.
    """
    checkpoint_root(facts.sparkSession)
    frame = training_frame(facts).checkpoint(eager=True)
    model = model_stages().fit(frame.filter(~F.col("held_out")))
    return TrainedModel(model, frame)


def score(trained: TrainedModel) -> DataFrame:
    """Default probability of every fact row."""
    scored = trained.model.transform(trained.frame)
    return scored.select("applicant_id", "held_out", "label",
                         vector_to_array("probability")[1].alias("default_probability"))


def held_out_metrics(scored: DataFrame) -> DataFrame:
    """One row: train and test sizes, test AUC, test log loss and the test base rate."""
    test = scored.filter(F.col("held_out"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="default_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(test)
    p = F.least(F.greatest(F.col("default_probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.agg(
        F.count_if(~F.col("held_out")).alias("train_rows"), F.count_if(F.col("held_out")).alias("test_rows"),
        F.lit(auc).alias("test_auc"), F.avg(F.when(F.col("held_out"), loss)).alias("test_log_loss"),
        F.avg(F.when(F.col("held_out"), F.col("label"))).alias("base_rate"))


def model_location(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/lendscope/models/default_probability"


def default_probability_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, save the model (its stages carry the feature list) and report held-out quality."""
    trained = train(fact_with_attributes(build_silver(spark, source_dir, CleaningOptions())))
    path = model_path or model_location(spark)
    trained.model.write().overwrite().save(path)
    features = NUMERIC_FEATURES + [f"{c}_missing" for c in NUMERIC_FEATURES] + CATEGORICAL_FEATURES
    spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position int, feature string") \
        .write.mode("overwrite").parquet(f"{path}/feature_list")
    metrics = held_out_metrics(score(trained))
    metrics.write.mode("overwrite").parquet(f"{path}/held_out_metrics")
    return spark.read.parquet(f"{path}/held_out_metrics")


def default_probability_scores(spark: SparkSession, source_dir: str, target: str | None = None,
                               model_path: str | None = None) -> DataFrame:
    """Score every fact application and replace the default_scores table with the result.

    A model saved at ``model_path`` is loaded; without one, a model is trained.
    """
    facts = fact_with_attributes(build_silver(spark, source_dir, CleaningOptions()))
    ready = TrainedModel(PipelineModel.load(model_path), training_frame(facts)) if model_path else train(facts)
    scores = score(ready).select("applicant_id", "held_out", "default_probability")
    path = target or f"{checkpoint_root(spark)}/lendscope/tables/default_scores"
    return sink_table(scores, "default_scores", "Default probability of every fact application", path=path)
