"""The default-probability model beats the base rate on held-out applications."""

import os

from pyspark.sql import functions as F

from lendscope.plans import model
from lendscope.plans.model import default_probability_model, default_probability_scores


def test_held_out_quality(spark, testdata, tmp_path):
    path = os.path.join(testdata, "sf0.01")
    m = default_probability_model(spark, path, model_path=str(tmp_path / "model")).collect()[0]
    assert m.test_auc >= 0.75
    base = m.base_rate
    import math
    base_loss = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    assert m.test_log_loss < base_loss
    assert os.path.isdir(tmp_path / "model" / "stages")
    assert spark.read.parquet(str(tmp_path / "model" / "feature_list")).count() == 15
    assert spark.read.parquet(str(tmp_path / "model" / "held_out_metrics")).count() == 1
    scores = default_probability_scores(spark, path, target=str(tmp_path / "scores"))
    held = scores.filter("held_out").agg(F.avg("default_probability").alias("p"), F.count("*").alias("n")).collect()[0]
    assert held.n == m.test_rows and abs(held.p - base) <= 0.03
    assert scores.filter((F.col("default_probability") < 0) | (F.col("default_probability") > 1)).count() == 0


def test_scoring_with_a_saved_model_does_not_train(spark, testdata, tmp_path, monkeypatch):
    path = os.path.join(testdata, "sf0.001")
    default_probability_model(spark, path, model_path=str(tmp_path / "model"))
    trained = default_probability_scores(spark, path, target=str(tmp_path / "a")).toPandas().set_index("applicant_id")
    monkeypatch.setattr(model, "train", None)
    loaded = default_probability_scores(spark, path, target=str(tmp_path / "b"), model_path=str(tmp_path / "model"))
    loaded = loaded.toPandas().set_index("applicant_id")
    assert (trained.default_probability - loaded.default_probability).abs().max() < 1e-6
