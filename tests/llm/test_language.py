import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm.language import ByteNetwork, document_languages
from tests.llm.support import frame


def test_gradients_equal_differences():
    network = ByteNetwork(["a", "b", "c"])
    network.weights = [w.astype(np.float64) for w in network.weights]
    words, language = [b"the ", b"maison ", b"x", b"des "], np.array([0, 1, 2, 1])

    def loss():
        chances, inside, _ = network.positions(words)
        return -np.log(chances[:, np.arange(4), language])[inside].mean()

    for weight, gradient in zip(network.weights, network.gradients(words, language)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = weight[at]
        weight[at] = before + 1e-3
        up = loss()
        weight[at] = before - 1e-3
        down = loss()
        weight[at] = before
        assert (up - down) / 2e-3 == pytest.approx(gradient[at], rel=0.02, abs=1e-5)


def test_held_out_accuracy(spark, testdata):
    folder = f"{testdata}/sf0.01"
    got = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[1] > 150 and right[0] > 0.97
