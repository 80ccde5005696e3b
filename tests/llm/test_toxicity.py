import random

from pyspark.sql import functions as F

from lendscope.llm.toxicity import document_toxicity, score_toxicity, train_chain
from tests.llm.support import frame, prose


def test_finds_labelled_documents(spark, testdata):
    folder = f"{testdata}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("toxic", "label")
    counts = document_toxicity(spark, folder).join(labels, "doc_id").groupBy("label", "toxic").count().collect()
    counts = {(r["label"], r["toxic"]): r["count"] for r in counts}
    assert counts[1, True] > 0.85 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) < 0.005 * counts[0, False]


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(9)
    insults = ["grobbly", "snarfy", "blumpish", "krotten"]  # made-up insults
    texts = [prose(rng, 40) + (" " + rng.choice(insults) + "!" if n % 3 == 0 else "") for n in range(1500)]
    docs = frame(spark, texts + [None]).withColumn("rude", F.when(F.col("doc_id") % 3 == 1, 1).otherwise(0))
    docs = docs.withColumn("loud", F.col("rude")).withColumn("p_rude", F.lit("clash"))
    chain = train_chain(docs, docs, ["loud", "rude"])
    tests = [prose(rng, 9000) + " SNARFY. " + prose(rng, 20), prose(rng, 9000), "", None, "krotten", "!?", "krotten"]
    rows = score_toxicity(frame(spark, tests), chain, ["loud", "rude"]).orderBy("doc_id").collect()
    assert [r["p_rude"] > 0.5 for r in rows] == [True, False, False, False, True, False, True]
    assert rows[2]["p_rude"] == rows[3]["p_loud"] == 0
    assert train_chain(docs, docs.limit(0), ["loud"]) is None and train_chain(docs.limit(0), docs, ["loud"]) is None
    assert {r["p_rude"] for r in score_toxicity(docs, None, ["rude"]).collect()} == {0.0}
    assert score_toxicity(frame(spark, []), chain, ["loud", "rude"]).count() == 0


def test_learns_an_insult_that_one_toxic_text_in_a_hundred_has(spark):
    rng = random.Random(10)
    texts = []
    for n in range(4000):
        insult = "" if n % 2 else " wretchling" if n % 200 == 0 else " " + rng.choice(["grobbly", "snarfy"])  # made-up insults
        texts.append(prose(rng, 30) + insult + " " + prose(rng, 10))
    docs = frame(spark, texts).withColumn("rude", F.col("doc_id") % 2)
    chain = train_chain(docs, docs.select("doc_id", "rude"), ["rude"])
    rows = score_toxicity(frame(spark, ["lala wretchling bi", "lala bi"]), chain, ["rude"]).orderBy("doc_id").collect()
    assert rows[0]["p_rude"] > 0.5 > rows[1]["p_rude"]
