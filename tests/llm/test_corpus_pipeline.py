import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import frame, prose


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(2)
    item = prose(rng, 30)
    clean = [prose(rng, 50) for _ in range(30)]
    footer = "\nPrivacy policy and terms"
    texts = [t + footer for t in clean] + [clean[0] + footer, clean[1] + " more", "12 34 !!", None, prose(rng, 9) + " " + item]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(1, 31))
    assert all(r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in rows)
    ids = corpus_pipeline.read_table(spark, str(tmp_path), "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        ids = stage(spark, ids, str(tmp_path))
    assert ids.count() == 0


def test_one_copy_of_a_text_with_many_copies_stays(spark):
    rng = random.Random(5)
    copied, own = prose(rng, 60) + "\nthe end", [prose(rng, 40) for _ in range(3)]
    docs = frame(spark, [own[0]] + [copied] * 14 + [own[1] + "\nthe end", own[2]], [1, *range(20, 6, -1), 30, None])
    kept = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: own[0], 7: copied, 30: own[1], None: own[2]}
    same = frame(spark, [f"{copied}\n{i}" for i in range(12)], [None] * 6 + [4] * 6)
    texts = [r["text"] for r in corpus_pipeline.drop_shared_lines(spark, same, "").collect()]
    assert sum(copied in t for t in texts) == 1 and len(texts) == 12


def test_leaks_are_told_by_id_and_text(spark, tmp_path):
    item = "made up words of one benchmark item that no other text would hold in this order"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["before " + item, "another text", "after " + item, None, "clean", item, item]
    docs = frame(spark, texts, [1, 1, None, None, 2, 3, 3]).withColumn("key", F.lit("their own column"))
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left.collect()) == [(0, ""), (1, "another text"), (2, "clean")]


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    copied, other = prose(rng, 80), prose(rng, 60)
    texts = [copied] * 4 + [copied + " more", other, other, other, "own words", "own words", None]
    docs = frame(spark, texts, [5, 5, None, 9, 4, None, None, None, 7, 7, 8]).withColumn("copies", F.lit("their own column"))
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(4, copied + " more"), (None, other), (7, "own words"), (8, None)}
    assert left.count() == 4
