import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm.token_counts import Counter, count_tokens, read_ranks, recount_edited
from tests.llm.support import frame, prose


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_edits_equal_a_full_count(ranks):
    rng, counter = random.Random(7), Counter(read_ranks())
    bits = [" ", "  ", "\n\n", "'s", "'", "12", "é", " x", ".", "\t \t", "", "日本", "don't  ", "a" * 40]
    saved = 0
    for n in range(60):
        text = "".join(rng.choice(bits) for _ in range(rng.choice((0, 30, 3000)))) if n % 2 else prose(rng, 600)
        tree = counter.tree(text)
        for _ in range(40):
            new = "".join(rng.choice(bits) for _ in range(rng.choice((0, 1, 2, 900))))
            tree, text, recut = counter.edit(tree, text, rng.randrange(len(text) + 2), rng.choice((0, 1, 2, 700)), new)
            assert tree[:, 1].tolist() == [len(text), len(counter.encoding.encode_ordinary(text))]
            half = tree.shape[1] // 2
            assert (tree[:, 1:half] == tree[:, 2::2] + tree[:, 3::2]).all()
            saved += recut < len(text) / 2
    assert saved > 800


def test_documents(spark, ranks):
    texts = [None, "", "one two", prose(random.Random(1), 20_000), "one two"]
    docs = frame(spark, texts).withColumn("n_tokens", F.lit("clash")).withColumn(
        "edits", F.expr("if(doc_id = 3, null, array(struct(3 as start, 2 as length, 'new words' as new), cast(struct(null, null, null) as struct<start:int,length:int,new:string>)))"))
    counted = count_tokens(docs, ranks)
    encoding = Counter(ranks).encoding
    assert [r[0] for r in counted.orderBy("doc_id").select("n_tokens").collect()] == [len(encoding.encode_ordinary(t or "")) for t in texts]
    for r, old in zip(recount_edited(counted, ranks).orderBy("doc_id").collect(), texts):
        old = old or ""
        assert r["text"] == (old if r["doc_id"] == 3 else old[:3] + "new words" + old[5:])
        assert r["n_tokens"] == len(encoding.encode_ordinary(r["text"])) and r["n_recut"] < 2000
    assert recount_edited(count_tokens(docs.limit(0), ranks), ranks).count() == 0
