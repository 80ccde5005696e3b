import os
import random

import numpy as np
import pytest

from lendscope.llm import pieces
from lendscope.llm.pieces import encode_documents, encode_texts, read_model
from tests.llm.support import frame, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return read_model(MODEL)


def library(texts):
    import sentencepiece

    reader = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return [reader.encode(t or "") for t in texts]


def made_up_texts(model):
    rng = random.Random(2)
    parts = [p.replace(pieces.SPACE, " ") for p in model.pieces[259:]]
    return [None, "", " ", "  a  b ", "\n", "\ttab\r\n", "a" * 300, "e" * 9000 + " " * 60, "日本語、emoji 😀😀 zażółć", "\x00 nul",
            "if x == 1:\n        return  x"] + [prose(rng, 40) for _ in range(20)] + [
                "".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(2000)]


def test_ids_equal_the_library(model, monkeypatch):
    texts = made_up_texts(model)
    words = pieces._Words(model)
    monkeypatch.setattr(pieces, "CACHED_WORDS", 500)  # words are forgotten on the way
    got = [ids.tolist() for start in range(0, len(texts), 100) for ids in encode_texts(texts[start:start + 100], words)]
    assert got == library(texts)
    assert [model.decode(ids) for ids in got] == [t or "" for t in texts]


def test_pairs_stay_apart_as_the_library_merges(model):
    rng = np.random.default_rng(0)
    a, b = rng.integers(259, 5000, (2, 2000))
    b = np.array([i for i in b if not model.pieces[i].startswith(pieces.SPACE)])
    a = a[:len(b)]
    joined = [model.pieces[i] + model.pieces[j] for i, j in zip(a, b)]
    texts = [t.lstrip(pieces.SPACE) for t in joined]
    led = np.array([t.startswith(pieces.SPACE) and not t.startswith(pieces.SPACE * 2) for t in joined])
    expected = np.array([ids == [i, j] for ids, i, j in zip(library(texts), a, b)])
    assert (model.may_follow(a[led], b[led]) == expected[led]).all()


def test_documents(spark, model):
    texts = made_up_texts(model)[:40] + ["one▁two"]
    docs = frame(spark, texts).selectExpr("*", "'clash' as n_tokens", "'clash' as decoded")
    rows = {r["doc_id"]: r for r in encode_documents(docs, MODEL).collect()}
    assert [rows[i + 1]["token_ids"] for i in range(len(texts))] == library(texts)
    assert all(r["n_tokens"] == len(r["token_ids"]) and r["source"] == "made up" for r in rows.values())
    assert rows[len(texts)]["decoded"] == "one two"
    assert encode_documents(frame(spark, []), MODEL).count() == 0
