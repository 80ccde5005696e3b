import random
from collections import Counter

import numpy as np
import pytest

from lendscope.llm import cuckoo, lines
from lendscope.llm.lines import drop_frequent_lines, drop_repeated_lines, empty_index
from tests.llm.support import frame, prose

BLANK = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def brute_force(texts, counted, least):
    held = Counter(k for t in counted for k in {key(x) for x in (t or "").split("\n")} if k)
    out = []
    for t in texts:
        own = (t or "").split("\n")
        kept = [x for x in own if held[key(x)] < least]
        out.append((len(own), len(own) - len(kept), "\n".join(kept)))
    return out


def made_up_texts(seed=3):
    rng = random.Random(seed)
    shared = ["Subscribe now!", "  subscribe NOW!\t", "É", "é", " x", "x", "", " ", "terms apply"]
    return [None, "", "\n", "\r\n"] + [
        "\n".join(rng.choice(shared) if rng.random() < 0.4 else prose(rng, 4).replace("\n", "") for _ in range(rng.randrange(1, 9)))
        for _ in range(80)]


def cleaned(docs, index):
    return [(r["n_lines"], r["n_dropped"], r["kept_text"]) for r in drop_frequent_lines(docs, index).orderBy("doc_id").collect()]


@pytest.mark.parametrize("sent_bytes", [lines.SENT_BYTES, 0])
def test_equals_brute_force_and_is_reversible(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(lines, "SENT_BYTES", sent_bytes)  # 0: lines go to the filters instead
    monkeypatch.setattr(lines, "GROUP_LINES", 50)  # several copies of each filter
    texts, more = made_up_texts(), made_up_texts(4)
    docs, added = frame(spark, texts), frame(spark, more)
    index = empty_index(spark, 12).add(docs)
    assert cleaned(docs, index) == brute_force(texts, texts, 12)
    larger = index.add(added)
    assert cleaned(docs, larger) == brute_force(texts, texts + more, 12)
    assert cleaned(docs, larger.remove(added)) == brute_force(texts, texts, 12)


def test_overfull_shards_are_laid_out_anew(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_BUCKETS", 8)
    monkeypatch.setattr(lines, "SHARD_KEYS", 16)
    texts = ["\n".join(f"line {i} of {d % 40}" for i in range(3)) for d in range(80)]
    index = empty_index(spark, 2).add(frame(spark, texts[:42])).add(frame(spark, texts[42:]))
    assert index.shards > 1
    assert cleaned(frame(spark, texts), index) == brute_force(texts, texts, 2)


@pytest.mark.parametrize("sent_bytes", [lines.SENT_BYTES, 0])
def test_first_holder_keeps_its_lines_beside_clashing_columns(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(lines, "SENT_BYTES", sent_bytes)
    docs = frame(spark, ["own\nshared", "shared\nx", "shared"], [3, 2, 4]).selectExpr(
        "*", "'a' as id", "'b' as text_hash", "'c' as lines", "'d' as spared", "'e' as gone")
    got = drop_repeated_lines(docs, empty_index(spark, 3).add(docs))
    assert got.columns == [*docs.columns, "n_lines", "n_dropped", "kept_text"]
    assert {(r["doc_id"], r["kept_text"], r["spared"], r["gone"]) for r in got.collect()} == {
        (3, "own", "d", "e"), (2, "shared\nx", "d", "e"), (4, "", "d", "e")}


def test_no_documents_and_repeated_rows(spark):
    none = frame(spark, [])
    assert drop_frequent_lines(none, empty_index(spark).add(none)).count() == 0
    docs = frame(spark, ["a\nb"] * 3 + ["b\nc"], [1, 1, None, 2])
    got = drop_frequent_lines(docs, empty_index(spark, 4).add(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["kept_text"]) for r in got) == [(0, "a"), (1, "a"), (1, "a"), (2, "c")]


def test_filter_holds_what_was_inserted():
    rng = np.random.default_rng(0)
    high, low = rng.integers(-2**63, 2**63 - 1, (2, 3500))
    table = np.zeros((1024, cuckoo.SLOTS), np.uint32)
    bucket, mark = cuckoo.place(high, low, 1024)
    assert cuckoo.insert(table, bucket, mark) and cuckoo.contains(table, bucket, mark).all()
    cuckoo.remove(table, bucket[:1000], mark[:1000])
    assert cuckoo.contains(table, bucket[1000:], mark[1000:]).all() and not cuckoo.contains(table, bucket[:1000], mark[:1000]).any()
