import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lendscope.llm import repeats
from lendscope.llm.repeats import remove_repeats, repeated_suffixes, shared_lengths
from tests.llm.support import frame, prose


def brute_force(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(r), sum(gone), runs, bytes(b for b, g in zip(r, gone) if not g)))
    return out


def made_up_texts(length):
    rng = random.Random(length)
    shared = [prose(rng, n) for n in (length // 8, length // 4, length, length // 2)]
    texts = [None, "", "é" * length, "a" * 3 * length, "ab" * length, "x" * (length - 1), "y" * length, "y" * length]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(shared)
            cut = sorted(rng.choices(range(len(passage)), k=2)) if rng.random() < 0.5 else (0, len(passage))
            parts.append(passage[cut[0]:cut[1]] if rng.random() < 0.6 else prose(rng, rng.randrange(1, length // 4), 40))
        texts.append("".join(parts))
    return texts + texts[-4:]


@pytest.mark.parametrize("length,group_rows", [(40, 50_000), (100, 50_000), (60, 2)])
def test_equals_brute_force(spark, monkeypatch, length, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)  # 2: most groups go through the shuffle
    texts = made_up_texts(length)
    got = sorted(remove_repeats(frame(spark, texts), length).collect(), key=lambda r: r["doc_id"])
    for r, expected in zip(got, brute_force(texts, length), strict=True):
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == expected, r["doc_id"]


def test_odd_rows(spark):
    text = prose(random.Random(0), 60)
    docs = frame(spark, [text, text, "other", None], [1, 1, 1, None])
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in remove_repeats(docs, 80).collect()) == [(0, 0), (1, 0), (1, 0), (1, 5)]
    assert remove_repeats(frame(spark, [])).count() == 0


@pytest.mark.parametrize("depth", [8, 13, 16, 29])
def test_suffix_order_finds_equal_prefixes(depth):
    rng = random.Random(depth)
    raw = bytes(rng.choices(b"ab", k=300)) + b"a" * 60 + bytes(rng.choices(b"\x00\xff", k=200))
    raw += raw[100:180]
    start = np.arange(len(raw) - depth + 1)
    group = np.sort(np.array(rng.choices(range(3), k=len(start))))
    seen = Counter((g, raw[s:s + depth]) for g, s in zip(group.tolist(), start))
    expected = [i for i, (g, s) in enumerate(zip(group.tolist(), start)) if seen[g, raw[s:s + depth]] > 1]
    found = repeated_suffixes(raw, start, np.r_[True, group[1:] != group[:-1]], depth)
    assert sorted(found.tolist()) == expected
    prefixes = [(group[i], raw[i:i + depth]) for i in found.tolist()]
    assert prefixes == sorted(prefixes)


def test_shared_lengths():
    rng = random.Random(5)
    texts = [b"", b"", b"\0", b"\0\0", *[bytes(rng.choices(b"\0a", k=rng.randrange(12))) for _ in range(2500)], b"b" * 30]
    group = np.array([rng.randrange(600) for _ in texts[1:]] + [700])

    def shared(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    expected = [max([0, *(shared(t, u) for j, (u, h) in enumerate(zip(texts, group)) if h == g and j != i)])
                for i, (t, g) in enumerate(zip(texts, group.tolist()))]
    assert shared_lengths(texts, group).tolist() == expected


def test_only_suffixes_that_can_repeat_are_sorted(monkeypatch):
    sorted_suffixes = []

    def counted(raw, start, *more):
        sorted_suffixes.append(len(start))
        return repeated_suffixes(raw, start, *more)

    monkeypatch.setattr(repeats, "repeated_suffixes", counted)
    # Two texts share 20 bytes before an anchor and 30 from there on, so of length 40 only those from 10 to 20 before it.
    around = [b"x" * 10 + b"s" * 50 + b"1" * 10, b"y" * 10 + b"s" * 50 + b"2" * 10, b"z" * 30 + b"q" * 40]
    rows = pd.DataFrame({"gram": [1, 1, 2], "n": 1, "id": [1, 2, 3], "twin": 0, "at": 100, "left": 30, "bytes": around})
    found = repeats._compare(40)(rows)
    assert found.values.tolist() == [[1, 0, 80, 130], [2, 0, 80, 130]] and sum(sorted_suffixes) == 22
