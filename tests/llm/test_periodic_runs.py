"""Periodic runs against a search over all periods."""

import random
import re

import numpy as np

from lendscope.llm.periodic_runs import find_runs, with_periodic_runs
from tests.llm.support import frame, prose


def searched(words):
    """Every maximal stretch with a smallest period, by comparing the words at every distance."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        begin = None
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                begin = i if begin is None else begin
            elif begin is not None:
                start, end, begin = begin - period, i, None
                if end - start >= max(6, 4 * period):
                    runs.setdefault((start, end - start), period)
    return sorted((s, n, p) for (s, n), p in runs.items())


def repetitive(rng):
    """Words with periodic stretches, some broken and some inside others."""
    out = []
    while len(out) < 150:
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
        out += part * rng.choice([1, 1, 2, 4, 5, 9])
        if rng.random() < 0.3:
            out = out * rng.choice([1, 4])
    return out[:600]


def test_equals_a_search_over_all_periods():
    rng = random.Random(5)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for words in [list(fibonacci[-1]), ["a"] * 300, list("ab" * 100 + "a"), *[repetitive(rng) for _ in range(150)]]:
        numbers = np.array([ord(w) for w in words])
        assert find_runs(numbers, len(words)) == searched(words)


def test_documents(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "  x  ", "x " + "go on now " * 4 + "go", "no no no no no no no yes"]
    texts += [" ".join(repetitive(rng)) for _ in range(40)] + [prose(rng, 400)] * 3
    rows = with_periodic_runs(frame(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = searched(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        assert row["collapsed_text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert rows[7]["collapsed_text"] == "x go on now" and rows[8]["collapsed_text"] == "no yes" and rows[0]["lang"] == "en"


def test_a_very_long_run(spark):
    row = with_periodic_runs(frame(spark, ["again " * 300_000])).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 300_000, 1)] and row["collapsed_text"] == "again"
