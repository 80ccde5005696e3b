import random

import numpy as np
import pytest

from lendscope.llm import near_duplicates
from lendscope.llm.components import connected_components
from lendscope.llm.near_duplicates import near_duplicate_groups
from tests.llm.support import edited, frame, prose


def brute_force(texts):
    """Smallest reachable position per text, by comparing all pairs of five-word shingle sets."""
    sets = []
    for t in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lowered) if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return [len(s) for s in sets], root


def made_up_texts():
    rng = random.Random(5)
    base = [prose(rng, n) for n in (80, 60, 200, 30)]
    texts = [None, "", " \n\t ", "Few words", "few  WORDS", "few words here", "É é", "é é"]
    for b in base:
        texts += [b, b, b.upper()] + [edited(rng, b, s) for s in (0.01, 0.02, 0.03, 0.04, 0.06, 0.1) for _ in range(6)]
    return texts + [prose(rng, 50) for _ in range(20)] + [prose(rng, 30_000)]


@pytest.mark.parametrize("block_rows", [1500, 7])
def test_groups_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)  # small blocks split the families
    texts = made_up_texts()
    got = {r["doc_id"]: r for r in near_duplicate_groups(frame(spark, texts)).collect()}
    sizes, roots = brute_force(texts)
    assert [got[i + 1]["n_shingles"] for i in range(len(texts))] == sizes
    assert [got[i + 1]["component_id"] - 1 for i in range(len(texts))] == roots


def test_large_buckets_become_one_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 3)
    texts = made_up_texts()
    got = {r["doc_id"]: r["component_id"] - 1 for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert [got[i + 1] for i in range(len(texts))] == brute_force(texts)[1]


def test_large_family_is_not_copied_for_every_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 50)
    exact, compared = near_duplicates._exact_links, spark.sparkContext.accumulator(0)

    def counted(width, percent):
        links = exact(width, percent)

        def run(rows):
            compared.add(len(rows))
            return links(rows)
        return run

    monkeypatch.setattr(near_duplicates, "_exact_links", counted)
    base = prose(random.Random(7), 120)
    docs = frame(spark, [f"{base} {i}" for i in range(1000)])
    assert {r["component_id"] for r in near_duplicate_groups(docs).collect()} == {1}
    assert 1000 <= compared.value < 1300


def test_odd_rows(spark):
    text = "one two three four five six"
    docs = frame(spark, [text, text, text, "other words", None], [7, 7, None, 7, None])
    got = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 0, 0), (0, 2, 7), (7, 1, 7), (7, 2, 7), (7, 2, 7)]
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_components_of_long_path_and_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = pool[:2000], pool[1000:]
    signature = near_duplicates.circulant_signatures(np.concatenate([a, b]), np.array([0, 2000]), 1024)
    assert abs((signature[0] == signature[1]).mean() - 1000 / 3000) < 0.06
