import hashlib
import random
from collections import Counter

from lendscope.llm.fingerprints import fingerprint_with_neighbour, likeness, text_fingerprint
from tests.llm.support import edited, frame, prose


def similarity(a, b):
    """Generalised Jaccard similarity of the word-pair counts."""
    a, b = (Counter(zip(t.split(), t.split()[1:])) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_collision_rate_is_the_similarity():
    rng = random.Random(3)
    errors = []
    for n in range(60):
        text = prose(rng, 300, vocabulary=40 if n % 2 else 3000)  # few words: many pairs repeat
        other = edited(rng, text, n / 120)
        errors.append(likeness(text_fingerprint(text), text_fingerprint(other)) - similarity(text, other))
    assert abs(sum(errors) / len(errors)) < 0.02 and max(map(abs, errors)) < 0.2


def test_long_unrelated_texts_are_not_alike():
    for words in (20_000, 200_000):
        a, b = (text_fingerprint(" ".join(f"{side}{n}" for n in range(words))) for side in "ab")
        assert likeness(a, b) < 0.03


def test_neighbours(spark):
    rng = random.Random(4)
    texts = [None, "", "x", "é" * 7, " ", prose(rng, 9000)] + [prose(rng, rng.randrange(1, 60)) for _ in range(60)]
    texts += texts[-3:]
    ids = rng.sample(range(1000), len(texts))
    rows = {r["doc_id"]: r for r in fingerprint_with_neighbour(frame(spark, texts, ids)).collect()}
    order = sorted(zip(ids, texts), reverse=True, key=lambda x: x[0])
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
        assert rows[i]["near_next"] == likeness(text_fingerprint(text), text_fingerprint(following))
    by_text = {}
    for i, text in zip(ids, texts):
        by_text.setdefault(hashlib.sha256((text or "").encode()).digest(), set()).add(rows[i]["fingerprint"])
    assert all(len(f) == 1 for f in by_text.values())


def test_few_and_repeated_rows(spark):
    assert fingerprint_with_neighbour(frame(spark, [])).count() == 0
    assert fingerprint_with_neighbour(frame(spark, ["one two"])).first()["near_next"] == 1
    got = fingerprint_with_neighbour(frame(spark, ["a b", "a b", "c d", "a b"], [5, 5, None, None])).collect()
    assert sorted(str(r["doc_id"]) for r in got) == ["5", "5", "None", "None"]
