import random

import numpy as np
from pyspark.sql import functions as F

from lendscope.llm import decontamination
from lendscope.llm.decontamination import align, find_leaks
from tests.llm.support import edited, frame, prose


def one_alignment(item, window):
    """Smith-Waterman score by the textbook recurrence."""
    table = [[0] * (len(window) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(window, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_textbook():
    rng = np.random.default_rng(0)
    items, windows = rng.integers(0, 4, (60, 9)), rng.integers(0, 4, (60, 20))
    items[:20, 6:], windows[10:30, 12:] = -1, -2
    padded = np.pad(windows, ((0, 0), (8, 8)), constant_values=-2)  # so that the band holds every diagonal
    assert align(items, padded)[0].tolist() == [one_alignment(a, b) for a, b in zip(items, windows)]


def test_copies_edits_and_clean_documents(spark, monkeypatch):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (20, 40, 60, 15, 300)] + ["two words", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    clean = [prose(rng, rng.choice((5, 100, 900))) for _ in range(60)] + [None, "", "two words"]
    leaky, expected = [], set()
    for n in range(60):
        item = n % 5
        copy = edited(rng, items[item], (n // 5 % 3) * 0.08)
        copy = copy.upper() if n % 7 == 0 else copy
        leaky.append(prose(rng, rng.choice((0, 3, 400))) + "\n" + copy + ", " + prose(rng, rng.choice((0, 50))))
        expected.add((n + 1, item))
    docs = frame(spark, leaky + clean).withColumn("item_id", F.lit(0))
    for size in (decontamination.BLOCK_CHARACTERS, 1000):
        monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", size)
        found = find_leaks(docs, benchmark).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    whole = next(r for r in found if r["doc_id"] == 2)
    words = decontamination.item_words(leaky[1])
    assert whole["score"] == 1 and words[whole["first_word"]:whole["last_word"] + 1] == decontamination.item_words(items[1])


def test_seeds_survive_an_item_in_every_document(spark):
    rng = random.Random(1)
    item = prose(rng, 30)
    docs = frame(spark, [prose(rng, 20) + " " + item for _ in range(200)])
    benchmark = spark.createDataFrame([(7, item), (7, item)], "item_id long, text string")
    assert find_leaks(docs, benchmark).count() == 200
    assert find_leaks(frame(spark, []), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_parts_and_paraphrases_of_long_items(spark):
    rng = random.Random(12)
    item = prose(rng, 300).split()
    replaced = set(rng.sample(range(300), 100))
    changed = [f"other{n}" if n in replaced else w for n, w in enumerate(item)]
    around = [prose(rng, 50).split() for _ in range(4)]
    texts = [around[0] + item[100:200] + around[1], around[2] + changed, around[3] + item[40:48] + around[1]]
    benchmark = spark.createDataFrame([(3, " ".join(item))], "item_id long, text string")
    found = {r["doc_id"]: r for r in find_leaks(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    assert set(found) == {1, 2}
    assert (found[1]["first_word"], found[1]["last_word"]) == (len(around[0]), len(around[0]) + 99)


def test_scripts_without_spaces(spark):
    rng = random.Random(3)
    signs = [chr(0x4E00 + n) for n in range(800)]
    def made_up(n):
        return "".join(rng.choices(signs, k=n))
    item = made_up(24)
    texts = [made_up(50) + item + made_up(30), made_up(50) + item[:10] + "\u4e00" + item[11:] + made_up(9), made_up(40) + item[:5] + made_up(40),
             *[made_up(200) for _ in range(30)]]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r["doc_id"] for r in find_leaks(frame(spark, texts), benchmark).collect()} == {1, 2}


def test_a_very_long_item_beside_short_ones(spark):
    rng = random.Random(4)
    long, short = prose(rng, 20_000), [prose(rng, 12) for _ in range(50)]
    benchmark = spark.createDataFrame(list(enumerate([long, *short])), "item_id long, text string")
    texts = [prose(rng, 30) + " " + s for s in short] + [long, prose(rng, 10) + " " + " ".join(long.split()[9000:9100])]
    found = {(r["doc_id"], r["item_id"]): r for r in find_leaks(frame(spark, texts), benchmark).collect()}
    assert set(found) == {(n + 1, n + 1) for n in range(50)} | {(51, 0), (52, 0)}
    assert found[51, 0]["score"] == 1 and (found[52, 0]["first_word"], found[52, 0]["last_word"]) == (10, 109)


def test_equals_aligning_everything(spark):
    rng = random.Random(5)
    items = [prose(rng, rng.randrange(10, 30)) for _ in range(12)]
    texts = [" ".join([prose(rng, 20), edited(rng, rng.choice(items), rng.choice((0, 0.1, 0.2))), prose(rng, 9)]) if n % 2
             else prose(rng, 40) for n in range(40)]
    expected = set()
    for d, text in enumerate(texts, 1):
        for i, item in enumerate(items):
            a, b = decontamination.item_words(item), decontamination.item_words(text)
            if one_alignment(a, b) >= min(0.4 * len(a), 13):
                expected.add((d, i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(frame(spark, texts), benchmark).collect()} == expected
