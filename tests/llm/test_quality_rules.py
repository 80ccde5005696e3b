"""Text measures against a plain count, and the rules on texts made to break them."""

import random
import re
from collections import Counter

import pytest

from lendscope.llm.quality_rules import Rule, judge, measure_texts
from tests.llm.support import frame, prose


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n\x0b\x0c\r ", "a", "a b", "a b c", "a a a a", "a b c a b c", "x\n x\nx\n\n\n", "   ", "naïve 😀 #1 <b>",
             "a b\na b\n", "ab c abc a bc abc", "word " * 5000, "-- ... |"]
    texts += [" ".join(rng.choice("abc") + rng.choice(["", "", "\n", "\t"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    rows = measure_texts(frame(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        got = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == counted(text), repr(text)


@pytest.mark.parametrize("text, rule", [
    ("only a few words", "too_short"),
    ("the same words again and " * 20, "repeats_itself"),
    (" ".join(f"the w{i}## of" for i in range(60)), "many_symbols"),
    (" ".join(f"word{i}" for i in range(60)), "few_stop_words"),
    (" ".join(f"THE WORD{chr(65 + i % 26)}{chr(65 + i // 26)}" for i in range(60)), "mostly_capitals"),
    ("\n".join(f"- the {i} of it" for i in range(60)), "mostly_lists"),
    ("\n".join(f"the {i} of it..." for i in range(60)), "mostly_cut_off"),
    (" ".join(f"the {'long' * 12}{i} of" for i in range(60)), "odd_word_length"),
])
def test_bad_texts_fail_the_rule_they_break(spark, text, rule):
    assert rule in judge(measure_texts(frame(spark, [text]))).first()["failed_rules"]


def test_prose_is_kept_and_other_columns_stay(spark):
    text = " ".join(f"the {w}{i}" for i, w in enumerate(prose(random.Random(1), 300).split()))
    row = judge(measure_texts(frame(spark, [text]).withColumnRenamed("lang", "n_words"))).first()
    assert row["failed_rules"] == [] and row["source"] == "made up" and row["n_words"] == 600


def test_own_rules(spark):
    rules = (Rule("long", "n_words", most=2), Rule("short", "n_words", least=1))
    rows = judge(measure_texts(frame(spark, [None, "a b", "a b c"])), rules).orderBy("doc_id").collect()
    assert [r["failed_rules"] for r in rows] == [["short"], [], ["long"]]
