"""Made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    """Random pronounceable words with the odd line break."""
    syllables = "ba be bi bo du da de ka ke ki ko lu la le mi mo na ne".split()
    out = []
    for _ in range(words):
        n = rng.randrange(vocabulary)
        out.append("".join(syllables[(n // 18 ** i) % 18] for i in range(1 + n % 3)) + rng.choice(["", "", "", ".\n"]))
    return " ".join(out)


def edited(rng: random.Random, text: str, share: float) -> str:
    """The text with a share of its words replaced."""
    return " ".join(prose(rng, 1).strip() if rng.random() < share else w for w in text.split(" "))


def frame(spark, texts, ids=None):
    """Documents with the given texts; ids count up from 1 unless given."""
    ids = ids or range(1, len(texts) + 1)
    return spark.createDataFrame([(i, t, "en", "made up", None) for i, t in zip(ids, texts)], SCHEMA)
