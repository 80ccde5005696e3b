"""Find stretches of words that repeat with a fixed period, such as a phrase said five times in a row.

If each word of a stretch equals the one q places before it, the stretch has period q. Words are
gone through in order. Each looks up the latest earlier place that the same words lead up to, and
adds one to the match length of that distance (a diagonal in the table of all pairs of words). A
diagonal that no word continues ends, and is a run at once if it is long enough. Arrays hold these
look-ups and diagonals for many words at a time.

Looking up single words would take time that grows with the square of a frequent word's count. A run holds at
least four periods, so here the last 2q words or more are looked up, separately for each class of
periods. The latest earlier place of so many words is exactly one period back, which leaves at most
one diagonal for a word and class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendscope.llm.common import with_columns

PERIODS = 4  # a run repeats its first words at least so often, the first time included
SHORTEST = 6  # words in a run at least
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def period_classes(longest: int) -> Iterator[tuple[int, int, int]]:
    """(shortest period, longest period, words to look up) for texts of up to ``longest`` words.

    Twice the longest period of the class is looked up, which is at most the 3q words that a run of period q matches.
    """
    low = 1
    while PERIODS * low <= longest:
        high = max(low * 3 // 2, low)
        yield low, high, 2 * high
        low = high + 1


def _numbered(pairs: np.ndarray) -> np.ndarray:
    """Equal numbers for equal values, from 0; -1 for values that occur only once."""
    codes, values = pd.factorize(pairs)
    often = np.bincount(codes, minlength=len(values)) > 1
    return np.where(often[codes], codes, -1)


def earlier_matches(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words looked up, last word, distance to the latest earlier place) of each class; last words ascend."""
    size = len(words)
    # By doubling: same[i] numbers the 2^k words from i on, so any length is two overlapping looks.
    same, width = _numbered(words), 1

    def joined(apart: int) -> np.ndarray:
        """Numbers for the words from i to i + apart + width - 1, where both parts occur elsewhere too."""
        first, second = same[:size - apart], same[apart:]
        there = np.flatnonzero((first >= 0) & (second >= 0))
        out = np.full(size, -1, np.int64)
        out[there] = _numbered(first[there] * (size + 1) + second[there])
        return out

    for low, high, looked_up in period_classes(longest):
        while 2 * width <= looked_up:
            same, width = joined(width), 2 * width
        number = joined(looked_up - width) if looked_up > width else same
        places = np.flatnonzero(number >= 0)
        if not (same >= 0).any():
            return
        order = places[np.argsort(number[places], kind="stable")]
        again = np.flatnonzero(number[order[1:]] == number[order[:-1]]) + 1
        distance = order[again] - order[again - 1]
        fits = (distance >= low) & (distance <= high)
        last, distance = order[again][fits] + looked_up - 1, distance[fits]
        ascending = np.argsort(last)
        yield looked_up, last[ascending], distance[ascending]


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All maximal runs as (start, length, smallest period) in the order of their starts.

    ``words`` holds numbers, equal for equal words; ``longest`` bounds the length of a run.
    """
    runs = []
    for looked_up, last, distance in earlier_matches(words, longest):
        # A diagonal goes on while the next word has the same distance; its matches began before the first look-up ended.
        ends = np.flatnonzero(np.r_[(np.diff(last) != 1) | (np.diff(distance) != 0), np.full(min(len(last), 1), True)])
        begins = np.r_[0, ends[:-1] + 1][:len(ends)]
        period = distance[ends]
        start = last[begins] - looked_up + 1 - period
        length = last[ends] - start + 1
        long_enough = length >= np.maximum(SHORTEST, PERIODS * period)
        runs += zip(*(values[long_enough].tolist() for values in (start, length, period)))
    return sorted(runs)


def repeated_words(runs: list[tuple[int, int, int]], size: int) -> np.ndarray:
    """Which of ``size`` words some run only repeats: those after its first period."""
    change = np.zeros(size + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:size]) > 0


def with_periodic_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text``; columns of these names are replaced.

    ``runs`` lists (start, length, period) in words from 0, by start and period: every stretch of at least four
    periods and six words that no neighbouring word continues. In ``collapsed_text`` each run's first period stays
    only, and words are joined by single spaces. A word is a run of characters other than white space (U+0020,
    U+0009 to U+000D). Texts without words, missing ones included, have no runs and an empty collapsed text.
    """
    def compute(rows: pa.RecordBatch) -> list:
        texts = pc.fill_null(rows.column(text_column), "")
        split = pc.split_pattern_regex(pc.utf8_trim(texts, " \t\n\x0b\x0c\r"), "[ \t-\r]+")
        flat = split.flatten()
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        starts = np.r_[0, ends[:-1]]
        # Numbers tell the document too, so that no document continues in the next one.
        code = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
        document = np.repeat(np.arange(len(ends)), ends - starts)
        found = find_runs(document * (len(flat) + 1) + code, int((ends - starts).max()))
        owner = np.searchsorted(ends, [start for start, _, _ in found], side="right")
        runs = [[] for _ in ends]
        for i, (start, length, period) in zip(owner.tolist(), found):
            runs[i].append({"start": start - int(starts[i]), "length": length, "period": period})
        kept = ~repeated_words(found, len(flat))
        sizes = np.r_[0, np.cumsum(kept)][np.r_[0, ends]]
        collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), flat.filter(pa.array(kept))), " ")
        empty = pc.equal(pc.list_element(split, 0), "")
        n_words = np.where(empty.to_numpy(zero_copy_only=False), 0, ends - starts)
        return [n_words, runs, collapsed]

    return with_columns(docs, text_column, {"n_words": pa.int64(), "runs": pa.list_(RUN), "collapsed_text": pa.string()}, lambda: compute)
