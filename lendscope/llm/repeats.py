"""Remove long byte strings that occur more than once anywhere in a collection.

A suffix array would bring equal strings together by sorting every suffix to its end. Here
suffixes are only ordered as deep as the threshold length, by a radix sort that takes the most
significant digit first. A suffix leaves the sort as soon as nothing else shares its digits;
groups still together at the threshold are exactly the repeated strings.

Most suffixes never enter the sort. Every string of the threshold length has an anchor: a
position chosen by content, about one in 120 bytes. Strings can only be equal if what follows
their anchors is, which deals the suffixes to tasks. Where an anchor's whole surroundings
repeat, so do all strings within them. The others, at the ends of repeated passages, are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import NO_ID, in_slices, known_id, mix, read_table, stored, text_bytes

GROUP_ROWS = 50_000  # larger groups of differing surroundings are compared through a shuffle
BLOCK_ROWS = 20_000  # surroundings compared at once, about
SORTED_SUFFIXES = 2_000_000  # suffixes sorted at once, about
DIGIT = 8  # bytes
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPREAD = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, up to at least ``size``."""
    if len(_powers[0]) <= size:
        length = 2 * size + 1000
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _powers[i] = np.cumprod(np.r_[U64(1), np.full(length, base, np.uint64)])
    return _powers


class Hashes:
    """Hashes of all substrings of some bytes, each in constant time."""

    def __init__(self, raw: np.ndarray) -> None:
        up, self.down = _power(len(raw))
        terms = _SPREAD[raw]
        terms *= up[:len(raw)]
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings between the given positions."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def all_of(self, size: int) -> np.ndarray:
        """Hashes of every substring of one size, in order; only their upper bits are random."""
        value = self.sums[size:] - self.sums[:-size]
        value *= self.down[:len(value)]
        return value


def anchors(hashes: Hashes, size: int, length: int) -> np.ndarray:
    """Positions such that each window of ``length`` bytes holds one that depends on its content alone.

    It is the place, within the window, of the smallest hash of a quarter-window substring.
    """
    if size < length:
        return np.zeros(0, np.int64)
    gram = length // 4
    width = length - gram + 1
    value = hashes.all_of(gram)
    value &= U64(0xFFFFFFFF00000000)
    value |= np.arange(len(value), dtype=np.uint64)
    # Minimum of every ``width`` neighbours: the end of one block of that size and the start of the next.
    padded = np.full(-(-len(value) // width) * width, ~U64(0))
    padded[:len(value)] = value
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:len(value) - width + 1], ahead[width - 1:len(value)])
    new = np.r_[True, least[1:] != least[:-1]]  # windows with the same anchor are neighbours
    return (least[new] & U64(0xFFFFFFFF)).astype(np.int64)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, twin, text); ``twin`` tells apart texts that share an id."""
    return docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text_column).alias("twin"), F.col(text_column).alias("text"))


def _find_anchors(length: int):
    """Anchors of each text with hashes of the anchor and of its surroundings."""
    def found(doc: int, twin: int, raw: np.ndarray) -> np.ndarray:
        hashes = Hashes(raw)
        at = anchors(hashes, len(raw), length)
        left, right = np.minimum(at, length - length // 4), np.minimum(length, len(raw) - at)
        around = hashes.of(at - left, at + right) ^ mix((left * (length + 1) + right).astype(np.uint64))
        gram = hashes.of(at, at + length // 4)
        return np.stack([np.full(len(at), doc), np.full(len(at), twin), at, right, gram.view(np.int64), around.view(np.int64)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_slices(batches, "text"):
            rows = [np.zeros((6, 0), np.int64)]
            for doc, twin, text in zip(part["id"], part["twin"], part["text"]):
                raw = np.frombuffer(text_bytes(text), np.uint8)
                if len(raw) >= length:
                    rows.append(found(doc, twin, raw))
            yield pd.DataFrame(np.concatenate(rows, 1).T, columns=["id", "twin", "at", "right", "gram", "around"])
    return run


def _cut_out(length: int):
    """The surroundings of the listed anchors of each text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_slices(batches, "text"):
            rows = []
            for doc, twin, text, listed in zip(part["id"], part["twin"], part["text"], part["listed"]):
                raw = text_bytes(text)
                for entry in listed:
                    left = min(entry["at"], length - length // 4)
                    rows.append((entry["gram"], entry["n"], entry["large"], doc, twin, entry["at"], left,
                                 raw[entry["at"] - left:entry["at"] + length]))
            yield pd.DataFrame(rows, columns=["gram", "n", "large", "id", "twin", "at", "left", "bytes"])
    return run


def _strings(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings around each anchor (rows x distance from string start to anchor), and which exist."""
    distance = np.arange(length - length // 4 + 1)
    values, exist = np.zeros((len(rows), len(distance)), np.uint64), np.zeros((len(rows), len(distance)), bool)
    for first in range(0, len(rows), 500):
        part = rows.iloc[first:first + 500]
        sizes = np.fromiter(map(len, part["bytes"]), np.int64, len(part))
        hashes = Hashes(np.frombuffer(b"".join(part["bytes"]), np.uint8))
        ends, left = np.cumsum(sizes), part["left"].to_numpy()
        start = (ends - sizes + left)[:, None] - distance
        there = (distance <= left[:, None]) & (start + length <= ends[:, None])
        gram = mix(part["gram"].to_numpy().astype(np.uint64))
        values[first:first + 500][there] = hashes.of(start[there], start[there] + length) ^ np.repeat(gram, there.sum(1))
        exist[first:first + 500] = there
    return values, exist


def repeated_suffixes(raw: bytes, start: np.ndarray, first_of_group: np.ndarray, depth: int) -> np.ndarray:
    """Which suffixes of ``raw`` share their first ``depth`` bytes with another one of their group.

    Suffixes are given by where they start, group after group; ``first_of_group`` marks where a group
    begins. Each pass orders the suffixes that are still together by their next eight bytes.
    """
    digits = np.ndarray(len(raw) - DIGIT + 1, ">u8", raw, strides=(1,))
    order, new = np.arange(len(start)), first_of_group.copy()
    for offset in [*range(0, depth - DIGIT, DIGIT), depth - DIGIT]:  # the last digit may overlap the one before
        if not len(order):
            break
        digit = digits[start[order] + offset].astype(np.uint64)
        differs = np.r_[False, digit[1:] != digit[:-1]] & ~new
        if differs.any():
            group = np.cumsum(new) - 1
            mixed = np.zeros(group[-1] + 1, bool)
            mixed[group[differs]] = True
            moving = np.flatnonzero(mixed[group])
            by_digit = moving[np.lexsort((digit[moving], group[moving]))]
            order[moving], digit[moving] = order[by_digit], digit[by_digit]
            new[1:] |= digit[1:] != digit[:-1]
        together = ~(new & np.r_[new[1:], True])
        order, new = order[together], new[together]
    return order


def shared_lengths(texts: list[bytes], group: np.ndarray) -> np.ndarray:
    """How many first bytes each text shares with another text of its group, at most; 0 where it is alone.

    In alphabetical order, the text that shares most with another one stands next to it.
    """
    keys = list(zip(group.tolist(), texts))
    order = np.array(sorted(range(len(texts)), key=keys.__getitem__), np.int64)
    shared = np.zeros(len(texts) + 1, np.int64)  # by place in the order, with the text before
    for first in range(1, len(texts), 1000):
        part = [texts[i] for i in order[first - 1:first + 1000]]
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        width = sizes.max() + 1
        padded = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in part), np.uint8).reshape(-1, width)
        differs = padded[1:] != padded[:-1]
        same = np.where(differs.any(1), differs.argmax(1), width)
        shared[first:first + len(same)] = np.minimum(same, np.minimum(sizes[1:], sizes[:-1]))
    shared[1:-1][group[order[1:]] != group[order[:-1]]] = 0
    out = np.zeros(len(texts), np.int64)
    out[order] = np.maximum(shared[:-1], shared[1:])
    return out


def _compare(length: int):
    """Spans covered by repeated strings around anchors whose surroundings are unique.

    A string can only be repeated if the bytes before its anchor and those from there on are, each for itself. Only the
    suffixes of which both hold are sorted.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gram", ignore_index=True)
        sizes, left = np.fromiter(map(len, rows["bytes"]), np.int64, len(rows)), rows["left"].to_numpy()
        raw, ends, gram = b"".join(rows["bytes"]), np.cumsum(sizes), rows["gram"].to_numpy()
        before = shared_lengths([b[:n][::-1] for b, n in zip(rows["bytes"], left)], gram)
        after = shared_lengths([b[n:] for b, n in zip(rows["bytes"], left)], gram)
        nearest, farthest = np.full(len(rows), length), np.full(len(rows), -1)
        step = SORTED_SUFFIXES // len(rows) + 1
        for first in range(0, length - length // 4 + 1, step):
            # Equal strings start equally far before their anchors.
            distance = np.arange(first, min(first + step, length - length // 4 + 1))[:, None]
            start = ends - sizes + left - distance
            column, row = np.nonzero((distance <= before) & (length - distance <= after))
            new = np.r_[True, (column[1:] != column[:-1]) | (gram[row[1:]] != gram[row[:-1]])][:len(row)]
            again = repeated_suffixes(raw, start[column, row], new, length)
            np.minimum.at(nearest, row[again], first + column[again])
            np.maximum.at(farthest, row[again], first + column[again])
        found = np.flatnonzero((rows["n"].to_numpy() == 1) & (farthest >= 0))
        at = rows["at"].to_numpy()[found]
        # Two of an anchor's strings overlap at least at the anchor, so their union has no hole.
        return pd.DataFrame({"id": rows["id"].to_numpy()[found], "twin": rows["twin"].to_numpy()[found],
                             "start": at - farthest[found], "end": at - nearest[found] + length})
    return run


def _compare_by_shuffle(rows: DataFrame, length: int) -> DataFrame:
    """The same for groups that no single task should hold: all bytes of a string are one digit, and a shuffle deals by it."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first:first + 1000]
                values, exist = _strings(part, length)
                row, distance = np.nonzero(exist)
                yield part[["id", "twin", "at", "n"]].iloc[row].assign(distance=distance, value=values[exist].view(np.int64))

    strings = rows.mapInPandas(listed, "id long, twin long, at long, n long, distance int, value long")
    again = strings.groupBy("distance", "value").agg(F.sum("n").alias("total")).where("total > 1").drop("total")
    return (strings.where("n = 1").join(again, ["distance", "value"]).groupBy("id", "twin", "at")
            .agg(F.min("distance").alias("nearest"), F.max("distance").alias("farthest"))
            .select("id", "twin", (F.col("at") - F.col("farthest")).alias("start"),
                    (F.col("at") - F.col("nearest") + length).alias("end")))


def repeated_spans(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that start anywhere else too.

    Returns (id, twin, start, end); ranges of a document may overlap. ``length`` is at least 8.
    """
    if length < DIGIT:
        raise ValueError(f"length must be at least {DIGIT}")
    texts = _texts(docs, id_column, text_column)
    found = stored(texts.mapInPandas(_find_anchors(length), "id long, twin long, at long, right int, gram long, around long"),
                   "repeat-anchors")
    # Stored, so that the join's two sides are plain shuffles, of which Spark can split hot partitions.
    shared = stored(found.groupBy("gram").count().where("count > 1").select("gram"), "repeat-grams")
    found = stored(found.join(shared, "gram"), "repeat-shared")
    kinds = stored(found.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "twin", "at")).alias("one")), "repeat-kinds")
    whole = found.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "id", "twin", F.greatest(F.lit(0), F.col("at") - (length - length // 4)).alias("start"), (F.col("at") + F.col("right")).alias("end"))

    mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    wanted = (kinds.join(mixed, "gram").select("one.id", "one.twin", F.struct(
        "gram", "n", (F.col("kinds") > GROUP_ROWS).alias("large"), "one.at").alias("entry"))
        .groupBy("id", "twin").agg(F.collect_list("entry").alias("listed")))
    around = stored(texts.dropDuplicates(["id", "twin"]).join(wanted, ["id", "twin"]).mapInPandas(
        _cut_out(length), "gram long, n long, large boolean, id long, twin long, at long, left long, bytes binary"),
        "repeat-surroundings")
    blocks = around.count() // BLOCK_ROWS + 1
    span = "id long, twin long, start long, end long"
    compared = (around.where("not large").groupBy(F.pmod(F.xxhash64("gram"), F.lit(blocks)))
                .applyInPandas(_compare(length), span))
    return whole.unionByName(compared).unionByName(_compare_by_shuffle(around.where("large"), length))


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take out every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Both occurrences go, in one document or in two; strings never cross documents, and are judged
    on the input. Returns per row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the bytes left, which may begin or end within a character. A missing text is empty.
    Repeated rows are copies of each other like any other documents.
    """
    texts = _texts(docs, id_column, text_column)
    spans = repeated_spans(docs, length, id_column, text_column).groupBy("id", "twin").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch["id"], batch["text"], batch["spans"]):
                raw, kept, last, removed, runs = text_bytes(text), [], 0, 0, 0
                for span in spans if spans is not None else []:
                    if span["start"] > last or not runs:
                        runs += 1
                        kept.append(raw[last:span["start"]])
                    start = max(last, span["start"])
                    removed, last = removed + max(0, span["end"] - start), max(last, span["end"])
                rows.append((doc, len(raw), removed, runs, b"".join([*kept, raw[last:]])))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = texts.join(spans, ["id", "twin"], "left").mapInPandas(
        run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.select(known_id("id").alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the strings of 400 bytes that occur more than once."""
    cleaned = remove_repeats(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
