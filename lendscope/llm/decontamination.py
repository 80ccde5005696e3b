"""Find training documents that contain benchmark items, copied, edited or paraphrased.

Seeds are the word triples of benchmark items that ordinary text would hardly contain by
chance. A document that shares a seed with an item is aligned with it, word by word, by
the Smith-Waterman method around that place; the alignment's score tells a copy, even an
edited one, from a chance match.

Documents never move: the items travel to them, in blocks of bounded size. Seeds are rated
by how often their words occur in the whole collection, not by how often the triple does,
so an item that leaked into very many documents keeps its seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import in_slices, read_table

SEED_WORDS = 3
EXPECTED = 1e-4  # a seed may turn up by chance once in this many documents' share of all documents
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BLOCK_CHARACTERS = 20_000_000  # most text of benchmark items that travels at once
BLOCK_CELLS = 1_000_000  # most words of matches that are aligned at once
# Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han. Each counts as a word.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
LEAST_SCORE = 0.4  # of the score of a full copy
SURE_SCORE = 13  # enough for items of any length; unrelated texts were seen to reach 6
CHARACTERS_A_WORD = 2  # a character of an unspaced script says about half as much as a word


def item_words(text: str | None) -> list[bytes]:
    """Words in lower case, without punctuation; single characters of scripts without spaces."""
    if not isinstance(text, str):
        return []
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    return text.lower().encode("utf-8", "surrogatepass").translate(None, PUNCTUATION).split()


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of pairs (one per row), and the window position where each best alignment ends.

    Rows hold word numbers, padded with -1 in items and -2 in windows. A matching word adds 1;
    a replaced, missing or added one takes 1 away. Windows are wider than items, by the width of a
    diagonal band: word n of an item is compared with that many window words from the n-th on.
    """
    band = windows.shape[1] - items.shape[1] + 1
    steps = np.arange(band, dtype=np.int32)
    row = np.zeros((len(items), band), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for n, word in enumerate(items.T):
        new = np.maximum(row + np.where(windows[:, n:n + band] == word[:, None], 1, -1), 0)
        np.maximum(new[:, :-1], row[:, 1:] - 1, out=new[:, :-1])  # words missing in the document
        row = np.maximum.accumulate(new + steps, 1) - steps  # words added in the document
        top = row.argmax(1)
        score = row[np.arange(len(row)), top]
        end = np.where(score > best, top + n, end)
        best = np.maximum(best, score)
    return best, end


class _Items:
    """Benchmark items as word numbers, with their rare seeds sorted for lookup."""

    def __init__(self, rows: list[tuple[int, list[bytes]]]) -> None:
        self.ids = np.array([i for i, _ in rows], np.int64)
        self.number = {w: n for n, w in enumerate(sorted({w for _, words in rows for w in words}))}
        self.words = [np.array([self.number[w] for w in words], np.int64) for _, words in rows]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        single = [sum(UNSPACED.fullmatch(w.decode("utf-8", "surrogatepass")) is not None for w in words) for _, words in rows]
        self.unspaced = 2 * np.array(single, np.int64) > self.sizes

    def numbers(self, text: str | None) -> np.ndarray:
        """Word numbers of a document; -2 for words that no item has."""
        words = item_words(text)
        return np.fromiter((self.number.get(w, -2) for w in words), np.int64, len(words))

    def seeds_of(self, words: np.ndarray) -> np.ndarray:
        """A number per run of SEED_WORDS words, -1 where a word is unknown."""
        count = max(0, len(words) - SEED_WORDS + 1)
        if not count:
            return words[:0]
        runs = [words[i:i + count] for i in range(SEED_WORDS)]
        out = np.zeros(count, np.int64)
        for run in runs:
            out = out * len(self.number) + run
        return np.where(np.min(runs, 0) >= 0, out, -1)

    def choose_seeds(self, counts: np.ndarray, total: int, documents: int) -> None:
        """Keep seeds whose words, if independent, would meet in few documents."""
        logs = np.log(np.maximum(counts, 1) / max(total, 1))
        seed, item, offset = [], [], []
        for i, words in enumerate(self.words):
            chance = sum(logs[words[k:len(words) - SEED_WORDS + 1 + k]] for k in range(SEED_WORDS))
            rare = np.flatnonzero(chance + np.log(max(total, 1)) < np.log(EXPECTED * documents + 1))
            seed.append(self.seeds_of(words)[rare])
            item.append(np.full(len(rare), i))
            offset.append(rare)
        order = np.argsort(np.concatenate(seed), kind="stable")
        self.seed, self.item, self.offset = (np.concatenate(x)[order] for x in (seed, item, offset))

    def _align_block(self, docs: list[np.ndarray], places: np.ndarray, least: float, sure: float, found: dict) -> None:
        """Align items with the places of documents where they may start, and note the best match of each pair."""
        drift, size, doc, item, place = places.T
        begin = place * drift - drift // 2
        items = np.full((len(item), size.max()), -1)
        windows = np.full((len(item), size.max() + 2 * drift[0] - 1), -2)
        for row, (d, i, b) in enumerate(zip(doc, item, begin)):
            items[row, :len(self.words[i])] = self.words[i]
            text = docs[d][max(b, 0):b + windows.shape[1]]
            windows[row, max(-b, 0):max(-b, 0) + len(text)] = text
        score, end = align(items, windows)
        unit = np.where(self.unspaced[item], CHARACTERS_A_WORD, 1)
        good = np.flatnonzero(score >= np.minimum(least * unit * size, sure * unit))
        # Aligned backwards from its end, a match ends where it starts.
        back = np.where(np.arange(windows.shape[1]) <= end[good, None], windows[good], -2)[:, ::-1]
        first = begin[good] + windows.shape[1] - 1 - align(items[good, ::-1], back)[1]
        for row, start in zip(good.tolist(), first.tolist()):
            pair, share = (int(doc[row]), int(item[row])), score[row] / size[row]
            if share > found.get(pair, (0,))[0]:
                found[pair] = (float(share), start, int(begin[row] + end[row]))

    def leaks(self, docs: list[np.ndarray], least: float, sure: float) -> list[tuple[int, int, float, int, int]]:
        """(document, item, share of a full score, first and last word) for each item that a document holds."""
        gap = np.array([-2])
        words = np.concatenate([x for doc in docs for x in (doc, gap)])
        ends = np.cumsum([len(doc) + 1 for doc in docs]) - 1
        own = self.seeds_of(words)
        at = np.flatnonzero(own >= 0)
        first, last = np.searchsorted(self.seed, own[at]), np.searchsorted(self.seed, own[at], side="right")
        hits = last - first
        at = np.repeat(at, hits)
        entry = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        doc = np.searchsorted(ends, at)
        begins = np.r_[0, ends[:-1] + 1]
        item, start = self.item[entry], at - begins[doc] - self.offset[entry]
        # Seeds of one copy agree on where it starts, give or take added and missing words.
        drift = np.clip(1 << np.ceil(np.log2(self.sizes)).astype(np.int64), 16, 128)
        places = np.unique(np.stack([drift[item], self.sizes[item], doc, item, start // drift[item]], 1), axis=0)
        found: dict[tuple[int, int], tuple[float, int, int]] = {}
        while len(places):
            # Matches come sorted by length; a block holds fewer of the long ones.
            width = places[:BLOCK_CELLS, 1] + 2 * places[0, 0]
            fits = (places[:BLOCK_CELLS, 0] == places[0, 0]) & (width * np.arange(1, len(width) + 1) <= BLOCK_CELLS)
            rows = max(1, int(fits.argmin()) if not fits.all() else len(fits))
            self._align_block(docs, places[:rows], least, sure, found)
            places = places[rows:]
        return [(d, int(self.ids[i]), *rest) for (d, i), rest in found.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text: str = "text", least_score: float = LEAST_SCORE,
               sure_score: float = SURE_SCORE) -> DataFrame:
    """One row per document and benchmark item that it contains, whole or in part.

    A match scores ``least_score`` of a full copy, or has ``sure_score`` more words in common with the
    item than differ, so that a passage of a long item counts too. In scripts without spaces each
    character counts as a word, and twice these scores are needed. Alignments follow their seeds and may
    drift by 8 to 64 words, depending on the item's length, so long items need no more memory than short ones.

    Returns the document's id, the item's id, ``score`` (1 for a full copy), and about where
    it lies: ``first_word`` and ``last_word`` count the document's words from 0. Items of fewer
    than three words, and empty or missing texts, match nothing; a missing document id stays NULL;
    repeated rows each give their matches. Items are matched in blocks, one scan each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).alias("text")).where(
        "item is not null and text is not null")
    result = spark.createDataFrame([], f"{id_column} long, {item_column} long, score double, first_word long, last_word long")
    blocks = int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_CHARACTERS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        known = _Items(sorted((r["item"], w) for r in rows if len(w := item_words(r["text"])) >= SEED_WORDS))
        if len(known.ids):
            result = result.unionByName(_leaks_of(texts, known, least_score, sure_score).toDF(*result.columns))
    return result


def _leaks_of(texts: DataFrame, items: _Items, least: float, sure: float) -> DataFrame:
    context = texts.sparkSession.sparkContext
    plain = context.broadcast(items)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, total, documents = np.zeros(len(plain.value.number), np.int64), 0, 0
        for part in in_slices(batches, "text"):
            for text in part["text"]:
                words = plain.value.numbers(text)
                counts += np.bincount(words[words >= 0], minlength=len(counts))
                total, documents = total + len(words), documents + 1
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"word": np.r_[held, -1, -2], "n": np.r_[counts[held], total, documents]})

    counts = dict(map(tuple, texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()))
    items.choose_seeds(np.array([counts.get(n, 0) for n in range(len(items.number))]), counts.get(-1, 0), counts.get(-2, 0))
    seeded = context.broadcast(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_slices(batches, "text"):
            found = seeded.value.leaks([seeded.value.numbers(t) for t in part["text"]], least, sure)
            rows = pd.DataFrame(found, columns=["id", "item", "score", "first", "last"])
            yield rows.assign(id=part["id"].to_numpy(object)[rows["id"].to_numpy(np.int64)])

    return texts.mapInPandas(search, "id string, item long, score double, first long, last long").withColumn(
        "id", F.col("id").cast("long"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the alignment's score."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
