"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted terms: its word pairs, weighted by how often they occur.
Each sample draws, for every term, a value from gamma-distributed numbers that belong to
the term and the sample, and keeps the smallest. The numbers are made from the term's hash
when needed, so that any number of terms stay apart. Two documents keep the same one with a
probability equal to the generalised Jaccard similarity of their weights, so the share of
equal samples estimates that similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import hash_words, in_slices, keyed, known_id, mix, read_table, shingle_hashes, stored, text_bytes

SAMPLES = 128
BLOCK = 1024  # terms whose numbers are made at a time
_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def _uniform(x: np.ndarray) -> np.ndarray:
    """64-bit numbers as numbers between 0 and 1, both excluded."""
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


def _values(numbers: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln of the value that each term puts forward at its weight, and the level of the weight.

    r and c follow the gamma distribution of shape 2 and beta is uniform, all three independent.
    They are built from exponential numbers so that the value at a weight of 1, ``one``, grows with
    the term's number: c = one + another; r = ln(c / one) + a third, which is r * beta.
    """
    one = -np.log1p(-_uniform(numbers))
    c = one - np.log(_uniform(mix(numbers ^ np.uint64(0x9E3779B97F4A7C15))))
    third = -np.log(_uniform(mix(numbers ^ np.uint64(0xC2B2AE3D27D4EB4F))))
    r = np.log(c / one) + third
    level = np.floor((np.log(weights) + third) / r)
    return np.log(c) - r * (level + 1) + third, level


def weighted_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit term hashes of a text's word pairs, and how often each occurs."""
    return np.unique(shingle_hashes(hash_words(text_bytes(text).split()), 2), return_counts=True)


def fingerprint(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES numbers of 16 bits; all 0 for a text without words."""
    if not len(terms):
        return np.zeros(SAMPLES, np.uint16)
    # Of the terms that occur once, the one with the smallest number has the smallest value.
    once, more = terms[weights == 1, None], np.flatnonzero(weights > 1)
    chosen, best = np.zeros(SAMPLES, np.uint64), np.full(SAMPLES, np.inf)
    if len(once):
        chosen = np.min([(once[i:i + BLOCK] * _FACTORS).min(0) for i in range(0, len(once), BLOCK)], 0)
        best = np.log(-np.log1p(-_uniform(chosen)))
    for i in range(0, len(more), BLOCK):
        at = more[i:i + BLOCK]
        numbers = terms[at, None] * _FACTORS
        values, levels = _values(numbers, weights[at, None])
        least = values.argmin(0)[None]
        value, level, number = (np.take_along_axis(x, least, 0)[0] for x in (values, levels, numbers))
        chosen = np.where(value < best, number + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), chosen)
        best = np.minimum(best, value)
    return np.maximum((mix(chosen) >> np.uint64(48)).astype(np.uint16), 1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated similarity of two fingerprinted texts, from 0 to 1."""
    return float((a == b).mean())


def text_fingerprint(text: str | None) -> np.ndarray:
    """Fingerprint of a whole text."""
    return fingerprint(*weighted_terms(text))


def spliced(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = ("id long, text_hash long, n_chars long, edited_sha256 binary, fingerprint binary, "
          "edited_fingerprint binary, near_edited double, near_next double")


def _compared(doc: tuple, following: tuple) -> tuple:
    """One result row; both documents are (id, text_hash, text, fingerprint)."""
    edited = spliced(doc[2], following[2])
    changed = text_fingerprint(edited)
    return (*doc[:2], len(doc[2]), hashlib.sha256(text_bytes(edited)).digest(), doc[3].astype(">u2").tobytes(), changed.astype(">u2").tobytes(),
            likeness(doc[3], changed), likeness(doc[3], following[3]))


def fingerprint_with_neighbour(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each document and its splice with the next one, and compare them.

    Documents follow each other by descending id, the last being followed by the first; a
    single document follows itself. A missing id counts as the largest, a missing text is
    empty, and rows of the same id follow each other by the hash of their text.

    Documents are dealt out in ranges of ids and compared within each range in one pass. Only
    the first and the last document of a range wait for a second step, which joins neighbouring
    ranges.
    """
    spark = docs.sparkSession
    order = [F.col("id").desc(), F.col("text_hash").desc()]
    ranges = keyed(docs, id_column, text_column).repartitionByRange(*order).sortWithinPartitions(*order)
    columns = [c.split()[0] for c in RESULT.split(", ")] + ["part", "first", "last"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for part in in_slices(batches, "text"):
            rows = []
            for row in zip(part["id"].tolist(), part["text_hash"].tolist(), [t or "" for t in part["text"]]):
                row = (*row, text_fingerprint(row[2]))
                if last is not None:
                    rows.append((*_compared(last, row), None, None, None))
                first, last = first or row[2:3], row
            yield pd.DataFrame(rows, columns=columns)
        if last is not None:  # waits for the next range
            number = TaskContext.get().partitionId()
            yield pd.DataFrame([(*last[:2], *[None] * 6, number, first[0], last[2])], columns=columns)

    done = stored(ranges.mapInPandas(run, RESULT + ", part long, first string, last string"), "fingerprints")
    numbers = sorted(r["part"] for r in done.where("part is not null").select("part").collect())  # one per range
    following = spark.createDataFrame(list(zip(numbers, numbers[1:] + numbers[:1])), "part long, next long")
    waiting = done.where("part is not null").select("id", "text_hash", F.col("last").alias("text"), "part")
    starts = done.where("part is not null").select(F.col("part").alias("next"), F.col("first").alias("following"))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame([_compared((i, h, t, text_fingerprint(t)), (None, None, n, text_fingerprint(n)))
                                for i, h, t, n in zip(part["id"], part["text_hash"], part["text"], part["following"])],
                               columns=columns[:-3])

    ends = waiting.join(following, "part").join(starts, "next").select("id", "text_hash", "text", "following")
    result = done.where("part is null").drop("part", "first", "last").unionByName(ends.mapInPandas(finish, RESULT))
    as_text = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return result.withColumns(as_text).select(
        known_id("id").alias(id_column), *[c for c in result.columns if c not in ("id", "text_hash")])


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their splices with the next document."""
    compared = fingerprint_with_neighbour(read_table(spark, source_dir, "documents"))
    return compared.select("doc_id", "n_chars", "edited_sha256", "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")
