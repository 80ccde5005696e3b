"""Drop lines that many documents share, from an index that documents can join and leave.

The index keeps an exact table of how many documents hold each line, and, for the
lines held by enough documents to be dropped, cuckoo filters split into shards. Adding
or deleting documents changes counts, and lines that thereby cross the limit enter or
leave their shard's filter, so every decision can be reversed.

Documents are cleaned in one scan against the filters. The few lines below the limit
that the filters mistake for frequent ones are found in the count table beforehand and
sent along, which makes the answers exact. When the filters are too large to send to every
task, lines go to the filter of their shard instead, and a shard with many lines is copied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import cuckoo
from lendscope.llm.common import NO_ID, free_name, in_slices, keyed, read_table, stored, text_bytes, with_columns

SHARD_KEYS = 100_000  # frequent lines a shard is laid out for
SHARD_BUCKETS = 1 << 16  # room for 262,144 lines, so that a shard can grow
SENT_BYTES = 64 << 20  # most bytes of filters and of mistaken lines that every task receives
GROUP_LINES = 2_000_000  # lines that one copy of a shard's filter is asked for, about
BLANK = b" \t\n\v\f\r"
KEY = np.dtype([("high", "<i8"), ("low", "<i8")])


def line_keys(lines: list[bytes]) -> np.ndarray:
    """A 128-bit key per line, ignoring outer white space and ASCII case; 0 for a blank line."""
    bare = [line.strip(BLANK).lower() for line in lines]
    return np.frombuffer(b"".join([xxhash.xxh3_128_digest(b) if b else bytes(16) for b in bare]), KEY)


def _distinct_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in in_slices(batches, "text"):
        keys = np.concatenate([np.unique(line_keys(text_bytes(t).split(b"\n"))) for t in part["text"]])
        keys = keys[(keys["high"] != 0) | (keys["low"] != 0)]
        yield pd.DataFrame({"high": keys["high"], "low": keys["low"]})


@dataclass(frozen=True)
class LineIndex:
    """``counts``: (high, low, n_docs) per line; ``filters``: (shard, cells) over the frequent lines."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int

    def add(self, docs: DataFrame, text_column: str = "text") -> LineIndex:
        """The index with more documents."""
        return self._changed(docs, text_column, 1)

    def remove(self, docs: DataFrame, text_column: str = "text") -> LineIndex:
        """The index without documents that were added before."""
        return self._changed(docs, text_column, -1)

    def _changed(self, docs: DataFrame, text_column: str, sign: int) -> LineIndex:
        held = (docs.select(F.col(text_column).alias("text")).mapInPandas(_distinct_keys, "high long, low long")
                .groupBy("high", "low").agg((sign * F.count("*")).alias("change")))
        both = (self.counts.select("high", "low", F.col("n_docs").alias("before"), F.lit(0).cast("long").alias("change"))
                .unionByName(held.withColumn("before", F.lit(0).cast("long"))))
        counts = stored(both.groupBy("high", "low").agg(
            F.sum("before").alias("before"), F.sum(F.col("before") + F.col("change")).alias("n_docs"))
            .where("n_docs > 0 or before > 0"), "line-counts")
        limit = self.min_documents
        moved = counts.where(f"(n_docs >= {limit}) != (before >= {limit})").select(
            "high", "low", (F.col("n_docs") >= limit).alias("enters"))
        new = replace(self, counts=counts.where("n_docs > 0").select("high", "low", "n_docs"))
        if self.shards:
            filters = stored(_updated(self.filters, moved, self.shards), "line-filters")
            if not filters.where("cells is null").count():
                return replace(new, filters=filters)
        return new._laid_out()

    def _laid_out(self) -> LineIndex:
        """Filters made anew from the exact counts, with as many shards as these need."""
        frequent = self.counts.where(f"n_docs >= {self.min_documents}").select("high", "low", F.lit(True).alias("enters"))
        shards = frequent.count() // SHARD_KEYS + 1
        empty = self.filters.limit(0)
        return replace(self, shards=shards, filters=stored(_updated(empty, frequent, shards), "line-filters"))


def empty_index(spark: SparkSession, min_documents: int = 10) -> LineIndex:
    """An index without documents; lines held by ``min_documents`` or more will be dropped."""
    return LineIndex(spark.createDataFrame([], "high long, low long, n_docs long"),
                     spark.createDataFrame([], "shard long, cells binary"), 0, min_documents)


def _updated(filters: DataFrame, moved: DataFrame, shards: int) -> DataFrame:
    """Filters after lines entered or left; a shard that overflows has no cells."""
    def run(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        shard = (old if len(old) else rows)["shard"].iloc[0]
        if not len(rows) or (len(old) and old["cells"].iloc[0] is None):
            return old[["shard", "cells"]]
        table = (np.frombuffer(old["cells"].iloc[0], np.uint32).copy() if len(old)
                 else np.zeros(SHARD_BUCKETS * cuckoo.SLOTS, np.uint32)).reshape(-1, cuckoo.SLOTS)
        bucket, mark = cuckoo.place(rows["high"].to_numpy(), rows["low"].to_numpy(), len(table))
        enters = rows["enters"].to_numpy(bool)
        cuckoo.remove(table, bucket[~enters], mark[~enters])
        fits = cuckoo.insert(table, bucket[enters], mark[enters])
        return pd.DataFrame({"shard": [shard], "cells": [table.tobytes() if fits else None]})

    dealt = moved.withColumn("shard", F.expr(f"pmod(high, {shards})"))
    return filters.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInPandas(run, "shard long, cells binary")


def _member(tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter of its shard; ``tables`` is (shards, buckets, slots)."""
    shard = keys["high"] % len(tables)
    bucket, mark = cuckoo.place(np.ascontiguousarray(keys["high"]), np.ascontiguousarray(keys["low"]), tables.shape[1])
    out = np.zeros(len(keys), bool)
    for s in range(len(tables)):
        own = np.flatnonzero(shard == s)
        out[own] = cuckoo.contains(tables[s], bucket[own], mark[own])
    return out


def _in_keys(own: list[bytes], keys: list[dict] | None) -> np.ndarray:
    """Which of a text's lines have one of the given keys."""
    return np.isin(line_keys(own), np.array([(k["high"], k["low"]) for k in keys or []], KEY))


def _without_lines(docs: DataFrame, text_column: str, dropped: Callable[[pa.RecordBatch, list[list[bytes]]], np.ndarray],
                   spared: str | None = None) -> DataFrame:
    """Rebuild texts; ``dropped`` marks the lines to drop among all lines of the given rows.

    The column ``spared`` may hold keys of lines that stay in their document all the same.
    """
    def rebuild(rows: pa.RecordBatch) -> list:
        texts = rows.column(text_column).to_pylist()
        lines = [text_bytes(t).split(b"\n") for t in texts]
        sizes = [len(own) for own in lines]
        gone = np.split(dropped(rows, lines), np.cumsum(sizes)[:-1])
        if spared:
            for own, marks, keys in zip(lines, gone, rows.column(spared).to_pylist()):
                if keys:
                    marks &= ~_in_keys(own, keys)
        kept = [b"\n".join([x for x, g in zip(own, marks.tolist()) if not g]).decode() if marks.any() else t or ""
                for t, own, marks in zip(texts, lines, gone)]
        return [sizes, [int(marks.sum()) for marks in gone], kept]

    return with_columns(docs, text_column, {"n_lines": pa.int64(), "n_dropped": pa.int64(), "kept_text": pa.string()}, lambda: rebuild)


def first_holders(docs: DataFrame, index: LineIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each frequent line the document with the smallest id that holds it, as (id, text_hash, lines).

    ``lines`` are the keys of all lines that the document is the first to hold. Among documents of
    the same id the hash of the text decides; a missing id counts as the largest.
    """
    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_slices(batches, "text"):
            keys = [np.unique(line_keys(text_bytes(t).split(b"\n"))) for t in part["text"]]
            sizes, keys = [len(own) for own in keys], np.concatenate(keys)
            yield pd.DataFrame({"high": keys["high"], "low": keys["low"], "id": np.repeat(part["id"].to_numpy(), sizes),
                                "text_hash": np.repeat(part["text_hash"].to_numpy(), sizes)})

    lines = keyed(docs, id_column, text_column).mapInPandas(held, "high long, low long, id long, text_hash long")
    first = lines.groupBy("high", "low").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    frequent = index.counts.where(f"n_docs >= {index.min_documents}").select("high", "low")
    return (first.join(frequent, ["high", "low"]).groupBy("first.id", "first.text_hash")
            .agg(F.collect_list(F.struct("high", "low")).alias("lines")))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Like ``drop_frequent_lines``, but each line stays in the first document that holds it.

    So no text is lost, however many copies of it there are.
    """
    first = first_holders(docs, index, id_column, text_column)
    spared = free_name(docs, "spared")
    key = ((F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID)) == first["id"])
           & (F.xxhash64(docs[text_column]) == first["text_hash"]))
    marked = docs.join(first, key, "left").select(*[docs[c] for c in docs.columns], first["lines"].alias(spared))
    return drop_frequent_lines(marked, index, text_column, spared).drop(spared)


def drop_frequent_lines(docs: DataFrame, index: LineIndex, text_column: str = "text", spared: str | None = None) -> DataFrame:
    """Remove every line that at least ``index.min_documents`` indexed documents hold.

    The documents must be part of the index. Adds ``n_lines``, ``n_dropped`` and ``kept_text``, the
    other lines joined by line feeds; columns of these names that the documents have are replaced.
    Blank lines always stay, and so do those whose keys a document's column ``spared`` lists, if there
    is one. A missing or empty text is one blank line.
    """
    spark, frequent = docs.sparkSession, f"n_docs >= {index.min_documents}"
    if index.shards * SHARD_BUCKETS * cuckoo.SLOTS * 4 > SENT_BYTES:
        return _cleaned_by_shard(docs, text_column, index, spared)
    shards = np.zeros((index.shards, SHARD_BUCKETS, cuckoo.SLOTS), np.uint32)
    for shard, cells in index.filters.toLocalIterator():
        shards[shard] = np.frombuffer(cells, np.uint32).reshape(-1, cuckoo.SLOTS)
    sent = spark.sparkContext.broadcast(shards)

    def mistaken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keys = np.zeros(len(rows), KEY)
            keys["high"], keys["low"] = rows["high"], rows["low"]
            yield rows[_member(sent.value, keys)]

    others = index.counts.where(f"not ({frequent})").select("high", "low")
    wrong = others.mapInPandas(mistaken, "high long, low long").limit(SENT_BYTES // 64 + 1).collect()
    if len(wrong) > SENT_BYTES // 64:
        return _cleaned_by_shard(docs, text_column, index, spared)
    exceptions = np.array([tuple(r) for r in wrong], KEY)

    def by_filter(rows: pa.RecordBatch, lines: list[list[bytes]]) -> np.ndarray:
        keys = line_keys([x for own in lines for x in own])
        hit = _member(sent.value, keys) & ((keys["high"] != 0) | (keys["low"] != 0))
        hit[hit] = ~np.isin(keys[hit], exceptions)
        return hit

    return _without_lines(docs, text_column, by_filter, spared)


def _held(index: LineIndex, lines: DataFrame) -> DataFrame:
    """Those of the lines (high, low, text_hash) that the filter of their shard holds.

    No line may come up more often than documents hold it: their number tells how many
    copies of a filter share the work, so that not even a line of all documents is one task's.
    """
    shard = F.expr(f"pmod(high, {index.shards})").alias("shard")
    copies = index.counts.groupBy(shard).agg(F.ceil(F.sum("n_docs") / GROUP_LINES).cast("int").alias("copies"))
    filters = index.filters.join(copies, "shard").select(
        "shard", "cells", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    dealt = lines.withColumn("shard", shard).join(copies, "shard").select(
        *lines.columns, "shard", F.expr("cast(pmod(xxhash64(high, text_hash), copies) as int)").alias("copy"))

    columns = lines.columns

    def run(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        rows = rows[columns]
        if not len(rows) or not len(own):
            return rows[:0]
        table = np.frombuffer(own["cells"].iloc[0], np.uint32).reshape(-1, cuckoo.SLOTS)
        return rows[cuckoo.contains(table, *cuckoo.place(rows["high"].to_numpy(), rows["low"].to_numpy(), len(table)))]

    return dealt.groupBy("shard", "copy").cogroup(filters.groupBy("shard", "copy")).applyInPandas(run, lines.schema)


def _cleaned_by_shard(docs: DataFrame, text_column: str, index: LineIndex, spared: str | None) -> DataFrame:
    """The same result with lines sent to the filters, whatever the size of these."""
    def distinct_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_slices(batches, "text"):
            for text_hash, text in zip(part["text_hash"], part["text"]):
                keys = np.unique(line_keys(text_bytes(text).split(b"\n")))
                keys = keys[(keys["high"] != 0) | (keys["low"] != 0)]
                yield pd.DataFrame({"high": keys["high"], "low": keys["low"], "text_hash": text_hash})

    # Equal texts lose the same lines, so one of them is enough to look at.
    text_hash, gone = free_name(docs, "text_hash"), free_name(docs, "gone")
    hashed = docs.withColumn(text_hash, F.md5(F.coalesce(text_column, F.lit(""))))
    lines = (hashed.select(F.col(text_hash).alias("text_hash"), F.col(text_column).alias("text")).dropDuplicates(["text_hash"])
             .mapInPandas(distinct_lines, "high long, low long, text_hash string"))
    others = index.counts.where(f"n_docs < {index.min_documents}").select("high", "low", F.lit("").alias("text_hash"))
    mistaken = _held(index, others).select("high", "low")
    found = (_held(index, lines).join(mistaken, ["high", "low"], "left_anti").groupBy(F.col("text_hash").alias(text_hash))
             .agg(F.collect_list(F.struct("high", "low")).alias(gone)))

    def by_key(rows: pa.RecordBatch, lines: list[list[bytes]]) -> np.ndarray:
        return np.concatenate([_in_keys(own, keys) for own, keys in zip(lines, rows.column(gone).to_pylist())])

    return _without_lines(hashed.join(found, text_hash, "left"), text_column, by_key, spared).drop(text_hash, gone)


def drop_shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all documents of the lines that ten or more of them hold."""
    docs = read_table(spark, source_dir, "documents")
    cleaned = drop_frequent_lines(docs, empty_index(spark).add(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
