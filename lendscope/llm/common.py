"""Shared steps of the text operators: reading, storing between stages, word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from lendscope.session import scratch_dir

U64 = np.uint64
NO_ID = 2**63 - 1


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the collection's Parquet tables."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    The written copy cuts the lineage: losing an executor afterwards costs no
    recomputation, and every later use reads the same rows.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents as (id, text_hash, text): id and hash together identify a document.

    Repeated ids with other texts stay apart. A missing id becomes NO_ID, the largest id.
    """
    return docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))


def known_id(column: str) -> Column:
    """The id as it was given: NULL where it was missing."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as no column of the documents has."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def in_slices(batches: Iterator[pd.DataFrame], text_column: str, size: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches so that each holds about ``size`` characters of text, but at least one row."""
    for batch in batches:
        if not len(batch):
            continue
        lengths = np.fromiter((len(t) if isinstance(t, str) else 0 for t in batch[text_column]), np.int64, len(batch))
        part = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.iloc[start:end]


def with_columns(docs: DataFrame, text_column: str, added: dict[str, pa.DataType],
                 prepare: Callable[[], Callable[[pa.RecordBatch], list]], size: int = 2_000_000) -> DataFrame:
    """Add columns computed from whole texts; all other columns pass through as they are.

    Each task calls ``prepare`` once and then its result for batches of about ``size`` bytes of
    text, which returns the values of each added column. Columns of these names are replaced.
    """
    kept = docs.drop(*added)
    schema = StructType([*kept.schema.fields, *[StructField(n, from_arrow_type(t)) for n, t in added.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(lengths.astype(np.int64)) // size
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                rows = batch.slice(start, end - start)
                new = [pa.array(values, t) for values, t in zip(compute(rows), added.values())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, *added])

    return kept.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers that spreads every input bit (works in place)."""
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words; a shorter text counts as a single run."""
    if not len(words):
        return words
    width_here = min(width, len(words))
    count = len(words) - width_here + 1
    out = np.full(count, width_here, np.uint64)
    for i in range(width_here):
        out *= U64(0x9E3779B97F4A7C15)
        out += words[i:i + count]
        out ^= out >> U64(29)
    return mix(out)
