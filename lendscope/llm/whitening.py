"""Whiten embeddings: principal components of a large table of vectors, and coordinates along them.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows X. Each step
multiplies X by a direction v and its transpose by the result u, both in one pass over the rows,
and makes the new directions orthogonal to all earlier ones. What remains is a small bidiagonal
matrix, whose singular value decomposition gives components and deviations.

A left vector u has as many entries as the table has rows, so it is never stored: each is X times
a short vector, which is kept instead. Only vectors of the embeddings' length reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lendscope.llm.common import stored

PACKED_ROWS = 4096
EXACT = 1e-14  # of the largest deviation: a component with less of an error is found, and one with less is none


def usable(column: str) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce((F.size(column) > 0) & F.forall(column, finite), F.lit(False))


@dataclass
class Whitening:
    """What was learned from ``count`` vectors. Components are rows, the most telling first."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float  # how far the whitened coordinates' covariance is from the identity at most

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance


def _packed(vectors: DataFrame, column: str) -> DataFrame:
    """The vectors as blocks of bytes, which are quick to read again."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PACKED_ROWS):
                block = batch.slice(start, PACKED_ROWS).column(0).flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    return stored(vectors.select(F.col(column).cast("array<double>")).mapInArrow(pack, "block binary"), "vector-blocks")


def _summed(blocks: DataFrame, width: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum over all blocks of the numbers that ``compute`` makes from each; None without blocks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                new = np.ravel(compute(np.frombuffer(block).reshape(-1, width)))
                total = new if total is None else total + new
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total), dtype=np.int32), "value": total})

    parts = blocks.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = dict(map(tuple, parts.collect()))
    return np.array([found[i] for i in range(len(found))]) if found else None


def bidiagonalise(gram: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, energy: float) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors (as rows) and singular values of a matrix X.

    ``gram`` gives Xᵀ(Xw) for a vector w, and ``energy`` is the sum of the squares of X. Steps go on until the
    wanted vectors are exact and too little energy is left for an unseen direction to exceed them.
    """
    rng = np.random.default_rng(0)
    right, left, pulled = (np.zeros((width, 0)) for _ in range(3))  # v; w with u = Xw; Xᵀu
    diagonal, above = [], []

    def fresh(v: np.ndarray) -> tuple[np.ndarray, float]:
        """The part of v that is orthogonal to all right vectors, at length 1, and its length before."""
        for _ in range(2):
            v = v - right @ (right.T @ v)
        size = float(np.linalg.norm(v))
        return v / (size or 1.0), size

    v, beta = fresh(rng.standard_normal(width))[0], 0.0
    for step in range(width):
        w = v - beta * left[:, -1] if step else v
        g = gram(w)
        for _ in range(2):  # take the earlier left vectors out of u
            overlap = left.T @ g
            w, g = w - left @ overlap, g - pulled @ overlap
        alpha = max(float(w @ g), 0.0) ** 0.5
        if alpha <= EXACT ** 0.5 * 1e-2 * energy ** 0.5:
            alpha, w, g = 0.0, np.zeros(width), np.zeros(width)
        right = np.column_stack([right, v])
        left, pulled = np.column_stack([left, w / (alpha or 1)]), np.column_stack([pulled, g / (alpha or 1)])
        diagonal.append(alpha)
        small = np.diag(diagonal) + np.diag(above, 1)
        u, deviations, turned = np.linalg.svd(small)
        v, beta = fresh(pulled[:, -1])
        if beta <= EXACT * energy ** 0.5:  # X maps these directions among themselves: go on with an unseen one
            v, beta = fresh(rng.standard_normal(width))[0], 0.0
        above.append(beta)
        last = min(wanted, width) - 1
        if step >= last:
            unseen = energy - float((small ** 2).sum())
            if (np.abs(beta * u[-1, :last + 1]) <= EXACT * deviations[0]).all() and unseen < deviations[last] ** 2:
                break
    return turned[:wanted] @ right.T, deviations[:wanted]


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Learn the components from all usable vectors; None if there are none.

    Vectors that are NULL, empty or hold a NULL or non-finite entry are left out, and so are those of another
    length than most. Directions without variance are no components, so there may be fewer than asked for, and
    none if all vectors are equal. Components of repeated variances are any orthogonal ones among them.
    """
    good = vectors.where(usable(column)).select(F.col(column).alias("vector"))
    common = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width, count = common["width"], common["count"]
    blocks = _packed(good.where(F.size("vector") == width), "vector")
    sums = _summed(blocks, width, lambda x: x.sum(axis=0))
    mean = sums / count
    energy = float(_summed(blocks, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    if energy == 0:
        return Whitening(count, sums, np.zeros((0, width)), np.zeros(0), 0.0, 0.0)

    def gram(w: np.ndarray) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ w)
        return _summed(blocks, width, products)

    found, deviations = bidiagonalise(gram, width, components, energy)
    real = deviations > 1e-9 * deviations[0]
    found, variances = found[real], deviations[real] ** 2 / count
    scaled = (found / np.sqrt(variances)[:, None]).T

    def covariances(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)])

    spread = _summed(blocks, width, covariances).reshape(-1, len(found)) / count
    error = np.abs(spread[:-1] - np.outer(spread[-1], spread[-1]) - np.eye(len(found))).max()
    return Whitening(count, sums, found, variances, energy / count, float(error))


def whiten(vectors: DataFrame, column: str, model: Whitening | None, out: str = "whitened") -> DataFrame:
    """Add each vector's coordinates along the components, each with mean 0 and variance 1 over the fitted rows.

    Rows whose vector could not be fitted (see ``fit_whitening``) get NULL. A column named ``out`` is replaced.
    """
    kept = vectors.drop(out)
    width = -1 if model is None else len(model.sums)
    fits = usable(column) & (F.size(column) == width)
    place = len(kept.columns)
    schema = StructType([*kept.schema.fields, StructField(out, ArrayType(DoubleType()))])
    if model is None:
        return kept.withColumn(out, F.lit(None).cast("array<double>"))
    mean, scaled = model.sums / model.count, (model.components / np.sqrt(model.variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(place)
            there = given.is_valid().to_numpy(zero_copy_only=False)
            white = (given.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) - mean) @ scaled
            ends = np.r_[0, np.cumsum(there)] * scaled.shape[1]
            new = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(white.ravel()), mask=pa.array(~there))
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], new], schema.names)

    return kept.select("*", F.when(fits, F.col(column).cast("array<double>")).alias("_vector")).mapInArrow(project, schema)
