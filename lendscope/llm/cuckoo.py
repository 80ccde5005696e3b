"""Cuckoo filters as numpy arrays: set membership that supports deletion.

A filter is an array (buckets, 4) of 32-bit fingerprints, 0 meaning free; the number
of buckets is a power of two. A key lives in one of two buckets, each of which
follows from the other and the fingerprint.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4


def _other(bucket: np.ndarray, mark: np.ndarray, buckets: int) -> np.ndarray:
    spread = (mark * np.uint32(0x5BD1E995)) >> np.uint32(5)
    return bucket ^ (spread.astype(np.int64) & (buckets - 1))


def place(high: np.ndarray, low: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """First bucket and fingerprint of keys given as two 64-bit integers."""
    bucket = (high.view(np.uint64) >> np.uint64(24)).astype(np.int64) & (buckets - 1)
    return bucket, np.maximum(low.view(np.uint64).astype(np.uint32), np.uint32(1))


def insert(table: np.ndarray, bucket: np.ndarray, mark: np.ndarray, passes: int = 500) -> bool:
    """Add keys; False if the filter is too full, which leaves it unusable."""
    random = np.random.default_rng(len(mark))
    for _ in range(passes):
        if not len(mark):
            return True
        order = np.argsort(bucket, kind="stable")
        bucket, mark = bucket[order], mark[order]
        rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)  # among those that want the bucket
        taken = table[bucket] != 0
        free = SLOTS - taken.sum(1)
        fits = rank < free
        slot = np.argsort(taken, axis=1, kind="stable")[fits, rank[fits]]
        table[bucket[fits], slot] = mark[fits]
        # Of those without room, the first evicts a random fingerprint; all then try the other bucket.
        evicts = rank[~fits] == free[~fits]
        bucket, mark = bucket[~fits], mark[~fits]
        at = (bucket[evicts], random.integers(0, SLOTS, int(evicts.sum())))
        mark[evicts], table[at] = table[at], mark[evicts]
        bucket = _other(bucket, mark, len(table))
    return not len(mark)


def contains(table: np.ndarray, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; never False for one that is."""
    here = (table[bucket] == mark[:, None]).any(1)
    return here | (table[_other(bucket, mark, len(table))] == mark[:, None]).any(1)


def remove(table: np.ndarray, bucket: np.ndarray, mark: np.ndarray) -> None:
    """Take out keys that were inserted before."""
    for b, m, other in zip(bucket, mark, _other(bucket, mark, len(table))):
        for at in (b, other):
            if len(found := np.flatnonzero(table[at] == m)):
                table[at, found[0]] = 0
                break
