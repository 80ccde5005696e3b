"""Near-duplicate documents by circulant MinHash.

Two permutations produce every signature coordinate: the first scatters a
document's word shingles over the hash space once, the second is reused for all
coordinates, shifted circularly by one more step each time. Bands of coordinates
propose pairs, and a pair only counts as a link after its full shingle sets have
been compared. Documents joined by links, directly or through others, form a group.

Groups may hold a large share of all documents, so pairs are never listed. Texts
with equal shingle sets count once. A band bucket yields a forest that joins members
with similar signatures, its trees grow together into families, and each family is
compared exactly, in blocks of bounded size that again yield forests of links. In large
families, members that some links already join are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import hash_words, in_slices, keyed, known_id, mix, read_table, shingle_hashes, stored, text_bytes
from lendscope.llm.components import connected_components

BANDS, ROWS = 32, 4
BUCKET_ROWS = 2_000  # larger buckets become one family without a look at signatures
BLOCK_ROWS, BLOCK_SHINGLES = 1_500, 2_000_000  # most documents and shingles of a block of a family
U32 = np.uint32


def _permute(x: np.ndarray, odd: int) -> np.ndarray:
    """A bijection of the 32-bit integers, used as a fixed random permutation (in place)."""
    x ^= x >> U32(16)
    x *= U32(odd)
    x ^= x >> U32(15)
    x *= U32(0x846CA68B)
    x ^= x >> U32(16)
    return x


def circulant_signatures(shingles: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash coordinates (documents x coordinates) of shingle hashes held one document after another.

    ``starts`` gives each document's first shingle; every document must have one.
    """
    scattered = _permute((shingles >> np.uint64(32)).astype(U32), 0x7FEB352D)
    out = np.empty((len(starts), coordinates), U32)
    for k in range(coordinates):
        out[:, k] = np.minimum.reduceat(_permute(scattered + U32(k), 0x9E3779B1), starts)
    return out


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, ASCII letters lower-cased, split at ASCII white space."""
    return np.unique(shingle_hashes(hash_words(text_bytes(text).lower().split()), width))


def _signed(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per document: size and hash of its shingle set, one byte per coordinate, and its band hashes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_slices(batches, "text"):
            sets = [shingle_set(t, width) for t in part["text"]]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), BANDS * ROWS), U32)
            if len(full):
                starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                signature[full] = circulant_signatures(np.concatenate([sets[i] for i in full]), starts, BANDS * ROWS)
            bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for r in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + signature[:, r::ROWS])
            yield pd.DataFrame({
                "id": part["id"], "text_hash": part["text_hash"], "n_shingles": sizes,
                "set_hash": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "signature": [row.tobytes() for row in signature.astype(np.uint8)],
                "bands": list(bands.view(np.int64)),
            })
    return run


def forest(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Join similar items: (item, first item of its tree) for each item that is not a first.

    ``similar(i, others)`` tells which of the given items are similar to item i.
    Each item is looked up once, against those that no tree has reached yet.
    """
    root, left = np.arange(count), np.arange(count)
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            near = similar(queue.pop(), left)
            root[left[near]] = first
            queue.extend(left[near].tolist())
            left = left[~near]
    moved = np.flatnonzero(root != np.arange(count))
    return moved, root[moved]


def _bucket_forests(least_matches: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Edges between members of a bucket whose signatures agree often enough; rows come sorted by bucket."""
    def edges(rows: pd.DataFrame) -> Iterator[tuple]:
        bucket, sets = rows["bucket"].to_numpy(), rows["set_hash"].tolist()
        signature = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), BANDS * ROWS)
        cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(rows)]
        for start, end in zip(cuts, cuts[1:]):
            own = signature[start:end]
            near = lambda i, others: (own[others] == own[i]).sum(1) >= least_matches
            for item, root in zip(*forest(end - start, near)):
                yield sets[start + item], sets[start + root]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rows):
                continue
            open_bucket = rows["bucket"] == rows["bucket"].iloc[-1]  # may go on in the next batch
            rest = rows[open_bucket]
            yield pd.DataFrame(edges(rows[~open_bucket]), columns=["a", "b"])
        if rest is not None:
            yield pd.DataFrame(edges(rest), columns=["a", "b"])
    return run


def _exact_links(width: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links of one block of a family, from full shingle sets: 100 * intersection >= percent * union."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(t, width) for t in rows["text"]]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        owner = np.repeat(np.arange(len(sets)), sizes)
        shingle, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = holders[column] > 1  # others add nothing to an intersection
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
            start, end = np.searchsorted(column, (first, first + 2048))
            present = np.unique(owner[start:end], return_inverse=True)
            held = np.zeros((len(present[0]), 2048), np.float32)
            held[present[1], column[start:end] - first] = 1
            common[np.ix_(present[0], present[0])] += held @ held.T

        def near(i: int, others: np.ndarray) -> np.ndarray:
            both = common[i, others].astype(np.int64)
            return 100 * both >= percent * (sizes[i] + sizes[others] - both)

        items, roots = forest(len(sets), near)
        names = rows["set_hash"].to_numpy()
        return pd.DataFrame({"a": names[items], "b": names[roots]})
    return run


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word shingles are at least ``percent`` % alike (Jaccard), links being transitive.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (smallest id of
    the group), ``text_hash`` (identifies the text next to the id) and ``component_hash`` (that
    of the group's first document).

    Texts without words, empty or NULL, are linked with nothing. Rows with the same id and
    text are one document; the same id with another text is another document. A missing id
    counts as larger than all others, so it only names a group of rows without ids (NULL).
    """
    texts = keyed(docs, id_column, text_column)
    signed = stored(texts.mapInPandas(
        _signed(width), "id long, text_hash long, n_shingles long, set_hash binary, signature binary, bands array<long>"),
        "shingle-signatures")
    # Texts with equal shingle sets form a class, which one of them stands for from here on.
    classes = stored(signed.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min(F.struct("id", "text_hash")).alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")), "shingle-classes")

    members = classes.select("set_hash", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("set_hash").alias("hub")).where("n > 1")
    members = stored(members.join(buckets, "bucket"), "band-buckets")
    # Signatures of a pair at the threshold agree in fewer coordinates than this once in millions of pairs.
    coordinates, share = BANDS * ROWS, percent / 100
    least = int(coordinates * share - 5 * (coordinates * share * (1 - share)) ** 0.5)
    compared = (members.where(f"n <= {BUCKET_ROWS}").join(classes.select("set_hash", "signature"), "set_hash")
                .select("bucket", "set_hash", "signature").repartition("bucket").sortWithinPartitions("bucket")
                .mapInPandas(_bucket_forests(least), "a binary, b binary"))
    large = members.where(f"n > {BUCKET_ROWS}").select(F.col("set_hash").alias("a"), F.col("hub").alias("b"))
    grown = connected_components(compared.unionByName(large))
    families = grown.unionByName(grown.select(F.col("root").alias("node"), "root").distinct())

    families = families.join(classes.select(F.col("set_hash").alias("node"), "n_shingles", "first"), "node")
    joined = connected_components(_family_links(families, texts, _exact_links(width, percent)))

    rooted = classes.join(joined, classes["set_hash"] == joined["node"], "left").select(
        "set_hash", F.coalesce("root", "set_hash").alias("root"), "first")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("kept"))
    components = rooted.join(firsts, "root").select("set_hash", "kept")
    return (signed.select("id", "text_hash", "n_shingles", "set_hash").join(components, "set_hash", "left")
            .withColumn("kept", F.coalesce("kept", F.struct("id", "text_hash")))
            .select(known_id("id").alias(id_column), "n_shingles", known_id("kept.id").alias("component_id"),
                    "text_hash", F.col("kept.text_hash").alias("component_hash")))


def _parts() -> Column:
    """How many blocks of bounded size the rows of a group need."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _family_links(families: DataFrame, texts: DataFrame, exact: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Links (a, b) that join the members of each family exactly as comparing all of its pairs would.

    A small family is one block. A large one is cut into several, and a few of its members go
    into every block: mostly they link all others at once. What then stands apart from the
    family's largest group is compared with the whole family, the group itself is not again.
    """
    def compared(blocks: DataFrame) -> DataFrame:
        rows = blocks.select(F.col("node").alias("set_hash"), "first.id", "first.text_hash", "root", "part", "other")
        return rows.join(texts, ["id", "text_hash"]).groupBy("root", "part", "other").applyInPandas(exact, "a binary, b binary")

    sizes = families.groupBy("root").agg(_parts().alias("parts"), F.count("*").alias("members"))
    families = stored(families.join(sizes, "root").withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) as int)")), "families")
    everywhere = (families.where("parts > 1")
                  .where("pmod(xxhash64(node, 1), members) < greatest(3, members / parts / 100)")
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    blocks = families.unionByName(everywhere).withColumn("other", F.lit(0)).dropDuplicates(["node", "part"])
    links = stored(compared(blocks), "family-links")

    large = families.where("parts > 1")
    if large.isEmpty():
        return links
    found = connected_components(links).withColumnRenamed("root", "found")
    large = stored(large.join(found, "node", "left").withColumn("found", F.coalesce("found", "node")), "family-groups")
    main = large.groupBy("root", "found").count().groupBy("root").agg(F.max_by("found", F.struct("count", "found")).alias("main"))
    apart = large.join(main, "root").where("found != main")
    others = apart.groupBy("root").agg(_parts().alias("others"))
    again = (apart.join(others, "root").withColumn("other", F.expr("cast(pmod(xxhash64(node, 2), others) as int)"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    whole = large.join(others, "root").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    columns = ["node", "first", "root", "part", "other"]
    blocks = again.select(columns).unionByName(whole.select(columns)).dropDuplicates(["node", "part", "other"])
    return links.unionByName(compared(blocks))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's near-duplicate group, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
