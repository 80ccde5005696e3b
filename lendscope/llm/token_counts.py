"""Token counts that follow edits without encoding whole documents again.

A byte-pair tokenizer cuts a text into pre-tokens and encodes each for itself, so a text's
count is a sum. Per document, a segment tree keeps these sums: its leaves are runs of
pre-tokens, its inner nodes add up the characters and tokens below them. An edit descends
to the leaf it touches, cuts the text anew from a little before that leaf until the cuts
meet old ones again, and corrects the sums above. The rest of the text is never read.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lendscope.llm.common import with_columns

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 512  # characters of a leaf, about
CONTEXT = 2  # unchanged characters that must follow a cut for it to stay
SUMS = {"char_sums": pa.list_(pa.int64()), "token_sums": pa.list_(pa.int64())}
CACHED = 400_000  # most pre-tokens a task remembers


class Counter(dict):
    """Tokens per pre-token, remembered; and trees over them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import tiktoken

        super().__init__()
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cut = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED:
            self.clear()
        self[piece] = count = len(self.encoding.encode_ordinary(piece))
        return count

    def tree(self, text: str) -> np.ndarray:
        """Sums of characters and tokens (2 x nodes): the root is node 1, node n has children 2n and 2n + 1."""
        return grown(self.leaves(self.cut.findall(text), len(text) // LEAF + 1))

    def leaves(self, pieces: list[str], count: int) -> np.ndarray:
        """Characters and tokens of ``count`` runs of pre-tokens of about the same length."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        leaf = (np.cumsum(sizes) - sizes) * count // max(1, int(sizes.sum()))
        return np.array([np.bincount(leaf, values, count) for values in (sizes, tokens)]).astype(np.int64)

    def edit(self, tree: np.ndarray, text: str, start: int, length: int, new: str) -> tuple[np.ndarray, str, int]:
        """The tree and the text after an edit, and how many characters were cut anew."""
        start = min(max(start, 0), len(text))
        stop = min(start + max(length, 0), len(text))
        edited, shift = text[:start] + new + text[stop:], len(new) - (stop - start)
        first = leaf_at(tree[0], max(start - CONTEXT, 0))
        while first and tree[0, tree.shape[1] // 2 + first] == 0:
            first -= 1
        half = tree.shape[1] // 2
        begin = before(tree[0], first)
        last, end, at, pieces = first, begin, begin, []  # ``end``: where leaf ``last`` starts in the old text
        for match in self.cut.finditer(edited, begin):
            while last < half and (end < stop or end + shift < at):
                end += tree[0, half + last]
                last += 1
            if end >= stop and end + shift == at and at >= start + len(new):
                break
            pieces.append(match[0])
            at = match.end()
        else:
            last = half
        wanted = (at - begin) // LEAF + 1
        if wanted > 2 * (last - first):
            leaves = [tree[:, half:half + first], self.leaves(pieces, wanted), tree[:, half + last:]]
            return grown(np.concatenate(leaves, 1)), edited, at - begin
        tree = tree.copy()
        tree[:, half + first:half + last] = self.leaves(pieces, last - first)
        low, high = half + first, half + last - 1
        while low > 1:
            low, high = low // 2, high // 2
            tree[:, low:high + 1] = tree[:, 2 * low:2 * high + 2:2] + tree[:, 2 * low + 1:2 * high + 2:2]
        return tree, edited, at - begin


def grown(leaves: np.ndarray) -> np.ndarray:
    """A tree with all its sums over the given leaves."""
    half = 1 << (leaves.shape[1] - 1).bit_length()
    tree = np.zeros((2, 2 * half), np.int64)
    tree[:, half:half + leaves.shape[1]] = leaves
    while half > 1:
        tree[:, half // 2:half] = tree[:, half:2 * half:2] + tree[:, half + 1:2 * half:2]
        half //= 2
    return tree


def leaf_at(sums: np.ndarray, position: int) -> int:
    """The leaf that holds the character at a position, or the last one."""
    node, half = 1, len(sums) // 2
    while node < half:
        node *= 2
        if position >= sums[node]:
            position -= sums[node]
            node += 1
    return node - half


def before(sums: np.ndarray, leaf: int) -> int:
    """Characters before a leaf."""
    node, total = leaf + len(sums) // 2, 0
    while node > 1:
        total += int(sums[node - 1]) if node % 2 else 0
        node //= 2
    return total


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a .tiktoken file; by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """Add ``n_tokens`` and the document's tree, as ``char_sums`` and ``token_sums``.

    A missing or empty text has no tokens and a tree of one empty leaf. Columns of these names
    that the documents have already are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        counter = Counter(sent.value)

        def count(rows: pa.RecordBatch) -> list:
            trees = [counter.tree(t or "") for t in rows.column(text_column).to_pylist()]
            return [[int(t[1, 1]) for t in trees], [t[0] for t in trees], [t[1] for t in trees]]
        return count

    return with_columns(docs, text_column, {"n_tokens": pa.int64(), **SUMS}, prepare)


def recount_edited(counted: DataFrame, ranks: dict[bytes, int], edits_column: str = "edits",
                   text_column: str = "text") -> DataFrame:
    """Apply edits to counted documents: text, count and tree follow, and ``n_recut`` characters were cut anew.

    ``edits`` is an array of (start, length, new): from character ``start`` on, ``length``
    characters give way to the text ``new``. Edits apply one after another, each to the result of
    the one before. Positions outside the text move to its ends; missing edits change nothing.
    """
    sent = counted.sparkSession.sparkContext.broadcast(ranks)
    old = counted.withColumnsRenamed({text_column: "_text", "char_sums": "_chars", "token_sums": "_tokens"})

    def prepare():
        counter = Counter(sent.value)

        def change(rows: pa.RecordBatch) -> list:
            out = []
            for text, chars, tokens, edits in zip(*(rows.column(c).to_pylist() for c in ("_text", "_chars", "_tokens", edits_column))):
                text, tree, recut = text or "", np.array([chars, tokens]), 0
                for edit in edits or []:
                    tree, text, cut = counter.edit(tree, text, edit["start"] or 0, edit["length"] or 0, edit["new"] or "")
                    recut += cut
                out.append((text, int(tree[1, 1]), tree[0], tree[1], recut))
            return list(zip(*out))
        return change

    added = {text_column: pa.string(), "n_tokens": pa.int64(), **SUMS, "n_recut": pa.int64()}
    return with_columns(old, "_text", added, prepare).drop("_text", "_chars", "_tokens")
