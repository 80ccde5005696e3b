"""SentencePiece encoding and decoding with numpy, many words at a time.

Texts are cut into words, each distinct word of a batch is encoded once, and all of them
advance together, sorted by length: at each position, the hashes of the substrings that
end there are looked up among the sorted piece hashes, and the best piece is kept with a
backpointer, as Viterbi's algorithm does.

The models read here are byte-pair models. Their encoding is not the one with the highest
sum of scores but the one that merging neighbours by rank leaves behind. It has a local
description that suits the same forward pass: two pieces may stand next to each other
exactly if merging their joined text leaves them apart, and of all pieces that end at a
position, at most one may follow the encoding of the text before it. The pass therefore
maximises over allowed pieces, and its ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import mix, read_table, with_columns

SPACE = "▁"  # stands for a space within pieces
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(2**40)  # rank of a merge that the model lacks
CACHED_WORDS = 400_000  # most words a task remembers


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _spread(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _runs(values: np.ndarray, first: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Join the chosen runs of ``values``, each given by its first position and its size."""
    own = sizes[which]
    ends = np.cumsum(own)
    return values[np.repeat(first[which] - ends + own, own) + np.arange(own.sum())]


@dataclass
class PieceModel:
    """A byte-pair model as arrays indexed by piece id."""

    pieces: list[str]
    rank: np.ndarray  # order of merging; -1 for single characters
    first_byte: int  # id of the piece for byte 0
    bytes_at: np.ndarray  # which ids stand for single bytes
    control: np.ndarray  # which ids stand for no text

    def __post_init__(self) -> None:
        usable = np.flatnonzero(~self.bytes_at & ~self.control)
        self.length = np.fromiter(map(len, self.pieces), np.int64, len(self.pieces))
        self.longest = int(self.length[usable].max())
        self.power = np.cumprod(np.r_[np.uint64(1), np.full(self.longest + 1, BASE)])
        self.hash = np.zeros(len(self.pieces), np.uint64)
        for n in range(1, self.longest + 1):
            same = usable[self.length[usable] == n]
            for c in _spread(_codes("".join(self.pieces[i] for i in same))).reshape(-1, n).T:
                self.hash[same] = self.hash[same] * BASE + c
        order = usable[np.argsort(self.hash[usable])]
        self.sorted_hash, self.sorted_id = np.r_[self.hash[order], np.uint64(0)], np.r_[order, -1]
        # Where the hashes with the same first 17 bits begin; few share them.
        self.begin = np.searchsorted(self.hash[order] >> np.uint64(47), np.arange((1 << 17) + 1, dtype=np.uint64))
        self.seen_pair, self.seen_answer = np.full(1 << 18, -1, np.int64), np.zeros(1 << 18, bool)
        self.left, self.right = np.full((2, len(self.pieces)), -1, np.int64)
        for n in range(2, self.longest + 1):
            self._split(usable[self.length[usable] == n], n)
        self.text = [bytes([i - self.first_byte]) if b else b"" if c else p.replace(SPACE, " ").encode("utf-8", "surrogatepass")
                     for i, (p, b, c) in enumerate(zip(self.pieces, self.bytes_at, self.control))]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece id per substring hash, -1 if there is no such piece."""
        head = (hashes >> np.uint64(47)).astype(np.int64)
        at, out = self.begin[head], np.full(len(hashes), -1, np.int64)
        open_ = np.flatnonzero(at < self.begin[head + 1])
        while len(open_):
            hit = self.sorted_hash[at[open_]] == hashes[open_]
            out[open_[hit]] = self.sorted_id[at[open_[hit]]]
            open_ = open_[~hit]
            at[open_] += 1
            open_ = open_[at[open_] < self.begin[head[open_] + 1]]
        return out

    def _split(self, ids: np.ndarray, n: int) -> None:
        """Find the two pieces whose merge makes each piece of n characters."""
        codes = np.array([_codes(self.pieces[i]) for i in ids]).reshape(len(ids), n)
        spread = _spread(codes)
        for k in range(1, n):
            ends = []
            for part in (spread[:, :k], spread[:, k:]):
                value = np.zeros(len(ids), np.uint64)
                for c in part.T:
                    value = value * BASE + c
                ends.append(self.find(value))
            able = np.flatnonzero((ends[0] >= 0) & (ends[1] >= 0) & (self.left[ids] < 0))
            a, b = ends[0][able], ends[1][able]
            whole = ((self.left[a] >= 0) | (self.length[a] == 1)) & ((self.left[b] >= 0) | (self.length[b] == 1))
            able, a, b = able[whole], a[whole], b[whole]
            apart = self.stay_apart(a, b, self.rank[ids[able]])
            self.left[ids[able[apart]]], self.right[ids[able[apart]]] = a[apart], b[apart]

    def stay_apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether merges ranked below ``limit`` leave a border between neighbours a and b.

        Undoes the merges that made the two pieces, latest first, and looks each time for a
        merge across the border that would have come earlier.
        """
        out, active = np.ones(len(a), bool), np.arange(len(a))
        while len(active):
            joined = self.find(self.hash[a] * self.power[np.minimum(self.length[b], self.longest)] + self.hash[b])
            open_ = np.where(joined >= 0, self.rank[joined], NEVER) >= limit
            out[active[~open_]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            later = rank_a > rank_b
            limit = np.where(later, rank_a, rank_b + 1)
            go_on = open_ & ((rank_a >= 0) | (rank_b >= 0))
            a, b = np.where(later, self.right[a], a)[go_on], np.where(later, b, self.left[b])[go_on]
            active, limit = active[go_on], limit[go_on]
        return out

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece b may stand after piece a, remembering answers for frequent pairs."""
        pair = (a << 32) | b
        cell = (mix(pair.astype(np.uint64)) >> np.uint64(46)).astype(np.int64)
        new = np.flatnonzero(self.seen_pair[cell] != pair)
        answer = self.seen_answer[cell]
        if len(new):
            answer[new] = self.stay_apart(a[new], b[new], np.full(len(new), NEVER))
            self.seen_pair[cell[new]] = pair[new]
            # Cells hold one pair each: of several new ones, keep the answer of the pair that stayed.
            stayed = new[self.seen_pair[cell[new]] == pair[new]]
            self.seen_answer[cell[stayed]] = answer[stayed]
        return answer

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and their number per word.

        The words advance together, longest first.
        """
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        codes = _codes("".join([words[i] for i in order])).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        room = np.repeat(starts + sizes, sizes) - np.arange(len(codes))  # characters left in the word
        spread, value = _spread(codes), np.zeros(len(codes), np.uint64)
        found = np.full((self.longest + 1, len(codes)), -1, np.int32)  # by length and first character
        for n in range(1, self.longest + 1):
            value = value[:len(codes) - n + 1] * BASE + spread[n - 1:]
            within = np.flatnonzero(room[:len(value)] >= n)
            found[n, within] = self.find(value[within])
        unknown = found[1] < 0
        last, back = np.full((2, len(codes)), -1, np.int64)  # by last character: piece and its length
        for end in range(int(sizes[0])):
            live = starts[:np.searchsorted(-sizes, -end, side="left")]
            lengths = np.arange(1, min(self.longest, end + 1) + 1)
            first = live[:, None] + (end + 1 - lengths)
            piece = found[lengths, first]
            word, option = np.nonzero(piece >= 0)
            first, piece = first[word, option], piece[word, option].astype(np.int64)
            inner = first > live[word]
            before = np.where(inner, last[first - 1], -1)
            allowed = ~inner | (before == -1)
            reached = ~inner | (back[first - 1] > 0)
            ask = np.flatnonzero(inner & (before >= 0))
            allowed[ask] = self.may_follow(before[ask], piece[ask])
            score = np.zeros((len(live), len(lengths)), np.int64)
            score[word, option] = np.where(allowed & reached, option + 1, 0)
            best = score.max(1)
            at = live + end
            back[at] = np.maximum(best, 1)  # a character without a piece stands alone
            last[at] = np.where(best > 0, found[best, at + 1 - np.maximum(best, 1)], -1)
        # Walk the backpointers of all words at once.
        taken = np.zeros(len(codes), bool)
        at = starts + sizes - 1
        going = sizes > 0
        while going.any():
            at, start = at[going], (starts if len(going) == len(starts) else start)[going]
            taken[at] = True
            at = at - back[at]
            going = at >= start
        ends = np.flatnonzero(taken)
        ids, lone = last[ends], unknown[ends] & (last[ends] < 0)
        owner = np.repeat(np.arange(len(sizes)), sizes)[ends]
        if lone.any():
            ids, owner = self._with_bytes(ids, owner, lone, codes[ends])
        counts = np.bincount(owner, minlength=len(words))
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))  # back to the order in which the words were given
        return _runs(ids.astype(np.int32), np.cumsum(counts) - counts, counts, place), counts[place]

    def _with_bytes(self, ids, owner, lone, codes):
        """Spell characters without a piece as UTF-8 bytes."""
        raw = [chr(c).encode("utf-8", "replace") for c in codes[lone].tolist()]
        counts = np.ones(len(ids), np.int64)
        counts[lone] = [len(r) for r in raw]
        ids, owner, spelled = np.repeat(ids, counts), np.repeat(owner, counts), np.repeat(lone, counts)
        ids[spelled] = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64) + self.first_byte
        return ids, owner

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space put before every text."""
        text = b"".join([self.text[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def read_model(path: str) -> PieceModel:
    """Read a byte-pair SentencePiece model with byte fallback and an identity normaliser."""
    import sentencepiece

    reader = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(reader.vocab_size())
    pieces = [reader.id_to_piece(i) for i in ids]
    bytes_at = np.array([reader.is_byte(i) for i in ids])
    control = np.array([reader.is_control(i) or reader.is_unknown(i) for i in ids])
    if not bytes_at.any() or any(SPACE in p.lstrip(SPACE) for p in pieces) or reader.normalize("a  b") != f"{SPACE}a{SPACE * 2}b":
        raise ValueError(f"{path}: needs byte fallback, an identity normaliser and pieces within words")
    if any(reader.get_score(i) % 1 for i in ids):
        raise ValueError(f"{path}: is a unigram model; scores of byte-pair models are whole numbers, the order of their merges")
    rank = np.argsort(np.argsort([-reader.get_score(i) for i in ids], kind="stable"), kind="stable").astype(np.int64)
    rank[[len(p) == 1 for p in pieces]] = -1
    return PieceModel(pieces, rank, int(np.argmax(bytes_at)), bytes_at, control)


class _Words(dict):
    """Numbers words as they come up and keeps the ids of those encoded so far."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model, self.new = model, []
        self.ids, self.sizes, self.used = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def encode_new(self) -> None:
        ids, sizes = self.model.encode_words([SPACE + w for w in self.new])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        self.used = np.concatenate([self.used, np.zeros(len(sizes), np.int64)])
        self.new = []

    def forget_rare(self) -> None:
        """Keep only words that came up again, at most half of what may be remembered."""
        often = np.argsort(-self.used, kind="stable")[:CACHED_WORDS // 2]
        often = np.sort(often[self.used[often] > 2])
        known = list(self)
        self.clear()
        self.update((known[i], n) for n, i in enumerate(often.tolist()))
        self.ids = _runs(self.ids, np.cumsum(self.sizes) - self.sizes, self.sizes, often)
        self.sizes, self.used = self.sizes[often], self.used[often] // 2


def _cut(text: str) -> list[str]:
    """Words of a text, each without the space before it."""
    text = text.replace(SPACE, " ")
    if "  " not in text and text[-1] != " " and text[0] != " ":
        return text.split(" ")
    return [w[1:].replace(" ", SPACE) for w in re.findall(r" +[^ ]*", " " + text)]


def encode_texts(texts: list[str | None], words: _Words) -> list[np.ndarray]:
    """Ids of each text; NULL and empty texts have none."""
    if len(words) > CACHED_WORDS:
        words.forget_rare()
    numbers = [np.array([words[w] for w in _cut(t)], np.int64) if isinstance(t, str) and t else np.zeros(0, np.int64)
               for t in texts]
    words.encode_new()
    words.used += np.bincount(np.concatenate(numbers or [np.zeros(0, np.int64)]), minlength=len(words))
    first = np.cumsum(words.sizes) - words.sizes
    return [_runs(words.ids, first, words.sizes, own) for own in numbers]


def encode_documents(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``, the text that the ids give back.

    ``decoded`` equals the text unless that holds U+2581, which the model reads as a space.
    A missing or empty text has no ids and decodes to an empty text. Columns of these names
    that the documents have already are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def prepare():
        words = _Words(sent.value)

        def encode(rows: pa.RecordBatch) -> list:
            ids = encode_texts(rows.column(text_column).to_pylist(), words)
            return [ids, [len(i) for i in ids], [sent.value.decode(i.tolist()) for i in ids]]
        return encode

    added = {"token_ids": pa.list_(pa.int32()), "n_tokens": pa.int64(), "decoded": pa.string()}
    return with_columns(docs, text_column, added, prepare, 1_000_000)


def model_path() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, model_path()).select(
        "doc_id", "n_tokens", "token_ids", (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))
