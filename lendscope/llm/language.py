"""Language identification with a small bidirectional recurrent network over bytes.

Gated recurrent units read the UTF-8 bytes of each word in both directions and give
every position a probability per language; a document's probabilities are the mean over
all its positions. The network starts afresh at each word, so a word that comes up again
needs no second pass and its positions simply count again.

Everything is numpy, training by backpropagation through time included. Training uses a
bounded sample of labelled documents; prediction reads every text in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table, with_columns

UNITS = 12  # per direction
WINDOW = 24  # bytes after which a long word starts afresh
UNKNOWN = "und"  # the answer for texts without letters
LEAST_DOCUMENTS = 50  # drawn from each language at least, however many languages there are
SAMPLED_DOCUMENTS, SAMPLED_WORDS = 2_000, 100  # sizes of the training sample: documents, and words of each
CACHED_WORDS = 300_000  # most words a task remembers


def _tanh_gates(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _read(byte_at: np.ndarray, weights: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, list]:
    """States after each byte (steps x words x units), and what the way back needs."""
    inputs, recurrent = weights
    units = len(recurrent)
    states, trace = np.zeros((len(byte_at) + 1, byte_at.shape[1], units), np.float32), []
    for t, now in enumerate(byte_at):
        old = states[t]
        given, carried = inputs[now], old @ recurrent
        gates = _tanh_gates(given[:, :2 * units] + carried[:, :2 * units])
        update, reset = gates[:, :units], gates[:, units:]
        fresh = np.tanh(given[:, 2 * units:] + reset * carried[:, 2 * units:])
        states[t + 1] = fresh + update * (old - fresh)
        trace.append((update, reset, fresh, carried[:, 2 * units:]))
    return states, trace


def _read_back(byte_at, weights, states, trace, error) -> list[np.ndarray]:
    """Gradients of both weight arrays, given the error of each state."""
    inputs, recurrent = weights
    grads, later = [np.zeros_like(inputs), np.zeros_like(recurrent)], 0
    for t in range(len(byte_at) - 1, -1, -1):
        update, reset, fresh, carried = trace[t]
        old, now = states[t], error[t] + later
        d_fresh = now * (1 - update) * (1 - fresh ** 2)
        d_update = now * (old - fresh) * update * (1 - update)
        d_reset = d_fresh * carried * reset * (1 - reset)
        d_carried = np.concatenate([d_update, d_reset, d_fresh * reset], 1)
        np.add.at(grads[0], byte_at[t], np.concatenate([d_update, d_reset, d_fresh], 1))
        grads[1] += old.T @ d_carried
        later = now * update + d_carried @ recurrent.T
    return grads


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes (steps x words), whether a position belongs to the word, and each word's reversed positions."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    steps = np.arange(sizes.max())[:, None]
    inside = steps < sizes
    byte_at = np.zeros(inside.shape, np.uint8)
    byte_at.T[inside.T] = np.frombuffer(b"".join(words), np.uint8)
    return byte_at, inside, np.where(inside, sizes - 1 - steps, steps)


class ByteNetwork:
    """Two readers, one per direction, and a linear layer from their states to the languages."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        shape = lambda *s: (random.standard_normal(s) * 0.3).astype(np.float32)
        self.languages = languages
        self.weights = [shape(256, 3 * UNITS), shape(UNITS, 3 * UNITS), shape(256, 3 * UNITS), shape(UNITS, 3 * UNITS),
                        shape(2 * UNITS, len(languages)), np.zeros(len(languages), np.float32)]

    def positions(self, words: list[bytes]):
        """Probabilities at every position (steps x words x languages), and what training needs."""
        byte_at, inside, turned = _padded(words)
        columns = np.arange(len(words))
        mirrored = byte_at[turned, columns]
        ahead, behind = _read(byte_at, self.weights[0:2]), _read(mirrored, self.weights[2:4])
        joined = np.concatenate([ahead[0][1:], behind[0][1:][turned, columns]], 2)
        scores = joined @ self.weights[4] + self.weights[5]
        scores -= scores.max(2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(2, keepdims=True)
        return scores, inside, (byte_at, mirrored, turned, columns, ahead, behind, joined)

    def gradients(self, words: list[bytes], language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all positions."""
        error, inside, (byte_at, mirrored, turned, columns, ahead, behind, joined) = self.positions(words)
        error[:, columns, language] -= 1
        error *= inside[:, :, None] / np.float32(inside.sum())
        back = error @ self.weights[4].T
        return [*_read_back(byte_at, self.weights[0:2], *ahead, back[:, :, :UNITS]),
                *_read_back(mirrored, self.weights[2:4], *behind, back[turned, columns, UNITS:]),
                np.einsum("tbh,tbk->hk", joined, error), error.sum((0, 1))]

    def train(self, words: list[bytes], language: np.ndarray, steps: int = 500, batch: int = 384) -> None:
        """Adam with a falling step size, on batches that hold all languages alike."""
        random = np.random.default_rng(1)
        share = 1 / np.bincount(language, minlength=len(self.languages))[language]
        picks = random.choice(len(words), (steps, batch), p=share / share.sum())
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step, pick in enumerate(picks, 1):
            rate = 0.02 * (1 - step / (steps + 1))
            for w, g, m, s in zip(self.weights, self.gradients([words[i] for i in pick], language[pick]), means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def word_totals(self, words: list[bytes]) -> np.ndarray:
        """Per word: the sum of its positions' probabilities, one column per language."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        out = np.zeros((len(words), len(self.languages)), np.float32)
        for start in range(0, len(order), 2048):
            own = order[start:start + 2048]
            scores, inside, _ = self.positions([words[i] for i in own])
            out[own] = (scores * inside[:, :, None]).sum(0)
        return out


def _windows(word: str) -> list[bytes]:
    raw = word.encode("utf-8", "surrogatepass") + b" "
    return [raw[i:i + WINDOW] for i in range(0, len(raw), WINDOW)]


class _Words(dict):
    """Numbers words as they come up; ``totals`` has their languages' sums."""

    def __init__(self, network: ByteNetwork) -> None:
        super().__init__()
        self.network, self.new = network, []
        self.totals = np.zeros((0, len(network.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def read_new(self) -> None:
        cut = [_windows(w) for w in self.new]
        if cut:
            owner = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
            totals = np.zeros((len(cut), self.totals.shape[1]), np.float32)
            np.add.at(totals, owner, self.network.word_totals([w for c in cut for w in c]))
            self.totals = np.concatenate([self.totals, totals])
        self.new = []


def document_probabilities(texts: list[str], words: _Words) -> np.ndarray:
    """Mean probabilities over all positions of each text (documents x languages)."""
    if len(words) > CACHED_WORDS:
        words.clear()
        words.totals = words.totals[:0]
    numbers = [np.array([words[w] for w in t.split()], np.int64) for t in texts]
    words.read_new()
    sums = np.array([words.totals[own].sum(0, dtype=np.float64) for own in numbers]).reshape(len(texts), -1)
    return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)


def train_network(docs: DataFrame, language: Column, text_column: str = "text") -> ByteNetwork | None:
    """Learn from labelled documents; None if there are none.

    Every language is learned. Each gives about as many documents, ``SAMPLED_DOCUMENTS`` in all or more where that would
    leave less than ``LEAST_DOCUMENTS`` for each, and each of
    these about ``SAMPLED_WORDS`` words from all over its text.
    """
    labelled = docs.select(language.alias("language"), F.col(text_column).alias("text")).where(
        "language is not null and text is not null")
    counts = labelled.groupBy("language").count().collect()  # one row per language
    if not counts:
        return None
    names = sorted(r["language"] for r in counts)
    wanted = max(SAMPLED_DOCUMENTS / len(names), LEAST_DOCUMENTS)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["language"], min(1.0, wanted / r["count"]))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000
    words = F.split(F.trim("text"), r"\s+")
    every = F.greatest(F.lit(1), F.floor(F.size("words") / SAMPLED_WORDS))
    sample = (labelled.where(drawn).select("language", words.alias("words"))
              .select("language", F.filter("words", lambda w, i: i % every == 0).alias("words"))
              .limit(int(2 * wanted * len(names))).collect())
    pairs = sorted((w, names.index(r["language"])) for r in sample for word in r["words"] if word for w in _windows(word))
    network = ByteNetwork(names)
    if pairs:
        network.train([w for w, _ in pairs], np.array([k for _, k in pairs]))
    return network


def predict_language(docs: DataFrame, network: ByteNetwork | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability pooled over the text.

    Texts that are missing or have no letter are ``und`` with a score of 0, as is every text
    without a network. Columns of these names that the documents have already are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def prepare():
        words = sent.value and _Words(sent.value)

        def predict(rows: pa.RecordBatch) -> list:
            texts = [t if t and any(c.isalpha() for c in t) else None for t in rows.column(text_column).to_pylist()]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t is not None] if words is not None else []
            if known:
                chances = document_probabilities([texts[i] for i in known], words)
                scores[known] = chances.max(1)
                for i, best in zip(known, chances.argmax(1)):
                    names[i] = words.network.languages[best]
            return [names, scores]
        return predict

    return with_columns(docs, text_column, {"lang_pred": pa.string(), "score": pa.float64()}, prepare)


def held_out(id_column: str = "doc_id") -> Column:
    """The fifth of the documents that training leaves out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document with a network trained on four fifths of them."""
    docs = read_table(spark, source_dir, "documents")
    network = train_network(docs.where(~held_out()), F.col("lang"))
    return predict_language(docs.select("doc_id", held_out().alias("held_out"), "text"), network).drop("text")
