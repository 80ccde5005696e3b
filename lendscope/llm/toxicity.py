"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another. Each model sees a text's words and the
probabilities of the categories before it, so later categories can build on earlier ones.
While training, those probabilities come from models that have not seen the text: the
sample is cut into folds, and each fold is scored by a model fitted on the others.

Words are weighted by presence, not by frequency, so that one insult counts as much in a
long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import hash_words, in_slices, read_table, with_columns

BITS = 20
BEGINNINGS = (4, 5, 6)
FOLDS = 3
DOUBT = 1.5  # standard deviations from chance beyond which a word tells
SAMPLE = 5_000  # most labelled documents used for training, half of them toxic if there are enough
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BLANKED = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def word_features(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct words and of their beginnings, which inflected forms share."""
    if not isinstance(text, str):
        return np.zeros(0, np.int64)
    words = set(text.lower().encode("utf-8", "replace").translate(BLANKED).decode().split())
    begun = {w[:n] + "*" for n in BEGINNINGS for w in words if len(w) > n}
    return np.unique((hash_words([*words, *begun]) >> np.uint64(64 - BITS)).astype(np.int64))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of values, empty runs included."""
    return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, np.cumsum(sizes)]])


@dataclass
class LinearModel:
    """Logistic regression on the presence of words and on a few dense columns."""

    words: np.ndarray
    dense: np.ndarray
    bias: float

    def probabilities(self, features: list[np.ndarray], dense: np.ndarray) -> np.ndarray:
        sizes = np.fromiter(map(len, features), np.int64, len(features))
        flat = np.concatenate(features) if features else np.zeros(0, np.int64)
        return 1 / (1 + np.exp(-np.clip(_sums(self.words[flat], sizes) + dense @ self.dense + self.bias, -30, 30)))


def odds(positive: float, negative: float) -> float:
    """Logarithm of the odds, finite for classes that are empty."""
    return float(np.log((positive + 0.5) / (negative + 0.5)))


def fit(features: list[np.ndarray], dense: np.ndarray, label: np.ndarray) -> LinearModel:
    """Fit in two passes: the first finds the telling words, the second weighs only these.

    The first pass has a penalty on absolute weights under which ordinary words stay at zero. Each word's
    penalty is ``DOUBT`` times what chance would pull it to either class, given how frequent it is, so it falls with
    the number of texts, and a rare word counts once enough texts show that it tells.
    Without the second, telling words would keep the small weights that the penalty leaves them,
    and the many ordinary words of a long text could outvote them.
    """
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    used, column = np.unique(np.concatenate(features), return_inverse=True)
    owner = np.repeat(np.arange(len(features)), sizes)
    positive, negative = max(label.sum(), 1), max((1 - label).sum(), 1)
    balance = np.where(label == 1, 0.5 / positive, 0.5 / negative)
    share = np.bincount(column, balance[owner], len(used))
    doubt = DOUBT / 4 * np.sqrt((share * (1 - share)).clip(0) * (1 / positive + 1 / negative))
    # Words about as frequent in both classes would get no weight; leaving them out saves most of the work.
    pull = np.abs(np.bincount(column, (balance * (0.5 - label))[owner], len(used)))
    telling = pull > doubt
    column, owner, used = _only(telling, column, owner, used)
    for penalty, steps in ((doubt[telling], 60), (1e-5, 200)):
        weights = _descend(column, owner, len(used), dense, label, balance, penalty, steps)
        words = np.zeros(1 << BITS, np.float32)
        words[used] = weights[:len(used)]
        column, owner, used = _only(weights[:len(used)] != 0, column, owner, used)
    # Both classes weighed the same above; the bias brings back how often the category occurs.
    return LinearModel(words, weights[-1 - dense.shape[1]:-1], weights[-1] + odds(label.sum(), len(label) - label.sum()))


def _only(chosen: np.ndarray, column: np.ndarray, owner: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, ...]:
    """Leave out the columns that are not chosen."""
    keep = chosen[column]
    return (np.cumsum(chosen) - 1)[column[keep]], owner[keep], used[chosen]


def _descend(column, owner, words, dense, label, balance, penalty, steps) -> np.ndarray:
    """Weights of words, dense columns and bias after proximal gradient steps with momentum."""
    weights = ahead = np.zeros(words + dense.shape[1] + 1)
    rate, pace = 2.0, 1.0
    penalty = np.r_[np.broadcast_to(penalty, words), np.full(dense.shape[1], 1e-5)]
    for _ in range(steps):
        score = np.bincount(owner, ahead[column], len(label)) + dense @ ahead[words:-1] + ahead[-1]
        error = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label)
        gradient = np.r_[np.bincount(column, error[owner], words), error @ dense, error.sum()]
        new = ahead - rate * gradient
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        faster = (1 + (1 + 4 * pace ** 2) ** 0.5) / 2
        ahead, weights, pace = new + (pace - 1) / faster * (new - weights), new, faster
    return weights


def fit_chain(features: list[np.ndarray], labels: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels``, each fed with out-of-fold probabilities of those before."""
    fold = np.arange(len(features)) % FOLDS
    earlier, chain = np.zeros((len(features), 0)), []
    for label in labels.T:
        unseen = np.zeros(len(features))
        for f in range(FOLDS):
            rest, own = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            if len(rest) and len(own):
                model = fit([features[i] for i in rest], earlier[rest], label[rest])
                unseen[own] = model.probabilities([features[i] for i in own], earlier[own])
        chain.append(fit(features, earlier, label))
        earlier = np.column_stack([earlier, unseen])
    return chain


def chain_probabilities(chain: list[LinearModel], features: list[np.ndarray]) -> np.ndarray:
    """Probability of each category (texts x categories)."""
    out = np.zeros((len(features), 0))
    for model in chain:
        out = np.column_stack([out, model.probabilities(features, out)])
    return out


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id",
                text_column: str = "text") -> list[LinearModel] | None:
    """Learn the categories (0/1 columns of ``labels``) in the given order; None without labelled texts.

    Training takes a random sample of at most about ``SAMPLE`` documents, half of which belong to
    the last category as far as there are enough. The sample is drawn from the labels, so only its
    documents' texts are read. An id labelled more than once has a category if any row says so. Rows without an id,
    a label or a text are left out.
    """
    names = [f"label{i}" for i in range(len(categories))]
    given = labels.select(F.col(id_column).alias("id"), *[F.col(c).cast("int").alias(n) for c, n in zip(categories, names)]).dropna()
    last = F.col(names[-1])
    counts = {r[0]: r[1] for r in given.groupBy(last).count().collect()}
    if not counts:
        return None
    share = F.when(last == 1, min(1.0, SAMPLE / 2 / counts.get(1, 1))).otherwise(min(1.0, SAMPLE / 2 / counts.get(0, 1)))
    drawn = given.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * SAMPLE)
    drawn = drawn.groupBy("id").agg(*[F.max(n).alias(n) for n in names])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_slices(batches, "text"):
            yield pd.DataFrame({"words": [word_features(t).astype(np.int32).tobytes() for t in part["text"]],
                                "labels": part[names].to_numpy(np.uint8).tolist()})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    # At most 2 * SAMPLE rows of ids and labels are broadcast; texts stay where they are read.
    read_texts = texts.join(F.broadcast(drawn), "id").mapInPandas(read, "words binary, labels array<int>")
    sample = sorted(map(tuple, read_texts.limit(2 * SAMPLE).collect()))
    if not sample:
        return None
    categorised = np.array([y for _, y in sample], float)
    chain = fit_chain([np.frombuffer(w, np.int32).astype(np.int64) for w, _ in sample], categorised)
    drawn_last = categorised[:, -1].sum()
    chain[-1].bias += odds(counts.get(1, 0), counts.get(0, 0)) - odds(drawn_last, len(categorised) - drawn_last)
    return chain


def score_toxicity(docs: DataFrame, chain: list[LinearModel] | None, categories: list[str],
                   text_column: str = "text") -> DataFrame:
    """Add ``p_<category>``, the probability of each category, from the whole text.

    Texts that are missing or have no word, and all texts without a model, get 0. Columns of
    these names that the documents have already are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def score(rows: pa.RecordBatch) -> list:
        features = [word_features(t) for t in rows.column(text_column).to_pylist()]
        if not sent.value:
            return [np.zeros(len(features)) for _ in categories]
        return list((chain_probabilities(sent.value, features) * np.array([[len(f) > 0] for f in features])).T)

    return with_columns(docs, text_column, {f"p_{c}": pa.float64() for c in categories}, lambda: score)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents, learning low quality first and toxicity from it and the words.

    ``toxic`` tells documents whose toxicity is more likely than not.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    categories = ["low_quality", "toxic"]
    chain = train_chain(docs, labels, categories)
    return score_toxicity(docs, chain, categories).select(
        "doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))
