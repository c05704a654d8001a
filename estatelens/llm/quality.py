"""A text-quality classifier with learned subword embeddings.

A document's features are its words, its neighbouring word pairs and its character
n-grams, each hashed to a row of an embedding table. The mean of those rows goes through
a softmax layer. Both are trained by stochastic gradient descent in numpy on a bounded
sample of labelled documents, then applied to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.text import release_memory

BUCKETS = 2**17
DIMENSIONS = 8
CHARACTER_NGRAMS = (3, 5)
TRAINING_STEPS = 20_000
LEARNING_RATE = 0.5
MAX_TRAINING_ROWS = 6_000
ACCEPT_FROM = 0.3
SEED = 7

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(SEED).integers(1, 2**63, 256, dtype=np.uint64)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _MIX
    return ((hashes ^ (hashes >> np.uint64(32))) & np.uint64(BUCKETS - 1)).astype(np.int32)


def features(text: str) -> np.ndarray:
    """The embedding rows of a whole text, one per word, word pair and character n-gram."""
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    codes = _BYTE[data]
    found = []
    rolling = codes
    for n in range(2, CHARACTER_NGRAMS[-1] + 1):
        rolling = rolling[:-1] * _MIX + codes[n - 1 :]
        if n in CHARACTER_NGRAMS:
            found.append(rolling + np.uint64(n))
    space = data <= 32
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(starts):
        # A word's hash is the sum of its bytes' codes, each turned by its place in the word.
        word = np.cumsum(~space & np.concatenate([[True], space[:-1]])) - 1
        place = (np.arange(len(data)) - starts[np.clip(word, 0, None)]).astype(np.uint64)
        turned = np.where(space, np.uint64(0), codes * (place * np.uint64(2) + np.uint64(3)))
        words = np.add.reduceat(turned, starts)
        # Pairs hash by difference, so a repeated word gives the same feature whatever the word is.
        found += [words, words[1:] - words[:-1]]
    return _bucket(np.concatenate(found)) if found else np.zeros(0, np.int32)


@dataclass
class QualityModel:
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        """The probability of label 1; of a text without features, what the bias alone gives."""
        rows = features(text)
        mean = self.embeddings[rows].mean(axis=0) if len(rows) else np.zeros(DIMENSIONS, np.float32)
        logits = mean @ self.weights + self.bias
        return float(1 / (1 + np.exp(np.clip(logits[0] - logits[1], -60, 60))))


def train(texts: list[str], labels: list[int], steps: int = TRAINING_STEPS) -> QualityModel:
    """Fit embeddings and softmax weights to labelled texts, one text a step; labels are 0 or 1."""
    rng = np.random.default_rng(SEED)
    model = QualityModel(
        rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32),
        np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32),
    )
    bags = []
    for text in texts:
        rows, counts = np.unique(features(text), return_counts=True)
        bags.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    turns = [rng.permutation(len(bags)) for _ in range(-(-steps // len(bags)))] if bags else []
    for step, i in enumerate(np.concatenate(turns)[:steps] if turns else []):
        rate = LEARNING_RATE * (1 - step / steps)
        rows, shares = bags[i]
        mean = shares @ model.embeddings[rows]
        logits = mean @ model.weights + model.bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = model.weights @ error
        model.weights -= rate * np.outer(mean, error)
        model.bias -= rate * error
        # Scaled by each feature's share of the text relative to its largest, so long texts teach as much as short ones.
        model.embeddings[rows] -= rate * np.outer(shares / shares.max() if len(shares) else shares, back)
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``docs`` has ``id, text``, ``labels`` has ``id, label``; ``usable`` says of an id
    whether its label may be learned. Without labels the model scores every text 0.5.
    """
    known = labels.where(usable & F.col("label").isin(0, 1)).dropDuplicates(["id"])
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    rows = docs.join(F.broadcast(sample), "id").select("id", "label", F.coalesce("text", F.lit("")).alias("text")).toPandas()
    rows = rows.sort_values(["id", "text"], ignore_index=True)
    return train(rows["text"].tolist(), rows["label"].astype(int).tolist())


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the probability, 0 to 1, that a document is of good quality.

    Every text is read whole; a null text scores as an empty one. An existing
    ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t or "") for t in texts], dtype="float64")
        release_memory()

    return docs.withColumn(score_col, F.pandas_udf(score, "double")(F.col(text_col)))
