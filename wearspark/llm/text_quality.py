"""Text quality from a naive Bayes support vector machine.

A text is the set of its n-grams: single words, and runs of one to three word
shapes (case, punctuation, repetition).  Each n-gram's indicator is scaled by the
log ratio of its counts in the two classes, and a linear hinge-loss model is fitted
to the scaled vectors by dual coordinate descent.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from wearspark.llm.batches import add_column, remembered

#: N-grams are hashed to this many features.
FEATURES = 1 << 18
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shape(word: str) -> str:
    """Case and kind of a word's core, with the marks that follow it."""
    core = word.rstrip(_MARKS)
    tail = word[len(core):len(core) + 3]
    if core.isalpha():
        kind = "a" if core.islower() else "Aa" if core[1:].islower() or len(core) == 1 else "AA" if core.isupper() else "aA"
    else:
        kind = "0" if core.isdigit() else "" if not core else "mixed"
    return f"{kind} {tail}"


class _Words(dict):
    """Hashes of a word (upper 32 bits) and of its shape (lower), remembered per worker."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        found = zlib.crc32(word.lower().strip(_MARKS).encode()) << 32 | zlib.crc32(_shape(word).encode())
        if len(word) < 64:
            self[word] = found
        return found



def text_features(text: str | None) -> np.ndarray:
    """The distinct features of a text; none for null and empty ones."""
    words = (text or "").split()
    both = np.fromiter(map(remembered("word hashes", _Words).__getitem__, words), dtype=np.uint64, count=len(words))
    word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    shape[1:] += (word[1:] == word[:-1]).astype(np.uint64) << np.uint64(33)
    one = (shape + np.uint64(1)) * _MIX
    two = (one[:-1] ^ (one[1:] >> np.uint64(7))) * _MIX
    three = (two[:-1] ^ (one[2:] >> np.uint64(11))) * _MIX
    hashed = np.concatenate([word * _MIX, one * _MIX, two, three]) >> np.uint64(64 - FEATURES.bit_length() + 1)
    return np.unique(hashed.astype(np.int32))


@dataclass
class QualityModel:
    """``weights`` holds the fitted weight times the log-count ratio; ``ratios`` the ratios alone."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        ratios = self.ratios[features]
        size = float(np.sqrt(ratios @ ratios)) or 1.0
        return float(self.weights[features].sum()) / size + self.bias

    def score(self, features: np.ndarray) -> float:
        """Estimated probability of label 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log of each feature's smoothed share of label 1 texts over its share of label 0 texts."""
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, labels, strict=True):
        counts[int(label), row] += 1  # a row names each feature once
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray, cost: np.ndarray, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model by dual coordinate descent.

    Each row stands for its features' ratios, scaled to length 1.
    """
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            values = ratios[rows[i]]
            values /= np.sqrt(values @ values) or 1.0
            gradient = signs[i] * (weights[rows[i]] @ values + bias) - 1
            new = min(max(dual[i] - gradient / (values @ values + 1), 0.0), cost[i])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * values
                bias += step
                dual[i] = new
    return weights, bias


def fit_probability(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps on the logistic loss."""
    x = np.column_stack([margins, np.ones(len(margins))])
    theta = np.array([1.0, 0.0])
    target = np.where(labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (theta - [1.0, 0.0]))
    return float(theta[0]), float(theta[1])


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0) -> QualityModel:
    """Fit on four fifths of the rows and set probabilities on the rest.

    Without both labels every text gets the share of label 1, or 0.5 without rows.
    """
    labels = labels.astype(bool)
    if labels.all() or not labels.any():
        zero = np.zeros(FEATURES)
        return QualityModel(zero, zero, 0.0, 1.0, 0.0 if not len(labels) else 30.0 if labels[0] else -30.0)
    ratios = log_count_ratios(rows, labels)
    part = np.arange(len(rows)) % 5 != 0
    if len({*labels[part]}) < 2 or len({*labels[~part]}) < 2:
        part[:] = True
    balance = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) * cost
    chosen = np.flatnonzero(part)
    weights, bias = fit_hinge([rows[i] for i in chosen], ratios, np.where(labels, 1.0, -1.0)[chosen], balance[chosen])
    model = QualityModel(weights * ratios, ratios, bias, 1.0, 0.0)
    test = np.flatnonzero(~part) if not part.all() else chosen
    model.slope, model.offset = fit_probability(np.array([model.margin(rows[i]) for i in test]), labels[test])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 12_000) -> QualityModel:
    """Fit the model on at most ``most_rows`` labelled documents, chosen by the hash of their id.

    Null labels and ids are left out; a repeated id counts once, with its greatest label.
    """
    once = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("y"))
    sample = once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    features = F.pandas_udf(lambda texts: texts.map(text_features), ArrayType(IntegerType()))
    # at most most_rows pairs of numbers
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "y", F.xxhash64("text").alias("version"), features("text").alias("f")).toArrow()
    order = pc.sort_indices(found, [("doc_id", "ascending"), ("version", "ascending")]).to_pylist()
    rows = [row.values.to_numpy() for column in found["f"].chunks for row in column]  # views, not copies
    return fit([rows[i] for i in order], found["y"].to_numpy()[order] == 1)


def score(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability of label 1 for every text, null and empty ones included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    return add_column(docs, text, out, DoubleType(), lambda texts: [shared.value.score(text_features(t)) for t in texts])
