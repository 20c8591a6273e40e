"""Document quality by a factorisation machine (Rendle 2010).

The score has a weight for every feature and the inner product of two short vectors for
every pair of features. The sum over pairs equals half of the squared sum of the vectors
less the sum of their squares, so it takes time in proportion to the features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.labelled import labelled_sample
from salesmetrics.llm.quality_rules import FEATURES, rates
from salesmetrics.llm.statistics import counts
from salesmetrics.llm.words import LOWER, word_blocks

WORD_SLOTS = 1 << 14
LEVELS = 16
MIN_SCORE = 0.3
SLOTS = WORD_SLOTS + len(FEATURES) * LEVELS + 1024


@dataclass
class Machine:
    bias: float
    weights: np.ndarray  # slot
    factors: np.ndarray  # slot x rank

    def scores(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document; its features begin at its start."""
        return self._run(slots, values, starts)[0]

    def _run(self, slots, values, starts):
        scaled = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1) / 2
        total = self.bias + np.add.reduceat(self.weights[slots] * values, starts) + pairs
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))), scaled, sums

    def learn(self, slots, values, starts, labels, squares, rate: float) -> None:
        """One step of AdaGrad on logistic loss; ``squares`` holds the squared gradients so far."""
        chance, scaled, sums = self._run(slots, values, starts)
        row = np.repeat(np.arange(len(starts)), np.diff([*starts, len(slots)]))
        error = (chance - labels)[row]
        gradient = np.column_stack([error * values, (error * values)[:, None] * (sums[row] - scaled)])
        used, where = np.unique(slots, return_inverse=True)
        total = np.zeros((len(used), gradient.shape[1]))
        np.add.at(total, where, gradient)
        total /= len(starts)
        squares[used] += total**2
        step = rate * total / np.sqrt(squares[used] + 1e-8)
        self.weights[used] -= step[:, 0]
        self.factors[used] -= step[:, 1:]
        self.bias -= rate * float((chance - labels).mean())


def classify(documents: DataFrame, labels: DataFrame, metadata: Column | None = None, min_score: float = MIN_SCORE, training_documents: int = 8_000) -> DataFrame:
    """Scores every whole text for quality.

    Returns a row per document: ``doc_id``, ``score`` and ``predicted`` (1 from ``min_score``
    up, else 0). See ``scorer`` for the rest. An empty table gives no rows.
    """
    score = scorer(documents, labels, metadata, training_documents)
    return documents.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def scorer(documents: DataFrame, labels: DataFrame, metadata: Column | None = None, training_documents: int = 8_000) -> Column:
    """A column of ``documents`` with their quality scores, from 0 to 1, higher for good ones.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns don't matter. The features are hashed words,
    levels of the text's structural rates, and ``metadata``, a column with a category. The
    machine learns from up to ``training_documents`` labelled documents. A null text counts as
    empty; empty texts are scored by their structure. Without labels all scores are near one half.
    """
    text = F.col("text").cast("binary")
    category = F.lit("") if metadata is None else F.coalesce(metadata.cast("string"), F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), category.alias("category"))
    sample = labelled_sample(texts, labels, "quality", training_documents)
    machine = train(sample.mapInArrow(_sparse, "label double, slots array<int>, values array<double>").toArrow())

    @F.pandas_udf("double")
    def score(texts: pd.Series, categories: pd.Series) -> pd.Series:
        start = np.zeros(1, np.int64)
        return pd.Series([machine.scores(*features(x or b"", c), start)[0] for x, c in zip(texts, categories)], dtype="float64")

    return score(text, category)


def length_class() -> Column:
    """The declared length ``n_chars`` as metadata: how many binary digits it has."""
    return F.length(F.bin("n_chars"))


def features(text: bytes, category: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a document: its words, one level for each rate, and the category."""
    words = Counter()
    for block in word_blocks(text.translate(LOWER)):
        words.update(block)
    level = np.clip(2 * np.log2(1 + 64 * rates(np.array([counts(text)], np.float64))[0]), 0, LEVELS - 1).astype(np.int64)
    structure = WORD_SLOTS + np.arange(len(FEATURES)) * LEVELS + level
    slots = np.array([*(zlib.crc32(w) % WORD_SLOTS for w in words), *structure, SLOTS - 1024 + zlib.crc32(category.encode()) % 1024], np.int64)
    values = np.ones(len(slots))
    often = np.log1p(np.fromiter(words.values(), np.float64, len(words)))
    values[: len(words)] = often / max(np.sqrt((often**2).sum()), 1e-9)
    return slots, values


def train(sample: pa.Table, rank: int = 8, epochs: int = 6, rate: float = 0.1, batch: int = 128) -> Machine:
    """A machine fitted to rows of ``label``, ``slots`` and ``values``, in an order fixed by a seed."""
    random = np.random.default_rng(7)
    machine = Machine(0.0, np.zeros(SLOTS), random.normal(0, 0.01, (SLOTS, rank)))
    squares = np.zeros((SLOTS, rank + 1))
    labels = sample["label"].to_numpy()
    rows = [(s.values.to_numpy(), v.values.to_numpy()) for s, v in zip(sample["slots"], sample["values"])]
    order = np.lexsort([[float(v.sum()) for _, v in rows], [len(s) for s, _ in rows]]) if rows else np.zeros(0, np.int64)
    for _ in range(epochs):
        for part in np.array_split(random.permutation(order), -(-len(order) // batch) or 1):
            if len(part):
                slots, values = (np.concatenate([rows[i][k] for i in part]) for k in (0, 1))
                starts = np.cumsum([0, *(len(rows[i][0]) for i in part[:-1])])
                machine.learn(slots, values, starts, labels[part], squares, rate)
    return machine


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, values = zip(*(features(x or b"", c) for x, c in zip(batch["text"].to_pylist(), batch["category"].to_pylist()))) if len(batch) else ((), ())
        yield pa.record_batch({"label": batch["label"], "slots": pa.array(slots, pa.list_(pa.int32())), "values": pa.array(values, pa.list_(pa.float64()))})
