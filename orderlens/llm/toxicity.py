"""Toxicity scores from a sparse linear model over hashed word n-grams.

Features are words, pairs of neighbours and pairs with one word between, each
present or absent. Logistic regression is fitted online by FTRL-proximal
(McMahan et al., 2013): every coordinate has its own learning rate, and an L1
penalty keeps the weights of uninformative features at exactly zero, so the
model is small enough to broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import combine, word_hashes

#: Features are hashed to this many bits: at most 2^20 weights.
BITS = 20
#: Labelled rows the model is fitted on, at most, chosen by hashed doc_id.
TRAINING_ROWS = 12_000
_BIAS = 1 << BITS
_WORD, _NEXT, _SKIP = np.array([0, 0x5DEECE66D, 0x2545F4914F6CDD1D], np.uint64)


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text in the order of its words, with repeats."""
    words = word_hashes(text)
    hashes = [combine([words ^ _WORD]), combine([words[:-1] ^ _NEXT, words[1:]]),
              combine([words[:-2] ^ _SKIP, words[2:]])]
    return (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int32)


class Ftrl:
    """FTRL-proximal state; the last coordinate is the unpenalised bias."""

    def __init__(self, rate: float = 2.0, smooth: float = 1.0, l1: float = 4.0, l2: float = 0.1):
        self.rate, self.smooth, self.l2 = rate, smooth, l2
        self.l1 = np.full(_BIAS + 1, l1)
        self.l1[_BIAS] = 0
        self.z = np.zeros(_BIAS + 1)
        self.n = np.zeros(_BIAS + 1)

    def weights(self, at) -> np.ndarray:
        z, l1 = self.z[at], self.l1[at]
        step = (self.smooth + np.sqrt(self.n[at])) / self.rate + self.l2
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / step, 0.0)

    def learn(self, at: np.ndarray, label: int) -> None:
        own = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(own.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / self.rate * own
        self.n[at] = n + gradient ** 2


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", passes: int = 5,
        max_rows: int = TRAINING_ROWS) -> list[tuple[int, float]]:
    """Non-zero weights, as (feature, weight), learned from ``labels``.

    ``labels`` has doc_id and an integer column ``label``; rows without a label
    or a document are ignored. At most ``max_rows`` of them are used, the same
    ones each time, in one task. Without labelled rows the result is empty.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .dropna().orderBy(order, "doc_id").limit(max_rows))

    def learn(batches):
        model, rows = Ftrl(), []
        for batch in batches:
            rows += [(np.append(np.unique(features(t)), np.int32(_BIAS)), y)
                     for t, y in zip(batch["text"], batch["label"])]
        for _ in range(passes):
            for at, y in rows:
                model.learn(at, y)
        weights = model.weights(np.arange(_BIAS + 1))
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": used, "weight": weights[used]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .repartition(1).sortWithinPartitions(order, "doc_id", "text")
            .select("text", "label").mapInPandas(learn, "feature bigint, weight double"))
    return [tuple(r) for r in rows.collect()]


def toxicity(docs: DataFrame, weights: list[tuple[int, float]], text: str = "text") -> Column:
    """A column of ``docs`` with the probability that a text is toxic.

    An empty or null text gets the base rate the model has learned; without
    any weights every text scores 0.
    """
    at = np.array([f for f, _ in weights], np.int64)
    values = np.array([w for _, w in weights])
    shared = docs.sparkSession.sparkContext.broadcast((at, values))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        at, values = shared.value
        if not len(at):
            return pd.Series(np.zeros(len(texts)))
        dense = np.zeros(_BIAS + 1)
        dense[at] = values
        used = dense != 0
        totals = np.empty(len(texts))
        for i, text in enumerate(texts):
            found = features(text)
            totals[i] = dense[np.unique(found[used[found]])].sum()
        return pd.Series(1 / (1 + np.exp(-np.clip(totals + dense[_BIAS], -30, 30))))

    return score(docs[text])
