"""Quality classifier: supervised subword embeddings.

Words, word pairs and character n-grams are hashed to buckets with a learned
vector each; a document is the average of its features' vectors, and a softmax
layer turns that into class probabilities.  Training is stochastic gradient
descent in numpy over a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.text_features import buckets, counted, packed, unpacked

#: Feature buckets are numbers of so many bits.
BITS = 18


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model. ``weights`` holds each feature's vector times the difference of the two classes' output weights."""

    weights: np.ndarray
    bits: int
    prior: float

    def probability(self, text: str | None) -> float:
        """Probability of class 1; an empty text gets the share of class 1 in training."""
        total, count = 0.0, 0
        for part in buckets(text, self.bits):
            total += float(self.weights[part.astype(np.int64)].sum(dtype=np.float64))
            count += len(part)
        return 1 / (1 + float(np.exp(-np.clip(total / count, -30, 30)))) if count else self.prior


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Features, their counts and the label of at most ``rows`` texts, half of each class where there are enough.

    The texts are chosen by a hash of the key.  Features are found where the texts
    are, and their number per text is bounded, so long texts can't fill the driver.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("doc")).agg(F.max(label).alias("label"))
    order = [F.xxhash64("doc"), F.col("doc")]
    chosen = known.filter("label = 1").orderBy(*order).limit(rows // 2).union(known.filter("label = 0").orderBy(*order).limit(rows // 2))
    texts = documents.select(documents[f"`{key}`"].alias("id"), documents[f"`{text}`"].alias("text"))

    @F.pandas_udf("binary")
    def own_features(bodies: pd.Series) -> pd.Series:
        return pd.Series([packed(*counted(body, BITS)) for body in bodies], dtype=object)

    # At most ``rows`` keys, so sending them to every task is safe.
    picked = texts.join(F.broadcast(chosen), F.col("id") == F.col("doc")).dropDuplicates(["id"])
    found = picked.select("id", "label", own_features("text").alias("own")).collect()
    return [(*unpacked(row.own), row.label) for row in sorted(found, key=lambda row: row.id)]


def train(
    sample: list[tuple[np.ndarray, np.ndarray, int]], bits: int = BITS, width: int = 16, epochs: int = 3, rate: float = 0.5, seed: int = 7
) -> SubwordClassifier:
    """Fit the vectors and the softmax layer to :func:`labelled_sample`; without both classes the model scores their share."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / width, 1 / width, (1 << bits, width)).astype(np.float32)
    output = np.zeros((2, width), np.float32)
    features = [(found, times / times.sum(), label) for found, times, label in sample if len(found)]
    prior = float(np.mean([label for *_, label in sample])) if sample else 0.5
    if len({label for *_, label in features}) < 2:
        return SubwordClassifier(np.full(1 << bits, np.log((prior + 1e-6) / (1 - prior + 1e-6)), np.float32), bits, prior)
    steps = epochs * len(features)
    for step, at in enumerate(np.concatenate([draw.permutation(len(features)) for _ in range(epochs)])):
        found, share, label = features[at]
        pace = rate * (1 - step / steps)
        hidden = share @ vectors[found]
        scores = output @ hidden
        chances = np.exp(scores - scores.max())
        chances /= chances.sum()
        chances[label] -= 1
        back = chances @ output
        output -= pace * np.outer(chances, hidden)
        vectors[found] -= pace * np.outer(share, back)
    return SubwordClassifier(vectors @ (output[1] - output[0]), bits, prior)


def score(text: Column, model: SubwordClassifier) -> Column:
    """The model's probability of class 1 for every text, null ones counting as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probabilities(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.probability).astype("float64")

    return probabilities(F.coalesce(text, F.lit("")))
