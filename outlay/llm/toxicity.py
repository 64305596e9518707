"""Toxicity classifier: non-negative positive-unlabelled learning.

Only confirmed toxic texts carry a label; the rest is a plain sample of texts in
which an unknown few are toxic.  The risk of calling a clean text toxic is
estimated as the unlabelled texts' risk less the toxic share of it, and kept from
falling below zero, which would mean that the model memorises its examples.
The margins of all documents then say where toxic and clean ones part.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.text_features import counted, packed, unpacked

#: The score given to the decision point between toxic and clean texts.
THRESHOLD = 0.7
#: Width of the steps in which margins are counted, and how many to each side count when looking for their valley.
STEP = 0.05
AROUND = 2
SIGNS = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """``evidence`` scales each feature by how much more common it is in toxic texts; ``weights`` are learned."""

    evidence: np.ndarray
    weights: np.ndarray
    offset: float
    bits: int

    def margin(self, text: str | None) -> float:
        """How strongly a text speaks for toxicity; one without words counts as clean."""
        found, times = features(text, self.bits)
        if not len(found):
            return -4.0
        found, values = scaled(found, times, self.evidence)
        return float(values @ self.weights[found]) + self.offset


def features(text: str | None, bits: int = 18) -> tuple[np.ndarray, np.ndarray]:
    """A text's feature buckets and counts, whatever the case and the signs around its words."""
    return counted(SIGNS.sub(" ", (text or "").lower()), bits)


def training_features(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> tuple[list[tuple], list[tuple], float]:
    """Features of toxic and of unlabelled texts, and the share of toxic labels.

    The unlabelled sample is at most ``rows`` documents chosen by a hash of the key
    whatever their label; the toxic sample is at most half as many labelled texts.
    Features are found where the texts are, and their number per text is bounded.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("doc"), F.col(label).alias("toxic")).filter("doc is not null")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = [F.xxhash64("doc"), F.col("doc")]
    texts = documents.select(documents[f"`{key}`"].alias("id"), documents[f"`{text}`"].alias("text"))
    general = texts.select(F.col("id").alias("doc"), F.lit(0).alias("toxic")).filter("doc is not null").distinct().orderBy(*order).limit(rows)
    confirmed = known.filter("toxic = 1").distinct().orderBy(*order).limit(rows // 2)
    chosen = general.union(confirmed).groupBy("doc").agg(F.max("toxic").alias("toxic"), (F.min("toxic") == 0).alias("general"))

    @F.pandas_udf("binary")
    def own_features(bodies: pd.Series) -> pd.Series:
        return pd.Series([packed(*features(body)) for body in bodies], dtype=object)

    # At most one and a half times ``rows`` keys, so sending them to every task is safe.
    picked = texts.join(F.broadcast(chosen), F.col("id") == F.col("doc")).dropDuplicates(["id"])
    found = picked.select("id", "toxic", "general", own_features("text").alias("own")).collect()
    found.sort(key=lambda row: row.id)
    own = [unpacked(row.own) for row in found]
    return [pair for pair, row in zip(own, found, strict=True) if row.toxic], [pair for pair, row in zip(own, found, strict=True) if row.general], prior


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scaled(found: np.ndarray, times: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's features that speak for toxicity, weighed by evidence.

    They are scaled by their own length and a tenth of the whole text's, so that
    weak evidence alone stays small.
    """
    scale = evidence[found]
    kept = np.flatnonzero(scale > 0)
    values = times * scale
    return found[kept], values[kept] / np.sqrt(1 + float(values @ values) + 0.01 * float(times @ times))


def train(
    toxic: list[tuple], unlabelled: list[tuple], prior: float, bits: int = 18, epochs: int = 4, batch: int = 64, rate: float = 0.5, seed: int = 7
) -> ToxicityModel:
    """Fit a linear model on the class-prior-corrected logistic risk.

    ``prior`` is the share of toxic texts in general.  Without toxic or unlabelled
    texts every text has the margin -4.
    """
    positive, general = ([pair for pair in texts if len(pair[0])] for texts in (toxic, unlabelled))
    evidence = np.zeros(1 << bits, np.float32)
    if not positive or not general:
        return ToxicityModel(evidence, evidence, -4.0, bits)
    evidence = toxic_evidence(positive, general, bits)
    positive = [scaled(*pair, evidence) for pair in positive]
    general = [scaled(*pair, evidence) for pair in general]

    weights, offset = np.full(1 << bits, 0.1, np.float32), -2.0
    seen, seen_offset = np.full(1 << bits, 1e-4, np.float32), 1e-4
    draw = np.random.default_rng(seed)
    for _ in range(epochs * max(20, len(general) // batch)):
        chosen = [positive[i] for i in draw.integers(len(positive), size=batch)] + [general[i] for i in draw.integers(len(general), size=batch)]
        margins = np.array([values @ weights[found] for found, values in chosen]) + offset
        slopes = risk_slopes(margins[:batch], margins[batch:], prior)
        found = np.concatenate([pair[0] for pair in chosen])
        parts = np.concatenate([pair[1] * slope for pair, slope in zip(chosen, slopes, strict=True)])
        places, inverse = np.unique(found, return_inverse=True)
        steps = np.bincount(inverse, parts, minlength=len(places)).astype(np.float32)
        seen[places] += steps * steps
        weights[places] -= rate * steps / np.sqrt(seen[places])
        seen_offset += slopes.sum() ** 2
        offset -= rate * slopes.sum() / np.sqrt(seen_offset)
    return ToxicityModel(evidence, weights, float(offset), bits)


def toxic_evidence(positive: list[tuple], general: list[tuple], bits: int, smoothing: float = 5.0) -> np.ndarray:
    """Log of how many times more often a feature's texts are toxic than texts in general, never below zero."""
    counts = np.zeros((2, 1 << bits), np.float32)
    for row, texts in zip(counts, (positive, general), strict=True):
        for found, _ in texts:
            row[found] += 1
    share = len(positive) / len(general)
    ratio = np.log((counts[0] + smoothing * share) / (counts[1] + smoothing) / share)
    return np.where(counts.sum(axis=0) >= 3, np.maximum(ratio, 0), 0).astype(np.float32)


def risk_slopes(toxic: np.ndarray, general: np.ndarray, prior: float) -> np.ndarray:
    """Slope of the corrected risk by each text's margin; where the clean part is negative, back out of it."""
    clean = np.logaddexp(0, general).mean() - prior * np.logaddexp(0, toxic).mean()
    if clean >= 0:
        return np.concatenate((np.full(len(toxic), -prior / len(toxic)), sigmoid(general) / len(general)))
    return np.concatenate((prior * sigmoid(toxic) / len(toxic), -sigmoid(general) / len(general)))


def margin(text: Column, model: ToxicityModel) -> Column:
    """The model's margin of every whole text, null ones counting as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def margins(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.margin).astype("float64")

    return margins(F.coalesce(text, F.lit("")))


def decision_point(margins: DataFrame, column: str, prior: float) -> float:
    """The margin that parts toxic from clean documents: where fewest lie, near the share ``prior`` from the top.

    All documents are counted in steps; the valley is looked for between four
    and six fifths of that share.
    """
    # One row per step; margins span a few hundred of them.
    counts = {row.step: row.held for row in margins.groupBy(F.floor(F.col(column) / STEP).alias("step")).agg(F.count("*").alias("held")).collect()}
    total, above, best = sum(counts.values()), 0, None
    for step in range(max(counts, default=0), min(counts, default=0) - 1, -1):
        held = counts.get(step, 0)
        if above + held >= 0.8 * prior * total:
            if best is not None and above > 1.2 * prior * total:
                break
            near = sum(counts.get(step + i, 0) for i in range(-AROUND, AROUND))
            best = min(best or (near, -step), (near, -step))
        above += held
    return -best[1] * STEP if best else 0.0


def score(margin: Column, decision: float) -> Column:
    """A margin as a score between 0 and 1 that is ``THRESHOLD`` at the decision point."""
    return 1 / (1 + F.exp(-(margin - decision + float(np.log(THRESHOLD / (1 - THRESHOLD))))))
