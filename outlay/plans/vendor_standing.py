"""How firm the vendor comparison is: vendors that rivals beat outright, and how sure a recommendation is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.operators.tables import null_safe_join
from outlay.plans.procurement import SCORE_MEASURES, G, vendor_ranking, vendor_recommendation, vendor_scorecard
from outlay.session import stored

#: Companies of a group that are compared with as many others at once.
BLOCK = 256


def vendor_dominance(scorecard: DataFrame) -> DataFrame:
    """How many rivals in its group each company beats, and by how many it is beaten.

    One company beats another if it is at least as good on all eight measures and better
    on one.  A missing measure is worse than any number and equal to another missing one.
    Companies meet in blocks, and only their counts leave the comparison.
    """
    worst = F.lit(float("-inf"))
    measures = F.array(*[F.coalesce(-F.col(m) if ascending else F.col(m), worst) for m, _, ascending in SCORE_MEASURES])
    place = F.row_number().over(Window.partitionBy(G).orderBy("company"))
    rows = scorecard.select(G, F.floor((place - 1) / BLOCK).alias("_block"), F.struct("company", measures.alias("measures")).alias("_member"))
    blocks = stored(rows.groupBy(G, "_block").agg(F.collect_list("_member").alias("members")), "vendor-blocks")
    rivals = blocks.select(G, F.col("members.measures").alias("rivals"))
    met = null_safe_join(blocks.select(G, "members"), rivals, [G], "inner")
    counts = met.mapInPandas(count_beaten, f"{G} string, company string, beats long, beaten_by long")
    return counts.groupBy(G, "company").agg(F.sum("beats").alias("beats"), F.sum("beaten_by").alias("beaten_by"))


def count_beaten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each company of a block, how many of the rivals beside it it beats and is beaten by."""
    for frame in frames:
        for group, members, rivals in zip(frame[G], frame["members"], frame["rivals"], strict=True):
            own = np.array([list(member["measures"]) for member in members])[:, None]
            others = np.array([list(measures) for measures in rivals])[None]
            no_worse, no_better = (own >= others).all(axis=2), (own <= others).all(axis=2)
            beats, beaten = (no_worse & ~no_better).sum(axis=1), (no_better & ~no_worse).sum(axis=1)
            yield pd.DataFrame({G: group, "company": [member["company"] for member in members], "beats": beats, "beaten_by": beaten})


#: Up to so many copies of a proposal with its share of a Poisson distribution of mean 1; more are practically never drawn.
COPIES_UP_TO = np.cumsum([np.exp(-1) / np.prod(np.arange(1, k + 1), dtype=float) for k in range(12)])


def poisson_copies(ids: np.ndarray, resamples: int) -> np.ndarray:
    """How often each proposal counts in each resample; a hash of both decides, so reruns agree."""
    bits = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + (np.arange(resamples, dtype=np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(COPIES_UP_TO, (bits >> np.uint64(11)) / float(1 << 53), side="right")


#: Sums that a scorecard is made of, by their names in the vendor summary: a measure, or a flag and the value counted.
SUMS = {"list": "list_price", "offer": "offer_price", "units": "units", "longevity": "longevity_years", "warranty": "warranty_years"}
FLAGS = {"mri": "Y", "remote_monitoring": "Y", "registration_status": "Registered"}


def resampled_summaries(proposals: DataFrame, resamples: int) -> DataFrame:
    """A vendor summary for each resample, in which every proposal counts 0, 1, 2 or more times.

    The group is a struct of ``resample`` and the product group.  Proposals of a company and
    group are brought together first, in as many tasks as their number asks for, so that each
    task sends few sums.
    """
    columns = [c for name in SUMS for c in (f"{name}_sum", f"{name}_n")] + [c for name in FLAGS for c in (f"{name}_hits", f"{name}_n")]

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = [part for c in SUMS.values() for part in (frame[c].fillna(0), frame[c].notna())]
            values += [part for c, wanted in FLAGS.items() for part in (frame[c] == wanted, frame[c].notna())]
            values = np.stack([part.to_numpy(float) for part in values], axis=1)
            for (group, company), rows in frame.groupby([G, "company"], dropna=False).indices.items():
                copies = np.concatenate([poisson_copies(frame["proposal_id"].to_numpy()[rows[i : i + 4096]], resamples) for i in range(0, len(rows), 4096)])
                drawn = np.flatnonzero(copies.any(axis=0))
                out = pd.DataFrame(copies.T[drawn] @ values[rows], columns=columns)
                names = {name: None if pd.isna(value) else value for name, value in ((G, group), ("company", company))}
                yield out.assign(resample=drawn, **names)[["resample", G, "company", *columns]]

    needed = proposals.select("proposal_id", G, "company", *SUMS.values(), *FLAGS).hint("rebalance", G, "company")
    parts = needed.mapInPandas(summed, ", ".join(["resample int", f"{G} string", "company string", *(f"{c} double" for c in columns)]))
    # Whole parts of a sum are exact, so equal means stay equal.
    sums = [F.sum(F.col(c).cast("decimal(28,6)")).cast("decimal(38,6)").alias(c) if c.endswith("_sum") else F.sum(c).cast("long").alias(c) for c in columns]
    return parts.groupBy(F.struct("resample", G).alias(G), "company").agg(*sums)


def recommendation_confidence(proposals: DataFrame, summary: DataFrame, resamples: int = 400) -> DataFrame:
    """How likely each company would be recommended had the proposals turned out slightly differently.

    Takes the proposals and their vendor summary.  ``confidence`` is the share of resamples that recommend the company, among those
    that hold any proposal of its group; with 400 resamples its standard error is at most 0.025.
    """
    ranking = vendor_ranking(vendor_scorecard(summary))
    chosen = vendor_recommendation(ranking).select(G, "company", F.lit(True).alias("recommended"))
    drawn = stored(resampled_summaries(proposals, resamples), "resamples")
    group = F.col(f"{G}.{G}").alias(G)
    held = drawn.select(G).distinct().groupBy(group).agg(F.count("*").alias("_held"))
    wins = vendor_recommendation(vendor_ranking(vendor_scorecard(drawn))).groupBy(group, "company").agg(F.count("*").alias("_wins"))
    rows = null_safe_join(ranking.select(G, "company", "combined_score"), chosen, [G, "company"])
    rows = null_safe_join(null_safe_join(rows, wins, [G, "company"]), held, [G])
    share = F.coalesce(F.col("_wins"), F.lit(0)) / F.col("_held")
    return rows.select(G, "company", "combined_score", F.coalesce("recommended", F.lit(False)).alias("recommended"), share.alias("confidence"))
