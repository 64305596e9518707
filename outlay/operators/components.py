"""Connected components of a link table, in rounds of joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.session import stored


def smallest_reachable(links: DataFrame, one: str, other: str) -> DataFrame:
    """For every linked id, the smallest id that links lead to: ``id`` and ``component``.

    Each round joins every id to the smallest one near it, first from its larger
    and then from its smaller neighbours, until all ids of a component hang on its
    smallest.  Rounds grow with the logarithm of the longest chain.  Links are never
    gathered by id, so an id with very many links is shuffled as minimums.
    """
    high, low = F.greatest(one, other).alias("high"), F.least(one, other).alias("low")
    edges = stored(links.select(high, low).filter("high > low").distinct(), "links")
    while not settled(edges):
        edges = stored(hang_smaller(hang_larger(edges)), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())


def hang_larger(edges: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest id among it and its neighbours."""
    both = edges.select(F.col("high").alias("at"), F.col("low").alias("near")).union(edges.select("low", "high"))
    least = both.groupBy(F.col("at").alias("hub")).agg(F.least(F.min("near"), F.col("hub")).alias("least"))
    larger = both.filter("near > at")
    return larger.join(least, larger["at"] == least["hub"]).select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()


def hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"))
    near = edges.join(least, edges["high"] == least["hub"]).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return near.union(least.select("hub", "least")).filter("high > low").distinct()


def settled(edges: DataFrame) -> bool:
    """Whether every id hangs on one smaller id only, and nothing hangs on an id that hangs itself."""
    ends = edges.select(F.col("high").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(edges.select("low", F.lit(0), F.lit(1)))
    ties = ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return ties.filter("hangs + holds > 1").count() == 0
