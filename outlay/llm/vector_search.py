"""Exact top-k inner-product search over a pivot-distance index.

Every vector gets one more component so that all have the same length; the
largest inner product is then the smallest distance.  The index keys each
vector by its nearest pivot and its distance to it, and cuts each pivot's sorted
distances into annuli of bounded size.  A first pass over the annulus nearest to
each query bounds how far its k-th best match can be; by the triangle
inequality only annuli within that reach of the query's own pivot distances
can hold a better one, and only those are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.session import stored

BLOCK_SCHEMA = "block long, pivot int, low double, high double, near array<double>, far array<double>, ids binary, vectors binary"


def quantized(vector: Column, scale: float = 64.0) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_inner_products(
    vectors: DataFrame,
    key: str,
    vector: str,
    is_query: Column,
    k: int = 20,
    pivots: int = 32,
    sample_rows: int = 4096,
    block_rows: int = 2048,
) -> DataFrame:
    """The ``k`` largest inner products of every query vector with all other vectors.

    ``vector`` holds whole numbers; shorter vectors count as padded with zeros and
    null ones take no part.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``,
    ties going to the smaller key; fewer than ``k`` other vectors give them all.
    Pivots are the centres of ``sample_rows`` vectors chosen by hash; they only
    steer the search, every vector is indexed.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("asks"))
    rows = rows.filter(F.col("v").isNotNull() & F.col("id").isNotNull())
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    width, longest = rows.agg(F.max(F.size("v")), F.max(square)).first()
    sample = [row.v for row in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").collect()]
    space = Space(width or 0, longest or 0.0, sample, pivots)

    keyed = rows.mapInPandas(space.key, "id long, v array<long>, asks boolean, pivot int, distance double")
    keyed = stored(keyed, "pivot-keys")
    index = stored(in_blocks(keyed, space, block_rows), "annuli")
    queries = stored(in_blocks(keyed.filter("asks"), space, block_rows // 4), "query-blocks")

    annuli = index.select(F.col("block").alias("annulus"), "pivot", "low", "high")
    reach = queries.select(F.col("block").alias("asked"), "pivot", ((F.col("low") + F.col("high")) / 2).alias("middle"))
    gap = F.greatest(F.col("low") - F.col("middle"), F.col("middle") - F.col("high"), F.lit(0.0))
    home = reach.join(annuli, "pivot").groupBy("asked").agg(F.min_by("annulus", F.struct(gap, "annulus")).alias("annulus"))
    radii = scored(home, queries, index, space, k, "radii")

    sides = queries.select("block", F.posexplode(F.arrays_zip("near", "far")).alias("pivot", "side"))
    bounds = sides.join(radii, sides["block"] == radii["asked"], "left").select(
        F.col("block").alias("asked"),
        "pivot",
        (F.col("side.near") - F.coalesce("radius", F.lit(float("inf")))).alias("from"),
        (F.col("side.far") + F.coalesce("radius", F.lit(float("inf")))).alias("to"),
    )
    visits = bounds.join(annuli, "pivot").filter("high >= from and low <= to").select("asked", "annulus")
    found = scored(visits, queries, index, space, k, "matches")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def in_blocks(keyed: DataFrame, space: Space, size: int) -> DataFrame:
    """Vectors in order of pivot and distance, cut into blocks of one pivot and at most ``size`` rows."""
    order = ["pivot", "distance", "id"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("part", F.spark_partition_id()).mapInPandas(lambda frames: space.cut(frames, size), BLOCK_SCHEMA)


def scored(pairs: DataFrame, queries: DataFrame, index: DataFrame, space: Space, k: int, wanted: str) -> DataFrame:
    """Score each pair of a query block (``asked``) and an annulus: its best matches, or the reach they leave."""
    asked = queries.select(F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    held = index.select(F.col("block").alias("annulus"), "ids", "vectors")
    both = pairs.join(asked, "asked").join(held, "annulus").select("asked", "query_ids", "queries", "ids", "vectors")
    if wanted == "radii":
        return both.mapInPandas(lambda frames: space.radii(frames, k), "asked long, radius double")
    return both.mapInPandas(lambda frames: space.matches(frames, k), "query_id long, vec_id long, score long")


class Space:
    """The vectors' common width and length, and the pivots; small enough to go with every task."""

    def __init__(self, width: int, longest: float, sample: list[list[int]], pivots: int) -> None:
        self.width, self.longest = width, longest
        points = self.lifted(self.matrix(sample))
        centres = points[:: max(1, len(points) // pivots)][:pivots]
        for _ in range(5):
            nearest = self.distances(points, centres).argmin(axis=1) if len(points) else np.empty(0, int)
            centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        self.pivots = centres

    def matrix(self, vectors: list) -> np.ndarray:
        out = np.zeros((len(vectors), self.width), np.int64)
        for row, vector in zip(out, vectors, strict=True):
            row[: len(vector)] = vector
        return out

    def lifted(self, matrix: np.ndarray, queries: bool = False) -> np.ndarray:
        """With the component that makes all lengths equal; queries get zero there."""
        points = matrix.astype(np.float64)
        rest = np.maximum(self.longest - (points * points).sum(axis=1), 0.0)
        return np.column_stack((points, np.zeros(len(points)) if queries else np.sqrt(rest)))

    @staticmethod
    def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        squares = (points * points).sum(axis=1)[:, None] + (centres * centres).sum(axis=1) - 2 * points @ centres.T
        return np.sqrt(np.maximum(squares, 0.0))

    def key(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            apart = self.distances(self.lifted(self.matrix(list(frame.v))), self.pivots)
            yield frame.assign(pivot=apart.argmin(axis=1), distance=apart.min(axis=1))

    def cut(self, frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
        held, made = None, 0
        for frame in frames:
            held = frame if held is None else pd.concat((held, frame))
            while len(held) > size or held["pivot"].iloc[0] != held["pivot"].iloc[-1]:
                rows = min(size, int((held["pivot"].to_numpy() == held["pivot"].iloc[0]).sum()))
                yield self.block(held.iloc[:rows], made)
                held, made = held.iloc[rows:], made + 1
        if held is not None and len(held):
            yield self.block(held, made)

    def block(self, rows: pd.DataFrame, number: int) -> pd.DataFrame:
        rows = rows.sort_values("id")
        matrix = self.matrix(list(rows.v))
        apart = self.distances(self.lifted(matrix, queries=True), self.pivots)
        return pd.DataFrame(
            {
                "block": [(int(rows.part.iloc[0]) << 32) + number],
                "pivot": [rows["pivot"].iloc[0]],
                "low": [rows.distance.min()],
                "high": [rows.distance.max()],
                "near": [apart.min(axis=0)],
                "far": [apart.max(axis=0)],
                "ids": [rows.id.to_numpy(np.int64).tobytes()],
                "vectors": [matrix.tobytes()],
            }
        )

    def products(self, row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, their matrix, candidate ids, and all inner products as exact whole numbers."""
        query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
        queries = np.frombuffer(row.queries, np.int64).reshape(len(query_ids), self.width)
        vectors = np.frombuffer(row.vectors, np.int64).reshape(len(ids), self.width)
        if self.longest < 2**52:  # no inner product is larger, so doubles hold each sum exactly
            return query_ids, queries, ids, (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
        return query_ids, queries, ids, queries @ vectors.T

    def radii(self, frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
        """How far from any query of a block its k-th best match of one annulus is at most."""
        for frame in frames:
            out = []
            for row in frame.itertuples():
                query_ids, queries, ids, scores = self.products(row)
                radius = np.inf
                if len(ids) > k:  # one of them may be the query itself
                    kth = np.partition(scores, len(ids) - k - 1, axis=1)[:, len(ids) - k - 1].astype(np.float64)
                    squares = (queries.astype(np.float64) ** 2).sum(axis=1) + self.longest - 2 * kth
                    radius = float(np.sqrt(np.maximum(squares, 0.0)).max() * (1 + 1e-9) + 1e-3 + 1e-6 * np.sqrt(self.longest))
                out.append((row.asked, radius))
            yield pd.DataFrame(out, columns=["asked", "radius"])

    def matches(self, frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
        """Each query's best ``k`` of one annulus; ids ascend, so a stable sort settles ties."""
        for frame in frames:
            for row in frame.itertuples():
                query_ids, _, ids, scores = self.products(row)
                order = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                asked = np.repeat(query_ids, order.shape[1])
                found = pd.DataFrame({"query_id": asked, "vec_id": ids[order].ravel(), "score": np.take_along_axis(scores, order, 1).ravel()})
                yield found[found.query_id != found.vec_id]
