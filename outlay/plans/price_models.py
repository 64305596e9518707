"""What prices say by themselves: expected prices from features, natural tiers, and how offers changed over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.expressions import flag_is, sum_or_zero
from outlay.operators.tables import null_safe_join
from outlay.plans.procurement import G
from outlay.session import stored

# ---------------------------------------------------------------- expected prices

FEATURES = ("_one", "_longevity", "_warranty", "_mri", "_remote")


def expected_prices(proposals: DataFrame, closeness: float = 1e-4, passes: int = 60) -> DataFrame:
    """Each offer's price as its group's devices with the same features suggest, and how far it lies above.

    Within a group the expected price is linear in longevity, warranty and the two
    flags, with the least sum of absolute differences, which a few extreme
    prices can't tilt.  Each pass over the offers weighs them by the inverse of their last difference and
    fits again, until no group's sum falls by more than ``closeness`` of it.
    Offers without longevity or warranty take no part.
    """
    offers = proposals.where(F.col("offer_price").isNotNull()).select(
        "proposal_id", G, "company", "offer_price",
        F.lit(1.0).alias("_one"),
        F.col("longevity_years").alias("_longevity"),
        F.col("warranty_years").alias("_warranty"),
        flag_is("mri").cast("double").alias("_mri"),
        flag_is("remote_monitoring").cast("double").alias("_remote"),
    )
    offers = stored(offers, "offer-features")
    usable = offers.where("_longevity is not null and _warranty is not null")
    # Equal offers weigh the same in every pass.
    points = stored(usable.groupBy(G, "offer_price", *FEATURES).agg(F.count("*").alias("_n")), "offer-features")
    fits = fitted(points, closeness, passes)
    joined = null_safe_join(offers, F.broadcast(fits), [G])
    expected = linear(FEATURES)
    return joined.select("proposal_id", G, "company", "offer_price", expected.alias("expected_price"), (F.col("offer_price") - expected).alias("excess"))


def linear(features: tuple[str, ...]) -> Column:
    return sum((F.col(f"_weight{f}") * F.col(f) for f in features[1:]), F.col(f"_weight{features[0]}") * F.col(features[0]))


def fitted(points: DataFrame, closeness: float, passes: int) -> DataFrame:
    """One row per group with the weight of every feature."""
    spark = points.sparkSession
    weights = [f"_weight{f}" for f in FEATURES]
    schema = f"{G} string, _least double, " + ", ".join(f"{name} double" for name in weights)
    # The first pass weighs all offers alike, since no difference exceeds the least one assumed.
    fits = points.select(G, F.lit(1e15).alias("_least"), *[F.lit(0.0).alias(name) for name in weights]).distinct()
    off = F.abs(F.col("offer_price") - linear(FEATURES))
    weight = F.col("_n") / F.greatest(off, F.col("_least"))
    products = [F.sum(weight * F.col(a) * F.col(b)) for a in FEATURES for b in (*FEATURES, "offer_price")]
    best: dict[str | None, tuple] = {}
    for _ in range(passes):
        # The fits are a row per group, but the planner doesn't know that and would shuffle or send around all points.
        rows = null_safe_join(points, F.broadcast(fits), [G], "inner")
        totals = [F.sum(F.col("_n") * off).alias("off"), F.sum("_n").alias("n"), F.array(*[F.first(name) for name in weights]).alias("weights")]
        # One row per product group.
        found = rows.groupBy(G).agg(F.array(*products).alias("products"), *totals).collect()
        moving = False
        for row in found:
            before = best.get(row[G], (np.inf,))[0]
            moving |= row.off < before * (1 - closeness) - 1e-3 * row.n
            if row.off < before:
                best[row[G]] = (row.off, row.weights)
        if not moving:
            break
        fits = spark.createDataFrame([(row[G], 1e-3 * (1 + row.off / row.n), *refit(row.products)) for row in found], schema)
    return spark.createDataFrame([(group, *found) for group, (_, found) in best.items()], schema.replace("_least double, ", ""))


def refit(products: list[float]) -> list[float]:
    """Feature weights of a weighted least-squares fit from its sums of products."""
    table = np.array(products).reshape(len(FEATURES), -1)
    scale = 1 / np.sqrt(np.maximum(np.diag(table), 1e-300))
    # Features that never vary in a group leave several answers, all with the same prices.
    return (scale * np.linalg.lstsq(table[:, :-1] * np.outer(scale, scale), scale * table[:, -1], rcond=1e-11)[0]).tolist()


# ---------------------------------------------------------------- natural tiers

#: Different prices per group up to which tiers may end between any two of them.
EXACT_PRICES = 20_000


def natural_price_tiers(proposals: DataFrame, tiers: int = 3) -> DataFrame:
    """The price tiers in which each group's offers fall: those with the least squared distance from their means.

    Equal prices share a tier; a group with fewer prices than ``tiers`` has one tier per price.  In groups of more
    than ``EXACT_PRICES`` different prices a tier starts where the fourth digit changes, so one
    task sees a bounded number of price steps, whatever the number of offers.
    """
    price, money = F.col("offer_price"), "decimal(38,6)"
    offers = proposals.where(price.isNotNull()).groupBy(G, "offer_price")
    points = stored(offers.agg(F.count("*").alias("n"), F.sum(F.col("units").cast(money)).alias("units")), "offer-prices")
    prices = points.groupBy(G).agg(F.count("*").alias("_prices"))
    digit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(price))) - 3)
    step = F.when((F.col("_prices") <= EXACT_PRICES) | (price == 0), price).otherwise(F.floor(price / digit) * digit)
    steps = null_safe_join(points, prices, [G], "inner").groupBy(G, step.alias("_step")).agg(
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
        F.sum("n").alias("n"),
        F.sum(price.cast(money) * F.col("n")).cast("double").alias("total"),
        F.sum(price * price * F.col("n")).alias("squares"),
        F.sum("units").cast("double").alias("units"),
    )

    def split(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("lowest", ignore_index=True)
        tier = best_split(*(frame[c].to_numpy(float) for c in ("n", "total", "squares")), tiers)
        return frame.assign(tier=tier + 1)[[G, "tier", "lowest", "highest", "n", "total", "units"]]

    schema = f"{G} string, tier long, lowest double, highest double, n long, total double, units double"
    return steps.groupBy(G).applyInPandas(split, schema).groupBy(G, "tier").agg(
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        (F.sum(F.col("total").cast(money)).cast("double") / F.sum("n")).alias("mean"),
        F.sum("n").alias("offers"),
        sum_or_zero("units").alias("units"),
    )


def best_split(counts: np.ndarray, totals: np.ndarray, squares: np.ndarray, parts: int) -> np.ndarray:
    """The part (from 0) of each of the ordered steps, so that squared distances from the parts' means are least.

    For one more part, the best last cut never moves back as more steps are covered, which
    halves the cuts to try with every halving of the steps.
    """
    size = len(counts)
    middle = totals.sum() / counts.sum()
    squares = squares - 2 * middle * totals + middle * middle * counts
    totals = totals - middle * counts
    n, s, q = (np.append(0, np.cumsum(values)) for values in (counts, totals, squares))

    def cost(start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        return np.maximum(q[end] - q[start] - (s[end] - s[start]) ** 2 / (n[end] - n[start]), 0)

    parts = min(parts, size)
    least = np.append(0, cost(0, np.arange(1, size + 1)))
    cuts = []
    for part in range(1, parts):
        now, cut = np.full(size + 1, np.inf), np.zeros(size + 1, int)
        work = [(part + 1, size, part, size - 1)]
        while work:
            low, high, first, last = work.pop()
            if low > high:
                continue
            end = (low + high) // 2
            starts = np.arange(first, min(last, end - 1) + 1)
            sums = least[starts] + cost(starts, end)
            at = int(sums.argmin())
            now[end], cut[end] = sums[at], starts[at]
            work += [(low, end - 1, first, starts[at]), (end + 1, high, starts[at], last)]
        least = now
        cuts.append(cut)
    out, end = np.zeros(size, int), size
    for part in range(parts - 1, 0, -1):
        start = cuts[part - 1][end]
        out[start:end], end = part, start
    return out


# ---------------------------------------------------------------- offers over time

ITEM = ("company", "product_code")


def add_offers(proposals: DataFrame, folder: str) -> None:
    """Add the proposals that the offers stored in ``folder`` lack; those without an item go to ``without_item``.

    Loading a workbook again therefore adds nothing, and a late one takes its place by its dates.
    """
    item = F.col("company").isNotNull() & F.col("product_code").isNotNull()
    columns = [*ITEM, "submitted_at", "offer_price", "proposal_id"]
    for name, rows in (("offers", proposals.where(item).select(columns)), ("without_item", proposals.where(~item))):
        path = f"{folder}/{name}"
        # Leaves an empty table where there is none yet.
        rows.limit(0).write.mode("append").parquet(path)
        known = rows.sparkSession.read.schema(rows.schema).parquet(path).select("proposal_id")
        stored(rows.join(known, "proposal_id", "left_anti").select(rows.columns), "new-offers").write.mode("append").parquet(path)


def price_periods(offers: DataFrame) -> DataFrame:
    """Each item's longest periods of an equal price, with what they replaced and when they ended.

    Of several offers of an item with the same time the largest ``proposal_id`` counts.  A missing
    price is a price of its own.
    """
    latest = F.max_by(F.struct("offer_price", "proposal_id"), "proposal_id").alias("_offer")
    moments = offers.groupBy(*ITEM, "submitted_at").agg(latest).select(*ITEM, "submitted_at", "_offer.*")
    in_time = Window.partitionBy(*ITEM).orderBy("submitted_at")
    before = F.lag(F.struct("offer_price")).over(in_time)
    starts = moments.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.offer_price").eqNullSafe(F.col("offer_price")))
    return starts.select(
        *ITEM,
        F.col("submitted_at").alias("valid_from"),
        F.lead("submitted_at").over(in_time).alias("valid_to"),
        "offer_price",
        F.col("_before.offer_price").alias("previous_price"),
        "proposal_id",
    )


def update_offer_history(proposals: DataFrame, folder: str) -> DataFrame:
    """Add new proposals to the offers stored in ``folder``, store the price history anew and return it."""
    add_offers(proposals, folder)
    spark, history = proposals.sparkSession, f"{folder}/history"
    price_periods(spark.read.parquet(f"{folder}/offers")).write.mode("overwrite").parquet(history)
    return spark.read.parquet(history)
