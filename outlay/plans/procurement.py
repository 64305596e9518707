"""Procurement analysis of vendors' device price proposals.

Every function takes the proposal table (or a table derived from it) and
returns a lazy DataFrame.  Grouping keys compare as exact text; a missing
group or company forms its own group, and joins on those keys are null-safe.
Vendor names, focus group, statuses and the feature bonus are parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from outlay.functions.expressions import (
    exact_ratio,
    EXACT,
    exact_mean,
    exact_sum,
    flag_is,
    half_even,
    money_text,
    percent_text,
    strict_sum,
    sum_or_zero,
    verdict,
)
from outlay.operators.tables import (
    equal_width_histogram,
    exact_quantiles,
    map_columns,
    null_safe_join,
    rank_nulls_last,
    repeated_rows,
    top_n_per_group,
)
from outlay.session import stored, work_dir

VENDOR_A = "Halvorsen Cardio"
VENDOR_B = "Brightwater Medical"
FOCUS_GROUP = "CRT-P"
TIERS = ("Basic", "Mid-Tier", "Premium")
ELIGIBLE_STATUSES = ("Registered", "Pending Approval", "In the Pipeline")
FEATURE_BONUS = 0.1
SHORTLIST_SIZE = 3
HISTOGRAM_BINS = 15

G = "product_group"


def lookup(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``right``'s other columns onto ``left`` by null-safe equality of ``keys``."""
    return null_safe_join(left, right, keys, how)


def _revenue() -> Column:
    return F.col("list_price") * F.col("units")


def _is(company: str) -> Column:
    return F.col("company") == F.lit(company)


# ---------------------------------------------------------------- vendor summary


def vendor_summary(proposals: DataFrame) -> DataFrame:
    """One row per (group, company) with exact sums and counts of every measure.

    This single aggregation feeds the catalogue, revenue, two-vendor and
    scorecard tables.  It runs map-side first, so a hot group or vendor sends
    one row per task through the shuffle, and its result is small enough to
    checkpoint when several tables are built from it.
    """
    def exact(c: Column) -> Column:
        return F.sum(c.cast(EXACT))

    def flag(column: str, value: str) -> list[Column]:
        c = F.col(column)
        return [F.count_if(c == F.lit(value)).alias(f"{column}_hits"), F.count(c).alias(f"{column}_n")]

    return proposals.groupBy(G, "company").agg(
        F.min("proposal_id").alias("first_proposal_id"),
        F.count(F.lit(1)).alias("rows"),
        exact(F.col("list_price")).alias("list_sum"),
        F.count("list_price").alias("list_n"),
        exact(F.col("offer_price")).alias("offer_sum"),
        F.count("offer_price").alias("offer_n"),
        exact(F.col("units")).alias("units_sum"),
        exact(_revenue()).alias("revenue_sum"),
        exact(F.col("longevity_years")).alias("longevity_sum"),
        F.count("longevity_years").alias("longevity_n"),
        exact(F.col("warranty_years")).alias("warranty_sum"),
        F.count("warranty_years").alias("warranty_n"),
        *flag("mri", "Y"),
        *flag("remote_monitoring", "Y"),
        *flag("registration_status", "Registered"),
    )


def _mean(total: Column, n: Column) -> Column:
    """Exact mean from a decimal sum and a count, as :func:`exact_mean` computes it."""
    return F.when(n > 0, total.cast(DecimalType(28, 6)) / n.cast(DecimalType(20, 0))).cast("double")


def _vendor_total(column: str, company: str) -> Column:
    """Sum of a summary column over one vendor's rows: 0 if none has a value, NULL without rows."""
    mine = _is(company)
    return F.when(
        F.sum(F.when(mine, F.col("rows"))) > 0,
        F.coalesce(F.sum(F.when(mine, F.col(column))).cast("double"), F.lit(0.0)),
    )


def _vendor_mean(column: str, company: str) -> Column:
    mine = _is(company)
    return _mean(F.sum(F.when(mine, F.col(f"{column}_sum"))), F.sum(F.when(mine, F.col(f"{column}_n"))))


# ---------------------------------------------------------------- catalogues


def first_appearance(proposals: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with the smallest proposal_id carrying each."""
    return proposals.groupBy(column).agg(F.min("proposal_id").alias("first_proposal_id"))


def product_catalog(summary: DataFrame) -> DataFrame:
    """Distinct product groups with their first proposal id, from :func:`vendor_summary`."""
    return summary.groupBy(G).agg(F.min("first_proposal_id").alias("first_proposal_id"))


def device_catalog(proposals: DataFrame) -> DataFrame:
    return first_appearance(proposals, "device_name")


# ---------------------------------------------------------------- revenue


def revenue_matrix(summary: DataFrame, a: str = VENDOR_A, b: str = VENDOR_B) -> DataFrame:
    """Revenue per group for vendors ``a`` and ``b`` side by side, plus a TOTAL row.

    Takes :func:`vendor_summary`.  A rollup gives the group rows and the total
    in one aggregation; the total sums the non-null cells, so it is 0 when a
    vendor has no rows at all.
    """
    agg = summary.rollup(G).agg(
        _vendor_total("revenue_sum", a).alias("revenue_a"),
        _vendor_total("revenue_sum", b).alias("revenue_b"),
        (F.grouping(G) == 1).alias("is_total"),
    )
    total = F.col("is_total")
    return agg.select(
        F.when(~total, F.col(G)).alias(G),
        total,
        F.when(total, F.coalesce("revenue_a", F.lit(0.0))).otherwise(F.col("revenue_a")).alias("revenue_a"),
        F.when(total, F.coalesce("revenue_b", F.lit(0.0))).otherwise(F.col("revenue_b")).alias("revenue_b"),
    )


def revenue_matrix_text(summary: DataFrame, a: str = VENDOR_A, b: str = VENDOR_B) -> DataFrame:
    m = revenue_matrix(summary, a, b)
    return m.select(
        G, "is_total", money_text("revenue_a").alias("revenue_a_text"), money_text("revenue_b").alias("revenue_b_text")
    )


def revenue_by_group_company(summary: DataFrame) -> DataFrame:
    """Revenue per (group, company) and, per company, a total across its groups."""
    agg = summary.rollup("company", G).agg(
        F.coalesce(F.sum("revenue_sum").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.grouping("company").alias("_gc"),
        F.grouping(G).alias("_gg"),
    )
    return agg.where(F.col("_gc") == 0).select(
        F.when(F.col("_gg") == 0, F.col(G)).alias(G),
        "company",
        (F.col("_gg") == 1).alias("is_total"),
        "total_revenue",
    )


# ---------------------------------------------------------------- two-vendor comparison


def _two_vendor_measures(summary: DataFrame, a: str, b: str) -> DataFrame:
    """One row per group with every two-vendor measure the comparisons need."""
    measures = []
    for tag, v in (("a", a), ("b", b)):
        measures += [
            _vendor_mean("list", v).alias(f"avg_list_{tag}"),
            _vendor_mean("offer", v).alias(f"avg_offer_{tag}"),
            _vendor_total("units_sum", v).alias(f"total_units_{tag}"),
            _vendor_total("revenue_sum", v).alias(f"total_cost_{tag}"),
        ]
    return summary.groupBy(G).agg(*measures)


def cost_effectiveness(summary: DataFrame, a: str = VENDOR_A, b: str = VENDOR_B) -> DataFrame:
    """Mean list price, units and total cost of two vendors per group, with verdicts."""
    m = _two_vendor_measures(summary, a, b)
    return m.select(
        G,
        F.col("avg_list_a").alias("avg_list_price_a"),
        F.col("avg_list_b").alias("avg_list_price_b"),
        "total_units_a",
        "total_units_b",
        "total_cost_a",
        "total_cost_b",
        verdict(F.col("avg_list_a"), F.col("avg_list_b"), a, b).alias("cheaper_by_price"),
        verdict(F.col("total_cost_a"), F.col("total_cost_b"), a, b).alias("cheaper_by_total_cost"),
    )


def cost_effectiveness_text(summary: DataFrame, a: str = VENDOR_A, b: str = VENDOR_B) -> DataFrame:
    money = ("avg_list_price_a", "avg_list_price_b", "total_cost_a", "total_cost_b")
    return map_columns(cost_effectiveness(summary, a, b), money_text, columns=money)


def price_gap(summary: DataFrame, a: str = VENDOR_A, b: str = VENDOR_B) -> DataFrame:
    """Both vendors' mean list and offer prices per group, and ``a`` minus ``b``."""
    m = _two_vendor_measures(summary, a, b)
    return m.select(
        G,
        "avg_list_a",
        "avg_list_b",
        "avg_offer_a",
        "avg_offer_b",
        (F.col("avg_list_a") - F.col("avg_list_b")).alias("diff_list"),
        (F.col("avg_offer_a") - F.col("avg_offer_b")).alias("diff_offer"),
    )


def price_gap_text(summary: DataFrame, a: str = VENDOR_A, b: str = VENDOR_B) -> DataFrame:
    return map_columns(price_gap(summary, a, b), money_text, exclude=[G])


def price_gap_preview(summary: DataFrame, a: str = VENDOR_A, b: str = VENDOR_B, n: int = 6) -> DataFrame:
    """The first ``n`` groups of the price-gap table in code point order, NULL last."""
    head = price_gap(summary, a, b).orderBy(F.col(G).asc_nulls_last()).limit(n)
    # The window below sees at most n rows: the limit above runs first.
    pos = F.row_number().over(Window.orderBy(F.col(G).asc_nulls_last())).cast("bigint")
    return head.select(pos.alias("position"), *head.columns)


def better_offer(summary: DataFrame, a: str = VENDOR_A, b: str = VENDOR_B) -> DataFrame:
    m = _two_vendor_measures(summary, a, b)
    return m.select(
        G, "avg_offer_a", "avg_offer_b", verdict(F.col("avg_offer_a"), F.col("avg_offer_b"), a, b).alias("better_price")
    )


def better_offer_text(summary: DataFrame, a: str = VENDOR_A, b: str = VENDOR_B) -> DataFrame:
    return map_columns(better_offer(summary, a, b), money_text, prefix="avg_offer_")


# ---------------------------------------------------------------- scorecard and ranking

SCORE_MEASURES = (
    # (measure, rank column, ascending)
    ("avg_list_price", "rank_list_price", True),
    ("avg_offer_price", "rank_offer_price", True),
    ("total_units", "rank_units", False),
    ("avg_longevity", "rank_longevity", False),
    ("avg_warranty", "rank_warranty", False),
    ("mri_share", "rank_mri", False),
    ("remote_share", "rank_remote", False),
    ("registered_share", "rank_registered", False),
)


def vendor_scorecard(summary: DataFrame) -> DataFrame:
    """Eight comparison measures per (group, company), from :func:`vendor_summary`.

    Shares are the fraction of present flag values that match exactly; they
    are NULL when every value is missing.
    """
    def share(column: str) -> Column:
        n = F.col(f"{column}_n")
        return F.when(n > 0, F.col(f"{column}_hits").cast("double") / n)

    return summary.select(
        G,
        "company",
        _mean(F.col("list_sum"), F.col("list_n")).alias("avg_list_price"),
        _mean(F.col("offer_sum"), F.col("offer_n")).alias("avg_offer_price"),
        F.coalesce(F.col("units_sum").cast("double"), F.lit(0.0)).alias("total_units"),
        _mean(F.col("longevity_sum"), F.col("longevity_n")).alias("avg_longevity"),
        _mean(F.col("warranty_sum"), F.col("warranty_n")).alias("avg_warranty"),
        share("mri").alias("mri_share"),
        share("remote_monitoring").alias("remote_share"),
        share("registration_status").alias("registered_share"),
    )


def vendor_ranking(scorecard: DataFrame) -> DataFrame:
    """Ranks of the eight measures within each group and their sum.

    Prices rank ascending, the rest descending.  All eight windows share one
    partitioning, so Spark shuffles the (small) scorecard once.
    """
    ranks = {
        rank: rank_nulls_last(measure, [G], "company", descending=not ascending)
        for measure, rank, ascending in SCORE_MEASURES
    }
    ranked = scorecard.withColumns(ranks)
    total = sum((F.col(r) for _, r, _ in SCORE_MEASURES), F.lit(0)).cast("bigint")
    return ranked.withColumn("combined_score", total)


def vendor_recommendation(ranking: DataFrame) -> DataFrame:
    """Companies whose combined score is their group's lowest; ties keep every company."""
    best = F.rank().over(Window.partitionBy(G).orderBy("combined_score"))
    keep = [m for m, _, _ in SCORE_MEASURES]
    return ranking.where(F.col("combined_score").isNotNull()).withColumn("_best", best).where(
        F.col("_best") == 1
    ).select(G, "company", *keep, "combined_score")


# ---------------------------------------------------------------- tiers and thresholds


def tier_expr(mri: Column | str = "mri", remote: Column | str = "remote_monitoring") -> Column:
    """Premium when both flags are exactly 'Y', Mid-Tier when one is, else Basic."""
    m, r = flag_is(mri), flag_is(remote)
    return F.when(m & r, F.lit("Premium")).when(m | r, F.lit("Mid-Tier")).otherwise(F.lit("Basic"))


def feature_tiers(proposals: DataFrame, group: str | None = None) -> DataFrame:
    """Priced offers with their feature tier; ``group`` keeps one product group."""
    rows = proposals.where(F.col("offer_price").isNotNull())
    if group is not None:
        rows = rows.where(F.col(G) == F.lit(group))
    return rows.select(
        "proposal_id", G, "company", "offer_price", "units", "longevity_years", tier_expr().alias("tier")
    )


def _price_points(tiers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, offer_price) with its row count and unit totals.

    The partial aggregation collapses repeated prices before the shuffle, so
    the exact quantiles below work on distinct prices with frequencies rather
    than on every offer.
    """
    return tiers.groupBy(*keys, "offer_price").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("units").cast("decimal(38,6)")).alias("units_sum"),
        F.count_if(F.col("units").isNull()).alias("units_missing"),
    )


def price_summary(tiers: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Offer-price distribution per group, rounded half-to-even to cents.

    Quartiles interpolate linearly between order statistics.  With
    ``exact=False`` they come from ``percentile_approx`` instead, which keeps a
    bounded sketch per group for groups with very many distinct prices.
    """
    if not exact:
        return _price_summary_approx(tiers, accuracy)
    work_dir(tiers.sparkSession)
    return price_summary_from_points(_price_points(tiers, [G]).checkpoint(eager=True))


def price_summary_from_points(points: DataFrame) -> DataFrame:
    """:func:`price_summary` from distinct (group[, tier], offer price) points.

    Points keyed by tier as well are first merged per price.  ``points`` is
    read several times and should be materialized.
    """
    if "tier" in points.columns:
        points = points.groupBy(G, "offer_price").agg(
            F.sum("n").alias("n"), F.sum("units_sum").alias("units_sum"), F.sum("units_missing").alias("units_missing")
        )
    price, n = F.col("offer_price"), F.col("n")
    quartiles = exact_quantiles(points, [G], "offer_price", "n", [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "_q")
    pts = lookup(points, quartiles, [G]).withColumn("_median", F.col("_q")[1])
    at_or_below = F.col("offer_price") <= F.col("_median")
    agg = pts.groupBy(G).agg(
        F.min(price).alias("min_price"),
        F.first("_q").alias("_q"),
        exact_ratio(F.sum(price.cast("decimal(38,6)") * n), F.sum(n)).alias("mean_price"),
        F.max(price).alias("max_price"),
        F.sum(price.cast("decimal(38,6)") * F.col("units_sum")).alias("_pu"),
        F.sum("units_sum").alias("_u"),
        F.sum("units_missing").alias("_um"),
        F.sum(F.when(at_or_below, F.col("units_sum"))).alias("_u_med"),
        F.sum(F.when(at_or_below, F.col("units_missing"))).alias("_um_med"),
    )
    return _finish_summary(agg)


def _price_summary_approx(tiers: DataFrame, accuracy: int) -> DataFrame:
    price = F.col("offer_price")
    stats = tiers.groupBy(G).agg(
        F.min(price).alias("min_price"),
        F.percentile_approx(price, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        exact_mean(price).alias("mean_price"),
        F.max(price).alias("max_price"),
        F.sum(price.cast("decimal(38,6)") * F.col("units").cast("decimal(38,6)")).alias("_pu"),
        F.sum(F.col("units").cast("decimal(38,6)")).alias("_u"),
        F.count_if(F.col("units").isNull()).alias("_um"),
    )
    med = stats.select(G, F.col("_q")[1].alias("_median"))
    below = (
        lookup(tiers, med, [G], "inner")
        .where(F.col("offer_price") <= F.col("_median"))
        .groupBy(G)
        .agg(
            F.sum(F.col("units").cast("decimal(38,6)")).alias("_u_med"),
            F.count_if(F.col("units").isNull()).alias("_um_med"),
        )
    )
    return _finish_summary(lookup(stats, below, [G]))


def _finish_summary(agg: DataFrame) -> DataFrame:
    weighted = F.when(
        (F.col("_um") == 0) & (F.col("_u") != 0), exact_ratio(F.col("_pu"), F.col("_u"))
    )
    to_median = F.when(F.coalesce(F.col("_um_med"), F.lit(0)) == 0, F.coalesce(F.col("_u_med"), F.lit(0)).cast("double"))
    return agg.select(
        G,
        half_even("min_price").alias("min_price"),
        half_even(F.col("_q")[0]).alias("q1_price"),
        half_even(F.col("_q")[1]).alias("median_price"),
        half_even("mean_price").alias("mean_price"),
        half_even(F.col("_q")[2]).alias("q3_price"),
        half_even("max_price").alias("max_price"),
        half_even(weighted).alias("weighted_mean"),
        half_even(to_median).alias("units_to_median"),
    )


def tier_medians(tiers: DataFrame) -> DataFrame:
    """The median offer price of each (group, tier) as ``threshold``.

    The result is stored as files, so the planner knows how small it is and can send it
    to the offers instead of shuffling them.
    """
    work_dir(tiers.sparkSession)
    return _medians(_price_points(tiers, [G, "tier"]).checkpoint(eager=True))


def _medians(points: DataFrame) -> DataFrame:
    median = exact_quantiles(points, [G, "tier"], "offer_price", "n", [0.5])
    return stored(median.select(G, "tier", F.col("quantiles")[0].alias("threshold")), "tier-medians")


def tier_price_points(tiers: DataFrame) -> DataFrame:
    """Distinct (group, tier, offer price) with row counts and unit totals, and the tier median.

    This is the one pass over the offers that every threshold analysis shares.
    The aggregation runs map-side first, so a hot group or vendor sends one
    row per distinct price and task through the shuffle.  The points are
    checkpointed to the shared checkpoint folder, since the median reads them
    twice; it comes from :func:`exact_quantiles`, which
    never gathers a group-tier's prices in one task, is stored too (one
    row per group-tier) and is joined back as the ``threshold`` column.
    """
    work_dir(tiers.sparkSession)
    pts = _price_points(tiers, [G, "tier"]).checkpoint(eager=True)
    return lookup(pts, _medians(pts), [G, "tier"])


def tier_statistics(points: DataFrame) -> DataFrame:
    """Per (group, tier): devices, units, threshold, offers above it and their saving.

    A row's saving is (offer - threshold) * units when above; summed per price
    as (price - threshold) * the price's non-missing units, which is the sum
    of the non-missing row savings.
    """
    above = F.col("offer_price") > F.col("threshold")
    excess = (F.col("offer_price") - F.col("threshold")) * F.col("units_sum").cast("double")
    return points.groupBy(G, "tier").agg(
        F.sum("n").cast("bigint").alias("devices"),
        F.coalesce(F.sum("units_sum").cast("double"), F.lit(0.0)).alias("units"),
        F.first("threshold").alias("threshold"),
        F.coalesce(F.sum(F.when(above, F.col("n"))), F.lit(0)).cast("bigint").alias("affected"),
        F.coalesce(F.sum(F.when(above, excess)), F.lit(0.0)).alias("savings"),
    )


def tier_thresholds(tiers: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per (group, tier): devices, units, median offer price as threshold, share of units.

    With ``exact=False`` the median comes from ``percentile_approx``, whose
    bounded sketch suits groups with very many distinct prices.
    """
    if exact:
        return tier_thresholds_from_points(tier_price_points(tiers))
    agg = tiers.groupBy(G, "tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("devices"),
        sum_or_zero("units").alias("units"),
        F.percentile_approx(F.col("offer_price"), F.lit(0.5), F.lit(accuracy)).alias("threshold"),
    )
    return with_coverage(agg).select(G, "tier", "devices", "units", "threshold", "coverage")


def tier_thresholds_from_points(points: DataFrame) -> DataFrame:
    """:func:`tier_thresholds` from :func:`tier_price_points`, with text columns."""
    return with_coverage(tier_statistics(points)).select(
        G,
        "tier",
        "devices",
        "units",
        "threshold",
        "coverage",
        money_text("threshold").alias("threshold_text"),
        percent_text("coverage").alias("coverage_text"),
    )


def thresholds_by_tier(thresholds: DataFrame) -> DataFrame:
    """One row per group with a threshold column per tier, NULL for absent tiers."""
    return thresholds.groupBy(G).agg(
        *[
            F.max(F.when(F.col("tier") == t, F.col("threshold"))).alias(
                "threshold_" + t.lower().replace("-", "_")
            )
            for t in TIERS
        ]
    )


def device_threshold_status(tiers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each tier row against its (group, tier) threshold, with the saving of a cut to it.

    The thresholds table has at most three rows per group; adaptive execution
    broadcasts it when its measured size allows and shuffle-joins otherwise.
    """
    j = lookup(tiers, thresholds.select(G, "tier", "threshold"), [G, "tier"])
    above = F.col("offer_price") > F.col("threshold")
    saving = F.when(above, (F.col("offer_price") - F.col("threshold")) * F.col("units")).otherwise(F.lit(0.0))
    return j.select(
        "proposal_id",
        G,
        "tier",
        "offer_price",
        "units",
        "threshold",
        above.alias("above"),
        saving.alias("savings"),
    )


def savings_projection(statistics: DataFrame) -> DataFrame:
    """Savings per group if every offer above its tier threshold were cut to it.

    Takes :func:`tier_statistics`; an absent tier gives a NULL column value.
    """
    names = {t: "savings_" + t.lower().replace("-", "_") for t in TIERS}
    agg = statistics.groupBy(G).agg(
        *[F.max(F.when(F.col("tier") == t, F.col("savings"))).alias(names[t]) for t in TIERS]
    )
    total = sum((F.coalesce(F.col(names[t]), F.lit(0.0)) for t in TIERS), F.lit(0.0))
    return agg.withColumn("total_savings", total)


def company_savings(tiers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per (group, company): offers above their tier threshold and the saving of cutting them to it.

    Splits :func:`savings_projection`'s group totals by vendor, so negotiation
    can start with the companies that hold most of the projected saving.  A
    row's saving follows the same rule; ``savings_share`` is the company's
    part of its group's saving, NULL when the group's saving is 0.

    Offers are first collapsed map-side to distinct (group, tier, company,
    price) points, so a hot vendor sends one row per price and task through
    the shuffle.  The thresholds (at most three rows per group) are joined
    to the points, and the share is a window over the per-company rows of a
    group, never over its offers.
    """
    pts = tiers.groupBy(G, "tier", "company", "offer_price").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("units").cast("decimal(38,6)")).alias("units_sum"),
    )
    j = lookup(pts, thresholds.select(G, "tier", "threshold"), [G, "tier"])
    above = F.col("offer_price") > F.col("threshold")
    excess = (F.col("offer_price") - F.col("threshold")) * F.col("units_sum").cast("double")
    per = j.groupBy(G, "company").agg(
        F.sum("n").cast("bigint").alias("devices"),
        F.coalesce(F.sum(F.when(above, F.col("n"))), F.lit(0)).cast("bigint").alias("affected"),
        F.coalesce(F.sum(F.when(above, excess)), F.lit(0.0)).alias("savings"),
    )
    group_savings = F.sum("savings").over(Window.partitionBy(G))
    return per.withColumn(
        "savings_share", F.try_divide(F.col("savings"), F.when(group_savings != 0, group_savings))
    )


def price_distribution(tiers: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width offer-price histogram per group with the tier thresholds alongside.

    Histogram and thresholds both derive from the distinct price points,
    which :func:`tier_price_points` checkpoints, so the offers are scanned a
    single time.
    """
    points = tier_price_points(tiers)
    hist = equal_width_histogram(points, [G], "offer_price", "n", bins)
    return lookup(hist, thresholds_by_tier(tier_statistics(points)), [G]).select(
        G, "bin", "bin_lo", "bin_hi", "rows", "threshold_basic", "threshold_mid_tier", "threshold_premium"
    )


def price_longevity_trend(tiers: DataFrame) -> DataFrame:
    """Least-squares line of offer price on longevity per (group, tier).

    Rows without longevity are left out; the slope and intercept are NULL with
    fewer than two points or a constant longevity.
    """
    y, x = F.col("offer_price"), F.col("longevity_years")
    n = F.count(x)
    fit = (n >= 2) & (F.min(x) < F.max(x))
    return tiers.groupBy(G, "tier").agg(
        n.cast("bigint").alias("points"),
        F.when(fit, F.regr_slope(y, x)).alias("slope"),
        F.when(fit, F.regr_intercept(y, x)).alias("intercept"),
        F.min(x).alias("min_longevity"),
        F.max(x).alias("max_longevity"),
    )


def company_impact(tiers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Offer-price profile per (group, company) against the Premium and Mid-Tier thresholds."""
    price = F.col("offer_price")
    prof = tiers.groupBy(G, "company").agg(
        F.count(F.lit(1)).cast("bigint").alias("devices"),
        exact_mean(price).alias("avg_price"),
        F.max(price).alias("max_price"),
        F.min(price).alias("min_price"),
        strict_sum("units").alias("units"),
    )
    j = lookup(prof, thresholds_by_tier(thresholds), [G])
    mx = F.col("max_price")
    status = (
        F.when(F.col("threshold_premium").isNotNull() & (mx > F.col("threshold_premium")), "Above Premium Threshold")
        .when(F.col("threshold_mid_tier").isNotNull() & (mx > F.col("threshold_mid_tier")), "Above Mid-Tier Threshold")
        .otherwise("Within All Thresholds")
    )
    return j.select(
        G,
        "company",
        "devices",
        "avg_price",
        "max_price",
        "min_price",
        "units",
        status.alias("price_status"),
        money_text("avg_price").alias("avg_price_text"),
        money_text("max_price").alias("max_price_text"),
        money_text("min_price").alias("min_price_text"),
    ).orderBy(F.col("avg_price").desc_nulls_last(), F.col(G).asc_nulls_last(), F.col("company").asc_nulls_last())


def with_coverage(statistics: DataFrame) -> DataFrame:
    """Adds each tier's share of its group's units; NULL when the group sold none."""
    group_units = F.sum("units").over(Window.partitionBy(G))
    return statistics.withColumn("coverage", F.try_divide(F.col("units"), F.when(group_units != 0, group_units)))


def threshold_insights(statistics: DataFrame) -> DataFrame:
    """Per group: devices, Premium share, total coverage and offers above their threshold.

    Takes :func:`tier_statistics`; every figure is a sum over a group's tiers.
    """
    devices = F.sum("devices")
    return with_coverage(statistics).groupBy(G).agg(
        devices.cast("bigint").alias("devices"),
        (F.sum(F.when(F.col("tier") == "Premium", F.col("devices")).otherwise(0)) / devices).alias("premium_share"),
        F.sum("coverage").alias("total_coverage"),
        F.sum("affected").cast("bigint").alias("affected"),
    )


# ---------------------------------------------------------------- negotiation


def is_eligible(statuses: Sequence[str] = ELIGIBLE_STATUSES) -> Column:
    """Whether an offer is open to negotiation: a wanted status, and an offer price up to the list price."""
    wanted = F.col("registration_status").isin(list(statuses)) & (F.col("offer_price") <= F.col("list_price"))
    return F.coalesce(wanted, F.lit(False))


def eligible_offers(proposals: DataFrame, statuses: Sequence[str] = ELIGIBLE_STATUSES) -> DataFrame:
    """The offers that :func:`is_eligible` holds for; missing prices never do."""
    return proposals.where(F.col("list_price").isNotNull() & F.col("offer_price").isNotNull() & is_eligible(statuses))


def negotiation_priority(
    proposals: DataFrame, statuses: Sequence[str] = ELIGIBLE_STATUSES, bonus: float = FEATURE_BONUS
) -> DataFrame:
    """Eligible offers scored by units x offer price x (1 + bonus x feature count)."""
    eligible = eligible_offers(proposals, statuses)
    features = ((F.col("mri") == "Y").cast("bigint") + (F.col("remote_monitoring") == "Y").cast("bigint"))
    units = F.coalesce(F.col("units"), F.lit(0.0))
    return eligible.select(
        "proposal_id",
        G,
        "company",
        "device_name",
        "product_code",
        units.alias("units"),
        "offer_price",
        "list_price",
        "mri",
        "remote_monitoring",
        features.alias("features"),
    ).withColumn("score", F.col("units") * F.col("offer_price") * (F.lit(1.0) + F.lit(bonus) * F.col("features")))


def negotiation_shortlist(priority: DataFrame, n: int = SHORTLIST_SIZE) -> DataFrame:
    """The ``n`` highest scores per company; missing scores last, ties to the smaller id."""
    top = top_n_per_group(
        priority, ["company"], [F.col("score").desc_nulls_last(), F.col("proposal_id").asc()], n
    )
    return top.select(
        "company",
        "position",
        "proposal_id",
        "device_name",
        "product_code",
        "units",
        "offer_price",
        "mri",
        "remote_monitoring",
        "score",
    )


def negotiation_shortlist_text(priority: DataFrame, n: int = SHORTLIST_SIZE, keep_all: bool = False) -> DataFrame:
    """The shortlist with offer prices as money text.

    Whether cents show is decided on every eligible row: some price must have
    cents and none may exceed 100,000 in magnitude.  That decision is one
    distributed aggregate whose single boolean is fetched before the text
    column is built.  ``keep_all`` keeps every shortlist column, with
    ``offer_price`` as text.
    """
    price = F.col("offer_price")
    cents = priority.agg(
        (F.coalesce(F.max((price != F.floor(price)).cast("int")), F.lit(0)) == 1)
        & (F.coalesce(F.max(F.abs(price)), F.lit(0.0)) <= 100000.0)
    ).first()[0]
    short = negotiation_shortlist(priority, n)
    text = money_text(price, places=2 if cents else 0)
    if keep_all:
        return short.withColumn("offer_price", text)
    return short.select("company", "position", "proposal_id", "device_name", text.alias("offer_text"), "score")


def vendor_price_spread(proposals: DataFrame) -> DataFrame:
    """Each company's mean offer against the cheapest company mean in its group.

    ``spread`` is the company's mean offer minus the group's lowest company
    mean and ``spread_share`` that gap as a fraction of the lowest mean: the
    price-cut headroom if the company matched its cheapest rival.  Companies
    without priced offers are left out.
    """
    means = proposals.where(F.col("offer_price").isNotNull()).groupBy(G, "company").agg(
        exact_mean("offer_price").alias("avg_offer_price"),
        F.count(F.lit(1)).cast("bigint").alias("offers"),
    )
    best = F.min("avg_offer_price").over(Window.partitionBy(G))
    return means.withColumn("best_avg_offer_price", best).select(
        G,
        "company",
        "offers",
        "avg_offer_price",
        "best_avg_offer_price",
        (F.col("avg_offer_price") - F.col("best_avg_offer_price")).alias("spread"),
        F.try_divide(
            F.col("avg_offer_price") - F.col("best_avg_offer_price"),
            F.when(F.col("best_avg_offer_price") != 0, F.col("best_avg_offer_price")),
        ).alias("spread_share"),
    )


# ---------------------------------------------------------------- resubmission rounds

# The round number in a workbook path such as ``inbox/<vendor>/round_3.xlsx``.
ROUND_PATTERN = r"round_([0-9]+)"


def offer_round_history(proposals: DataFrame) -> DataFrame:
    """Per (group, company, resubmission round): offers and how the mean offer moved.

    The round is the number after ``round_`` in ``source_file``; files without
    one form a round of their own (NULL), which is listed but has no previous
    round.  ``change`` is the round's mean offer minus the mean of the
    company's previous round in the same group, ``change_share`` that change as
    a fraction of the previous mean; a negative change is a concession.

    The rounds are aggregated map-side first; the window that links each
    round to the previous one then sees only a few rows per (group, company).
    """
    number = F.regexp_extract(F.col("source_file"), ROUND_PATTERN, 1)
    rnd = number.try_cast("bigint")
    price = F.col("offer_price")
    rounds = proposals.withColumn("round", rnd).groupBy(G, "company", "round").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(price).cast("bigint").alias("offers"),
        exact_mean(price).alias("avg_offer_price"),
        F.min(price).alias("min_offer_price"),
        F.max(price).alias("max_offer_price"),
    )
    w = Window.partitionBy(G, "company").orderBy(F.col("round").asc_nulls_last())
    numbered = F.col("round").isNotNull()
    prev_round = F.when(numbered, F.lag("round").over(w))
    prev_avg = F.when(numbered, F.lag("avg_offer_price").over(w))
    hist = rounds.withColumns({"previous_round": prev_round, "previous_avg_offer_price": prev_avg})
    change = F.col("avg_offer_price") - F.col("previous_avg_offer_price")
    return hist.select(
        G,
        "company",
        "round",
        "rows",
        "offers",
        "avg_offer_price",
        "min_offer_price",
        "max_offer_price",
        "previous_round",
        "previous_avg_offer_price",
        change.alias("change"),
        F.try_divide(change, F.when(F.col("previous_avg_offer_price") != 0, F.col("previous_avg_offer_price"))).alias(
            "change_share"
        ),
    )


# ---------------------------------------------------------------- resubmitted rows


def repeated_proposals(proposals: DataFrame, ignore: Sequence[str] = ("sheet_row",)) -> DataFrame:
    """Proposals that repeat an earlier one in every column but the id and ``ignore``.

    By default a repeat is the same offer listed again, wherever it sits in
    its workbook: only the load id and the sheet row may differ.  Each repeat
    is listed with the smallest ``proposal_id`` of its copy group and the
    group's size; see :func:`repeated_rows` for how hot copy groups are split.
    """
    return repeated_rows(proposals, "proposal_id", ignore).select(
        "proposal_id", "first_proposal_id", "copies", "source_file", "sheet_row", G, "company", "device_name"
    )


# ---------------------------------------------------------------- percentiles of price


def price_percentiles(proposals: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)) -> DataFrame:
    """Percentiles of each company's offer prices in a group, beside those of the whole group.

    They show whether a company is dear throughout or only at the top of its range.
    Percentiles are exact and interpolate linearly between neighbouring prices; offers without
    a price are left out.  Repeated offers count each time.
    """
    priced = proposals.where(F.col("offer_price").isNotNull())
    points = stored(priced.groupBy(G, "company", "offer_price").agg(F.count("*").alias("n")), "price-points")
    market = points.groupBy(G, "offer_price").agg(F.sum("n").alias("n"))
    shares = [p / 100 for p in percentiles]
    own = exact_quantiles(points, [G, "company"], "offer_price", "n", shares)
    whole = exact_quantiles(market, [G], "offer_price", "n", shares).withColumnRenamed("quantiles", "_market")
    offers = points.groupBy(G, "company").agg(F.sum("n").alias("offers"))
    found = null_safe_join(null_safe_join(own, offers, [G, "company"]), whole, [G])
    numbers = F.array(*map(F.lit, percentiles))
    rows = F.arrays_zip(numbers.alias("percentile"), F.col("quantiles").alias("price"), F.col("_market").alias("market_price"))
    return found.select(G, "company", "offers", F.inline(rows).alias("percentile", "price", "market_price")).select(
        G, "company", "percentile", "offers", "price", "market_price"
    )


# ---------------------------------------------------------------- rival devices


def cheaper_equivalents(proposals: DataFrame, statuses: Sequence[str] = ELIGIBLE_STATUSES) -> DataFrame:
    """Per eligible offer, the cheapest rival's offer that is at least as good, and the saving of switching.

    At least as good means the same group, no shorter longevity or warranty (a missing
    one is the shortest) and every feature the offer has.  Ties go to the smaller
    ``proposal_id``; without a strictly cheaper rival the alternative is NULL and the saving 0.

    Offers are never paired.  They are first reduced to the cheapest one per
    combination of properties; a running minimum over falling longevity then gives the
    cheapest offer that is at least as good as each combination.  So that a
    company is not its own rival, these minimums are kept for the companies with each
    binary digit of their number set and unset: any rival differs in some digit.
    """
    spark = proposals.sparkSession
    shortest = F.lit(float("-inf"))
    offers = eligible_offers(proposals, statuses).select(
        "proposal_id",
        G,
        "company",
        "offer_price",
        F.coalesce("units", F.lit(0.0)).alias("_units"),
        F.coalesce("longevity_years", shortest).alias("_longevity"),
        F.coalesce("warranty_years", shortest).alias("_warranty"),
        flag_is("mri", "Y").alias("_mri"),
        flag_is("remote_monitoring", "Y").alias("_remote"),
    )
    # One row per company.
    names = [row.company for row in offers.select("company").distinct().collect()]
    numbers = spark.createDataFrame(list(enumerate(names)), "_number int, company string")
    offers = null_safe_join(offers, numbers, ["company"])
    digits = range(max(2, len(names).bit_length()))
    sides = [(d, side, f"_best_{d}_{side}") for d in digits for side in (0, 1)]

    def digit(d: int) -> Column:
        return F.shiftright("_number", d).bitwiseAND(F.lit(1))

    offer = F.struct("offer_price", "proposal_id", "company")
    kinds = offers.groupBy(G, "_mri", "_remote", "_warranty", "_longevity").agg(
        *[F.min(F.when(digit(d) == side, offer)).alias(name) for d, side, name in sides]
    )
    # Each combination also serves offers with fewer features or a shorter warranty; warranties come in few lengths.
    wanted = kinds.select(G, F.col("_warranty").alias("_least")).distinct()
    served = null_safe_join(kinds, wanted, [G], "inner").where(F.col("_warranty") >= F.col("_least"))
    for flag in ("_mri", "_remote"):
        less = F.when(F.col(flag), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
        served = served.withColumn(flag, F.explode(less))
    place = [G, "_mri", "_remote", "_least"]
    served = served.groupBy(*place, "_longevity").agg(*[F.min(name).alias(name) for *_, name in sides])
    as_long = Window.partitionBy(*place).orderBy(F.desc("_longevity")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = served.select(
        *place[:3], F.col("_least").alias("_warranty"), "_longevity", *[F.min(name).over(as_long).alias(name) for *_, name in sides]
    )
    rivals = [F.when(digit(d) == 0, F.col(f"_best_{d}_1")).otherwise(F.col(f"_best_{d}_0")) for d in digits]
    found = null_safe_join(offers, best, [G, "_mri", "_remote", "_warranty", "_longevity"]).withColumn("_rival", F.least(*rivals))
    cheaper = F.when(F.col("_rival.offer_price") < F.col("offer_price"), F.col("_rival"))
    saving = (F.col("offer_price") - cheaper["offer_price"]) * F.col("_units")
    return found.select(
        "proposal_id",
        G,
        "company",
        "offer_price",
        cheaper["proposal_id"].alias("alternative_id"),
        cheaper["company"].alias("alternative_company"),
        cheaper["offer_price"].alias("alternative_price"),
        F.coalesce(saving, F.lit(0.0)).alias("saving"),
    )


# ---------------------------------------------------------------- revenue of all companies


def write_revenue_crosstab(summary: DataFrame, path: str) -> None:
    """Write revenue with one row per product group, a TOTAL row and one column per company.

    Takes :func:`vendor_summary`.  A cell is 0 if the company has offers but no revenue in
    the group, and NULL if it has none.  Company names may differ only in case, so
    columns are called ``company_1`` and so on; each one's metadata holds the
    company's name, or none for offers without a company.
    """
    revenue = F.coalesce(F.sum("revenue_sum"), F.lit(0)).cast("double").alias("revenue")
    cells = summary.groupBy(G, F.lit(False).alias("is_total"), "company").agg(revenue)
    totals = summary.groupBy(F.lit(None).cast("string").alias(G), F.lit(True).alias("is_total"), "company").agg(revenue)
    # One row per column of the table.
    names = [row.company for row in summary.select("company").distinct().orderBy(F.asc_nulls_last("company")).collect()]
    numbers = summary.sparkSession.createDataFrame(list(enumerate(names, 1)), "_number int, company string")
    numbered = null_safe_join(cells.union(totals), numbers, ["company"])
    wide = numbered.groupBy(G, "is_total").pivot("_number", list(range(1, len(names) + 1)) or [0]).agg(F.first("revenue"))
    columns = [
        F.col(f"`{i}`").alias(f"company_{i}", metadata={} if name is None else {"company": name}) for i, name in enumerate(names, 1)
    ]
    wide.select(G, "is_total", *columns).write.mode("overwrite").parquet(path)


def crosstab_cells(table: DataFrame) -> DataFrame:
    """The cells of a table from :func:`write_revenue_crosstab`, empty ones included."""
    cells = [
        F.struct(F.lit(field.metadata.get("company")).cast("string").alias("company"), F.col(field.name).alias("revenue"))
        for field in table.schema.fields[2:]
    ]
    listed = F.array(*cells).cast("array<struct<company:string,revenue:double>>")
    return table.select(G, "is_total", F.inline(listed))


# ---------------------------------------------------------------- one spelling per value

TEXT_COLUMNS = (G, "company", "device_name", "product_code", "mri", "remote_monitoring", "registration_status")
FLAG_COLUMNS = ("mri", "remote_monitoring")
NO_VALUE = ("", "-", "N/A")


def standardised_proposals(proposals: DataFrame) -> DataFrame:
    """Proposals with one spelling per value and each offer once.

    Text loses its outer white space, marks for "no value" become NULL and flags ``Y``
    or ``N``.  Values of a column that differ only in case take the most frequent
    spelling, ties going to the first by code point.  Rows then equal in all but
    ``proposal_id`` and ``sheet_row`` are one offer: the first is kept, with the
    number of ``copies``.
    """
    trimmed = {c: F.regexp_replace(c, r"(?U)^\s+|\s+\z", "") for c in TEXT_COLUMNS}
    clean = proposals.withColumns({c: F.when(~text.isin(*NO_VALUE), text) for c, text in trimmed.items()})
    for c in FLAG_COLUMNS:
        folded = F.lower(c)
        clean = clean.withColumn(c, F.when(folded == "yes", "Y").when(folded == "no", "N").otherwise(F.col(c)))

    values = clean.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in TEXT_COLUMNS])))
    spellings = values.where("value is not null").groupBy("column", "value").agg(F.count("*").alias("rows"))
    usual = spellings.groupBy("column", F.lower("value").alias("_folded")).agg(
        F.min_by("value", F.struct(-F.col("rows"), "value")).alias("_usual"), F.count("*").alias("_spellings")
    )
    # Stored, so that the planner knows how few values have several spellings.
    usual = stored(usual.where("_spellings > 1"), "spellings")
    for c in TEXT_COLUMNS:
        own = usual.where(F.col("column") == c).select("_folded", "_usual")
        clean = clean.join(own, F.lower(c) == F.col("_folded"), "left").withColumn(c, F.coalesce("_usual", c)).drop("_folded", "_usual")

    content = [c for c in proposals.columns if c not in ("proposal_id", "sheet_row")]
    offers = clean.groupBy(*content).agg(
        F.min(F.struct("proposal_id", "sheet_row")).alias("_first"), F.count("*").cast("bigint").alias("copies")
    )
    return offers.select("*", "_first.*").select(*proposals.columns, "copies")
