"""The full procurement report: ten result tables written as named datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.plans import procurement as P
from outlay.session import stored, work_dir
from outlay.sources.datasets import write_named_tables

#: What the focus tables and the shortlist read of an offer.
OFFER_COLUMNS = (
    "proposal_id", P.G, "company", "device_name", "product_code", "list_price", "offer_price", "units",
    "longevity_years", "mri", "remote_monitoring", "registration_status",
)


def report_tables(
    proposals: DataFrame, a: str = P.VENDOR_A, b: str = P.VENDOR_B, group: str = P.FOCUS_GROUP
) -> dict[str, DataFrame]:
    """The ten report tables in export order.

    Money is text in the two-vendor tables and in the shortlist; the threshold
    tables cover the focus ``group`` only, whose filter reaches the Parquet scan.

    The proposals are scanned twice: for the vendor summary behind six tables,
    and for the offers behind the other four, which are those of the focus group
    and those open to negotiation.  Both results are stored in the shared
    work folder.
    """
    work_dir(proposals.sparkSession)
    summary = P.vendor_summary(proposals).checkpoint(eager=True)
    needed = (F.col(P.G) == group) & F.col("offer_price").isNotNull() | P.is_eligible()
    offers = stored(proposals.where(needed).select(*OFFER_COLUMNS), "report-offers")
    tiers = P.feature_tiers(offers, group=group)
    points = P.tier_price_points(tiers)
    thresholds = P.tier_thresholds_from_points(points)
    priority = P.negotiation_priority(offers)
    return {
        "product_groups": P.product_catalog(summary),
        "revenue_matrix": P.revenue_matrix(summary, a, b),
        "cost_effectiveness": P.cost_effectiveness_text(summary, a, b),
        "price_gap": P.price_gap_text(summary, a, b),
        "better_offer": P.better_offer_text(summary, a, b),
        "vendor_recommendation": P.vendor_recommendation(P.vendor_ranking(P.vendor_scorecard(summary))),
        "company_impact": P.company_impact(tiers, thresholds),
        "price_summary": P.price_summary_from_points(points),
        "tier_thresholds": thresholds,
        "negotiation_shortlist": P.negotiation_shortlist_text(priority, keep_all=True),
    }


def procurement_report(
    proposals: DataFrame, root: str, a: str = P.VENDOR_A, b: str = P.VENDOR_B, group: str = P.FOCUS_GROUP
) -> DataFrame:
    """Write the ten tables below ``root``, replacing earlier ones; return their read-back row counts."""
    return write_named_tables(report_tables(proposals, a, b, group), root)
