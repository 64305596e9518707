"""Analyses of six made-up offers and three ledger entries, worked out by hand."""

import datetime as dt

import pytest

from outlay.plans import ledger as L
from outlay.plans import procurement as P

SCHEMA = (
    "proposal_id long, product_group string, company string, device_name string, list_price double, offer_price double, units double, "
    "longevity_years double, warranty_years double, mri string, remote_monitoring string, registration_status string"
)
OFFERS = [
    (1, "A", "X", "d1", 100.0, 90.0, 2.0, 8.0, 5.0, "Y", "Y", "Registered"),
    (2, "A", "X", "d2", 200.0, 150.0, 1.0, 10.0, 5.0, "N", "N", "Registered"),
    (3, "A", "Y", "d1", 120.0, 60.0, 3.0, 9.0, 4.0, "Y", "Y", "Registered"),
    (4, "B", "Y", "d3", 50.0, 50.0, 4.0, 7.0, 2.0, "N", "N", "Withdrawn"),
    (5, "A", "X", "d1", *[None] * 8),
    (6, "A", "Y", "d4", 80.0, 30.0, 1.0, 12.0, 4.0, "N", "N", "Registered"),
]


@pytest.fixture
def offers(spark):
    return spark.createDataFrame(OFFERS, SCHEMA)


def rows(frame, *columns):
    return {tuple(row) for row in (frame.select(*columns) if columns else frame).collect()}


def test_catalogues(offers):
    assert rows(P.product_catalog(P.vendor_summary(offers))) == {("A", 1), ("B", 4)}
    assert rows(P.device_catalog(offers)) == {("d1", 1), ("d2", 2), ("d3", 4), ("d4", 6)}


def test_two_vendors(offers):
    summary = P.vendor_summary(offers)
    # X in group A: 100 x 2 + 200 x 1.
    revenue = {("A", "X", False, 400.0), ("A", "Y", False, 440.0), ("B", "Y", False, 200.0), (None, "X", True, 400.0), (None, "Y", True, 640.0)}
    assert rows(P.revenue_by_group_company(summary)) == revenue
    gap = ("A", 150.0, 100.0, 120.0, 45.0, 50.0, 75.0)
    assert rows(P.price_gap(summary, "X", "Y")) == {gap, ("B", None, 50.0, None, 50.0, None, None)}
    assert rows(P.price_gap_preview(summary, "X", "Y", 1)) == {(1, *gap)}
    spread = {("A", "X", 120.0, 75.0), ("A", "Y", 45.0, 0.0), ("B", "Y", 50.0, 0.0)}
    assert rows(P.vendor_price_spread(offers), "product_group", "company", "avg_offer_price", "spread") == spread


def test_tiers_and_thresholds(offers):
    tiers = P.feature_tiers(offers)
    trend = {(r.product_group, r.tier): (r.points, r.slope, r.intercept) for r in P.price_longevity_trend(tiers).collect()}
    assert trend["A", "Premium"] == (2, pytest.approx(-30), pytest.approx(330)) and trend["A", "Basic"] == (2, pytest.approx(-60), pytest.approx(750))
    assert trend["B", "Basic"] == (1, None, None)
    # Thresholds of group A: Premium 75, Basic 90.
    impact = P.company_impact(tiers, P.tier_thresholds(tiers))
    assert rows(impact, "product_group", "company", "devices", "avg_price", "units", "price_status") == {
        ("A", "X", 2, 120.0, 3.0, "Above Premium Threshold"),
        ("A", "Y", 2, 45.0, 4.0, "Within All Thresholds"),
        ("B", "Y", 1, 50.0, 4.0, "Within All Thresholds"),
    }
    insights = P.threshold_insights(P.tier_statistics(P.tier_price_points(tiers)))
    assert rows(insights) == {("A", 4, 0.5, 1.0, 2), ("B", 1, 0.0, 1.0, 0)}


def test_monthly_totals(spark):
    at = dt.datetime(2025, 1, 3)
    entries = [
        (1, dt.date(2025, 1, 3), 100.0, 5.0, None, 0.0, 20.0, at),
        (2, dt.date(2025, 1, 30), None, 2.5, 40.0, 0.0, -5.0, at),
        (3, dt.date(2025, 2, 1), 1.0, 0.0, 0.0, 0.0, 0.0, at),
    ]
    totals = L.monthly_totals(spark.createDataFrame(entries, L.LEDGER_DDL))
    assert rows(totals, "month", "income", "food_drink", "fashion", "spending", "net") == {
        (dt.date(2025, 1, 1), 100.0, 7.5, 15.0, 62.5, 37.5), (dt.date(2025, 2, 1), 1.0, 0.0, 0.0, 0.0, 1.0)
    }


def test_price_percentiles(offers):
    assert rows(P.price_percentiles(offers, (50, 75))) == {
        ("A", "X", 50, 2, 120.0, 75.0),
        ("A", "X", 75, 2, 135.0, 105.0),
        ("A", "Y", 50, 2, 45.0, 75.0),
        ("A", "Y", 75, 2, 52.5, 105.0),
        ("B", "Y", 50, 1, 50.0, 50.0),
        ("B", "Y", 75, 1, 50.0, 50.0),
    }
