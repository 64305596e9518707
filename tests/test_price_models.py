"""Expected prices, natural tiers, recommendation confidence and price history on small made-up offers."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from outlay.plans import price_models, vendor_standing
from outlay.plans import procurement as P

OFFERS = (
    "proposal_id long, submitted_at timestamp_ntz, source_file string, product_group string, company string, product_code string, list_price double, offer_price double, "
    "units double, longevity_years double, warranty_years double, mri string, remote_monitoring string, registration_status string"
)
AT = dt.datetime(2021, 1, 1)


def offers(spark, rows):
    """Offers from dictionaries; other columns have one value throughout."""
    base = dict(submitted_at=AT, source_file="a", product_group="g", company="c", product_code="p", list_price=10.0, offer_price=10.0, units=1.0)
    base |= dict(longevity_years=8.0, warranty_years=5.0, mri="Y", remote_monitoring="N", registration_status="Registered")
    return spark.createDataFrame([base | {"proposal_id": i} | row for i, row in enumerate(rows)], OFFERS)


def test_expected_prices_have_the_least_absolute_differences(spark):
    draw = random.Random(4)
    rows = [
        dict(product_group=group, longevity_years=draw.choice([6.0, 8.0, 10.5]), warranty_years=draw.choice([2.0, 5.0]), mri=draw.choice(["Y", "N", None]), offer_price=0.0)
        for group in ("a", "b") for _ in range(150)
    ]
    for row in rows:
        row["offer_price"] = round(500 + 90 * row["longevity_years"] + 300 * (row["mri"] == "Y") + draw.gauss(0, 20) + 50_000 * (draw.random() < 0.1), 2)
    odd = [dict(warranty_years=None), dict(offer_price=None), dict(product_group=None, offer_price=3.0), dict(product_group=None, offer_price=3.0)]
    found = {r.proposal_id: r for r in price_models.expected_prices(offers(spark, rows + odd)).collect()}
    assert len(found) == 303 and found[300].expected_price is None and found[302].excess == pytest.approx(0, abs=0.02)
    for group in ("a", "b"):
        own = [(i, row) for i, row in enumerate(rows) if row["product_group"] == group]
        kinds = {}
        for i, row in own:
            kinds.setdefault((row["longevity_years"], row["warranty_years"], row["mri"] == "Y"), set()).add(round(found[i].expected_price, 6))
        assert all(len(prices) == 1 for prices in kinds.values())
        # A best plane runs through as many offers as it has weights, so the best of those planes is the least sum.
        X = np.array([[1, row["longevity_years"], row["warranty_years"], row["mri"] == "Y"] for _, row in own], float)
        y = np.array([row["offer_price"] for _, row in own])
        off, best = sum(abs(found[i].excess) for i, _ in own), np.inf
        plane = np.linalg.lstsq(X, [found[i].expected_price for i, _ in own], rcond=None)[0]
        near = np.argsort(np.abs(y - X @ plane))[:24]
        for four in itertools.combinations(near, 4):
            if abs(np.linalg.det(X[list(four)])) > 1e-9:
                best = min(best, np.abs(y - X @ np.linalg.solve(X[list(four)], y[list(four)])).sum())
        assert off <= best * 1.001 + 0.01 * len(own)


def test_offers_stay_in_place_while_prices_are_fitted(spark, monkeypatch):
    joined, join = [], price_models.null_safe_join
    monkeypatch.setattr(price_models, "null_safe_join", lambda *args: joined.append(join(*args)) or joined[-1])
    price_models.expected_prices(offers(spark, [dict(offer_price=float(p), longevity_years=float(p % 4)) for p in range(20)]))
    plans = [frame._jdf.queryExecution().executedPlan().toString() for frame in joined]
    # Only the fits are sent, and offers are neither shuffled nor sent.
    assert len(plans) > 2 and all("BuildRight" in plan and "SortMergeJoin" not in plan for plan in plans)


def test_natural_tiers_split_where_squares_are_least(spark, monkeypatch):
    draw = random.Random(5)
    groups = {"few": [5.0, 5.0, 7.0], "one": [3.0], None: [1.0, 2.0, 4.0], "many": [round(draw.lognormvariate(draw.choice([2, 5, 8]), 0.4), 2) for _ in range(70)]}
    table = offers(spark, [dict(product_group=g, offer_price=p, units=None if g == "one" else 2.0) for g, prices in groups.items() for p in prices] + [dict(offer_price=None)])

    def spread(part):
        return float(np.var(part) * len(part))

    for exact in (20_000, 0):
        monkeypatch.setattr(price_models, "EXACT_PRICES", exact)
        rows = price_models.natural_price_tiers(table).collect()
        for group, prices in groups.items():
            own = sorted((r for r in rows if r.product_group == group), key=lambda r: r.tier)
            steps = sorted(set(prices))
            assert [r.tier for r in own] == list(range(1, min(3, len(steps)) + 1))
            assert sum(r.offers for r in own) == len(prices) and sum(r.units for r in own) == (0 if group == "one" else 2 * len(prices))
            got = sum(spread([p for p in prices if r.lowest <= p <= r.highest]) for r in own)
            cuts = itertools.combinations(steps[1:], len(own) - 1)
            best = min(sum(spread([p for p in prices if a <= p < b]) for a, b in itertools.pairwise([0, *cut, 1e9])) for cut in cuts)
            assert got <= best * 1.001 + 1e-6
            assert all(r.mean == pytest.approx(np.mean([p for p in prices if r.lowest <= p <= r.highest])) for r in own)


def test_confidence_of_recommendations(spark):
    # In "even" two companies differ by chance only; in "sure" one is better throughout.
    rows = [dict(product_group="alone", company="only")]
    draw = random.Random(6)
    for i in range(400):
        rows.append(dict(product_group="even", company="ab"[i % 2], offer_price=round(draw.gauss(100, 10), 2)))
        rows.append(dict(product_group="sure", company="ab"[i % 2], offer_price=50.0 + 100 * (i % 2), longevity_years=9.0 - i % 2))
    table = offers(spark, rows)
    found = {(r.product_group, r.company): r for r in vendor_standing.recommendation_confidence(table, P.vendor_summary(table)).collect()}
    assert found["alone", "only"].confidence == found["sure", "a"].confidence == 1
    assert found["sure", "b"].confidence == 0 and not found["sure", "b"].recommended and found["sure", "a"].recommended
    even = [found["even", c].confidence for c in "ab"]
    assert sum(even) >= 1 and all(0.01 < c < 1 for c in even)


def test_resampled_copies_follow_a_poisson_distribution():
    copies = vendor_standing.poisson_copies(np.arange(2000), 100)
    assert abs(copies.mean() - 1) < 0.01 and abs(copies.var() - 1) < 0.02
    assert abs((copies == 0).mean() - np.exp(-1)) < 0.005
    assert np.abs(np.corrcoef(copies[:, :10].T) - np.eye(10)).max() < 0.1


def test_late_workbooks_take_their_place(spark, tmp_path):
    moments = [("x.xlsx", 1, 10.0), ("x.xlsx", 4, 10.0), ("late.xlsx", 2, 12.0), ("y.xlsx", 5, None), ("y.xlsx", 5, 9.0), ("late.xlsx", 6, 9.0)]
    rows = [dict(source_file=f, submitted_at=AT + dt.timedelta(days=d), offer_price=p) for f, d, p in moments] + [dict(company=None, source_file="y.xlsx")]
    table, steps = offers(spark, rows), {}
    for name, order in {"late last": ["x.xlsx", "y.xlsx", "late.xlsx", "x.xlsx"], "late first": ["late.xlsx", "y.xlsx", "x.xlsx"]}.items():
        for file in order:
            steps[name] = price_models.update_offer_history(table.where(table.source_file == file), str(tmp_path / name))
        got = [(r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1, r.offer_price, r.previous_price, r.proposal_id) for r in steps[name].orderBy("valid_from").collect()]
        assert got == [(1, 2, 10.0, None, 0), (2, 4, 12.0, 10.0, 2), (4, 5, 10.0, 12.0, 1), (5, None, 9.0, 10.0, 4)]
        assert [r.proposal_id for r in spark.read.parquet(f"{tmp_path / name}/without_item").collect()] == [6]
