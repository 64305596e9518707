"""Small hand-built proposal tables covering ties, NULLs, absent vendors and odd flags."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outlay.functions.expressions import money_text, percent_text
from outlay.plans import procurement as P

COLS = (
    "proposal_id bigint, submitted_at timestamp, source_file string, sheet_row bigint, product_group string, "
    "company string, device_name string, product_code string, list_price double, offer_price double, units double, "
    "longevity_years double, warranty_years double, mri string, remote_monitoring string, registration_status string"
)
TS = dt.datetime(2020, 5, 1)


def prop(pid, group, company, lp=None, op=None, units=None, lon=None, war=None, mri=None, rm=None, status=None, name=None):
    return (pid, TS, "inbox/x/round_1.xlsx", pid, group, company, name or f"dev{pid}", f"C{pid}", lp, op, units, lon, war, mri, rm, status)


@pytest.fixture
def proposals(spark):
    # Made-up proposals: vendor names are the defaults compared by the analyses.
    a, b = P.VENDOR_A, P.VENDOR_B
    rows = [
        prop(1, "G1", a, 100.0, 90.0, 10.0, 8.0, 2.0, "Y", "Y", "Registered"),
        prop(2, "G1", a, 200.0, 250.0, None, 9.0, 3.0, "y", "N", "Registered"),
        prop(3, "G1", b, 150.0, 140.0, 5.0, None, None, " Y", "Y", "Pending Approval"),
        prop(4, "G1", "Other", 150.0, 140.0, 5.0, None, None, None, None, "Withdrawn"),
        prop(5, "G2", b, None, 10.0, 0.0, 5.0, 1.0, "N", "N", "registered"),
        prop(6, None, a, 50.0, None, None, None, None, "Y", None, None),
        prop(7, "G3", a, None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, COLS)


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_revenue_matrix_null_rules(proposals):
    m = {(r.product_group, r.is_total): r for r in P.revenue_matrix(P.vendor_summary(proposals)).collect()}
    assert m[("G1", False)].revenue_a == 1000.0  # row 2 has no units: adds nothing
    assert m[("G1", False)].revenue_b == 750.0
    assert m[("G2", False)].revenue_a is None  # no row of a
    assert m[("G2", False)].revenue_b == 0.0  # rows of b, none with revenue
    assert m[("G3", False)].revenue_a == 0.0
    assert m[(None, False)].revenue_a == 0.0  # NULL group is its own group
    total = m[(None, True)]
    assert total.revenue_a == 1000.0 and total.revenue_b == 750.0


def test_verdicts_and_absent_vendor(proposals):
    ce = as_dict(P.cost_effectiveness(P.vendor_summary(proposals)), "product_group")
    assert ce["G1"]["cheaper_by_price"] == P.VENDOR_B  # 150 vs 150: tie goes to b
    assert ce["G2"]["cheaper_by_price"] is None  # a absent
    assert ce["G1"]["total_units_a"] == 10.0
    bo = as_dict(P.better_offer(P.vendor_summary(proposals)), "product_group")
    assert bo["G1"]["better_price"] == P.VENDOR_B  # 170 vs 140


def test_scorecard_shares_are_exact_matches(proposals):
    sc = {(r.product_group, r.company): r for r in P.vendor_scorecard(P.vendor_summary(proposals)).collect()}
    g1a = sc[("G1", P.VENDOR_A)]
    assert g1a.mri_share == 0.5  # 'y' is not 'Y'
    assert g1a.registered_share == 1.0
    assert sc[("G1", P.VENDOR_B)].mri_share == 0.0  # ' Y' is not 'Y'
    assert sc[("G1", "Other")].mri_share is None


def test_rank_ties_and_missing_values(spark):
    sc = spark.createDataFrame(
        [("G", c, lp, 1.0, 1.0, None, 1.0, 1.0, 1.0, 1.0) for c, lp in [("d", 5.0), ("b", 5.0), ("a", 7.0), ("c", None), ("e", None)]],
        "product_group string, company string, avg_list_price double, avg_offer_price double, total_units double, "
        "avg_longevity double, avg_warranty double, mri_share double, remote_share double, registered_share double",
    )
    r = {row.company: row for row in P.vendor_ranking(sc).collect()}
    assert [r[c].rank_list_price for c in "bdace"] == [1, 1, 3, 4, 5]
    assert [r[c].rank_longevity for c in "abcde"] == [1, 2, 3, 4, 5]  # all missing: by company
    assert all(r[c].rank_units == 1 for c in "abcde")
    rec = P.vendor_recommendation(P.vendor_ranking(sc)).collect()
    best = min(x.combined_score for x in r.values())
    assert sorted(x.company for x in rec) == sorted(c for c, x in r.items() if x.combined_score == best)


def test_tiers_flags_must_be_exact(proposals):
    t = as_dict(P.feature_tiers(proposals), "proposal_id")
    assert t[1]["tier"] == "Premium"
    assert t[2]["tier"] == "Basic"  # 'y' and 'N'
    assert t[3]["tier"] == "Mid-Tier"  # ' Y' and 'Y'
    assert 6 not in t and 7 not in t  # no offer price


def test_price_summary_units_to_median_strict(spark, proposals):
    tiers = P.feature_tiers(proposals)
    s = as_dict(P.price_summary(tiers), "product_group")
    g1 = s["G1"]
    assert (g1["min_price"], g1["median_price"], g1["max_price"]) == (90.0, 140.0, 250.0)
    assert (g1["q1_price"], g1["q3_price"]) == (127.5, 167.5)  # 90, 140, 140, 250 interpolated
    assert g1["weighted_mean"] is None  # a missing unit count
    assert g1["units_to_median"] == 20.0  # 90, 140, 140 at or below 140
    assert s["G2"]["weighted_mean"] is None  # units sum is 0


def test_thresholds_coverage_and_savings(spark, proposals):
    tiers = P.feature_tiers(proposals)
    th = {(r.product_group, r.tier): r for r in P.tier_thresholds(tiers).collect()}
    assert th[("G1", "Basic")].threshold == 195.0  # median of 250 and 140
    assert th[("G2", "Basic")].coverage is None  # group units total 0
    assert th[("G1", "Premium")].threshold_text == "S$ 90.00"
    status = as_dict(P.device_threshold_status(tiers, P.tier_thresholds(tiers)), "proposal_id")
    assert status[2]["above"] is True and status[2]["savings"] is None  # above, units missing
    assert status[4]["above"] is False and status[4]["savings"] == 0.0
    sp = as_dict(P.savings_projection(P.tier_statistics(P.tier_price_points(tiers))), "product_group")
    assert sp["G1"]["savings_basic"] == 0.0 and sp["G2"]["savings_premium"] is None


def test_histogram_constant_group_and_counts(spark, proposals):
    tiers = P.feature_tiers(proposals)
    hist = P.price_distribution(tiers).collect()
    g2 = [h for h in hist if h.product_group == "G2"]
    assert len(g2) == 1 and g2[0].bin == 0 and g2[0].bin_lo == g2[0].bin_hi == 10.0 and g2[0].rows == 1
    g1 = sorted((h for h in hist if h.product_group == "G1"), key=lambda h: h.bin)
    assert len(g1) == 15 and sum(h.rows for h in g1) == 4
    assert g1[0].rows == 1 and g1[-1].rows == 1  # min in bin 0, max in bin 14


def test_shortlist_order_and_repartition(spark):
    rows = [prop(i, "G", "c1", 100.0, 50.0, u, mri="Y", rm="N", status="Registered") for i, u in [(1, 1.0), (2, 3.0), (3, 3.0), (4, 2.0)]]
    rows += [prop(5, "G", "c1", 100.0, 50.0, 9.0, mri=None, rm="Y", status="Registered")]  # NULL score
    rows += [prop(6, "G", None, 10.0, 5.0, None, mri="N", rm="N", status="In the Pipeline")]
    df = spark.createDataFrame(rows, COLS)
    pri = P.negotiation_priority(df)
    short = P.negotiation_shortlist(pri).collect()
    c1 = sorted((r.position, r.proposal_id) for r in short if r.company == "c1")
    assert c1 == [(1, 2), (2, 3), (3, 4)]
    again = P.negotiation_shortlist(P.negotiation_priority(df.repartition(5))).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, short), key=repr)
    none_company = [r for r in short if r.company is None]
    assert none_company[0].units == 0.0 and none_company[0].score == 0.0


def test_shortlist_text_precision_from_all_rows(spark):
    rows = [prop(1, "G", "c", 200.0, 150.5, 1.0, mri="N", rm="N", status="Registered")]
    rows += [prop(i, "G", "c", 2000.0, 1234.0, 10.0, mri="N", rm="N", status="Registered") for i in range(2, 6)]
    df = spark.createDataFrame(rows, COLS)
    text = {r.proposal_id: r.offer_text for r in P.negotiation_shortlist_text(P.negotiation_priority(df)).collect()}
    assert text[2] == "S$ 1,234.00"  # a cut row has cents, so cents show
    big = spark.createDataFrame(rows + [prop(9, "G", "d", 2e5, 150000.0, 0.0, mri="N", rm="N", status="Registered")], COLS)
    text = {r.proposal_id: r.offer_text for r in P.negotiation_shortlist_text(P.negotiation_priority(big)).collect()}
    assert text[2] == "S$ 1,234" and text[9] == "S$ 150,000"


@pytest.mark.parametrize(
    "value,expected",
    [(1234.5, "S$ 1,234.50"), (-12.0, "-S$ 12.00"), (0.0, "S$ 0.00"), (0.125, "S$ 0.12"), (-0.001, "S$ 0.00"),
     (1234567.891, "S$ 1,234,567.89"), (None, None)],
)
def test_money_text(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(money_text("x")).first()[0]
    assert got == expected


def test_percent_text(spark):
    rows = spark.createDataFrame([(0.35349,), (1.0,), (None,)], "x double").select(percent_text("x")).collect()
    assert [r[0] for r in rows] == ["35.3%", "100.0%", None]


def test_offer_round_history(spark):
    # Made-up resubmissions: rounds out of order, a file without a round number,
    # a round with no priced offer and a round whose mean offer is zero.
    def row(pid, path, group, company, op):
        return (pid, TS, path, pid, group, company, f"dev{pid}", f"C{pid}", None, op, None, None, None, None, None, None)

    rows = [
        row(1, "inbox/v/round_2.xlsx", "G1", "V", 80.0),
        row(2, "inbox/v/round_1.xlsx", "G1", "V", 100.0),
        row(3, "inbox/v/round_1.xlsx", "G1", "V", 120.0),
        row(4, "inbox/v/round_10.xlsx", "G1", "V", 90.0),
        row(5, "inbox/v/late.xlsx", "G1", "V", 70.0),
        row(6, "inbox/v/round_1.xlsx", "G2", "V", None),
        row(7, "inbox/v/round_2.xlsx", "G2", "V", 50.0),
        row(8, "inbox/w/round_1.xlsx", "G1", "W", 0.0),
        row(9, "inbox/w/round_2.xlsx", "G1", "W", 5.0),
        row(10, "inbox/w/round_2.xlsx", None, "W", 5.0),
    ]
    df = spark.createDataFrame(rows, COLS)
    got = {(r.product_group, r.company, r["round"]): r for r in P.offer_round_history(df).collect()}
    assert len(got) == 9
    first = got[("G1", "V", 1)]
    assert (first.rows, first.offers, first.avg_offer_price, first.previous_round) == (2, 2, 110.0, None)
    second = got[("G1", "V", 2)]
    assert (second.previous_round, second.previous_avg_offer_price, second.change) == (1, 110.0, -30.0)
    assert second.change_share == pytest.approx(-30.0 / 110.0)
    tenth = got[("G1", "V", 10)]  # numeric, not text, order of rounds
    assert (tenth.previous_round, tenth.change) == (2, 10.0)
    unnumbered = got[("G1", "V", None)]
    assert (unnumbered.offers, unnumbered.previous_round, unnumbered.change) == (1, None, None)
    unpriced = got[("G2", "V", 1)]
    assert (unpriced.rows, unpriced.offers, unpriced.avg_offer_price) == (1, 0, None)
    assert got[("G2", "V", 2)].previous_round == 1 and got[("G2", "V", 2)].change is None
    from_zero = got[("G1", "W", 2)]
    assert (from_zero.change, from_zero.change_share) == (5.0, None)
    assert got[(None, "W", 2)].previous_round is None


def _rank_window_holds(values, fraction, got, accuracy=10000):
    """``got`` is a listed value whose rank is within the sketch's error of the wanted position."""
    ordered = sorted(values)
    n = len(ordered)
    slack = 1 + n / accuracy
    target = fraction * (n - 1)
    return any(v == got and abs(k - target) <= slack for k, v in enumerate(ordered))


def test_approx_summary_and_thresholds_against_exact(spark, data_root):
    import os

    from outlay import jobs

    root = os.path.join(data_root, "odd")
    tiers = jobs.feature_tiers(spark, root)
    prices = {}
    for r in tiers.select("product_group", "tier", "offer_price").collect():
        prices.setdefault((r.product_group, None), []).append(r.offer_price)
        prices.setdefault((r.product_group, r.tier), []).append(r.offer_price)

    exact = as_dict(jobs.price_summary(spark, root), "product_group")
    approx = as_dict(jobs.price_summary_approx(spark, root), "product_group")
    assert exact.keys() == approx.keys()
    for g, a in approx.items():
        for c in ("min_price", "max_price", "mean_price", "weighted_mean"):
            assert a[c] == exact[g][c]
        for c, f in (("q1_price", 0.25), ("median_price", 0.5), ("q3_price", 0.75)):
            rounded = {round(v, 2) for v in prices[(g, None)]}
            assert a[c] in rounded and _rank_window_holds([round(v, 2) for v in prices[(g, None)]], f, a[c])

    key = ("product_group", "tier")
    exact_t = {tuple(r[k] for k in key): r for r in jobs.tier_thresholds(spark, root).collect()}
    approx_t = {tuple(r[k] for k in key): r for r in jobs.tier_thresholds_approx(spark, root).collect()}
    assert exact_t.keys() == approx_t.keys()
    for k, a in approx_t.items():
        assert (a.devices, a.units, a.coverage) == (exact_t[k].devices, exact_t[k].units, exact_t[k].coverage)
        assert _rank_window_holds(prices[k], 0.5, a.threshold)


def test_report_titles_keep_rows(spark, data_root):
    import os

    from compare import mismatch

    from outlay import jobs
    from outlay.operators.tables import title_name

    root = os.path.join(data_root, "sf0.001")
    plain = jobs.company_impact(spark, root)
    titled = jobs.report_column_titles(spark, root)
    assert titled.columns == [title_name(c) for c in plain.columns]
    assert "Avg Price Text" in titled.columns and "Product Group" in titled.columns
    assert mismatch([tuple(r) for r in titled.collect()], [tuple(r) for r in plain.collect()], rel=0.0) is None


def test_repeated_proposals(spark):
    # Made-up rows: a three-copy group at different sheet rows, copies whose
    # missing values match, and near copies that differ in one price.
    def row(pid, sheet_row, company, op, units=None):
        return (pid, TS, "inbox/v/round_1.xlsx", sheet_row, "G1", company, "dev", "C1", 100.0, op, units, None, None, None, None, None)

    rows = [
        row(5, 1, "A", 90.0, 2.0),
        row(2, 7, "A", 90.0, 2.0),
        row(9, 3, "A", 90.0, 2.0),
        row(3, 1, None, None),
        row(4, 2, None, None),
        row(6, 1, "B", 80.0),
        row(7, 2, "B", 80.5),
    ]
    got = {r.proposal_id: (r.first_proposal_id, r.copies) for r in P.repeated_proposals(spark.createDataFrame(rows, COLS)).collect()}
    assert got == {5: (2, 3), 9: (2, 3), 4: (3, 2)}


def test_company_savings_against_row_by_row(spark):
    # Made-up offers: one hot vendor, repeated prices, missing units, a NULL
    # group and a group whose offers all sit at the threshold.
    rows = [prop(i, "G1", "Hot", 100.0, 50.0 + i % 7, 2.0 if i % 5 else None, mri="Y") for i in range(1, 60)]
    rows += [
        prop(60, "G1", "Small", 100.0, 80.0, 3.0, mri="Y"),
        prop(61, "G1", "Small", 100.0, 20.0, 3.0, mri="Y", rm="Y"),
        prop(62, "G1", "Small", 100.0, 40.0, 1.0, mri="Y", rm="Y"),
        prop(63, None, "Hot", 100.0, 30.0, 1.0),
        prop(64, None, "Small", 100.0, 10.0, 1.0),
        prop(65, "G2", "Hot", 100.0, 5.0, 1.0),
        prop(66, "G2", "Small", 100.0, 5.0, 4.0),
    ]
    tiers = P.feature_tiers(spark.createDataFrame(rows, COLS))
    got = {(r.product_group, r.company): r for r in P.company_savings(tiers, P.tier_thresholds(tiers)).collect()}

    # Brute force: medians per (group, tier) and per-row savings in Python.
    offers = [(r[4], r[5], r[9], r[10], P.TIERS[(r[13] == "Y") + (r[14] == "Y")]) for r in rows]
    def median(values):
        v = sorted(values)
        mid = (len(v) - 1) / 2
        return (v[int(mid)] + v[-int(mid) - 1]) / 2
    thresholds = {}
    for g, _, price, _, tier in offers:
        thresholds.setdefault((g, tier), []).append(price)
    thresholds = {k: median(v) for k, v in thresholds.items()}
    expected = {}
    for g, company, price, units, tier in offers:
        t = thresholds[(g, tier)]
        devices, affected, saving = expected.get((g, company), (0, 0, 0.0))
        above = price > t
        expected[(g, company)] = (devices + 1, affected + above, saving + ((price - t) * units if above and units is not None else 0.0))
    assert set(got) == set(expected)
    for key, (devices, affected, saving) in expected.items():
        r = got[key]
        assert (r.devices, r.affected) == (devices, affected)
        assert r.savings == pytest.approx(saving, rel=1e-12, abs=1e-9)
        group_total = sum(s for (g, _), (_, _, s) in expected.items() if g == key[0])
        if group_total == 0:
            assert r.savings_share is None
        else:
            assert r.savings_share == pytest.approx(saving / group_total, rel=1e-12)
