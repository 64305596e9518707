"""Runnable jobs: each reads the tables under a root folder and returns one result.

Every function takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` and returns a lazy DataFrame over the whole tables.  Jobs
that write (appends, exports, reports, streams) write below the session's
``spark.checkpoint.dir`` in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.tables import title_names
from outlay.plans import ledger as L
from outlay.plans import price_models, vendor_standing
from outlay.plans import procurement as P
from outlay.plans.report import procurement_report as _procurement_report
from outlay.session import job_dir, run_dir
from outlay.sources import datasets, ledger_csv
from outlay.streaming import ledger_streams

# Default ledger window of the reports: June 2025, both ends included.
START = dt.date(2025, 6, 1)
END = dt.date(2025, 7, 1)


def _p(spark: SparkSession, root: str) -> DataFrame:
    return datasets.read_table(spark, root, "proposals")


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return P.vendor_summary(_p(spark, root))


def _tiers(spark: SparkSession, root: str) -> DataFrame:
    return P.feature_tiers(_p(spark, root))


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return datasets.read_table(spark, root, "ledger")


# ---------------------------------------------------------------- procurement


def product_catalog(spark, root):
    return P.product_catalog(_summary(spark, root))


def device_catalog(spark, root):
    return P.device_catalog(_p(spark, root))


def price_percentiles(spark, root):
    return P.price_percentiles(_p(spark, root))


def revenue_matrix(spark, root):
    return P.revenue_matrix(_summary(spark, root))


def revenue_matrix_text(spark, root):
    return P.revenue_matrix_text(_summary(spark, root))


def revenue_by_group_company(spark, root):
    return P.revenue_by_group_company(_summary(spark, root))


def cost_effectiveness(spark, root):
    return P.cost_effectiveness(_summary(spark, root))


def cost_effectiveness_text(spark, root):
    return P.cost_effectiveness_text(_summary(spark, root))


def price_gap(spark, root):
    return P.price_gap(_summary(spark, root))


def price_gap_text(spark, root):
    return P.price_gap_text(_summary(spark, root))


def price_gap_preview(spark, root):
    return P.price_gap_preview(_summary(spark, root))


def better_offer(spark, root):
    return P.better_offer(_summary(spark, root))


def better_offer_text(spark, root):
    return P.better_offer_text(_summary(spark, root))


def vendor_scorecard(spark, root):
    return P.vendor_scorecard(_summary(spark, root))


def vendor_ranking(spark, root):
    ranked = P.vendor_ranking(P.vendor_scorecard(_summary(spark, root)))
    return ranked.select("product_group", "company", *[r for _, r, _ in P.SCORE_MEASURES], "combined_score")


def vendor_recommendation(spark, root):
    return P.vendor_recommendation(P.vendor_ranking(P.vendor_scorecard(_summary(spark, root))))


def feature_tiers(spark, root):
    return _tiers(spark, root)


def price_summary(spark, root):
    return P.price_summary(_tiers(spark, root))


def price_summary_approx(spark, root):
    return P.price_summary(_tiers(spark, root), exact=False)


def tier_thresholds(spark, root):
    return P.tier_thresholds(_tiers(spark, root))


def tier_thresholds_approx(spark, root):
    return P.tier_thresholds(_tiers(spark, root), exact=False)


def device_threshold_status(spark, root):
    t = _tiers(spark, root)
    return P.device_threshold_status(t, P.tier_medians(t))


def savings_projection(spark, root):
    return P.savings_projection(P.tier_statistics(P.tier_price_points(_tiers(spark, root))))


def company_savings(spark, root):
    t = _tiers(spark, root)
    return P.company_savings(t, P.tier_medians(t))


def price_distribution(spark, root):
    return P.price_distribution(_tiers(spark, root))


def price_longevity_trend(spark, root):
    return P.price_longevity_trend(_tiers(spark, root))


def company_impact(spark, root):
    t = _tiers(spark, root)
    return P.company_impact(t, P.tier_thresholds(t))


def threshold_insights(spark, root):
    return P.threshold_insights(P.tier_statistics(P.tier_price_points(_tiers(spark, root))))


def negotiation_priority(spark, root):
    return P.negotiation_priority(_p(spark, root))


def negotiation_shortlist(spark, root):
    return P.negotiation_shortlist(P.negotiation_priority(_p(spark, root)))


def negotiation_shortlist_text(spark, root):
    return P.negotiation_shortlist_text(P.negotiation_priority(_p(spark, root)))


def report_column_titles(spark, root):
    """The company-impact report with display titles as column names."""
    return title_names(company_impact(spark, root))


def procurement_report(spark, root):
    return _procurement_report(_p(spark, root), job_dir(spark, "procurement_report", root))


def cheaper_equivalents(spark, root):
    return P.cheaper_equivalents(_p(spark, root))


def revenue_crosstab(spark, root):
    """Write the revenue table of all companies and return its cells."""
    path = f"{job_dir(spark, 'revenue_crosstab', root)}/table"
    P.write_revenue_crosstab(_summary(spark, root), path)
    return P.crosstab_cells(spark.read.parquet(path))


def standardised_proposals(spark, root):
    return P.standardised_proposals(_p(spark, root))


def vendor_dominance(spark, root):
    return vendor_standing.vendor_dominance(P.vendor_scorecard(_summary(spark, root)))


def recommendation_confidence(spark, root):
    return vendor_standing.recommendation_confidence(_p(spark, root), _summary(spark, root))


def expected_prices(spark, root):
    return price_models.expected_prices(_p(spark, root))


def natural_price_tiers(spark, root):
    return price_models.natural_price_tiers(_p(spark, root))


def offer_history(spark, root):
    """Add this folder's proposals to its stored price history and return the history."""
    return price_models.update_offer_history(_p(spark, root), job_dir(spark, "offer_history", root))


# ---------------------------------------------------------------- ledger


def ledger_range(spark, root):
    return L.ledger_range(_ledger(spark, root), START, END)


def ledger_category(spark, root):
    return L.ledger_category(_ledger(spark, root), "food_drink", START, END)


def ledger_running_balance(spark, root):
    return L.running_balance(_ledger(spark, root))


def spending_by_category(spark, root):
    return L.spending_by_category(_ledger(spark, root), START, END)


def category_daily_totals(spark, root):
    return L.category_daily_totals(_ledger(spark, root), "income", START, END)


def ledger_long_form(spark, root):
    return L.long_form(_ledger(spark, root))


def entry_date_validation(spark, root):
    return L.entry_date_validation(datasets.read_table(spark, root, "entry_forms"))


def ledger_append(spark, root):
    """Append the submitted forms to this folder's ledger dataset and return the appended rows."""
    run = job_dir(spark, "ledger_append", root)
    forms = datasets.read_table(spark, root, "entry_forms")
    return L.append_entries(forms, f"{run}/ledger", f"{run}/rejected")


def ledger_import_exports(spark, root):
    """Merge the exported files into the ledger, set unreadable lines aside and return the added entries."""
    folder = job_dir(spark, "ledger_import_exports", root)
    entries, rejected = ledger_csv.readable_entries(datasets.read_table(spark, root, "ledger_exports"))
    rejected.write.mode("overwrite").parquet(f"{folder}/rejected")
    return L.import_entries(_ledger(spark, root), entries, folder)


def ledger_load_or_empty(spark, root):
    return datasets.load_or_empty(spark, f"{root}/ledger.parquet")


def ledger_seed_if_absent(spark, root):
    return datasets.seed_if_absent(spark, f"{root}/ledger.parquet").select("date", *L.AMOUNTS)


def ledger_csv_export(spark, root):
    """Export the ledger as CSV and read the files back."""
    out = f"{run_dir(spark, 'ledger_csv_export')}/csv"
    ledger_csv.write_ledger_csv(_ledger(spark, root), out)
    return ledger_csv.read_ledger_csv(spark, out).select("date", *L.AMOUNTS)


def header_name_cleaning(spark, root):
    return ledger_csv.header_names(datasets.read_table(spark, root, "ledger_exports"))


def ledger_csv_typed_scan(spark, root):
    return ledger_csv.parse_ledger_lines(datasets.read_table(spark, root, "ledger_exports"))


def ledger_csv_inferred_scan(spark, root):
    return ledger_csv.infer_ledger_lines(datasets.read_table(spark, root, "ledger_exports"))


def stream_append(spark, root):
    return ledger_streams.run_stream_append(spark, root, job_dir(spark, "stream_append", root))


def stream_refresh(spark, root):
    return ledger_streams.run_stream_refresh(spark, root, job_dir(spark, "stream_refresh", root))


def vendor_price_spread(spark, root):
    return P.vendor_price_spread(_p(spark, root))


def offer_round_history(spark, root):
    return P.offer_round_history(_p(spark, root))


def repeated_proposals(spark, root):
    return P.repeated_proposals(_p(spark, root))


def ledger_monthly_totals(spark, root):
    return L.monthly_totals(_ledger(spark, root))


def ledger_repeated_entries(spark, root):
    return L.repeated_entries(_ledger(spark, root))


def recurring_payments(spark, root):
    return L.recurring_payments(_ledger(spark, root))


def budget_alerts(spark, root):
    return ledger_streams.run_budget_alerts(spark, root, job_dir(spark, "budget_alerts", root))
