"""The procurement report writes ten datasets holding the rows of the standalone analyses."""

import os

from pyspark.sql import functions as F

from outlay import jobs
from outlay.plans import procurement as P
from outlay.plans.report import procurement_report
from outlay.sources.datasets import read_table


def test_report_tables_match_analyses(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    proposals = read_table(spark, root, "proposals")
    out = str(tmp_path / "report")
    counts = {r.table_name: r.rows for r in procurement_report(proposals, out).collect()}
    focus = F.col("product_group") == P.FOCUS_GROUP
    expected = {
        "product_groups": jobs.product_catalog(spark, root).count(),
        "revenue_matrix": jobs.revenue_matrix(spark, root).count(),
        "cost_effectiveness": jobs.cost_effectiveness(spark, root).count(),
        "price_gap": jobs.price_gap(spark, root).count(),
        "better_offer": jobs.better_offer(spark, root).count(),
        "vendor_recommendation": jobs.vendor_recommendation(spark, root).count(),
        "company_impact": jobs.company_impact(spark, root).where(focus).count(),
        "price_summary": jobs.price_summary(spark, root).where(focus).count(),
        "tier_thresholds": jobs.tier_thresholds(spark, root).where(focus).count(),
        "negotiation_shortlist": jobs.negotiation_shortlist(spark, root).count(),
    }
    assert counts == expected
    written = spark.read.parquet(f"{out}/tier_thresholds").orderBy("tier").collect()
    direct = jobs.tier_thresholds(spark, root).where(focus).orderBy("tier").collect()
    assert written == direct
    money = spark.read.parquet(f"{out}/cost_effectiveness").select("avg_list_price_a").dropna().first()
    assert money is None or money[0].startswith(("S$ ", "-S$ "))
    # Rerunning replaces the datasets rather than adding to them.
    again = {r.table_name: r.rows for r in procurement_report(proposals, out).collect()}
    assert again == counts


def test_failed_table_write_is_raised(spark, tmp_path):
    import pytest

    from outlay.sources.datasets import write_named_tables

    good = spark.range(3)
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("bad row"))).alias("x"))
    with pytest.raises(Exception, match="bad row"):
        write_named_tables({"good": good, "bad": bad}, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "good")).count() == 3
