"""Physical plans keep the properties the analyses rely on at scale."""

import contextlib
import io
import os

from outlay import jobs
from outlay.plans import procurement as P
from outlay.sources.datasets import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans(text: str) -> list[str]:
    """The detail blocks of every Parquet scan in a formatted plan."""
    return [block for block in text.split("\n\n") if "Scan parquet" in block and "ReadSchema" in block]


def test_focus_group_filter_reaches_the_scan(spark, data_root):
    proposals = read_table(spark, os.path.join(data_root, "sf0.001"), "proposals")
    text = plan_text(P.feature_tiers(proposals, group=P.FOCUS_GROUP))
    (scan,) = scans(text)
    assert "EqualTo(product_group,CRT-P)" in scan and "IsNotNull(offer_price)" in scan
    assert "device_name" not in scan.split("ReadSchema")[1]


def test_ledger_range_pushes_dates_and_prunes(spark, data_root):
    text = plan_text(jobs.ledger_range(spark, os.path.join(data_root, "sf0.001")))
    (scan,) = scans(text)
    assert "GreaterThanOrEqual(date" in scan and "LessThanOrEqual(date" in scan
    assert "recorded_at" not in scan.split("ReadSchema")[1]


def test_vendor_summary_aggregates_before_the_shuffle(spark, data_root):
    text = plan_text(jobs.vendor_scorecard(spark, os.path.join(data_root, "sf0.001")))
    (scan,) = scans(text)
    read = scan.split("ReadSchema")[1]
    assert "device_name" not in read and "product_code" not in read
    assert text.count("HashAggregate") >= 2  # partial and final
    assert "partial_sum" in text and "partial_count" in text


def test_shortlist_limits_each_group_before_the_shuffle(spark, data_root):
    text = plan_text(jobs.negotiation_shortlist(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("WindowGroupLimit") >= 2  # partial before, final after the exchange
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_no_python_in_the_aggregation_plans(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    for name in ("vendor_recommendation", "revenue_matrix", "spending_by_category", "offer_round_history"):
        text = plan_text(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_export_lines_are_not_shuffled(spark, data_root):
    # Only the header lines are: one row per file, broadcast to the lines as they are read.
    text = plan_text(jobs.ledger_csv_typed_scan(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("Arguments: hashpartitioning(") == 1
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_thresholds_join_leaves_the_offers_in_place(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        text = plan_text(jobs.device_threshold_status(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


# Settings under which adaptive execution treats a partition of a few
# kilobytes as skewed, so hot-key handling shows on small test tables.
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_copy_group_is_split_across_tasks(spark):
    # A third of the rows are copies of one row (with a missing value); with
    # skew thresholds lowered to this size, adaptive execution must split that
    # group's partition of the join back to the copy groups, and every copy
    # must still come out once.
    from pyspark.sql import functions as F

    from outlay.operators.tables import repeated_rows

    with skew_settings(spark):
        n = 6000
        hot = F.col("id") % 3 == 0
        df = spark.range(n).select(
            F.col("id").alias("rid"),
            F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 1000).cast("string"))).alias("a"),
            F.when(hot, F.lit(None)).otherwise(F.lit(1)).cast("int").alias("b"),
        )
        out = repeated_rows(df, "rid")
        got = sorted((r.rid, r.first_rid, r.copies) for r in out.collect())
        plan = out._jdf.queryExecution().executedPlan().toString()

    groups = {}
    for i in range(n):
        key = ("hot", None) if i % 3 == 0 else (f"k{i % 1000}", 1)
        groups.setdefault(key, []).append(i)
    expected = sorted((i, ids[0], len(ids)) for ids in groups.values() if len(ids) > 1 for i in ids[1:])
    assert got == expected
    assert "SortMergeJoin(skew=true)" in plan


def test_hot_product_group_threshold_lookup_is_split(spark):
    # Made-up offers: a third in one product group, the rest spread over many.
    from pyspark.sql import functions as F

    n = 6000
    hot = F.col("id") % 3 == 0
    tiers = spark.range(n).select(
        F.col("id").alias("proposal_id"),
        F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("G"), (F.col("id") % 500).cast("string"))).alias(P.G),
        F.lit("Acme").alias("company"),
        (F.col("id") % 97).cast("double").alias("offer_price"),
        F.lit(1.0).alias("units"),
        F.lit(None).cast("double").alias("longevity_years"),
        F.lit("Basic").alias("tier"),
    )
    with skew_settings(spark):
        thresholds = P.tier_thresholds(tiers).checkpoint(eager=True)
        out = P.device_threshold_status(tiers, thresholds)
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    assert len(rows) == n and all(r.threshold is not None for r in rows)
    assert "SortMergeJoin(skew=true)" in plan
