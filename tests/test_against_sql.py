"""Every analysis with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from compare import duck, mismatch
from outlay import jobs
from outlay.plans import result_sql

NAMES = sorted(result_sql.all_statements())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, data_root, scale, name):
    root = os.path.join(data_root, scale)
    got = getattr(jobs, name)(spark, root).collect()
    expected = duck(root).execute(result_sql.statement(name)).fetchall()
    assert mismatch(got, expected) is None


MEDIAN_BASED = [
    "price_summary",
    "tier_thresholds",
    "device_threshold_status",
    "savings_projection",
    "price_distribution",
    "company_impact",
    "threshold_insights",
    "company_savings",
]
