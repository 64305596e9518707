"""Tables that jobs store on their way to a result."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from outlay.session import settled, stored, work_dir


def folders(spark, *jobs):
    root = Path(work_dir(spark).removeprefix("file:"))
    return [len(list((root / job).glob("*"))) for job in jobs]


def test_passing_tables_are_removed_and_results_stay(spark):
    earlier = stored(spark.range(3), "kept-before")

    def build():
        inner = settled(spark, lambda: stored(spark.range(10), "inner-step").filter("id > 4"), "inner-result")
        return stored(inner.unionByName(earlier), "outer-step").withColumn("twice", F.col("id") * 2)

    result = settled(spark, build, "outer-result")
    assert sorted(r.twice for r in result.collect()) == [0, 2, 4, 10, 12, 14, 16, 18]
    assert earlier.count() == 3
    assert folders(spark, "inner-step", "inner-result", "outer-step", "outer-result", "kept-before") == [0, 0, 0, 1, 1]


def test_passing_tables_are_removed_after_a_failure(spark):
    def build():
        stored(spark.range(10), "failing-step")
        raise ValueError("no result")

    with pytest.raises(ValueError):
        settled(spark, build, "failing-result")
    assert folders(spark, "failing-step", "failing-result") == [0, 0]
    stored(spark.range(1), "after-failure")
    assert folders(spark, "after-failure") == [1]
