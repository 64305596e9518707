"""Column mapping by list, exclusion, prefix and type."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from outlay.functions.expressions import half_even
from outlay.operators.tables import equal_width_histogram, map_columns


def test_map_columns_selectors(spark):
    df = spark.createDataFrame([("g", 1.5, None, "x", 2)], "grp string, avg_a double, avg_b double, note string, n bigint")

    def neg(c):
        return -c

    assert map_columns(df, neg, exclude=["grp", "note"]).first() == ("g", -1.5, None, "x", -2)
    assert map_columns(df, neg, prefix="avg_").first() == ("g", -1.5, None, "x", 2)
    assert map_columns(df, neg, types=(DoubleType,)).first() == ("g", -1.5, None, "x", 2)
    assert map_columns(df, F.upper, types=(StringType,)).first() == ("G", 1.5, None, "X", 2)
    assert map_columns(df, neg, columns=["n"]).columns == df.columns
    # Nothing chosen leaves the table unchanged.
    assert map_columns(df, neg, prefix="zzz") is df


def test_exact_quantiles_equal_percentile(spark):
    import random

    from outlay.operators.tables import exact_quantiles

    # Made-up weighted values: a NULL group, a one-value group, a constant
    # group, negative values, repeated values and a hot group.
    rnd = random.Random(7)
    rows = [(None, 5.0, 2), ("one", 3.25, 1), ("flat", 2.0, 3), ("flat", 2.0, 4)]
    rows += [("neg", rnd.choice([-1e6, -3.5, -3.5, 0.0, 2.25, 1e9]), rnd.randint(1, 3)) for _ in range(40)]
    rows += [("hot", round(rnd.uniform(0, 5000), 2), rnd.randint(1, 5)) for _ in range(3000)]
    rows += [("hot", None, 9), ("hot", 1.0, 0)]
    # Small groups where neighbouring fractions want the same ranks.
    rows += [("tiny", 90.0, 1), ("tiny", 140.0, 2), ("tiny", 250.0, 1), ("pair", 1.0, 1), ("pair", 2.0, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w bigint")
    fractions = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    usable = df.where(F.col("v").isNotNull() & (F.col("w") > 0))
    expected = {
        r.g: r.q for r in usable.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, fractions)), F.col("w")).alias("q")).collect()
    }
    for partitions in (None, 1, 3, 40):
        out = exact_quantiles(df, ["g"], "v", "w", fractions, partitions)
        got = {r.g: r.quantiles for r in out.collect()}
        assert got.keys() == expected.keys()
        for g, q in expected.items():
            assert got[g] == pytest.approx(q, rel=1e-12, abs=1e-9), (partitions, g)


def test_histogram_edge_belongs_to_the_lower_bin(spark):
    rows = [("g", 0.01), ("g", 0.15), ("g", 0.075)]  # width 0.01: 0.075 is the edge between bins 6 and 7
    df = spark.createDataFrame([(g, v, 1) for g, v in rows], "g string, v double, n bigint")
    found = {r.bin for r in equal_width_histogram(df, ["g"], "v", "n", 15).collect() if r.rows}
    assert found == {0, 6, 14}


def test_half_cents_round_to_even(spark):
    values = [591.565, 8357.665, 2.675, 2.665, -0.005, 1.005, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(half_even("v")).collect()] == [591.56, 8357.66, 2.68, 2.66, 0.0, 1.0, None]
