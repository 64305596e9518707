"""Ledger queries and entry validation on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outlay.functions.dates import entry_date, iso_date_or_null
from outlay.plans import ledger as L
from outlay.sources import datasets

D = dt.date


@pytest.fixture
def ledger(spark):
    # Made-up ledger entries: zeros, missing amounts, a refund and a repeat.
    rows = [
        (1, D(2025, 6, 1), 0.0, 10.0, None, 0.0, 0.0),
        (2, D(2025, 6, 1), 0.0, 5.0, None, 0.0, -20.0),
        (3, D(2025, 6, 1), 0.0, 5.0, None, 0.0, -20.0),
        (4, D(2025, 7, 1), 100.0, None, 0.0, 0.0, 30.0),
        (5, D(2025, 7, 2), 0.0, 99.0, 0.0, 0.0, 0.0),
        (6, D(2025, 5, 31), 0.0, 1.0, 0.0, 0.0, 0.0),
    ]
    schema = "entry_id bigint, date date, income double, food_drink double, rent double, recreation double, fashion double"
    return spark.createDataFrame(rows, schema).withColumn("recorded_at", F.current_timestamp())


def test_range_is_inclusive_and_newest_first(ledger):
    rows = L.ledger_range(ledger, D(2025, 6, 1), D(2025, 7, 1)).collect()
    assert [r.entry_id for r in rows] == [4, 1, 2, 3]


def test_default_range_is_31_days_ending_today(ledger):
    rows = L.ledger_range(ledger, as_of=D(2025, 7, 1)).collect()
    assert [r.entry_id for r in rows] == [4, 1, 2, 3]


def test_category_drops_zero_and_missing_keeps_refunds(ledger):
    rows = L.ledger_category(ledger, "fashion", D(2025, 6, 1), D(2025, 7, 1)).collect()
    assert [(r.entry_id, r.amount) for r in rows] == [(4, 30.0), (2, -20.0), (3, -20.0)]
    with pytest.raises(ValueError):
        L.ledger_category(ledger, "Fashion", D(2025, 6, 1), D(2025, 7, 1))


def test_spending_keeps_zeros_and_splits_refunds(ledger):
    got = {(r.date, r.category): r for r in L.spending_by_category(ledger, D(2025, 6, 1), D(2025, 7, 1)).collect()}
    f = got[(D(2025, 6, 1), "Fashion")]
    assert (f.amount, f.positive, f.negative, f.entries) == (-40.0, 0.0, -40.0, 3)
    assert got[(D(2025, 7, 1), "Rent")].entries == 1  # a zero counts
    assert (D(2025, 6, 1), "Rent") not in got  # only missing amounts
    assert all(k[1] != "Income" for k in got)


def test_category_daily_totals(ledger):
    rows = L.category_daily_totals(ledger, "food_drink", D(2025, 6, 1), D(2025, 7, 1)).collect()
    assert [(r.date, r.amount, r.entries) for r in rows] == [(D(2025, 6, 1), 20.0, 3)]


def test_long_form_keeps_missing(ledger):
    rows = L.long_form(ledger).where("entry_id = 1").collect()
    assert {r.category: r.amount for r in rows} == {
        "Income": 0.0, "Food & Drink": 10.0, "Rent": None, "Recreation": 0.0, "Fashion": 0.0
    }


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-06-15", D(2025, 6, 15)),
        ("2025/6/5", D(2025, 6, 5)),
        ("2025-06-15x", D(2025, 6, 15)),
        ("2025-06-15 14:05", D(2025, 6, 15)),
        ("2025-6-5", D(2025, 6, 5)),
        ("2025-02-30", None),
        ("2025", None),
        (" 2025-06-15", None),
        ("2025-06/15", None),
        ("２０２５-06-15", None),
        ("", None),
        (None, None),
        ("junk", None),
    ],
)
def test_entry_date(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(entry_date("t")).first()[0] == expected


def test_iso_date_needs_whole_field(spark):
    got = spark.createDataFrame([("2025-06-15",), ("2025/06/15",), ("2025-06-15x",), ("n/a",)], "t string")
    assert [r[0] for r in got.select(iso_date_or_null("t")).collect()] == [D(2025, 6, 15), D(2025, 6, 15), None, None]


FORMS = "form_id bigint, submitted_at timestamp, date_text string, income double, food double, rent double, recreation double, fashion double"


def test_append_twice_appends_again(spark, tmp_path):
    # Made-up forms, one repeated and one with an impossible date.
    ts = dt.datetime(2025, 6, 2)
    forms = spark.createDataFrame(
        [(1, ts, "2025-06-01", None, 5.0, 0.0, 0.0, -3.0), (1, ts, "2025-06-01", None, 5.0, 0.0, 0.0, -3.0),
         (2, ts, "2025-02-30", 1.0, 0.0, 0.0, 0.0, 0.0)], FORMS)
    ledger, rejected = str(tmp_path / "ledger"), str(tmp_path / "rejected")
    first = L.append_entries(forms, ledger, rejected).collect()
    assert len(first) == 2 and first[0].food_drink == 5.0 and first[0].income is None and first[0].fashion == -3.0
    L.append_entries(forms, ledger, rejected).collect()
    assert spark.read.parquet(ledger).count() == 4
    assert spark.read.parquet(rejected).where("form_id = 2").count() == 2


def test_load_or_empty_and_seed(spark, tmp_path):
    missing = str(tmp_path / "none")
    empty = datasets.load_or_empty(spark, missing)
    assert empty.count() == 0 and empty.schema.simpleString().startswith("struct<entry_id:bigint,date:date")
    seeded = datasets.seed_if_absent(spark, missing).collect()
    assert len(seeded) == 1 and seeded[0].food_drink == 2.0 and seeded[0].rent is None
    again = datasets.seed_if_absent(spark, missing).collect()
    assert len(again) == 1  # an existing ledger is left untouched


def test_repeated_entries(spark):
    # Made-up entries: a form recorded twice with missing amounts, and a
    # near copy recorded at another time.
    at = dt.datetime(2025, 6, 1, 12, 0)
    rows = [
        (10, dt.date(2025, 6, 1), None, 5.0, None, None, 0.0, at),
        (11, dt.date(2025, 6, 1), None, 5.0, None, None, 0.0, at),
        (12, dt.date(2025, 6, 1), None, 5.0, None, None, 0.0, at + dt.timedelta(seconds=1)),
        (13, dt.date(2025, 6, 2), 1.0, 0.0, 0.0, 0.0, 0.0, at),
    ]
    df = spark.createDataFrame(rows, L.LEDGER_DDL)
    got = [(r.entry_id, r.first_entry_id, r.copies) for r in L.repeated_entries(df).collect()]
    assert got == [(11, 10, 2)]


def test_running_balance(spark):
    rows = [("2025-01-03", 10.0, 1.0, None, 2.0, -0.5), ("2025-01-01", None, 4.1, 0.2, None, None), ("2025-01-03", 0.3, None, None, None, None), ("2025-01-02", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "date string, income double, food_drink double, rent double, recreation double, fashion double")
    got = [tuple(r) for r in L.running_balance(df).orderBy("date").collect()]
    assert got == [("2025-01-01", 0.0, 4.3, -4.3, -4.3), ("2025-01-02", 0.0, 0.0, 0.0, -4.3), ("2025-01-03", 10.3, 2.5, 7.8, 3.5)]
