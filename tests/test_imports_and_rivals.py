"""Hand-worked cases: importing exported files, submissions with fields left out, rivals and spellings."""

import datetime as dt

from outlay.plans import ledger as L
from outlay.plans import procurement as P
from outlay.sources.ledger_csv import readable_entries

D1, D2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
HEADER = "date,Income,Food & Drink,Rent,Recreation,Fashion"


def test_import_adds_only_what_the_ledger_lacks(spark, tmp_path):
    # Made-up export lines, two of them unreadable on purpose.
    files = {
        "a.csv": [HEADER, "2025-06-01,1,0,NA,NA,0", "2025-06-01,1,0,NA,NA,0", "2025-06-02,5,0,0,0,0", "2025-06-02,12.5x,0,0,0,0\r", ""],
        "b.csv": [HEADER, "2025-06-01,1,0,,,0", "2025-02-30,1,0,0,0,0", "2025-06-02,7,0,0,0,0"],
    }
    lines = spark.createDataFrame(
        [(f, i, line) for f, all_lines in files.items() for i, line in enumerate(all_lines, 1)], "file_path string, line_number long, line string"
    )
    entries, rejected = readable_entries(lines)
    assert sorted(map(tuple, rejected.collect())) == [("a.csv", 5, "2025-06-02,12.5x,0,0,0,0\r"), ("b.csv", 3, "2025-02-30,1,0,0,0,0")]
    held = [(1, D1, 1.0, 0.0, None, None, 0.0, None), (2, D2, 5.0, 0.0, None, 0.0, 0.0, None)]
    ledger = spark.createDataFrame(held, L.LEDGER_DDL)
    added = L.import_entries(ledger, entries, str(tmp_path / "once"))
    assert sorted(map(tuple, added.collect()), key=str) == [
        (D1, 1.0, 0.0, None, None, 0.0), (D2, 5.0, 0.0, 0.0, 0.0, 0.0), (D2, 7.0, 0.0, 0.0, 0.0, 0.0)
    ]
    merged = spark.read.parquet(str(tmp_path / "once" / "ledger"))
    assert merged.count() == 5 and set(map(tuple, merged.where("entry_id is not null").collect())) == set(held)
    assert L.import_entries(merged, entries, str(tmp_path / "twice")).count() == 0


def test_left_out_fields_get_defaults(spark, tmp_path):
    at = dt.datetime(2025, 6, 2, 23, 30)
    rows = [(1, at, None, {"rent": 3.0, "income": None}), (2, at, "2025-06-01", {}), (3, at, "", {}), (4, at, "2025-02-30", {"rent": 1.0})]
    forms = spark.createDataFrame(rows, "form_id long, submitted_at timestamp_ntz, date_text string, amounts map<string,double>")
    paths = str(tmp_path / "ledger"), str(tmp_path / "rejected")
    expected = [(1, D2, None, 0.0, 3.0, 0.0, 0.0), (2, D1, 0.0, 0.0, 0.0, 0.0, 0.0)]
    for runs in (1, 2):
        assert sorted(map(tuple, L.append_partial_entries(forms, *paths).collect())) == expected
        assert spark.read.parquet(paths[0]).count() == 2 * runs
    assert {r.form_id for r in spark.read.parquet(paths[1]).collect()} == {3, 4}


PROPOSAL = (
    "proposal_id long, submitted_at timestamp_ntz, source_file string, sheet_row long, product_group string, company string, "
    "device_name string, product_code string, list_price double, offer_price double, units double, longevity_years double, "
    "warranty_years double, mri string, remote_monitoring string, registration_status string"
)


def proposal(i, company, price, units=2.0, years=5.0, warranty=1.0, mri="Y", group="G", name="n"):
    return (i, None, "f", i, group, company, name, None, 100.0, price, units, years, warranty, mri, "N", "Registered")


def test_cheapest_rival_that_is_at_least_as_good(spark):
    rows = [
        proposal(1, "A", 50.0),
        proposal(2, "A", 10.0),  # the same company
        proposal(3, "B", 20.0, years=None),  # shorter-lived
        proposal(4, "B", 30.0, mri="y"),  # lacks the feature
        proposal(5, "C", 40.0, years=6.0),
        proposal(6, None, 40.0),
        proposal(7, "C", 5.0, group=None),
        proposal(8, None, 4.0, group=None, units=None),
    ]
    found = {r.proposal_id: (r.alternative_id, r.alternative_company, r.saving) for r in P.cheaper_equivalents(spark.createDataFrame(rows, PROPOSAL)).collect()}
    assert found == {
        1: (5, "C", 20.0),
        2: (None, None, 0.0),
        3: (2, "A", 20.0),
        4: (2, "A", 40.0),
        5: (None, None, 0.0),
        6: (2, "A", 60.0),
        7: (8, None, 2.0),
        8: (None, None, 0.0),
    }
    assert P.cheaper_equivalents(spark.createDataFrame([], PROPOSAL)).count() == 0


def test_crosstab_keeps_companies_apart_that_differ_in_case(spark, tmp_path):
    rows = [proposal(1, "Acme", 1.0), proposal(2, "ACME", 1.0, units=None), proposal(3, None, 1.0, group="H", units=1.0)]
    P.write_revenue_crosstab(P.vendor_summary(spark.createDataFrame(rows, PROPOSAL)), str(tmp_path / "table"))
    table = spark.read.parquet(str(tmp_path / "table"))
    assert len(table.columns) == 5 and table.count() == 3
    assert set(map(tuple, P.crosstab_cells(table).collect())) == {
        ("G", False, "ACME", 0.0), ("G", False, "Acme", 200.0), ("G", False, None, None),
        ("H", False, "ACME", None), ("H", False, "Acme", None), ("H", False, None, 100.0),
        (None, True, "ACME", 0.0), (None, True, "Acme", 200.0), (None, True, None, 100.0),
    }
    P.write_revenue_crosstab(P.vendor_summary(spark.createDataFrame([], PROPOSAL)), str(tmp_path / "none"))
    assert P.crosstab_cells(spark.read.parquet(str(tmp_path / "none"))).count() == 0


def test_spellings_become_one_and_copies_are_counted(spark):
    rows = [
        proposal(1, "acme", 1.0, name=" Pacer \t"),
        proposal(2, "Acme ", 1.0, mri=" yes", name="PACER"),
        proposal(3, "Acme", 1.0, name="Pacer"),
        proposal(4, "N/A", 1.0, name=" - "),
    ]
    found = P.standardised_proposals(spark.createDataFrame(rows, PROPOSAL))
    assert [(r.proposal_id, r.sheet_row, r.company, r.device_name, r.mri, r.copies) for r in found.orderBy("proposal_id").collect()] == [
        (1, 1, "Acme", "Pacer", "Y", 3), (4, 4, None, None, "Y", 1)
    ]
    again = P.standardised_proposals(found.drop("copies"))
    assert sorted(again.drop("copies").collect(), key=str) == sorted(found.drop("copies").collect(), key=str)
