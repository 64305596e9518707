"""CSV export parsing, header names, CSV round trip and report titles."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from outlay.operators.tables import clean_name, title_name, unique_names
from outlay.sources import datasets, ledger_csv

LINES = "file_path string, line_number bigint, line string"


def test_binds_by_header_and_nulls_bad_cells(spark):
    # Made-up export lines: reordered header, CR endings, quoting and junk cells.
    lines = [
        ("a.csv", 1, "Income,date,Food & Drink,Rent,Fashion,Recreation\r"),
        ("a.csv", 2, '"1,200.00",2025-06-04, 12.5 ,NA,,-3\r'),
        ("a.csv", 3, "12.5x,2025/06/05,0,1e3,0,0\r"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "0,2025-02-30,0,0,0,0"),
        ("b.csv", 1, "date,Income,Rent"),
        ("b.csv", 2, 'n/a, 7 ,"4"'),
    ]
    rows = ledger_csv.parse_ledger_lines(spark.createDataFrame(lines, LINES)).collect()
    got = {(r.file_path, r.line_number): r for r in rows}
    assert len(got) == 4  # the blank line is skipped
    r = got[("a.csv", 2)]
    assert (r.income, r.date, r.food_drink, r.rent, r.fashion, r.recreation) == (None, dt.date(2025, 6, 4), 12.5, None, None, -3.0)
    r = got[("a.csv", 3)]
    assert (r.income, r.date, r.rent) == (None, dt.date(2025, 6, 5), 1000.0)
    assert got[("a.csv", 5)].date is None
    r = got[("b.csv", 2)]
    assert (r.date, r.income, r.rent, r.food_drink) == (None, 7.0, 4.0, None)


def test_lines_bind_to_their_own_header(spark, tmp_path):
    # Made-up exports; the header of big.csv is stored twice and none.csv has none.
    lines = [("big.csv", 1, "date,Income,Rent"), ("big.csv", 1, "date,Income,Rent")] + [
        ("big.csv", n, f"2025-06-{1 + n % 28:02d},{n},{n % 7}") for n in range(2, 402)
    ] + [("small.csv", 1, "Rent,date"), ("small.csv", 2, "5,2025-06-01"), ("none.csv", 2, "2025-06-01,5")]
    rows = ledger_csv.parse_ledger_lines(spark.createDataFrame(lines, LINES)).collect()
    assert {r.line_number: r.income for r in rows if r.file_path == "big.csv"} == {n: float(n) for n in range(2, 402)}
    assert len(rows) == 402
    assert [(r.date, r.rent) for r in rows if r.file_path == "small.csv"] == [(dt.date(2025, 6, 1), 5.0)]
    assert [(r.date, r.income) for r in rows if r.file_path == "none.csv"] == [(None, None)]
    path = tmp_path / "exports"
    path.mkdir()
    (path / "a.csv").write_text("\n".join(line for f, n, line in lines[1:] if f == "big.csv") + "\n")
    got = sorted((r.line_number, r.income) for r in ledger_csv.read_ledger_csv(spark, str(path)).collect())
    assert got == [(n, float(n)) for n in range(2, 402)]


def test_long_and_quoted_lines(spark):
    # Made-up line with very many quoted cells, then one with spaces around its quotes.
    wide = ",".join(['"a, ""b"""'] * 5000)
    rows = spark.createDataFrame([(wide,), (' "x, y" , z,,"q"',), ("",)], "line string").select(ledger_csv.csv_fields(F.col("line"))).collect()
    assert rows[0][0] == ['a, "b"'] * 5000
    assert rows[1][0] == ["x, y", "z", "", "q"]
    assert rows[2][0] == [""]


def test_export_dates_need_two_digits(spark):
    lines = [("a.csv", 1, "date,Income"), ("a.csv", 2, "2025-6-5,1"), ("a.csv", 3, "2025/06/05,99999999999999999999")]
    frame = spark.createDataFrame(lines, LINES)
    assert [r.date for r in ledger_csv.parse_ledger_lines(frame).orderBy("line_number").collect()] == [None, dt.date(2025, 6, 5)]
    assert dict(ledger_csv.infer_ledger_lines(frame).dtypes)["income"] == "double"


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_files_and_folders(spark, data_root, tmp_path, parts):
    import shutil

    from outlay.streaming import ledger_streams

    forms = spark.read.parquet(f"{data_root}/sf0.001/entry_forms.parquet")
    if parts > 1:
        forms.repartition(parts).write.parquet(f"{tmp_path}/entry_forms.parquet")
    else:
        shutil.copy(f"{data_root}/sf0.001/entry_forms.parquet", tmp_path)
    first = ledger_streams.run_stream_append(spark, str(tmp_path), f"{tmp_path}/out").count()
    assert first > 0
    assert ledger_streams.run_stream_append(spark, str(tmp_path), f"{tmp_path}/out").count() == first


def test_recorded_times_keep_their_clock(spark, tmp_path):
    ledger = datasets.seed_if_absent(spark, f"{tmp_path}/none.parquet")
    assert dict(ledger.dtypes)["recorded_at"] == "timestamp_ntz"


def test_inferred_types(spark):
    lines = [("a.csv", 1, "date,Income,Food & Drink,Rent,Recreation,Fashion"), ("a.csv", 2, "2025-01-01,1,2.5,x,NA,"),
             ("a.csv", 3, "2025-01-02,3,4,5,NA,")]
    df = ledger_csv.infer_ledger_lines(spark.createDataFrame(lines, LINES))
    types = dict(df.dtypes)
    assert (types["income"], types["food_drink"], types["rent"], types["recreation"]) == ("bigint", "double", "string", "string")


def test_inferred_types_follow_the_bound_column(spark):
    # Made-up export: 'Income' named twice (the first field binds), a short
    # line, quoted cells and a file whose Rent column holds text.
    lines = [
        ("a.csv", 1, "date,Income,Income,Rent"),
        ("a.csv", 2, '2025-01-01,1,oops,"2"'),
        ("a.csv", 3, "2025-01-02,2"),
        ("b.csv", 1, "Rent,date,Fashion"),
        ("b.csv", 2, "3.5,2025-01-03,NA"),
        ("c.csv", 1, "Rent,date"),
        ("c.csv", 2, "n/a,2025-01-04"),
    ]
    df = spark.createDataFrame(lines, LINES)
    types = dict(ledger_csv.infer_ledger_lines(df).dtypes)
    assert (types["income"], types["rent"], types["fashion"]) == ("bigint", "string", "string")
    types = dict(ledger_csv.infer_ledger_lines(df.where("file_path != 'c.csv'")).dtypes)
    assert types["rent"] == "double"


def test_numbered_header_names_stay_unique(spark):
    lines = [("a.csv", 1, "Rent,Rent,rent_2\r"), ("a.csv", 2, "1,2,3"), ("b.csv", 1, "Rent")]
    rows = ledger_csv.header_names(spark.createDataFrame(lines, LINES)).orderBy("file_path", "position").collect()
    assert [r.clean_name for r in rows] == ["rent", "rent_2", "rent_2_2", "rent"]


def test_header_names(spark):
    lines = [("a.csv", 1, "Food & Drink,Crème brûlée,food drink,2nd,,Rent\r"), ("a.csv", 2, "1,2,3,4,5,6")]
    got = [r.clean_name for r in ledger_csv.header_names(spark.createDataFrame(lines, LINES)).orderBy("position").collect()]
    assert got == ["food_drink", "creme_brulee", "food_drink_2", "x2nd", "x", "rent"]
    assert clean_name("Food & Drink") == "food_drink"
    assert (clean_name("Łódź"), clean_name("a€b"), clean_name("Maß")) == ("lodz", "a_b", "mass")
    assert unique_names(["a", "a", "b", "a"]) == ["a", "a_2", "b", "a_3"]
    assert unique_names(["rent", "rent", "rent_2"]) == ["rent", "rent_2", "rent_2_2"]


def test_csv_round_trip(spark, tmp_path):
    rows = [(dt.date(2025, 6, 1), 0.1 + 0.2, None, 1e-7, 123456789.125, -3.0)]
    df = spark.createDataFrame(rows, "date date, income double, food_drink double, rent double, recreation double, fashion double")
    path = str(tmp_path / "csv")
    ledger_csv.write_ledger_csv(df, path)
    back = ledger_csv.read_ledger_csv(spark, path).select(*df.columns).collect()
    assert back == df.collect()
    texts = [p.read_text().splitlines() for p in (tmp_path / "csv").glob("*.csv")]
    text = next(t for t in texts if len(t) > 1)
    assert text[0] == "date,Income,Food & Drink,Rent,Recreation,Fashion" and ",NA," in text[1]


def test_titles():
    assert title_name("price_status_of_the_company") == "Price Status of the Company"
    assert title_name("avg_price") == "Avg Price"


def test_inferred_scan_agrees_with_typed_scan(spark, data_root):
    import os

    from outlay import jobs

    root = os.path.join(data_root, "odd")
    inferred = jobs.ledger_csv_inferred_scan(spark, root)
    typed = {(r.file_path, r.line_number): r for r in jobs.ledger_csv_typed_scan(spark, root).collect()}
    rows = inferred.collect()
    assert len(rows) == len(typed)
    types = dict(inferred.dtypes)
    for c in ledger_csv.AMOUNTS:
        cells = [(r[c], typed[(r.file_path, r.line_number)][c]) for r in rows]
        if types[c] in ("bigint", "double"):
            assert all((a is None and b is None) or float(a) == b for a, b in cells), c
        else:
            assert types[c] == "string"
            # Some present cell is not a plain number, or no cell is present.
            assert any(a is not None and b is None for a, b in cells) or all(a is None for a, _ in cells), c
    for r in rows:
        assert r.date == typed[(r.file_path, r.line_number)].date


def test_file_lines_numbered_across_splits(spark, tmp_path):
    # Made-up export files: one long file, one with CRLF endings and blank lines.
    folder = tmp_path / "exports"
    (folder / "nested").mkdir(parents=True)
    files = {
        folder / "long.csv": "date,Income\n" + "".join(f"2025-01-{i % 28 + 1:02d},{i}\n" for i in range(700)),
        folder / "nested" / "crlf.csv": 'Income,date\r\n1,2025-02-01\r\n\r\n"2,5",2025-02-02\r\nlast-without-newline',
        folder / "empty.csv": "",
    }
    for f, text in files.items():
        f.write_bytes(text.encode())
    expected = set()
    for f, text in files.items():
        parts = text.replace("\r\n", "\n").split("\n")
        if parts and parts[-1] == "":
            parts = parts[:-1]
        expected |= {(f.name, i + 1, line) for i, line in enumerate(parts)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        rows = ledger_csv.file_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r.file_path.rsplit("/", 1)[-1], r.line_number, r.line) for r in rows}
    assert len(rows) == len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_type_guess_counts_equal_counts_over_bound_lines(spark, data_root, scale):
    from pyspark.sql import functions as F

    from outlay.functions.expressions import PLAIN_NUMBER

    lines = spark.read.parquet(os.path.join(data_root, scale, "ledger_exports.parquet"))
    text = ledger_csv.bind_by_header(lines)
    direct = {}
    for c in ledger_csv.AMOUNTS:
        v = F.col(c)
        row = text.agg(F.count(v), F.count_if(v.rlike(r"^[+-]?[0-9]+$")), F.count_if(v.rlike(PLAIN_NUMBER))).first()
        direct[c] = tuple(row)
    assert ledger_csv._amount_cell_counts(lines) == direct
