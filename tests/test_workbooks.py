"""Workbook sources on small hand-built .xlsx files."""

import datetime as dt
import io
import tracemalloc
import zipfile

from pyspark.sql import types as T

from outlay.sources import workbook_source, workbooks
from outlay.sources.workbooks import read_workbooks, sheet_catalog

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A minimal workbook; ``sheets`` maps sheet names to <sheetData> contents."""
    names = list(sheets)
    files = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
        + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1))
        + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">'
        + "".join(f'<Relationship Id="rId{i}" Target="worksheets/s{i}.xml" Type="ws"/>' for i in range(1, len(names) + 1))
        + "</Relationships>",
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
    }
    for i, n in enumerate(names, 1):
        files[f"xl/worksheets/s{i}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{sheets[n]}</sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_typed_ingest_and_catalog(spark, tmp_path):
    # Made-up proposal sheet: shared and inline strings, a skipped cell, an
    # escaped character, a serial date and a non-number in a numeric column.
    shared = ["company", "offer_price", "submitted_at", "units", "note", "Acme_x0009_Ltd"]
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2"><v>12.5</v></c><c r="C2"><v>45000.5</v></c>'
        '<c r="D2" t="inlineStr"><is><t>n/a</t></is></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>Beta</t></is></c><c r="D4"><v>3</v></c></row>'
    )
    folder = tmp_path / "books" / "vendor"
    folder.mkdir(parents=True)
    (folder / "round_1.xlsx").write_bytes(workbook({"Offers": rows, "Notes": '<row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row>'}, shared))
    (folder / "notes_only.xlsx").write_bytes(workbook({"Notes": ""}, []))
    (folder / "ignored.txt").write_text("not a workbook")

    schema = T.StructType(
        [
            T.StructField("company", T.StringType()),
            T.StructField("offer_price", T.DoubleType()),
            T.StructField("submitted_at", T.TimestampNTZType()),
            T.StructField("units", T.LongType()),
            T.StructField("missing_column", T.StringType()),
        ]
    )
    root = str(tmp_path / "books")
    got = {r.row_number: r for r in read_workbooks(spark, root, "Offers", schema).collect()}
    assert set(got) == {1, 3}  # the blank sheet row 3 is skipped, numbering follows the sheet
    first = got[1]
    assert first.source_file == "vendor/round_1.xlsx"
    assert (first.company, first.offer_price, first.units, first.missing_column) == ("Acme\tLtd", 12.5, None, None)
    assert first.submitted_at == dt.datetime(2023, 3, 15, 12, 0)
    assert (got[3].company, got[3].offer_price, got[3].units) == ("Beta", None, 3)

    catalog = sorted(tuple(r) for r in sheet_catalog(spark, root).collect())
    assert catalog == [("vendor/notes_only.xlsx", 1, "Notes"), ("vendor/round_1.xlsx", 1, "Offers"), ("vendor/round_1.xlsx", 2, "Notes")]


def test_more_workbooks_than_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "FILES_PER_TASK", 3)
    books = tmp_path / "many books"
    books.mkdir()
    for i in range(50):
        cells = "".join(f'<row r="{r}"><c r="A{r}" t="inlineStr"><is><t>{"company" if r == 1 else f"c{i}"}</t></is></c></row>' for r in range(1, 4))
        (books / f"book {i}.xlsx").write_bytes(workbook({"Offers": cells}, []))
    paths = workbooks._files(spark, str(books))
    assert paths.columns == ["path"] and paths.rdd.getNumPartitions() == 17
    schema = T.StructType([T.StructField("company", T.StringType())])
    rows = read_workbooks(spark, str(books), "Offers", schema).collect()
    assert sorted((r.source_file, r.row_number, r.company) for r in rows) == sorted((f"book {i}.xlsx", n, f"c{i}") for i in range(50) for n in (1, 2))


def test_workbook_format_and_column_audit(spark, tmp_path):
    def cell(ref, text):
        return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'

    # Made-up sheets: the second vendor typed a price as text and renamed the units column.
    first = f'<row r="1">{cell("A1", "company")}{cell("B1", "price")}{cell("C1", "units")}</row><row r="2">{cell("A2", "Acme")}<c r="B2"><v>7.5</v></c></row>'
    second = f'<row r="1">{cell("A1", "price")}{cell("B1", "pieces")}</row><row r="2">{cell("A2", "about 9")}</row><row r="3"><c r="A3"><v>8</v></c><c r="B3"><v>2</v></c></row>'
    books = tmp_path / "inbox"
    (books / "b").mkdir(parents=True)
    (books / "a.xlsx").write_bytes(workbook({"Offers": first}, []))
    (books / "b" / "b.xlsx").write_bytes(workbook({"Offers": second}, []))
    (books / "other.xlsx").write_bytes(workbook({"Notes": second}, []))
    (tmp_path / "empty").mkdir()

    workbook_source.register(spark)
    source = spark.read.format("workbook").option("sheet", "Offers")
    rows = source.load(f"file:{books}")
    assert rows.rdd.getNumPartitions() == 3
    assert sorted((r.source_file, r.row_number, r.cells) for r in rows.collect()) == [
        ("a.xlsx", 1, {"company": "Acme", "price": "7.5"}),
        ("b/b.xlsx", 1, {"price": "about 9"}),
        ("b/b.xlsx", 2, {"price": "8", "pieces": "2"}),
    ]
    assert source.load(f"file:{tmp_path}/empty").collect() == []

    schema = T.StructType([T.StructField("company", T.StringType()), T.StructField("price", T.DoubleType()), T.StructField("units", T.LongType())])
    assert sorted(tuple(r) for r in workbook_source.column_audit(rows, schema).collect()) == [
        ("a.xlsx", "company", 1, 1, 0),
        ("a.xlsx", "price", 1, 1, 0),
        ("a.xlsx", "units", 1, 0, 0),
        ("b/b.xlsx", "company", 2, 0, 0),
        ("b/b.xlsx", "price", 2, 2, 1),
        ("b/b.xlsx", "units", 2, 0, 0),
    ]


def test_memory_does_not_grow_with_a_sheet(tmp_path):
    def peak(rows):
        cells = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c></row>\n' for r in range(1, rows + 1))
        (tmp_path / "long.xlsx").write_bytes(workbook({"Offers": cells}, []))
        with workbooks.open_workbook(f"file:{tmp_path}/long.xlsx") as book:
            tracemalloc.start()
            read = sum(1 for _ in workbooks._sheet_rows(book, "xl/worksheets/s1.xml", []))
            most = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
        assert read == rows
        return most

    peak(10)
    assert peak(60_000) < 1.5 * peak(10_000)


def test_cells_of_every_form(tmp_path):
    # Made-up sheet: text in runs, line breaks between tags, formulas, empty cells and rows, cells without a reference, a repeated header.
    rows = (
        '<row><c t="inlineStr"><is><t>a</t></is></c>\n <c t="inlineStr"><is><t>b</t></is></c><c t="inlineStr"><is><t>a</t></is></c></row>\n<row r="4"/>'
        '<row>\n<c t="inlineStr">\n<is> <r><t>x &amp; </t></r> <r><t>_x0041_</t></r> </is>\n</c>\n<c t="str"><f>1+1</f>\n<v>2</v>\n</c><c><v></v></c></row>'
        '<row><c/><c t="inlineStr"><is><t/></is></c><c t="s"><v>0</v></c><c><v>9</v></c></row><row r="9"><c r="A9"><v>1</v></c><c r="C9"><v>3</v></c></row>'
    )
    (tmp_path / "forms.xlsx").write_bytes(workbook({"Offers": rows}, ["shared"]))
    path = f"file:{tmp_path}/forms.xlsx"

    def read(**options):
        found = [row for batch in workbooks.row_batches(path, str(tmp_path), "Offers", chunk=2, **options) for row in batch.to_pylist()]
        return [(row["row_number"], list(zip(row["names"], row["cell_values"], strict=True))) for row in found]

    assert read() == [(4, [("a", "x & A"), ("b", "2")]), (5, [("b", ""), ("a", "shared")]), (8, [("a", "1"), ("a", "3")])]
    assert read(last_only=True)[2] == (8, [("a", "3")])
