"""Spreadsheet workbooks (.xlsx): sheet catalogue and typed sheet ingest.

Spark has no workbook source, so the workbooks' paths are dealt to tasks, which
open one file at a time and parse it with the standard library's zip and XML
readers.  File contents never pass through Spark or a shuffle.  Parsing emits each data row's cells as text keyed by the header;
typing then happens in Spark expressions against a target schema, so the
Python step stays a small per-file helper.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate, islice
from operator import itemgetter
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlay.functions.expressions import PLAIN_NUMBER

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ROW, _CELL, _VALUE, _TEXT = (f"{_MAIN[1:]}{name}" for name in ("row", "c", "v", "t"))
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Days from the spreadsheet epoch (1899-12-30) to 1970-01-01.
_EPOCH_SERIAL = 25569
_MICROS_PER_DAY = 86_400_000_000

CATALOG_SCHEMA = "source_file string, position bigint, sheet_name string"
ROWS_SCHEMA = "source_file string, row_number bigint, names array<string>, cell_values array<string>"

#: Workbooks that one task reads at most, one after another.
FILES_PER_TASK = 16


@contextmanager
def open_workbook(path: str) -> Iterator[zipfile.ZipFile]:
    """The workbook at a full path such as ``file:/books/a.xlsx``; only the parts asked for are read."""
    scheme, _, place = path.partition(":")
    if scheme == "file":
        store, local = pafs.LocalFileSystem(), "/" + place.lstrip("/")
    else:
        authority, _, inside = place.lstrip("/").partition("/")
        store, base = pafs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{authority}/")
        local = f"{base.rstrip('/')}/{inside}"
    with store.open_input_file(local) as stream, zipfile.ZipFile(io.BufferedReader(stream, 1 << 16)) as book:
        yield book


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


@lru_cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _relative(path: str, root: str) -> str:
    marker = root.rstrip("/") + "/"
    i = path.find(marker)
    return path[i + len(marker):] if i >= 0 else path


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        target = targets[s.get(f"{_REL}id")].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return [_unescape("".join(t.text or "" for t in si.iter(f"{_MAIN}t"))) for si in root.iter(f"{_MAIN}si")]


def _sheet_rows(book: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number in the sheet, {column index: text}) for every non-empty row.

    Cells are taken from the parser's events without a tree, so memory doesn't grow with the sheet.
    """
    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    rows: list[tuple[int, dict[int, str]]] = []
    cells: dict[int, str] = {}
    pieces: list[str] = []
    row = column = 0
    kind = wanted = None

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal cells, row, column, kind, wanted
        if name == wanted:
            parser.CharacterDataHandler, parser.EndElementHandler = pieces.append, end
        elif name == _CELL:
            ref, kind = attributes.get("r"), attributes.get("t")
            column = _column_index(ref.rstrip("0123456789")) if ref else column + 1
            wanted = _VALUE
            if kind == "inlineStr":
                wanted, cells[column] = _TEXT, ""
        elif name == _ROW:
            row, column, cells = int(attributes.get("r", row + 1)), 0, {}
            rows.append((row, cells))

    def end(name: str) -> None:
        if name != wanted:
            return
        parser.CharacterDataHandler = parser.EndElementHandler = None
        text = "".join(pieces)
        pieces.clear()
        if kind == "inlineStr":
            cells[column] += _unescape(text)
        elif text:
            cells[column] = shared[int(text)] if kind == "s" else _unescape(text) if kind == "str" else text

    parser.StartElementHandler = start
    with book.open(part) as sheet:
        while data := sheet.read(1 << 16):
            parser.Parse(data)
            # The last row may go on in the next piece.
            yield from filter(itemgetter(1), rows[:-1])
            del rows[:-1]
        parser.Parse(b"", True)
    yield from filter(itemgetter(1), rows)


def _catalog_batches(root: str):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                with open_workbook(path) as book:
                    for pos, (name, _) in enumerate(_sheets(book), start=1):
                        out.append((_relative(path, root), pos, name))
            yield pd.DataFrame(out, columns=["source_file", "position", "sheet_name"])

    return parse


def row_batches(path: str, root: str, sheet: str, last_only: bool = False, chunk: int = 5000) -> Iterator[pa.RecordBatch]:
    """The sheet's data rows in one workbook, as ``ROWS_SCHEMA`` has them.

    With ``last_only``, of a row's cells below equal headers only the last one is kept.
    """
    with open_workbook(path) as book:
        parts = dict(_sheets(book))
        if sheet not in parts:
            return
        rows = _sheet_rows(book, parts[sheet], _shared_strings(book))
        header_row, header = next(rows, (0, {}))
        last_only &= len(set(header.values())) < len(header)
        while some := list(islice(rows, chunk)):
            kept = [[column for column in cells if column in header] for _, cells in some]
            if last_only:
                kept = [list({header[column]: column for column in columns}.values()) for columns in kept]
            ends = pa.array(accumulate(map(len, kept), initial=0), pa.int32())
            names = pa.array([header[column] for columns in kept for column in columns], pa.string())
            values = pa.array([cells[column] for (_, cells), columns in zip(some, kept, strict=True) for column in columns], pa.string())
            numbers = pa.array([row - header_row for row, _ in some], pa.int64())
            lists = [pa.ListArray.from_arrays(ends, flat) for flat in (names, values)]
            yield pa.RecordBatch.from_arrays([pa.repeat(_relative(path, root), len(some)), numbers, *lists], ["source_file", "row_number", "names", "cell_values"])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The path of every workbook under ``folder``, dealt out to as many tasks as their number asks for."""
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path")
    )
    files = paths.count()
    return paths.repartition(max(1, min(files, 2 * spark.sparkContext.defaultParallelism), -(-files // FILES_PER_TASK)))


def _plain_root(folder: str) -> str:
    return re.sub(r"^file:(//)?", "", folder)


def sheet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """(workbook path relative to ``folder``, 1-based position, sheet name) for every sheet."""
    return _files(spark, folder).mapInPandas(_catalog_batches(_plain_root(folder)), CATALOG_SCHEMA)


def sheet_cells(spark: SparkSession, folder: str, sheet: str) -> DataFrame:
    """Data rows of sheet ``sheet`` in every workbook under ``folder``, cells as text by header.

    The first non-empty row is the header; ``row_number`` is 1 for the row
    below it.  Workbooks without that sheet contribute no rows.
    """
    root = _plain_root(folder)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from row_batches(path, root, sheet)

    rows = _files(spark, folder).mapInArrow(parse, ROWS_SCHEMA)
    return rows.select("source_file", "row_number", F.map_from_arrays("names", "cell_values").alias("cells"))


def typed_cell(text: Column, dtype: T.DataType) -> Column:
    number = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return number.cast(dtype)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        whole = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(dtype))
        return F.coalesce(whole, F.when(number == F.floor(number), number.cast(dtype)))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micros = F.round((text.try_cast("decimal(30,15)") - _EPOCH_SERIAL) * _MICROS_PER_DAY).cast("bigint")
        epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
        serial = F.timestamp_add("MICROSECOND", micros, epoch).cast(dtype)
        return F.when(text.rlike(PLAIN_NUMBER), serial).otherwise(text.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        serial = F.date_add(F.lit("1970-01-01").cast("date"), (number - _EPOCH_SERIAL).cast("int"))
        return F.when(text.rlike(PLAIN_NUMBER), serial).otherwise(text.try_cast("date"))
    if isinstance(dtype, T.BooleanType):
        return F.when(text.isin("1", "TRUE", "true"), True).when(text.isin("0", "FALSE", "false"), False)
    return text.try_cast(dtype)


def read_workbooks(spark: SparkSession, folder: str, sheet: str, schema: T.StructType) -> DataFrame:
    """One typed table from sheet ``sheet`` of every workbook under ``folder``.

    Columns bind by header name; cells of numeric columns that are not plain
    decimal numbers become NULL; numeric cells of date-time columns are read as
    spreadsheet serial dates.
    """
    cells = sheet_cells(spark, folder, sheet)
    typed = [typed_cell(F.try_element_at(F.col("cells"), F.lit(f.name)), f.dataType).alias(f.name) for f in schema.fields]
    return cells.select("source_file", "row_number", *typed)
