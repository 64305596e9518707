"""Ledger CSV exports: parse, type by header name, infer types, write.

Exported files carry the header ``date,Income,Food & Drink,Rent,Recreation,Fashion``,
possibly in another column order per file.  Parsing works on a table of lines
(file, line number, text) so that every file binds its columns by its own
header; the whole parse runs as JVM expressions and one join of each line to
its file's header.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from outlay.functions.dates import iso_date_or_null
from outlay.functions.expressions import PLAIN_NUMBER, plain_number
from outlay.operators.tables import clean_name, unique_names
from outlay.session import stored, work_dir

# Header text of each ledger column in exported files.
DISPLAY_NAMES = {
    "date": "date",
    "income": "Income",
    "food_drink": "Food & Drink",
    "rent": "Rent",
    "recreation": "Recreation",
    "fashion": "Fashion",
}
AMOUNTS = ("income", "food_drink", "rent", "recreation", "fashion")

# A field after its comma: quoted text, possibly between spaces, or anything up to the next comma.
_FIELD = ',( *"(?:[^"]|"")*+" *(?=,|$)|[^,]*+)'
_INTEGER = r"^[+-]?[0-9]+$"

def csv_fields(line: Column) -> Column:
    """Split one CSV line into trimmed fields, honouring RFC 4180 quoting."""

    def unquote(field: Column) -> Column:
        f = F.trim(field)
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, F.trim(inner)).otherwise(f)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), unquote)


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


@F.pandas_udf(ArrayType(StringType()))
def _clean_names_udf(headers: pd.Series) -> pd.Series:
    return headers.map(lambda names: unique_names([clean_name(name) for name in names]))


def header_names(lines: DataFrame) -> DataFrame:
    """Header fields of every export file with a unique snake_case name each.

    The header is line 1, split at commas after dropping a trailing carriage
    return; repeated names within a file are numbered by :func:`unique_names`.  Only
    header lines reach the Arrow-batched name cleaner, one per file.
    """
    headers = lines.where(F.col("line_number") == 1).groupBy("file_path").agg(F.min("line").alias("_line"))
    raw = headers.select("file_path", F.split(_strip_cr(F.col("_line")), ",", -1).alias("raw_name")).where("raw_name is not null")
    named = raw.withColumn("clean_name", _clean_names_udf("raw_name"))
    fields = named.select("file_path", F.posexplode(F.arrays_zip("raw_name", "clean_name")).alias("_i", "_field"))
    return fields.select("file_path", (F.col("_i") + 1).cast("bigint").alias("position"), "_field.raw_name", "_field.clean_name")


def bind_by_header(lines: DataFrame) -> DataFrame:
    """One row per data line (as ``raw_line``) with every ledger column as text, bound by header name.

    ``lines`` has ``file_path``, ``line_number`` (1 is the header) and ``line``.
    Blank lines are skipped; a column the header does not name is NULL, as are all
    columns of a file without a header line; empty and ``NA`` cells are NULL.

    The headers are one small row per file, joined to the lines as they are: the
    planner broadcasts them while they are small, and splits a hot file's partition
    otherwise.
    """
    clean = lines.select("file_path", "line_number", _strip_cr(F.col("line")).alias("line"), F.col("line").alias("raw_line"))
    headers = (
        clean.where(F.col("line_number") == 1)
        .groupBy("file_path")
        .agg(F.first("line").alias("_line"))
        .select("file_path", csv_fields(F.col("_line")).alias("_header"))
    )
    rows = clean.where((F.col("line_number") > 1) & (F.trim(F.col("line")) != "")).select(
        "file_path", "line_number", "raw_line", csv_fields(F.col("line")).alias("_fields")
    )
    j = rows.join(headers, "file_path", "left")

    def cell(display: str) -> Column:
        idx = F.array_position(F.col("_header"), F.lit(display))
        raw = F.when(idx > 0, F.try_element_at(F.col("_fields"), idx.cast("int")))
        return F.when(~raw.isin("", "NA"), raw)

    return j.select(
        "file_path", "line_number", "raw_line", *[cell(display).alias(col) for col, display in DISPLAY_NAMES.items()]
    )


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Typed ledger rows from export lines: real dates and plain decimal amounts, else NULL."""
    text = bind_by_header(lines)
    return text.select(
        "file_path",
        F.col("line_number").cast("bigint").alias("line_number"),
        iso_date_or_null(F.col("date")).alias("date"),
        *[plain_number(F.col(c)).alias(c) for c in AMOUNTS],
    )


def readable_entries(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed entries of the lines that can be read in full, and the other lines as they are.

    A line can't be read if its date is missing or not real, or if an amount is given
    but is no plain number.  The bound lines are stored, as both results read them.
    """
    text = stored(bind_by_header(lines), "export-lines")
    typed = [iso_date_or_null(F.col("date")).alias("date"), *[plain_number(F.col(c)).alias(c) for c in AMOUNTS]]
    unreadable = iso_date_or_null(F.col("date")).isNull()
    for c in AMOUNTS:
        unreadable |= F.col(c).isNotNull() & plain_number(F.col(c)).isNull()
    rejected = text.where(unreadable).select("file_path", "line_number", F.col("raw_line").alias("line"))
    return text.where(~unreadable).select("file_path", "line_number", *typed), rejected


def _amount_cell_counts(lines: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Per amount column: present cells, integer cells and plain-number cells.

    Counted per (file, field position) on the raw lines, aggregated map-side
    so a large file sends one row per position and task through the shuffle,
    then mapped to column names through each file's header (a column binds to
    the first header field carrying its name).  No line is joined to its
    header, so this pass is one small aggregate rather than a second bind.
    """
    clean = lines.select("file_path", "line_number", _strip_cr(F.col("line")).alias("line"))
    names = {DISPLAY_NAMES[c]: c for c in AMOUNTS}
    # Copies of a header line give the same (name, position) pairs, so the
    # minimum below needs no separate de-duplication.
    headers = (
        clean.where(F.col("line_number") == 1)
        .select("file_path", F.posexplode(csv_fields(F.col("line"))).alias("pos", "name"))
        .where(F.col("name").isin(list(names)))
        .groupBy("file_path", "name")
        .agg(F.min("pos").alias("pos"))
    )
    v = F.col("value")
    cells = (
        clean.where((F.col("line_number") > 1) & (F.trim(F.col("line")) != ""))
        .select("file_path", F.posexplode(csv_fields(F.col("line"))).alias("pos", "value"))
        .where(~v.isin("", "NA"))
        .groupBy("file_path", "pos")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()).alias("ints"),
            F.count_if(v.rlike(PLAIN_NUMBER)).alias("nums"),
        )
    )
    totals = cells.join(headers, ["file_path", "pos"]).groupBy("name").agg(
        F.sum("n").alias("n"), F.sum("ints").alias("ints"), F.sum("nums").alias("nums")
    )
    found = {names[r["name"]]: (r["n"], r["ints"], r["nums"]) for r in totals.collect()}
    return {c: found.get(c, (0, 0, 0)) for c in AMOUNTS}


def infer_ledger_lines(lines: DataFrame) -> DataFrame:
    """Ledger rows with the date declared and each amount column's type guessed.

    A column whose present cells are all integers becomes ``bigint``, one whose
    cells are all plain decimal numbers ``double``, anything else ``string``; a
    column with no present cell stays ``string``.  The guess comes from one
    small aggregate of cell counts per column (at most five rows reach the
    driver); the lines are bound to their headers once, for the typing.
    """
    counts = _amount_cell_counts(lines)
    cols = []
    for c in AMOUNTS:
        n, ints, nums = counts[c]
        if n > 0 and ints == n:
            cols.append(F.col(c).try_cast("bigint").alias(c))
        elif n > 0 and nums == n:
            cols.append(F.col(c).try_cast("double").alias(c))
        else:
            cols.append(F.col(c))
    text = bind_by_header(lines)
    return text.select("file_path", F.col("line_number").cast("bigint"), iso_date_or_null(F.col("date")).alias("date"), *cols)


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every CSV file under ``path`` as (file_path, line_number, line).

    Files are read as splittable text, so one large file is spread over many
    tasks.  A line's number is its position inside its file split (rows keep
    file order within a task) plus the number of lines in the file's earlier
    splits, taken from a small table with one row per split, checkpointed to
    the shared checkpoint folder.  The files are scanned twice, once for that
    table and once for the lines; nothing is shuffled but the per-split table.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    # One row per file split, checkpointed so the numbering and the last
    # line numbers share it instead of reading the text once more.
    work_dir(spark)
    splits = (
        raw.groupBy("file_path", "_split")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return raw.join(offsets, ["file_path", "_split"]).select("file_path", number.cast("bigint").alias("line_number"), "line")


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """Write the ledger's dates and amounts as CSV with display headers; missing as ``NA``."""
    ledger.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        *[F.col(c).alias(DISPLAY_NAMES[c]) for c in AMOUNTS],
    ).write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(path)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed ledger rows from every CSV file under ``path``, each bound by its own header."""
    return parse_ledger_lines(file_lines(spark, path))
