"""``.xlsx`` workbooks as a Spark data source, and an audit of what their columns hold.

After ``register(spark)``, ``spark.read.format("workbook").option("sheet", name).load(folder)``
gives the rows of that sheet in every workbook below the folder, one partition per workbook.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from outlay.sources.workbooks import row_batches, typed_cell


class WorkbookSource(DataSource):
    """Rows as ``source_file`` (path below the folder), ``row_number`` and ``cells``, text by header.

    The folder is a full path such as ``file:/books``.  The first row that isn't empty is the
    header, and ``row_number`` is 1 for the row below it.  Workbooks without the sheet have no rows.
    """

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return "source_file string, row_number bigint, cells map<string,string>"

    def reader(self, schema: T.StructType) -> WorkbookReader:
        missing = [option for option in ("path", "sheet") if option not in self.options]
        if missing:
            raise ValueError(f"the workbook source needs the option {' and '.join(missing)}")
        return WorkbookReader(self.options["path"], self.options["sheet"])


class WorkbookReader(DataSourceReader):
    def __init__(self, folder: str, sheet: str) -> None:
        self.folder, self.sheet = folder.rstrip("/"), sheet

    def partitions(self) -> list[InputPartition]:
        """One per workbook; an empty folder gets one without a path."""
        store, base = pafs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(pafs.FileSelector(base, recursive=True))
        books = sorted(entry.path for entry in found if entry.is_file and entry.path.endswith(".xlsx"))
        return [InputPartition(self.folder + book[len(base.rstrip("/")) :]) for book in books] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        for rows in row_batches(partition.value, self.folder, self.sheet, last_only=True):
            names, values = rows["names"], rows["cell_values"]
            cells = pa.MapArray.from_arrays(names.offsets, names.values, values.values)
            yield pa.RecordBatch.from_arrays([rows["source_file"], rows["row_number"], cells], ["source_file", "row_number", "cells"])


def register(spark: SparkSession) -> None:
    """Make the format ``workbook`` known to the session."""
    spark.dataSource.register(WorkbookSource)


def column_audit(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Per workbook and expected column: the sheet's rows, its filled cells and those that the column's type can't read.

    Takes the source's rows.  A column that a vendor dropped or renamed shows no filled cells;
    prices typed as text show up as unreadable.
    """
    counts = []
    for field in schema.fields:
        text = F.try_element_at("cells", F.lit(field.name))
        unreadable = text.isNotNull() & typed_cell(text, field.dataType).isNull()
        counts.append(F.struct(F.lit(field.name).alias("column_name"), F.count(text).alias("filled"), F.count_if(unreadable).alias("unreadable")))
    audited = rows.groupBy("source_file").agg(F.count("*").alias("rows"), F.array(*counts).alias("columns"))
    return audited.select("source_file", "rows", F.inline("columns")).select("source_file", "column_name", "rows", "filled", "unreadable")
