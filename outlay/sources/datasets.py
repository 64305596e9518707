"""Parquet datasets: named tables, load-or-empty, seeding and named result sets."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outlay.plans.ledger import LEDGER_DDL


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``root`` as ``<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def _path_missing(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def load_or_empty(spark: SparkSession, path: str, schema: str | StructType = LEDGER_DDL) -> DataFrame:
    """Rows of the dataset at ``path``, or no rows of ``schema`` when the path does not exist.

    Only a missing path gives the empty table; any other failure is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _path_missing(err):
            return spark.createDataFrame([], schema)
        raise


# The single entry a new ledger starts with.
SEED_ENTRY = dict(entry_id=1, date=dt.date(2025, 6, 15), income=0.0, food_drink=2.0, rent=None, recreation=None, fashion=0.0)


def seed_if_absent(spark: SparkSession, path: str) -> DataFrame:
    """Create the ledger at ``path`` with its seed entry unless a dataset exists there.

    Save mode ``ignore`` makes the write a no-op when the path exists, so an
    existing ledger is never overwritten.  Returns the ledger's rows.
    """
    seed = spark.createDataFrame([SEED_ENTRY], LEDGER_DDL.replace(", recorded_at timestamp_ntz", ""))
    seed.withColumn("recorded_at", F.current_timestamp().cast("timestamp_ntz")).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def write_named_tables(tables: Mapping[str, DataFrame], root: str, parallel: int = 4) -> DataFrame:
    """Write each table to ``<root>/<name>``, replacing earlier output.

    The tables are independent, so up to ``parallel`` writes are submitted as
    concurrent Spark jobs from separate threads; small result tables then
    share the executors instead of queueing one after another.  A failed write
    is raised once the others have finished.

    Returns one row per table with the row count read back from storage; the
    counts are computed on the executors and unioned lazily.
    """
    items = list(tables.items())
    if not items:
        raise ValueError("no tables to write")
    spark = items[0][1].sparkSession

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("overwrite").parquet(f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items)))) as pool:
        for done in [pool.submit(write, item) for item in items]:
            done.result()
    counts = [
        spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, _ in items
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def version_writer(folder: str, keep: int = 2) -> Callable[[DataFrame, int], None]:
    """Writes each batch of a stream as a new version below ``folder``, so readers always find a whole one.

    Of the versions that it wrote itself, the last ``keep`` stay for readers that have begun.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{folder}/{batch_id:012d}"
        # Only a repeated batch finds its own, unfinished version.
        batch.write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        if len(written) > keep:
            old = batch.sparkSession._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(batch.sparkSession._jsc.hadoopConfiguration()).delete(old, True)

    return write


def newest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The last finished version that :func:`version_writer` left below ``folder``."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished)
    if not found:
        raise FileNotFoundError(f"no finished version below {folder}")
    return spark.read.parquet(max(status.getPath().getParent().toString() for status in found))
