"""Streaming ledger jobs.

``stream_append`` validates entry forms as they arrive and writes accepted and
rejected forms to two checkpointed file sinks; file sinks commit each batch
to their log exactly once, so a restart neither loses nor repeats rows.

``stream_refresh`` keeps daily totals per spending category.  Entries may be
back-dated by any amount, so no watermark is set and the state holds one row
per (date, category); each refresh writes a new version of the whole result.

``budget_alerts`` keeps spending by month, category and day of recording, and derives the
alerts from it after every batch, so late and back-dated entries land where they belong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outlay.plans.ledger import (
    SPENDING,
    accepted_entries,
    budget_alerts,
    daily_category_totals,
    long_form,
    rejected_entries,
    spending_by_recording_day,
    validate_entries,
)
from outlay.sources.datasets import newest_version, version_writer


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` in ``folder``.

    The table is one file or a folder of part files.  The schema is taken from the
    files already present; new ones are picked up as they land.
    """
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern, since a plain path to a single file can't be streamed; it also matches a folder of part files.
    return reader.parquet(f"{folder}/{name}.parque[t]")


def start_stream_append(forms: DataFrame, out: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the accepted and rejected sinks below ``out``, each with its own checkpoint."""
    validated = validate_entries(forms)
    queries = []
    for name, rows in (("accepted", accepted_entries(validated)), ("rejected", rejected_entries(validated))):
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoints/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start(f"{out}/{name}"))
    return queries


def start_stream_refresh(ledger: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Start the daily-totals view: complete output, a new version of the whole result per batch."""
    totals = daily_category_totals(long_form(ledger, SPENDING, ids=("date",)))
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/_checkpoints/totals")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(version_writer(f"{out}/totals")).start()


def run_stream_append(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Process every entry form present under ``folder`` and return the accepted sink."""
    for q in start_stream_append(table_stream(spark, folder, "entry_forms"), out):
        q.awaitTermination()
    return spark.read.parquet(f"{out}/accepted")


def run_stream_refresh(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Bring the daily totals up to date with every ledger entry present and return them."""
    start_stream_refresh(table_stream(spark, folder, "ledger"), out).awaitTermination()
    return newest_version(spark, f"{out}/totals")


def start_budget_alerts(ledger: DataFrame, out: str, limit: float = 2000.0, available_now: bool = True) -> StreamingQuery:
    """Start the alerts view: a restart derives it anew from the stored totals, so no alert is lost or repeated."""
    write = version_writer(f"{out}/alerts")
    days = spending_by_recording_day(ledger)
    writer = days.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/_checkpoints/alerts")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(lambda batch, batch_id: write(budget_alerts(batch, limit), batch_id)).start()


def run_budget_alerts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Process every ledger entry present under ``folder`` and return the alerts."""
    start_budget_alerts(table_stream(spark, folder, "ledger"), out).awaitTermination()
    return newest_version(spark, f"{out}/alerts")
