"""Spending-ledger queries: date ranges, category views, daily totals, validated append.

The stored ledger is wide: one row per entry with one amount column per
category.  Zero and missing amounts are different values throughout.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.dates import entry_date
from outlay.functions.expressions import exact_sum
from outlay.operators.tables import null_safe_join, repeated_rows

# Amount columns of the stored ledger and the labels used in reports.
CATEGORY_LABELS = {
    "income": "Income",
    "food_drink": "Food & Drink",
    "rent": "Rent",
    "recreation": "Recreation",
    "fashion": "Fashion",
}
AMOUNTS = tuple(CATEGORY_LABELS)
SPENDING = ("food_drink", "rent", "recreation", "fashion")

# Entry-form amount columns and the ledger columns they fill.
FORM_AMOUNTS = {"income": "income", "food": "food_drink", "rent": "rent", "recreation": "recreation", "fashion": "fashion"}

LEDGER_DDL = (
    "entry_id bigint, date date, income double, food_drink double, rent double, "
    "recreation double, fashion double, recorded_at timestamp_ntz"
)


def _range(start: dt.date | str | None, end: dt.date | str | None, as_of: dt.date | str | None) -> tuple[Column, Column]:
    """Inclusive date bounds; by default the 31 dates ending ``as_of`` (today)."""
    today = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    hi = F.lit(end).cast("date") if end is not None else today
    lo = F.lit(start).cast("date") if start is not None else F.date_sub(hi, 30)
    return lo, hi


def in_range(ledger: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Ledger rows dated between ``start`` and ``end``, both included.

    The predicate is on the stored ``date`` column, so it reaches the Parquet
    scan as a pushed filter.
    """
    lo, hi = _range(start, end, as_of)
    return ledger.where(F.col("date").between(lo, hi))


def ledger_range(ledger: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Entries in a date range with all amounts, newest first (then by entry id)."""
    return in_range(ledger, start, end, as_of).select("entry_id", "date", *AMOUNTS).orderBy(
        F.col("date").desc(), F.col("entry_id").asc()
    )


def _check_category(category: str) -> str:
    if category not in CATEGORY_LABELS:
        raise ValueError(f"unknown ledger category {category!r}; expected one of {list(CATEGORY_LABELS)}")
    return category


def ledger_category(ledger: DataFrame, category: str, start=None, end=None, as_of=None) -> DataFrame:
    """Entries of one category in range, without missing or zero amounts; refunds kept."""
    c = _check_category(category)
    rows = in_range(ledger, start, end, as_of).where(F.col(c) != 0)
    return rows.select("entry_id", "date", F.col(c).alias("amount")).orderBy(
        F.col("date").desc(), F.col("entry_id").asc()
    )


def long_form(ledger: DataFrame, categories: Sequence[str] = AMOUNTS, ids: Sequence[str] = ("entry_id", "date")) -> DataFrame:
    """One row per entry and category, labelled for reports; missing amounts kept."""
    labelled = ledger.select(*ids, *[F.col(c).cast("double").alias(CATEGORY_LABELS[c]) for c in categories])
    return labelled.unpivot(list(ids), [CATEGORY_LABELS[c] for c in categories], "category", "amount")


def daily_category_totals(long_rows: DataFrame) -> DataFrame:
    """Per (date, category): net sum, positive and negative parts, entry count."""
    amount = F.col("amount")
    return long_rows.where(amount.isNotNull()).groupBy("date", "category").agg(
        exact_sum(amount).alias("amount"),
        F.coalesce(exact_sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("positive"),
        F.coalesce(exact_sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("negative"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    )


def running_balance(ledger: DataFrame) -> DataFrame:
    """Income, spending and net of every date, and the balance of all dates up to it.

    Missing amounts count as 0 and refunds keep their sign.  Entries are summed by
    date first, so the running sum sees one row per date, however many
    entries there are.
    """
    spent = sum((F.coalesce(F.col(c).cast("decimal(38,6)"), F.lit(0)) for c in SPENDING), F.lit(0).cast("decimal(38,6)"))
    days = ledger.groupBy("date").agg(
        F.coalesce(F.sum(F.col("income").cast("decimal(38,6)")), F.lit(0)).alias("income"), F.sum(spent).alias("spending")
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("income") - F.col("spending")
    return days.select(
        "date",
        F.col("income").cast("double").alias("income"),
        F.col("spending").cast("double").alias("spending"),
        net.cast("double").alias("net"),
        F.sum(net).over(so_far).cast("double").alias("balance"),
    )


def spending_by_category(ledger: DataFrame, start=None, end=None, as_of=None, categories: Sequence[str] = SPENDING) -> DataFrame:
    """Daily totals per spending category in range; zeros count, missing amounts do not."""
    rows = in_range(ledger, start, end, as_of)
    return daily_category_totals(long_form(rows, categories, ids=("date",)))


def category_daily_totals(ledger: DataFrame, category: str, start=None, end=None, as_of=None) -> DataFrame:
    """Daily totals of one category's non-zero amounts in range."""
    c = _check_category(category)
    rows = in_range(ledger, start, end, as_of).where(F.col(c) != 0)
    return rows.groupBy("date").agg(
        exact_sum(c).alias("amount"), F.count(F.lit(1)).cast("bigint").alias("entries")
    )


# ---------------------------------------------------------------- entry forms


def validate_entries(forms: DataFrame) -> DataFrame:
    """Entry forms with the parsed date and whether the form is accepted."""
    parsed = entry_date("date_text")
    return forms.withColumn("date", parsed).withColumn("accepted", F.col("date").isNotNull())


def entry_date_validation(forms: DataFrame) -> DataFrame:
    return validate_entries(forms).select("form_id", "date_text", "date", "accepted")


def accepted_entries(validated: DataFrame) -> DataFrame:
    """Accepted forms as ledger rows; amounts are kept exactly as entered."""
    return validated.where("accepted").select(
        "form_id", "date", *[F.col(src).alias(dst) for src, dst in FORM_AMOUNTS.items()]
    )


def rejected_entries(validated: DataFrame) -> DataFrame:
    """Forms whose date is not valid, with every submitted column."""
    return validated.where(~F.col("accepted")).drop("date", "accepted")


def append_entries(forms: DataFrame, ledger_path: str, rejected_path: str) -> DataFrame:
    """Validate forms, append accepted ones to the ledger dataset and set the rest aside.

    Existing ledger files are never rewritten; each call adds new files tagged
    with its own ``batch_id``, so rerunning appends again.  The two writes are
    independent and run as concurrent Spark jobs; a failed write is raised
    once the other has finished.  Returns the rows this call appended, read
    back from storage.
    """
    validated = validate_entries(forms)
    return append_batch(accepted_entries(validated), rejected_entries(validated), ledger_path, rejected_path)


def append_batch(accepted: DataFrame, rejected: DataFrame, ledger_path: str, rejected_path: str) -> DataFrame:
    """Append both sets of rows to their datasets; returns the accepted ones read back."""
    batch = uuid.uuid4().hex
    outputs = ((accepted, ledger_path), (rejected, rejected_path))

    def append(rows: DataFrame, path: str) -> None:
        rows.withColumn("batch_id", F.lit(batch)).write.mode("append").parquet(path)

    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for done in [pool.submit(append, rows, path) for rows, path in outputs]:
            done.result()
    return accepted.sparkSession.read.parquet(ledger_path).where(F.col("batch_id") == batch).drop("batch_id")


def append_partial_entries(submissions: DataFrame, ledger_path: str, rejected_path: str) -> DataFrame:
    """Append submissions that may leave fields out, and set those with an invalid date aside.

    ``submissions`` has ``form_id``, ``submitted_at``, ``date_text`` (NULL if left out) and
    ``amounts``, a map from ledger column to amount holding only what was given.  A date left
    out is the day of submission and an amount left out is 0; an amount given as
    missing stays missing.  Returns the appended rows; a rerun appends again.
    """
    date = F.when(F.col("date_text").isNull(), F.to_date("submitted_at")).otherwise(entry_date("date_text"))
    dated = submissions.withColumn("date", date)
    amounts = [F.when(F.map_contains_key("amounts", c), F.col("amounts")[c]).otherwise(0.0).alias(c) for c in AMOUNTS]
    accepted = dated.where("date is not null").select("form_id", "date", *amounts)
    return append_batch(accepted, dated.where("date is null").drop("date"), ledger_path, rejected_path)


def import_entries(ledger: DataFrame, entries: DataFrame, folder: str) -> DataFrame:
    """Merge entries from exported files into a ledger, adding only what it lacks.

    ``entries`` has ``file_path``, ``date`` and the amounts.  Files may overlap, so an equal
    entry counts as often as in the file that holds it most often; what the ledger holds
    less often is added.  Writes ``<folder>/added`` and the merged ``<folder>/ledger``, where
    added entries have no id or recording time, replacing an earlier run's.  Returns the added entries.
    """
    entry = ["date", *AMOUNTS]
    wanted = entries.groupBy("file_path", *entry).agg(F.count("*").alias("_n")).groupBy(*entry).agg(F.max("_n").alias("_wanted"))
    held = ledger.groupBy(*entry).agg(F.count("*").alias("_held"))
    lacking = F.col("_wanted") - F.coalesce("_held", F.lit(0))
    added = null_safe_join(wanted, held, entry).withColumn("_lacking", lacking).where("_lacking > 0")
    added = added.select(*entry, F.explode(F.sequence(F.lit(1).cast("long"), "_lacking"))).select(*entry)
    added.write.mode("overwrite").parquet(f"{folder}/added")
    added = ledger.sparkSession.read.schema(added.schema).parquet(f"{folder}/added")
    ledger.unionByName(added, allowMissingColumns=True).write.mode("overwrite").parquet(f"{folder}/ledger")
    return added


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Per calendar month: income, spending per category, total spending and net.

    Missing amounts are skipped (a month with none in a category shows 0);
    refunds reduce spending.  ``net`` is income minus total spending.
    """
    month = F.trunc("date", "month").alias("month")
    sums = [F.coalesce(exact_sum(c), F.lit(0.0)).alias(c) for c in AMOUNTS]
    agg = ledger.groupBy(month).agg(*sums, F.count(F.lit(1)).cast("bigint").alias("entries"))
    spending = sum((F.col(c) for c in SPENDING), F.lit(0.0))
    return agg.withColumn("spending", spending).withColumn("net", F.col("income") - F.col("spending"))


def repeated_entries(ledger: DataFrame) -> DataFrame:
    """Entries equal to an earlier entry in date, every amount and ``recorded_at``.

    Such an entry is the same form recorded twice.  Each is listed with the
    smallest ``entry_id`` of its copy group and the group's size.
    """
    return repeated_rows(ledger, "entry_id").select(
        "entry_id", "first_entry_id", "copies", "date", *AMOUNTS, "recorded_at"
    )


# ---------------------------------------------------------------- budgets and recurring payments


def spending_by_recording_day(ledger: DataFrame) -> DataFrame:
    """Per calendar month and category, what was recorded on each day, refunds taken off."""
    rows = long_form(ledger, SPENDING, ids=("date", "recorded_at"))
    keys = [F.trunc("date", "month").alias("month"), "category", F.to_date("recorded_at").alias("recorded_on")]
    return rows.where("amount is not null").groupBy(*keys).agg(F.sum(F.col("amount").cast("decimal(28,6)")).alias("amount"))


def budget_alerts(days: DataFrame, limit: float = 2000.0) -> DataFrame:
    """The first day at whose end a month's spending in a category was above ``limit``, and that total.

    Takes :func:`spending_by_recording_day`.  Totals are compared to the cent; a later
    refund doesn't withdraw an alert.
    """
    so_far = Window.partitionBy("month", "category").orderBy("recorded_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.withColumn("total", F.round(F.sum("amount").over(so_far), 2)).where(F.col("total") > limit)
    first = F.min(F.struct("recorded_on", "total")).alias("first")
    alerts = totals.groupBy("month", "category").agg(first)
    return alerts.select("month", "category", F.col("first.recorded_on").alias("alerted_on"), F.col("first.total").cast("double").alias("amount"))


def recurring_payments(ledger: DataFrame, least_months: int = 3) -> DataFrame:
    """Payments of one category and amount that return month after month, and the months missed.

    A series goes on over a single missed month and ends where two in a row are missed;
    it needs ``least_months`` months with a payment.  Payments are first reduced to
    one row per category, amount and month.
    """
    paid = long_form(ledger, SPENDING, ids=("date",)).where((F.col("amount") > 0) & F.col("date").isNotNull())
    months = paid.select("category", "amount", F.trunc("date", "month").alias("month")).distinct()
    in_time = Window.partitionBy("category", "amount").orderBy("month")
    ends = F.lag("month").over(in_time) < F.add_months("month", -2)
    series = months.withColumn("starts", F.coalesce(ends, F.lit(False)).cast("int")).withColumn("series", F.sum("starts").over(in_time))
    found = series.groupBy("category", "amount", "series").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("paid"), F.collect_list("month").alias("months")
    )
    every = F.sequence("first_month", "last_month", F.expr("interval 1 month"))
    missed = F.array_except(every, "months").alias("missed")
    return found.where(F.col("paid") >= least_months).select("category", "amount", "first_month", "last_month", "paid", missed)
