"""Streaming jobs give the batch result, also after a restart with new and back-dated rows."""

import datetime as dt
import glob
import shutil

from outlay.plans import ledger as L
from outlay.sources.datasets import newest_version, version_writer
from outlay.streaming import ledger_streams as S

FORMS = "form_id bigint, submitted_at timestamp, date_text string, income double, food double, rent double, recreation double, fashion double"
LEDGER = "entry_id bigint, date date, income double, food_drink double, rent double, recreation double, fashion double, recorded_at timestamp"


def _drop(spark, rows, schema, folder, name, part):
    """Land one batch of input as a new file named like the table in ``folder``/in."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{part}")
    src = glob.glob(f"{folder}/{part}/*.parquet")[0]
    shutil.copy(src, f"{folder}/in/{name}.parquet.{part}")


def test_stream_append_restarts_without_loss(spark, tmp_path):
    folder = tmp_path / "src"
    (folder / "in").mkdir(parents=True)
    ts = dt.datetime(2025, 6, 1)
    # Made-up forms arriving in two batches; one is resent, one has a bad date.
    first = [(1, ts, "2025-06-01", None, 2.0, 0.0, 0.0, 0.0), (2, ts, "bad", 1.0, 0.0, 0.0, 0.0, 0.0)]
    second = [(3, ts, "2024/1/2", 0.0, 0.0, 9.0, 0.0, 0.0), (3, ts, "2024/1/2", 0.0, 0.0, 9.0, 0.0, 0.0)]
    out = str(tmp_path / "out")
    pattern = "entry_forms.parquet*"
    _drop(spark, first, FORMS, str(folder), "entry_forms", "p1")

    def run():
        schema = spark.createDataFrame([], FORMS).schema
        stream = spark.readStream.schema(schema).option("pathGlobFilter", pattern).parquet(str(folder / "in"))
        for q in S.start_stream_append(stream, out):
            q.awaitTermination()

    run()
    assert spark.read.parquet(f"{out}/accepted").count() == 1
    _drop(spark, second, FORMS, str(folder), "entry_forms", "p2")
    run()
    run()  # nothing new: nothing written twice
    accepted = sorted(r.form_id for r in spark.read.parquet(f"{out}/accepted").collect())
    assert accepted == [1, 3, 3]
    assert [r.form_id for r in spark.read.parquet(f"{out}/rejected").collect()] == [2]
    batch = L.accepted_entries(L.validate_entries(spark.createDataFrame(first + second, FORMS)))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, spark.read.parquet(f"{out}/accepted").collect()))


def test_stream_refresh_updates_back_dated_dates(spark, tmp_path):
    folder = tmp_path / "src"
    (folder / "in").mkdir(parents=True)
    at = dt.datetime(2025, 6, 3)
    # Made-up ledger entries; the second batch back-dates an entry to an earlier day.
    first = [(1, dt.date(2025, 6, 1), 0.0, 5.0, None, 0.0, -2.0, at), (2, dt.date(2025, 6, 2), 0.0, 1.0, 0.0, 0.0, 0.0, at)]
    second = [(3, dt.date(2025, 6, 1), 0.0, 7.0, None, 0.0, 4.0, at)]
    out = str(tmp_path / "out")

    def run():
        schema = spark.createDataFrame([], LEDGER).schema
        stream = spark.readStream.schema(schema).option("pathGlobFilter", "ledger.parquet*").parquet(str(folder / "in"))
        S.start_stream_refresh(stream, out).awaitTermination()
        return {(r.date, r.category): r for r in newest_version(spark, f"{out}/totals").collect()}

    _drop(spark, first, LEDGER, str(folder), "ledger", "p1")
    got = run()
    assert got[(dt.date(2025, 6, 1), "Food & Drink")].amount == 5.0
    _drop(spark, second, LEDGER, str(folder), "ledger", "p2")
    got = run()
    fd = got[(dt.date(2025, 6, 1), "Food & Drink")]
    assert (fd.amount, fd.entries) == (12.0, 2)
    fa = got[(dt.date(2025, 6, 1), "Fashion")]
    assert (fa.amount, fa.positive, fa.negative) == (2.0, 4.0, -2.0)
    batch = L.daily_category_totals(L.long_form(spark.createDataFrame(first + second, LEDGER), L.SPENDING, ids=("date",)))
    assert sorted(map(tuple, batch.collect())) == sorted(tuple(r) for r in got.values())


def test_alerts_take_late_entries_after_a_restart(spark, tmp_path):
    folder = tmp_path / "src"
    (folder / "in").mkdir(parents=True)
    day = [dt.datetime(2025, 6, d, 12) for d in range(1, 9)]
    june = dt.date(2025, 6, 1)
    # Made-up entries: the limit of 100 is first passed on the 6th, then, once a late file is in, on the 4th.
    first = [(1, june, 900.0, 60.0, None, 0.0, 0.0, day[1]), (2, june, 0.0, 50.0, 0.0, 0.0, 0.0, day[5]), (3, june, 0.0, -40.0, 100.0, 0.0, 0.0, day[6])]
    late = [(4, june, 0.0, 45.0, 0.01, 0.0, 0.0, day[3])]
    out = str(tmp_path / "out")

    def run():
        schema = spark.createDataFrame([], LEDGER).schema
        stream = spark.readStream.schema(schema).option("pathGlobFilter", "ledger.parquet*").parquet(str(folder / "in"))
        S.start_budget_alerts(stream, out, limit=100.0).awaitTermination()
        return {tuple(r) for r in newest_version(spark, f"{out}/alerts").collect()}

    _drop(spark, first, LEDGER, str(folder), "ledger", "p1")
    assert run() == run() == {(june, "Food & Drink", day[5].date(), 110.0)}
    _drop(spark, late, LEDGER, str(folder), "ledger", "p2")
    assert run() == {(june, "Food & Drink", day[3].date(), 105.0), (june, "Rent", day[6].date(), 100.01)}


def test_readers_find_whole_versions(spark, tmp_path):
    write = version_writer(str(tmp_path / "result"))
    for batch in (0, 1, 1, 2, 3):
        write(spark.range(batch + 1), batch)
        assert newest_version(spark, str(tmp_path / "result")).count() == batch + 1
    assert sorted(path.name for path in (tmp_path / "result").iterdir()) == [f"{n:012d}" for n in (2, 3)]
