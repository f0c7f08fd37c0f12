"""Closing readings: by hand, in several runs, with late rows, and as the base of the analysis refresh."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from poolscope import jobs, schemas
from poolscope.operators import analysis as A
from poolscope.operators import readings as R
from poolscope.plans import readings as RD
from poolscope.plans.store import Store
from tests.helpers import assert_same

NAN = float("nan")


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def table(spark, rows):
    return spark.createDataFrame(rows, schemas.PAIR_HISTORY)


def test_readings_by_hand(spark):
    rows = table(spark, [
        (at(1, 5), 1, 10.0, 100.0, 1.0, 5.0), (at(1, 6), 1, NAN, 90.0, 2.0, None),
        (at(1, 6), 1, NAN, 90.0, 2.0, None),  # stored twice
        (at(3, 1), 1, 11.0, NAN, 3.0, None), (at(3, 2), 2, 7.0, 70.0, 1.0, None), (at(4), 3, 1.0, 1.0, 1.0, 1.0)])
    found = sorted(map(tuple, R.closing_readings(rows, dt.date(2026, 3, 1), dt.date(2026, 3, 3)).where("pair_id < 3").collect()))
    day = [dt.date(2026, 3, d) for d in range(5)[1:]]
    assert found == [(day[0], 1, at(1, 6), 10.0, 90.0, 2.0, 5.0), (day[1], 1, at(1, 6), 10.0, 90.0, 2.0, 5.0),
                     (day[2], 1, at(3, 1), 11.0, 90.0, 3.0, 5.0), (day[2], 2, at(3, 2), 7.0, 70.0, 1.0, None)]


def made_up_history(seed, days, pools=6):
    rng, rows = random.Random(seed), []
    for pool in range(pools):
        for day in days:
            if rng.random() < 0.6:
                for hour in sorted(rng.sample(range(24), rng.randint(1, 6))):
                    rows.append((at(day, hour, rng.randint(0, 59)), pool, rng.choice([NAN, 1.5, 2.5]), rng.choice([NAN, 50.0, 60.0]),
                                 float(rng.randint(0, 99)), rng.choice([None, None, float(rng.randint(0, 9))])))
    return rows


def test_runs_add_closed_days_and_late_rows_correct_them(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create()
    assert RD.update_closing_readings(store) == [] and RD.current_analysis(store).count() == 0
    parts = [made_up_history(1, range(2, 6)), made_up_history(2, range(6, 9)), made_up_history(3, [4], pools=3), made_up_history(4, [12])]
    written = []
    for part in parts:
        store.append_history(table(spark, part))
        written.append([d.day for d in RD.update_closing_readings(store)])
        history, newest = store.history(), A.newest_time(store.history())
        whole = R.closing_readings(history.where(F.to_date("created_at") < F.lit(newest.date())),
                                   history.agg(F.to_date(F.min("created_at"))).first()[0], newest.date() - dt.timedelta(days=1))
        assert_same(RD.read_closing_readings(store).toPandas(), whole.toPandas())
        assert_same(RD.current_analysis(store).toPandas(), A.analyse(history).toPandas())
        assert RD.update_closing_readings(store) == []
    # the second run starts at the day that was still open, the third at the day of the late rows
    assert written == [[2, 4], [5, 7], [4, 7], [8, 11]]


def test_a_stopped_run_is_done_again(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create()
    store.append_history(table(spark, made_up_history(5, range(1, 4))))
    # a folder as a stopped run leaves it, without its list of sources
    (tmp_path / "closing_readings" / "version=99999999999999999999" / "day=2026-03-01").mkdir(parents=True)
    assert RD.read_closing_readings(store).count() == 0
    assert len(RD.update_closing_readings(store)) == 2 and RD.read_closing_readings(store).count() > 0


def test_a_refresh_reads_no_old_day(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create()
    store.append_history(table(spark, made_up_history(6, range(1, 10))))
    plan = RD.current_analysis(store)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "last_seen" not in line]
    newest = store.history().agg(F.to_date(F.max("created_at"))).first()[0]
    assert scans and all(f">= {newest - dt.timedelta(days=1)}" in line.split("PartitionFilters: [")[1] for line in scans), plan


def test_refresh_equals_the_analysis_of_all_stored_history(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    history = jobs._history(spark, folder).unionByName(jobs.read_table(spark, folder, "older_history"))
    store = Store(spark, jobs.fresh_folder(spark, "readings-test"), {"pair_history": history})
    store.create()
    assert_same(RD.refresh_analysis(store).toPandas(), A.analyse(history).toPandas(), rtol=1e-6, atol=1e-6)
