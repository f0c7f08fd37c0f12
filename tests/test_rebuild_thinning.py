"""Rebuilding a store from raw data and thinning its old history, also after stopped runs."""

import datetime as dt
import random

import pytest

from poolscope import schemas
from poolscope.operators import analysis as A
from poolscope.plans import load as L
from poolscope.plans import thinning as TH
from poolscope.plans.rebuild import rebuild
from poolscope.plans.store import Store
from tests.helpers import assert_same
from tests.test_values_by_hand import landed, page_body

NAN = float("nan")


def new_store(spark, path):
    store = Store(spark, str(path))
    store.create()
    return store


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up raw data: one pool and poll in all three sources, and each kind of fault."""
    pages = spark.createDataFrame([(60, 0, page_body("P1", "P3")), (60, 1, "<html>")], schemas.API_PAGE)
    rows = landed(spark, {"created_at": 60, "name": "Z-Z"}, {"created_at": 0, "name": "a-B-C", "cumulative_fee_volume": None, "pos": 3},
                  {"created_at": 60, "address": "P2", "mint_x": "mB", "mint_y": "mQ", "name": "x-Q"}, {"created_at": 120, "bin_step": None})
    line = '{"timestamp": "1970_01_01T02_0%s:00", "data": %s}'
    lines = spark.createDataFrame([("f", 1, line % (1, page_body("P1", "P3"))), ("f", 2, line % (3, page_body("P4"))), ("f", 3, "cut {"), ("f", 4, " ")],
                                  schemas.ARCHIVE_LINE)
    return pages, rows, lines


def test_rebuild_by_hand(spark, tmp_path, raw):
    store = new_store(spark, tmp_path)
    found = {(r.created_at.minute, r.pair_address): (r.name, r.symbol_x, r.symbol_y, r.price, r.cumulative_fee_volume) for r in rebuild(store, *raw).collect()}
    # the earliest row names the pool and its tokens; of one poll the fetched page wins
    assert found == {(0, "P1"): ("a-B-C", "a-B", "C", 1.0, None), (1, "P1"): ("a-B-C", "a-B", "C", 2.0, 1.0), (1, "P3"): ("A-B", "a-B", "C", 2.0, 1.0),
                     (1, "P2"): ("x-Q", "C", "Q", 1.0, 2.0), (3, "P4"): ("A-B", "a-B", "C", 2.0, 1.0)}
    assert spark.table("v_pair_history").count() == 5
    rejects = {(r.created_at, r.page, r.pos) for r in store.table("rejects").collect()}
    assert rejects == {(60, 1, None), (120, 0, 0), (None, 3, None)}
    before = [sorted(t.collect(), key=repr) for t in (store.tokens(), store.pairs(), store.history(), store.table("rejects"))]
    rebuild(store, *raw)
    assert before == [sorted(t.collect(), key=repr) for t in (store.tokens(), store.pairs(), store.history(), store.table("rejects"))]


@pytest.mark.parametrize("step", ["load_pairs", "load_history"])
def test_a_stopped_rebuild_is_completed(spark, tmp_path, raw, monkeypatch, step):
    whole, stopped = new_store(spark, tmp_path / "whole"), new_store(spark, tmp_path / "stopped")
    with monkeypatch.context() as broken:
        broken.setattr(L, step, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rebuild(stopped, *raw)
    assert_same(rebuild(stopped, *raw).toPandas(), rebuild(whole, *raw).toPandas())


def made_up_history(seed, pools=5):
    rng, rows = random.Random(seed), []
    for pool in range(pools):
        for day in range(1, 6):
            for hour in rng.sample(range(24), 9):
                for minute in rng.sample(range(60), 3):
                    row = (at(day, hour, minute), pool, rng.choice([NAN, 1.5, 2.5]), rng.choice([NAN, 50.0, 60.0]),
                           float(rng.randint(0, 99)), rng.choice([None, None, float(rng.randint(0, 9))]))
                    rows += [row] * rng.choice([1, 1, 2])
    return rows


def expected_rows(rows, cut):
    """Thinning by a plain loop over each pool's rows in the order of the fill."""
    out, last, kept = [r for r in rows if r[0] >= cut], {}, {}
    for row in sorted((r for r in rows if r[0] < cut), key=lambda r: (r[1], r[0], *[(v is not None and v == v, v if v == v else None) for v in r[2:]])):
        known = last.get(row[1], (None,) * 4)
        last[row[1]] = tuple(k if v is None or v != v else v for v, k in zip(row[2:], known))
        kept[row[1], row[0].replace(minute=0)] = (row[0], row[1], *last[row[1]])
    return sorted(map(repr, out + list(kept.values())))


def stored(store):
    return sorted(repr(tuple(r)) for r in store.history().collect())


def test_thinning_keeps_the_last_filled_row_of_each_hour(spark, tmp_path):
    rows = made_up_history(1)
    store = new_store(spark, tmp_path)
    assert TH.thin_history(store) == []
    store.append_history(spark.createDataFrame(rows, schemas.PAIR_HISTORY))
    analysis = A.analyse(store.history()).toPandas()
    cut = max(r[0] for r in rows).replace(minute=0) - dt.timedelta(days=2)
    assert [d.day for d in TH.thin_history(store, keep_days=2)] == [1, 2, 3]
    assert stored(store) == expected_rows(rows, cut)
    assert_same(A.analyse(store.history()).toPandas(), analysis)
    assert TH.thin_history(store, keep_days=2) == []
    with pytest.raises(ValueError):
        TH.thin_history(store, keep_days=0)


@pytest.mark.parametrize("late", [False, True])
def test_a_stopped_swap_loses_and_doubles_no_row(spark, tmp_path, monkeypatch, late):
    rows = made_up_history(2)
    store = new_store(spark, tmp_path)
    store.append_history(spark.createDataFrame(rows, schemas.PAIR_HISTORY))
    swap = TH._swap_day

    def stop_between_renames(store, tag, day):
        if day.endswith("02"):
            aside = tmp_path / "pair_history" / f"{TH.REPLACED}{tag}"
            aside.mkdir(exist_ok=True)
            (tmp_path / "pair_history" / day).rename(aside / day)
            raise KeyboardInterrupt
        swap(store, tag, day)

    with monkeypatch.context() as broken:
        broken.setattr(TH, "_swap_day", stop_between_renames)
        with pytest.raises(KeyboardInterrupt):
            TH.thin_history(store, keep_days=1)
    if late:  # a row stored for the day while its folder is aside
        rows.append((at(2, 23, 59), 99, 1.0, 1.0, 1.0, 1.0))
        store.append_history(spark.createDataFrame(rows[-1:], schemas.PAIR_HISTORY))
    TH.thin_history(store, keep_days=1)
    assert stored(store) == expected_rows(rows, max(r[0] for r in rows).replace(minute=0) - dt.timedelta(days=1))
    assert TH.finish_swaps(store) == []
