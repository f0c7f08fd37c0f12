"""Reports and checks over small made-up tables, with every value worked out by hand."""

import datetime as dt
import json

import pytest

from poolscope import schemas
from poolscope.operators import approx as X
from poolscope.operators import checks as C
from poolscope.operators import dimensions as D
from poolscope.operators import reports as R
from poolscope.operators import snapshot as S
from poolscope.plans import archive as ARC
from poolscope.plans import load as L
from poolscope.plans.store import Store

NAN = float("nan")


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    tokens = spark.createDataFrame([(1, "mA", "A"), (2, "mB", None), (3, "mC", "C"), (4, "mD", "D")], schemas.TOKENS)
    pairs = spark.createDataFrame([
        (1, "P1", "A-B", 1, 2, 1, 0.1, False, False), (2, "P2", "B-A", 2, 1, 1, 0.1, True, False),
        (3, "P3", "C-C", 3, 3, 1, 0.1, False, False), (4, "P4", "A-C", 1, 3, 1, 0.1, False, True)], schemas.PAIRS)
    history = spark.createDataFrame([
        (at(1, 1), 1, 1.0, 10.0, 5.0, 1.0), (at(1, 9), 1, 1.0, 20.0, 9.0, None), (at(2, 1), 1, 1.0, 30.0, 8.0, 4.0),
        (at(2, 1), 1, 1.0, 30.0, 8.0, 4.0), (at(1, 2), 2, 1.0, 7.0, 1.0, None), (at(2, 2), 3, 1.0, NAN, 2.0, 2.0)], schemas.PAIR_HISTORY)
    return tokens, pairs, history


def test_exposure_of_tokens(tables):
    tokens, pairs, history = tables
    assert rows(R.token_exposure(history, pairs, tokens)) == [
        (1, "mA", "A", 3, 37.0, 1), (2, "mB", None, 2, 37.0, 0), (3, "mC", "C", 2, None, 1)]


def test_daily_volume(tables):
    day = [dt.date(2026, 3, d) for d in (1, 2)]
    # the fee counter is filled before differences are taken; the repeated row adds nothing but itself
    assert rows(R.daily_pair_volume(tables[2])) == [
        (1, day[0], 2, 4.0, 0.0), (1, day[1], 2, -1.0, 3.0), (2, day[0], 1, None, None), (3, day[1], 1, None, None)]


def test_samples_in_key_order(tables):
    found = [tuple(r) for r in R.sample_rows(*tables, n=2).orderBy("table_name", "rank").collect()]
    assert found == [("pair_history", 1, 1, at(1, 1), None), ("pair_history", 2, 2, at(1, 2), None), ("pairs", 1, 1, None, "P1"),
                     ("pairs", 2, 2, None, "P2"), ("tokens", 1, 1, None, "mA"), ("tokens", 2, 2, None, "mB")]


def test_violated_constraints(spark, tables):
    tokens, pairs, history = tables
    assert rows(C.constraint_violations(tokens, pairs, history)) == [("pair_history", "liquidity", "not_null", 1)]
    doubled = tokens.union(tokens.where("id = 1")).union(spark.createDataFrame([(9, None, "x")], "id long, mint string, symbol string"))
    assert rows(C.constraint_violations(doubled, pairs, history.where("pair_id = 1"))) == [
        ("tokens", "id", "unique", 2), ("tokens", "mint", "not_null", 1), ("tokens", "mint", "unique", 2)]


def test_freshness(spark, tables):
    epochs = spark.createDataFrame([(int(at(2, 2).replace(tzinfo=dt.UTC).timestamp()) - 1,), (0,)], "created_at long")
    found = C.freshness({"history": tables[2], "pages": epochs}, at(2, 2) + dt.timedelta(seconds=60))
    assert rows(found) == [("history", at(2, 2), 60, False), ("pages", at(2, 2) - dt.timedelta(seconds=1), 61, True)]


@pytest.fixture(scope="module")
def analysis(spark):
    metrics = [f"{m}_{h}{e}" for h in ("1h", "1d") for m, e in (("pct_minutes_with_volume", ""), ("liquidity", "_avg"), ("fees", "_avg"),
                                                                ("24h_fee_to_tvl", "_avg"), ("geek_24h_fee_to_tvl", "_avg"))]
    schema = "pair_id long, _i int, time timestamp_ntz, liquidity double, " + ", ".join(f"`{m}` double" for m in metrics)
    return spark.createDataFrame([(p, i, at(1, i), 5.0, *[10 * y + k for k in range(10)]) for p, i, y in
                                  [(1, 0, 99.0), (1, 1, 3.0), (2, 0, 50.0), (3, 4, 3.0), (4, 0, 60.0), (7, 0, 70.0)]], schema)


def test_latest_metrics_with_names(tables, analysis):
    tokens, pairs, _ = tables
    found = {r.pair_id: r for r in R.latest_pair_metrics(analysis, pairs, tokens).collect()}
    assert set(found) == {1, 2, 3, 4}  # 7 is not stored
    assert tuple(found[1]) == (1, "P1", "A-B", "A", None, False, False, at(1, 1), 5.0, *[30.0 + k for k in range(10)])


def test_best_visible_pools(tables, analysis):
    found = [tuple(r) for r in R.top_pools_by_yield(analysis, tables[1], "1h", 5).collect()]
    # of equal yields the smaller address comes first; hidden and blacklisted pools are left out
    assert found == [(1, 1, "P1", "A-B", 34.0, 33.0, 31.0), (2, 3, "P3", "C-C", 34.0, 33.0, 31.0)]


def test_yield_percentiles(spark):
    values = spark.createDataFrame([(float(v),) for v in range(1, 201)] + [(None,)], "`geek_24h_fee_to_tvl_1h_avg` double")
    assert rows(X.yield_percentiles(values)) == [(200, 100.0, 180.0, 198.0)]


def landed(spark, *given):
    """Made-up landed rows: the given fields over those of one active pool."""
    pool = {"created_at": 0, "page": 0, "pos": 0, "address": "P1", "name": "A-B", "mint_x": "mA", "mint_y": "mB", "bin_step": 1,
            "base_fee_percentage": "1", "liquidity": "5", "cumulative_trade_volume": "9", "cumulative_fee_volume": "2",
            "current_price": 1.0, "hide": False, "is_blacklisted": False, "volume": {"hour_24": 1.0}}
    return spark.createDataFrame([pool | g for g in given], schemas.LANDED_POOL)


def test_counts_of_polls(spark):
    off = {"volume": {"hour_24": 0.0}}
    data = landed(spark, {}, {}, {"pos": 1}, {"page": 2, "address": "P2"}, {"page": 2, "address": None}, {"page": 3, "address": "P3"} | off,
                  {"created_at": 60, "name": "none"}, {"created_at": 60, "name": "none"})
    assert rows(R.poll_counts(data)) == [(0, 3, 5, 1, 2, 1), (60, 1, 1, 1, 0, 0)]


def test_conflicting_symbols(spark, tables):
    snap = S.snapshot(landed(spark, {}, {"created_at": 60, "name": "A-b"}, {"created_at": 120, "name": "A-B", "mint_y": "mX"},
                             {"created_at": 180, "name": "X-A-Y", "mint_y": "mX"}))
    assert rows(D.token_symbol_conflicts(snap, tables[0])) == [("mA", 2, "A", "A"), ("mB", 2, "B", None), ("mX", 2, "B", None)]


def test_changed_attributes(spark, tables):
    tokens, pairs, _ = tables
    snap = S.snapshot(landed(spark, {}, {"created_at": 60, "hide": True, "mint_y": "mD"}, {"created_at": 120, "hide": True}, {"address": "new", "hide": True}))
    times = [dt.datetime(1970, 1, 1, 0, m) for m in range(3)]
    assert rows(R.pair_attribute_changes(snap, pairs, tokens)) == [
        ("P1", "hide", "false", "true", times[1], times[2], 2), ("P1", "mint_y", "mB", "mD", times[1], times[1], 1)]


def page_body(*addresses):
    # a made-up page that lists active pools
    return json.dumps({"total": 1, "pairs": [{
        "address": a, "name": "A-B", "mint_x": "mA", "mint_y": "mB", "bin_step": 1, "base_fee_percentage": "1", "liquidity": "7",
        "cumulative_trade_volume": "5", "cumulative_fee_volume": "1", "current_price": 2.0, "hide": False, "is_blacklisted": False,
        "volume": {"hour_24": 3.0}} for a in addresses]})


def test_backfill_reports_each_file(spark, tmp_path):
    def line(minute, *addresses):
        return f'{{"timestamp": "2026_03_01T10_{minute:02}:00", "data": {page_body(*addresses)}}}'

    lines = spark.createDataFrame([("b", 1, line(1, "P1", "P2")), ("b", 2, line(2, "P2")), ("b", 3, "cut {"), ("a", 1, line(0, "P1")),
                                   ("a", 2, line(0, "P1")), ("c", 1, line(2, "P2"))], schemas.ARCHIVE_LINE)
    store = Store(spark, str(tmp_path))
    store.create()
    report = ARC.backfill(spark, store, lines, offset_hours=2)
    assert [tuple(r) for r in report.collect()] == [("a", 1, 1, 2, 1, 1), ("b", 2, 3, 0, 1, 3), ("c", 1, 1, 0, 0, 0)]
    assert {r.created_at for r in store.history().collect()} == {dt.datetime(2026, 3, 1, 8, m) for m in range(3)}
    assert L.load(store, ARC.replay(lines).withColumnRenamed("line_no", "page"))[0].new_pair_history_added == 0
