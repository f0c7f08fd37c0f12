"""Reports over pools and markets: against reference SQL, and by hand where SQL would restate too much."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from poolscope import jobs, schemas
from poolscope.operators import analysis as A
from poolscope.operators import markets, snapshot_sql, versions
from poolscope.plans import backtest as BT
from tests.helpers import compare_with_sql


@pytest.mark.parametrize("job,sql", [
    (jobs.token_liquidity_daily, markets.TOKEN_LIQUIDITY_DAILY_SQL), (jobs.market_price_spread, markets.MARKET_PRICE_SPREAD_SQL),
    (jobs.pair_versions, snapshot_sql.PAIR_VERSIONS_SQL), (jobs.reported_volume_check, snapshot_sql.REPORTED_VOLUME_CHECK_SQL)])
def test_reports_match_sql(spark, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.01")
    compare_with_sql(job(spark, folder), folder, sql)


def test_the_newest_day_equals_the_exposure_of_tokens(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    daily = jobs.token_liquidity_daily(spark, folder).toPandas()
    newest = daily[daily.day == daily.day.max()].set_index("token_id").total_liquidity
    exposure = jobs.token_exposure(spark, folder).where("pools > pools_without_history").toPandas().set_index("token_id").total_liquidity
    assert len(newest) == len(exposure) and (newest - exposure[newest.index]).abs().max() <= 1e-9 * exposure.max()


def at(hour, minute=0):
    return dt.datetime(2026, 3, 1, hour, minute)


def test_swapping_sides_changes_no_spread(spark):
    # made-up pools of one market; 4 has one token on both sides, and 5 bad prices
    pairs = [(1, 10, 20), (2, 20, 10), (3, 10, 20), (4, 10, 10), (5, 10, 20)]
    history = [(at(1), 1, 4.0), (at(1), 1, 4.0), (at(1), 2, 0.2), (at(1), 3, 5.0), (at(1), 4, 1.0), (at(1), 5, 0.0), (at(2), 1, 4.0),
               (at(2), 5, float("nan")), (at(2), 5, float("inf"))]
    for swapped in (False, True):
        p = spark.createDataFrame([(i, y, x) if swapped else (i, x, y) for i, x, y in pairs], "id long, mint_x_id long, mint_y_id long")
        h = spark.createDataFrame([(t, i, 1 / v if swapped and v else v) for t, i, v in history], "created_at timestamp_ntz, pair_id long, price double")
        assert [tuple(r) for r in markets.market_price_spread(h, p).collect()] == [(at(1), 10, 20, 3, 4.0, 5.0, 25.0, 1, 2)]


def test_fee_changes_by_hand(spark):
    rows = [("a", 1, "n1", 0.1, 5.0), ("a", 2, "n2", 0.1, None), ("a", 3, "n3", 0.1, 9.0), ("a", 4, "n4", 0.2, 10.0),
            ("a", 5, "n5", 0.1, None), ("b", 1, "m", 0.3, 1.0), ("b", 9, "m", 0.3, 2.0), ("A", 2, "x", 0.5, 1.0)]
    snap = spark.createDataFrame([(a, at(h), n, f, c) for a, h, n, f, c in rows],
                                 "address string, created_at timestamp_ntz, name string, base_fee_percentage double, cumulative_fee_volume double")
    assert sorted(map(tuple, versions.fee_changes(snap).collect())) == [
        ("a", at(4), "n4", 0.1, 0.2, at(1), at(3), at(4), 4.0, 0.0), ("a", at(5), "n5", 0.2, 0.1, at(4), at(4), at(5), 0.0, None)]


@pytest.fixture(scope="module")
def pools(spark):
    """Made-up polls of 23 pools over five hours, with gaps, ties and pools that stop."""
    rng, rows = random.Random(8), []
    for pool in range(23):
        fees, rate = 0.0, 1.0 if pool % 5 == 0 else rng.random()
        for minute in range(rng.choice([0, 100]), rng.choice([150, 280, 300]) + 1):
            fees += rate
            if rng.random() < 0.9:
                rows.append((at(minute // 60, minute % 60), pool, 1.0, 0.0 if pool == 7 else 1000.0, float(minute), None if pool == 3 else fees))
    return spark.createDataFrame(rows, schemas.PAIR_HISTORY)


def last_reading(rows, pool, when):
    known = [r for r in rows if r.pair_id == pool and r.created_at <= when]
    return max(known, key=lambda r: r.created_at)


def test_backtest_by_hand(spark, pools):
    rows, expected = pools.collect(), {}
    newest = max(r.created_at for r in rows)
    for hour in range(1, 6):
        if at(hour) + dt.timedelta(hours=1) > newest:
            break
        shown = A.latest_rows(BT.analysis_as_of(pools, at(hour), keep_order=True)).collect()
        found = []
        for r in shown:
            now, later = (last_reading(rows, r.pair_id, at(hour) + dt.timedelta(hours=h)) for h in (0, 1))
            if r["geek_24h_fee_to_tvl_1h_avg"] is not None and now.liquidity:
                outcome = (later.cumulative_fee_volume - now.cumulative_fee_volume) * 2400 / now.liquidity
                found.append((-round(r["geek_24h_fee_to_tvl_1h_avg"], 6), r.pair_id, r["geek_24h_fee_to_tvl_1h_avg"], outcome))
        for place, (_, _, forecast, outcome) in enumerate(sorted(found), 1):
            expected.setdefault((at(hour), math.ceil(10 * place / len(found))), []).append((forecast, outcome))
    got = {(r.as_of, r.decile): r for r in BT.screener_backtest(pools).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    for key, values in expected.items():
        means = [sum(v) / len(values) for v in zip(*values, strict=True)]
        assert got[key].pools == len(values) and [got[key].forecast, got[key].outcome] == pytest.approx(means)


def test_nothing_later_changes_a_forecast(spark, pools):
    later = pools.withColumn("cumulative_fee_volume", F.when(F.col("created_at") > F.lit(at(3)), F.lit(0.0)).otherwise(F.col("cumulative_fee_volume")))
    forecasts = [{(r.as_of, r.pair_id): r.forecast for r in BT.forecast_outcomes(h).where(F.col("as_of") <= F.lit(at(3))).collect()}
                 for h in (pools, later)]
    assert forecasts[0] and forecasts[0] == forecasts[1]


def test_alerts_by_hand(spark, pools, data_root):
    pairs = spark.createDataFrame([(0, "addr", "name")], "id long, pair_address string, name string")
    states = {(r.pair_id, r.as_of): r["geek_24h_fee_to_tvl_1h_avg"] for r in BT.hourly_screener_states(pools).collect()}
    threshold = sorted(v for v in states.values() if v is not None)[len(states) // 3]
    expected = set()
    for (pool, hour), value in states.items():
        before = states.get((pool, hour - dt.timedelta(hours=1)))
        if value is not None and before is not None and (value >= threshold) != (before >= threshold):
            expected.add((hour, pool, "addr" if pool == 0 else None, "name" if pool == 0 else None, "up" if value >= threshold else "down", before, value))
    assert expected and set(map(tuple, BT.yield_alerts(pools, pairs, threshold).collect())) == expected
