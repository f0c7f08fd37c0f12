"""Token gaps, token prices, net yields and the fee forecast: against reference SQL, plain loops, or by hand."""

import datetime as dt
import math
import os
import random

import pytest

from poolscope import jobs, schemas
from poolscope.operators import markets, tokens
from poolscope.plans import forecast as FC
from tests.helpers import compare_with_sql


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


@pytest.mark.parametrize("job,sql", [
    (jobs.stored_history_gaps_by_token, tokens.TOKEN_HISTORY_GAPS_SQL), (jobs.pool_net_yield, markets.POOL_NET_YIELD_SQL)])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, job, sql, size):
    folder = os.path.join(data_root, size)
    if os.path.isdir(folder):
        compare_with_sql(job(spark, folder), folder, sql)


def pool_table(spark, pools):
    return spark.createDataFrame([(i, f"P{i}", f"n{i}", x, y, 1, 0.1, False, False) for i, x, y in pools], schemas.PAIRS)


def token_table(spark, n):
    return spark.createDataFrame([(i, f"m{i}", None) for i in range(n)], schemas.TOKENS)


def expected_prices(pools, latest, base):
    found = {base: (1.0, 0, None)}
    while True:
        new = {}
        for i, x, y in pools:
            price, liquidity = latest.get(i, (0, 0))
            if x != y and 0 < price < math.inf and 0 < liquidity < math.inf:
                for known, other in ((x, y), (y, x)):
                    if known in found and other not in found:
                        value = found[known][0] * price if other == x else found[known][0] / price
                        new.setdefault(other, []).append((-liquidity, i, value, found[known][1] + 1))
        if not new:
            return found
        found |= {t: (value, hops, i) for t, (_, i, value, hops) in ((t, min(ways)) for t, ways in new.items())}


@pytest.mark.parametrize("seed", [1, 2])
def test_prices_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    pools = [(i, rng.randrange(20), rng.randrange(20)) for i in range(45)]
    latest = {i: (rng.choice([0.0, math.nan, math.inf, 2.0, 4.0, 8.0, 16.0]), rng.choice([0.0, 5.0, 5.0, 7.0])) for i, _, _ in pools[1:]}
    history = spark.createDataFrame([(at(1), i, 3.0, 9.0, 1.0, 1.0) for i in latest] + [(at(2), i, p, q, 1.0, 1.0) for i, (p, q) in latest.items()],
                                    schemas.PAIR_HISTORY)
    used = {t for _, x, y in pools for t in (x, y)}
    most = min(used, key=lambda t: (-sum(t in p[1:] for p in pools), t))
    expected = expected_prices(pools, latest, most)
    got = tokens.token_prices(history, pool_table(spark, pools), token_table(spark, 30)).collect()
    assert {r.token_id: (r.price, r.hops, r.via_pair_id) for r in got} == {t: expected.get(t, (None,) * 3) for t in used}
    assert len(expected) > 4


def test_prices_of_empty_tables(spark):
    empty = spark.createDataFrame([], schemas.PAIR_HISTORY)
    assert tokens.token_prices(empty, spark.createDataFrame([], schemas.PAIRS), token_table(spark, 2)).count() == 0
    found = tokens.token_prices(empty, pool_table(spark, [(1, 0, 1)]), token_table(spark, 2), base=1).collect()
    assert sorted((r.token_id, r.price, r.hops) for r in found) == [(0, None, None), (1, 1.0, 0)]


def test_net_yield_is_the_same_with_sides_swapped(spark):
    # price times four: 100 * (2 - 1)^2 / 5 is lost, and 3 of 60 earned
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    for prices in ((0.5, 2.0, 2.0), (2.0, 0.5, 0.5)):
        readings = spark.createDataFrame([(d, 7, p, 60.0, f) for d, p, f in zip(days, prices, (1.0, 4.0, 4.0))] + [(days[0], 8, 1.0, 1.0, None), (days[1], 8, 1.0, 1.0, 2.0)],
                                         "day date, pair_id long, price double, liquidity double, cumulative_fee_volume double")
        found = sorted(markets.pool_net_yield(readings, pool_table(spark, [(1, 0, 1)])).collect())
        assert [(r.day, r.pair_id, r.name) for r in found] == [(days[1], 7, None), (days[2], 7, None)]
        assert [v for r in found for v in r[4:]] == pytest.approx([5.0, -20.0, -15.0, 0.0, 0.0, 0.0])


def test_hourly_fees_by_hand(spark):
    rows = [(at(1, 0, 30), None), (at(1, 1), 9.0), (at(1, 1, 40), 18.0), (at(1, 4, 10), 117.0), (at(1, 5, 10), 100.0), (at(1, 7, 5), None)]
    history = spark.createDataFrame([(t, 1, 1.0, 1.0, 1.0, f) for t, f in rows], schemas.PAIR_HISTORY)
    found = sorted((r.hour.hour, r.actual, r.previous) for r in FC.hourly_fees(history, at(1, 6)).collect())
    # the counter stands at 9 at one o'clock, 18 at two, 117 at five and 100 from six on
    assert found == [(2, 0.0, 1.0), (3, 0.0, 0.0), (4, 2.0, 0.0), (5, 0.0, 2.0), (6, 0.0, 0.0)]


def test_the_forecast_beats_the_hour_before(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tested = jobs.fee_forecast(spark, folder)
    errors = FC.forecast_errors(tested).first()
    assert errors.rows >= 300 and errors.forecast_error < errors.previous_error
    assert tested.where("forecast IS NULL OR isnan(forecast) OR forecast < 0").count() == 0


def test_the_next_hour_is_forecast_for_every_pool(spark):
    rows = [(at(1 + h // 24, h % 24, 5), p, 1.0, 1.0, 1.0, 9.0 * h * p) for h in range(60) for p in (1, 2)]
    history = spark.createDataFrame(rows, schemas.PAIR_HISTORY)
    found = {r.pair_id: (r.hour, r.forecast) for r in FC.forecast_next_hour(history).collect()}
    # both pools earn the same every hour
    assert found == {p: (at(3, 12), pytest.approx(math.log10(1 + 9 * p), abs=0.05)) for p in (1, 2)}
    empty = history.limit(0)
    assert FC.forecast_next_hour(empty).count() == 0 and FC.backtest_forecast(empty).count() == 0
