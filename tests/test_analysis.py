import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from poolscope import jobs
from poolscope.operators import analysis as A
from poolscope.operators import analysis_sql as Q
from poolscope.schemas import PAIR_HISTORY
from tests.helpers import compare_with_sql

T0 = dt.datetime(2024, 1, 1, 0, 0, 7)


def history(spark, rows):
    return spark.createDataFrame(rows, PAIR_HISTORY)


def test_golden_five_minute_metrics(spark):
    # One pool with a NULL fee counter, a gap and a falling counter.
    rows = [
        (T0, 1, 1.0, 100.0, 1000.0, 10.0),
        (T0 + dt.timedelta(minutes=1), 1, 1.0, 110.0, 1100.0, 11.0),
        (T0 + dt.timedelta(minutes=2), 1, 1.0, 120.0, 1100.0, None),
        (T0 + dt.timedelta(minutes=3), 1, 1.0, 130.0, 1400.0, 14.0),
        (T0 + dt.timedelta(minutes=4), 1, 1.0, 140.0, 1400.0, 14.0),
        (T0 + dt.timedelta(minutes=5), 1, 1.0, 150.0, 1600.0, 16.0),
        (T0 + dt.timedelta(minutes=9), 1, 1.0, 160.0, 1500.0, 15.0),
    ]
    out = A.analyse(history(spark, rows), horizons=(5,)).orderBy("time").collect()
    assert len(out) == 6
    assert [r.trade_volume for r in out] == [100, 0, 300, 0, 200, -100]
    assert [r.fee_volume for r in out] == [1, 0, 3, 0, 2, -1]
    assert [r.liquidity_5m_avg for r in out] == [None, None, None, 120, 130, 140]
    assert [r.pct_minutes_with_volume_5m for r in out][4:] == [60, 40]
    assert [r.fees_5m_avg for r in out][4:] == [6, 4]
    assert out[3]["24h_fee_to_tvl_5m_avg"] is None
    assert round(out[4]["24h_fee_to_tvl_5m_avg"], 6) == 1329.230769
    assert round(out[5]["24h_fee_to_tvl_5m_avg"], 6) == 822.857143
    assert round(out[4]["geek_24h_fee_to_tvl_5m_avg"], 6) == 1185.092619
    assert round(out[5]["geek_24h_fee_to_tvl_5m_avg"], 6) == 739.355456


def test_single_row_and_null_fee_pools_give_nothing(spark):
    rows = [(T0, 1, 1.0, 5.0, 1.0, 1.0)]
    rows += [(T0 + dt.timedelta(minutes=i), 2, 1.0, 5.0, float(i), None) for i in range(10)]
    assert A.analyse(history(spark, rows)).count() == 0


def test_full_day_boundaries(spark):
    rows = [(T0 + dt.timedelta(minutes=i), 7, 1.0, 1000.0 + i, 10.0 * i, float(i)) for i in range(1442)]
    out = A.analyse(history(spark, rows)).orderBy("time").collect()
    assert len(out) == 1440
    assert [r.fees_1d_avg is not None for r in out].count(True) == 1
    assert out[-1].fees_1d_avg == 1440.0
    assert [r.liquidity_1d_avg is not None for r in out].count(True) == 2


def test_fill_uses_rows_before_the_cut(spark):
    rows = [(T0, 3, 2.0, 50.0, 1.0, 9.0)]
    rows += [(T0 + dt.timedelta(days=1, minutes=i), 3, 2.0, 50.0, 1.0 + i,
              None if i == 0 else 9.0 + i) for i in range(3)]
    kept = A.trailing_day(history(spark, rows)).orderBy("created_at").collect()
    assert kept[0].cumulative_fee_volume == 9.0


def test_nan_is_null_and_two_polls_in_a_minute_stay(spark):
    rows = [(T0, 4, float("nan"), 10.0, 1.0, 1.0), (T0 + dt.timedelta(seconds=20), 4, 3.0, 10.0, 2.0, 2.0),
            (T0 + dt.timedelta(minutes=1), 4, float("nan"), 10.0, 3.0, 3.0)]
    filled = A.forward_fill(history(spark, rows)).orderBy("created_at").collect()
    assert filled[0].price is None and filled[2].price == 3.0
    assert filled[0].time == filled[1].time


def _draining_pool(spark, n):
    # A pool whose liquidity drains from about 10^9 to about 10, with noise.
    rows = []
    for i in range(n):
        liq = 1e9 * math.exp(-i / 60.0) + 10 + (i % 7) * 0.37
        row = (T0 + dt.timedelta(minutes=i), 9, 1.0, liq, 5.0 * i + (i % 3), 0.01 * i + (i % 5) * 0.001)
        rows.append(row)
        if i % 97 == 0:
            rows.append(row)  # an exact repeat, as a poll loaded twice leaves
    rows += [(T0 + dt.timedelta(minutes=i), 10, 1.0, 1e9, 2.0 * i, 0.5 * i) for i in range(n)]
    return history(spark, rows)


def test_linear_forms_match_plain_frames(spark):
    hist = _draining_pool(spark, 1441)
    fast = A.analyse(hist, keep_std=True)
    deltas = A.with_deltas(A.fill_and_cut(hist))
    w = Window.partitionBy("pair_id").orderBy("_i")
    checks = []
    for n in (360, 720, 1440):
        frame = w.rowsBetween(-(n - 1), 0)
        full = F.count("liquidity").over(frame) == n
        checks += [F.when(full, F.avg("liquidity").over(frame)).alias(f"p_avg_{n}"),
                   F.when(full, F.stddev_samp("liquidity").over(frame)).alias(f"p_std_{n}"),
                   F.when(F.count("fee_volume").over(frame) == n,
                          F.sum("fee_volume").over(frame)).alias(f"p_fee_{n}")]
    plain = deltas.select("pair_id", "_i", *checks)
    by_key = {(r.pair_id, r._i): r for r in plain.collect()}
    ordered = A.analyse(hist, keep_std=True, keep_order=True).collect()
    assert len(ordered) == fast.count() > 0
    for r in ordered:
        p = by_key[(r.pair_id, r._i)]
        for n, label in ((360, "6h"), (720, "12h"), (1440, "1d")):
            for got, exp in ((r[f"liquidity_{label}_avg"], p[f"p_avg_{n}"]),
                             (r[f"liquidity_{label}_std"], p[f"p_std_{n}"]),
                             (r[f"fees_{label}_avg"], p[f"p_fee_{n}"])):
                if exp is None:
                    assert got is None
                else:
                    assert got == pytest.approx(exp, rel=1e-9, abs=1e-6)


def test_constant_liquidity_gives_equal_yields(spark):
    out = A.analyse(_draining_pool(spark, 400)).filter("pair_id = 10 AND fees_6h_avg IS NOT NULL").collect()
    assert out
    for r in out:
        assert r["24h_fee_to_tvl_6h_avg"] == pytest.approx(r["geek_24h_fee_to_tvl_6h_avg"], rel=1e-12)


def test_zero_liquidity_gives_null_ratios(spark):
    rows = [(T0 + dt.timedelta(minutes=i), 5, 1.0, 1e9 if i < 3 else 0.0, float(i), float(i)) for i in range(20)]
    out = A.analyse(history(spark, rows), horizons=(5,)).orderBy("time").collect()
    last = out[-1]
    assert last.liquidity_5m_avg == 0.0
    assert last["24h_fee_to_tvl_5m_avg"] is None and last["geek_24h_fee_to_tvl_5m_avg"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("pair_history_analysis", Q.PAIR_HISTORY_ANALYSIS_SQL),
    ("forward_fill", Q.FORWARD_FILL_SQL),
    ("trailing_day", Q.TRAILING_DAY_SQL),
    ("counter_deltas", Q.COUNTER_DELTAS_SQL),
    ("newest_minute", Q.NEWEST_MINUTE_SQL),
    ("liquidity_stddev", Q.LIQUIDITY_STDDEV_SQL),
    ("adjusted_fee_yield", Q.ADJUSTED_FEE_YIELD_SQL),
    ("horizon_labels", Q.HORIZON_LABELS_SQL),
])
def test_matches_reference_sql(spark, data_root, scale, name, sql):
    folder = f"{data_root}/{scale}"
    compare_with_sql(getattr(jobs, name)(spark, folder), folder, sql)


def test_input_order_does_not_matter(spark, data_root):
    folder = f"{data_root}/sf0.01"
    hist = jobs._history(spark, folder)
    shuffled = hist.repartition(5, F.rand(7)).orderBy(F.rand(3))
    a = A.analyse(hist).exceptAll(A.analyse(shuffled)).count()
    assert a == 0
