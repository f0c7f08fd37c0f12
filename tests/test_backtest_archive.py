import datetime as dt
import gzip
import json
import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from poolscope import jobs
from poolscope.operators import analysis as A
from poolscope.plans import backtest as BT
from tests.helpers import assert_same


def test_hourly_states_match_one_analysis_per_hour(spark, data_root):
    folder = f"{data_root}/sf0.01"
    history = jobs._history(spark, folder)
    got = BT.hourly_screener_states(history)
    hours = [r["as_of"] for r in got.select("as_of").distinct().collect()]
    lo, hi = history.agg(F.min("created_at"), F.max("created_at")).first()
    h = lo.replace(minute=0, second=0) + dt.timedelta(hours=1)
    expected = []
    while h <= hi:
        out = BT.analysis_as_of(history, h, keep_order=True)
        last = A.latest_rows(out).select(
            F.lit(h.isoformat(sep=" ")).cast("timestamp_ntz").alias("as_of"), "pair_id", "time",
            "liquidity", *[F.col(c) for c in BT.HOURLY_COLUMNS])
        expected.append(last.toPandas())
        h += dt.timedelta(hours=1)
    exp = pd.concat(expected, ignore_index=True)
    assert hours
    assert_same(got.toPandas(), exp)


def test_as_of_after_newest_equals_full_analysis(spark, data_root):
    folder = f"{data_root}/sf0.001"
    history = jobs._history(spark, folder)
    full = A.analyse(history)
    late = BT.analysis_as_of(history, dt.datetime(2100, 1, 1))
    assert full.exceptAll(late).count() == 0 and late.exceptAll(full).count() == 0


def test_archive_round_trip(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    got = jobs.archive_pages(spark, folder).toPandas()
    pages = jobs._pages(spark, folder).toPandas()
    expected = []
    for r in pages.itertuples():
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(r.created_at))
        body = r.body.replace("\r", "").replace("\n", "")
        expected.append((t.date(), '{"timestamp": "%s", "data": %s}' % (t.strftime("%Y_%m_%dT%H_%M:%S"), body)))
    exp = pd.DataFrame(expected, columns=["day", "line"])
    assert sorted(map(tuple, got.astype(str).values)) == sorted(map(tuple, exp.astype(str).values))


def test_archive_files_are_gzipped_day_folders(spark, data_root, tmp_path):
    from poolscope.plans.archive import archive_pages
    path = str(tmp_path / "archive")
    archive_pages(jobs._pages(spark, f"{data_root}/sf0.01"), path)
    days = sorted(os.listdir(path))
    assert [d for d in days if d.startswith("day=")]
    for d in days:
        if d.startswith("day="):
            files = [f for f in os.listdir(os.path.join(path, d)) if f.endswith(".gz")]
            assert files
            with gzip.open(os.path.join(path, d, files[0]), "rt") as fh:
                assert fh.readline().startswith("{\"timestamp\": ")


def _decode_by_hand(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("timestamp"), str):
        return None
    data = obj.get("data")
    if not isinstance(data, dict) or not isinstance(data.get("pairs"), list):
        return None
    try:
        ts = dt.datetime.strptime(obj["timestamp"], "%Y_%m_%dT%H_%M:%S")
    except ValueError:
        return None
    if len(obj["timestamp"]) != 19:
        return None
    total = data.get("total")
    total = total if isinstance(total, int) and not isinstance(total, bool) else None
    return ts, len(data["pairs"]), total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_decode_matches_python_json(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = jobs._archive_lines(spark, folder).toPandas()
    rows = []
    for r in lines.itertuples():
        d = _decode_by_hand(r.line)
        if d:
            rows.append((r.file_name, r.line_no, d[0], d[1], d[2]))
    exp = pd.DataFrame(rows, columns=["file_name", "line_no", "archived_at", "n_pairs", "total"])
    got = jobs.archive_decode(spark, folder).toPandas()
    assert len(got) == len(exp)
    g = got.sort_values(["file_name", "line_no"]).reset_index(drop=True)
    e = exp.sort_values(["file_name", "line_no"]).reset_index(drop=True)
    assert list(g.file_name) == list(e.file_name) and list(g.line_no) == list(e.line_no)
    assert list(g.n_pairs) == list(e.n_pairs)
    assert [None if pd.isna(x) else int(x) for x in g.total] == [None if pd.isna(x) else int(x) for x in e.total]


def test_archive_replay_ignores_repeated_lines(spark, data_root):
    lines = jobs._archive_lines(spark, f"{data_root}/odd")
    doubled = lines.unionByName(lines.withColumn("line_no", F.col("line_no") + 100000))
    from poolscope.plans.archive import replay
    a = replay(lines).drop("line_no")
    b = replay(doubled).drop("line_no")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _rank_ok(values, q, v):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = jobs.approx_liquidity_quantiles(spark, folder).toPandas()
    hist = jobs._history(spark, folder).toPandas()
    hist = hist[hist.liquidity.notna()]
    by_poll = hist.groupby("created_at").liquidity.apply(list)
    assert len(got) == len(by_poll)
    for r in got.itertuples():
        vals = by_poll[r.created_at]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)


def test_approx_pools_and_quote_shares(spark, data_root):
    folder = f"{data_root}/odd"
    got = jobs.approx_active_pools_per_day(spark, folder).toPandas()
    hist = jobs._history(spark, folder).toPandas()
    pairs = jobs._pairs(spark, folder).toPandas()
    snaps = jobs._landed(spark, folder).toPandas()
    h = hist.merge(pairs, left_on="pair_id", right_on="id")
    a = pd.DataFrame({"day": h.created_at.dt.date, "address": h.pair_address})
    act = snaps[snaps.volume.map(lambda v: v is not None and v["hour_24"] is not None and v["hour_24"] > 0)
                & snaps.address.notna()]
    b = pd.DataFrame({"day": pd.to_datetime(act.created_at, unit="s").dt.date, "address": act.address})
    exact = pd.concat([a, b]).groupby("day").address.nunique()
    for r in got.itertuples():
        assert abs(r.approx_pools - exact[r.day]) <= 0.05 * exact[r.day]
    assert len(got) == len(exact)
    shares = snaps.mint_y.value_counts(dropna=True) / len(snaps)
    top = jobs.approx_top_quote_tokens(spark, folder).toPandas().set_index("mint_y").approx_share
    for mint, share in shares.items():
        if share >= 0.05:
            assert abs(top[mint] - share) <= 0.01
        if share < 0.04:
            assert mint not in top.index
