"""Loads that meet faults: replays, pages completed later, text after a page's JSON, changing clocks."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from poolscope import jobs, schemas
from poolscope.functions.columns import hour_floor, minute_floor
from poolscope.operators import analysis as A
from poolscope.operators import checks as C
from poolscope.operators import snapshot as S
from poolscope.plans import backtest as BT
from poolscope.plans import load as L
from poolscope.plans import maintenance as MT
from poolscope.plans.store import Store
from poolscope.sources import pages as P
from poolscope.sources.tables import read_table
from poolscope.streaming import pages as ST


def test_text_after_the_json_object_spoils_a_page(spark):
    # made-up page bodies: a full one, and one followed by the start of an error page
    body = '{"pairs": [{"address": "a"}], "total": 1}'
    pages = spark.createDataFrame([(1, 0, body), (2, 0, body + "<html>")], "created_at BIGINT, page INT, body STRING")
    assert [r.created_at for r in P.bad_pages(pages).collect()] == [2]
    assert [r.created_at for r in P.pool_rows(pages).collect()] == [1]


def test_floors_ignore_the_clocks_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # clocks there skip from 02:00 to 03:00 on this day
        t = F.lit("2026-03-08 02:30:40.5").cast("timestamp_ntz")
        row = spark.range(1).select(minute_floor(t).cast("string").alias("m"), hour_floor(t).cast("string").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026-03-08 02:30:00", "2026-03-08 02:00:00")


def test_a_replayed_batch_reports_the_same_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    store = jobs.layered_store(spark, folder, "replay-test")
    pages = read_table(spark, folder, "api_pages")
    loader = ST.PageBatchLoader(store)
    loader(pages, 0)
    loader.flush()
    first, stored = ST.appended_history(store).count(), store.history().count()
    loader(pages, 0)
    loader.flush()
    assert first > 0
    assert (ST.appended_history(store).count(), store.history().count()) == (first, stored)


def test_a_complete_copy_clears_the_quarantine_of_a_cut_page(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create()
    loader = ST.PageBatchLoader(store, ST.StreamOptions(load=False))
    schema = "created_at BIGINT, page INT, body STRING"
    # a made-up page, first cut short
    loader(spark.createDataFrame([(1_777_777_777, 0, '{"pairs": [')], schema), 0)
    assert ST.quarantine(store).count() == 1
    loader(spark.createDataFrame([(1_777_777_777, 0, '{"pairs": [], "total": 0}')], schema), 1)
    assert ST.quarantine(store).count() == 0
    assert ST.snapshot_state(store).count() == S.snapshot(P.pool_rows(store.table("raw_pages"))).count() == 0


def _listing(liquidity: str) -> str:
    """A made-up page that lists one active pool."""
    return json.dumps({"pairs": [{
        "address": "P1", "name": "AA-BB", "mint_x": "mA", "mint_y": "mB", "bin_step": 1, "base_fee_percentage": "1",
        "liquidity": liquidity, "cumulative_trade_volume": "5", "cumulative_fee_volume": "1", "current_price": 2.0,
        "hide": False, "is_blacklisted": False, "volume": {"hour_24": 3.0}}], "total": 1})


def test_a_lower_page_that_lands_later_gives_the_values(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create()
    loader = ST.PageBatchLoader(store)
    schema, poll = "created_at BIGINT, page INT, body STRING", 1_777_777_200
    loader(spark.createDataFrame([(poll, 1, _listing("999"))], schema), 0)
    assert store.history().count() == 0
    loader(spark.createDataFrame([(poll, 0, _listing("100"))], schema), 1)
    # a much later poll ends the wait of the first
    loader(spark.createDataFrame([(poll + 3600, 0, _listing("50"))], schema), 2)
    assert [r.liquidity for r in store.history().collect()] == [100.0]
    loader.flush()
    assert sorted(r.liquidity for r in ST.appended_history(store).collect()) == [50.0, 100.0]


def test_a_load_writes_new_rows_only_and_leaves_the_base_alone(spark, data_root):
    folder = f"{data_root}/sf0.01"
    store = jobs.layered_store(spark, folder, "layer-test")
    report, appended = L.load(store, jobs._snap(spark, folder))
    written = spark.read.parquet(store.path("pair_history"))
    assert 0 < written.count() == appended.count() == report.new_pair_history_added
    assert store.history().count() == jobs._history(spark, folder).count() + appended.count()


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("totals", spark.range(3))
    # a folder as a stopped write leaves it, without its mark of success
    (tmp_path / "totals" / "99999999999999999999").mkdir()
    assert store.current("totals").count() == 3
    for n in (4, 5, 6):
        store.replace("totals", spark.range(n))
    assert store.current("totals").count() == 6
    assert len(list((tmp_path / "totals").iterdir())) == 3


def test_the_analysis_of_a_partitioned_history_reads_recent_days_only(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create()
    rows = spark.sql("""SELECT timestamp_ntz'2026-03-01 00:00:00' + make_dt_interval(0, cast(id as int)) AS created_at,
        1L AS pair_id, 1D AS price, cast(id AS double) AS liquidity, cast(id AS double) AS cumulative_trade_volume,
        cast(id AS double) AS cumulative_fee_volume FROM range(200)""")
    store.append_history(rows)
    history = store.history(with_day=True)
    assert A.newest_time(history) == A.newest_time(rows)
    kept = A.trailing_day(history)
    assert kept.exceptAll(A.trailing_day(rows)).isEmpty() and kept.count() == 25
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "day#" in plan.split("PartitionFilters: [", 1)[1].split("]")[0]


def in_new_york(spark):
    """Switch the session to a zone whose clocks skip from 02:00 to 03:00 on 8 March 2026."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


@pytest.fixture()
def any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_hourly_states_and_missing_polls_ignore_the_session_zone(spark, any_zone):
    rows = [(dt.datetime(2026, 3, 8, 1, 0) + dt.timedelta(minutes=m), 1, 1.0, 10.0, float(m), float(m)) for m in range(150) if m != 70]
    history = spark.createDataFrame(rows, schemas.PAIR_HISTORY)
    expected = BT.hourly_screener_states(history).collect(), C.missing_polls(history).collect()
    in_new_york(spark)
    found = BT.hourly_screener_states(history).collect(), C.missing_polls(history).collect()
    assert found == expected and {r.as_of.hour: r.time.minute for r in found[0]} == {2: 0, 3: 0}
    assert [r.minute for r in found[1]] == [dt.datetime(2026, 3, 8, 2, 10)]


def test_tied_listings_don_t_depend_on_row_order(spark):
    # made-up copies of one listing that differ in one column each
    first = {"address": "A", "name": "X-Y", "mint_x": "m", "mint_y": "n", "bin_step": 1, "base_fee_percentage": "1", "liquidity": "5",
             "cumulative_trade_volume": "9", "cumulative_fee_volume": "2", "current_price": 1.0, "hide": False, "is_blacklisted": False,
             "volume": {"hour_24": 1.0}, "created_at": 100, "page": 0, "pos": 0}
    for column, other, wins in [("current_price", 2.0, 2.0), ("cumulative_fee_volume", None, 2.0), ("name", "X-Z", "X-Z"), ("hide", True, True)]:
        copies = [first, first | {column: other}]
        found = [S.snapshot(spark.createDataFrame(rows, schemas.LANDED_POOL).coalesce(1)).first() for rows in (copies, copies[::-1])]
        assert found[0] == found[1] and found[0][{"current_price": "price"}.get(column, column)] == wins


def test_compaction_of_a_layered_store_keeps_the_base_apart(spark, tmp_path):
    day = dt.datetime(2026, 3, 1, 5)
    rows = spark.createDataFrame([(day, 1, 1.0, 1.0, 1.0, 1.0)], schemas.PAIR_HISTORY)
    store = Store(spark, str(tmp_path), {"pair_history": rows})
    store.create()
    store.append_history(rows.withColumn("pair_id", F.lit(2).cast("long")))
    MT.compact_history_day(store, day.date())
    assert sorted(r.pair_id for r in store.history().collect()) == [1, 2]
