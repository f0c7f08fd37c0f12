import io
import json

import pytest
from pyspark.sql import functions as F

from poolscope import jobs, schemas
from poolscope.functions.columns import numeric_text, split_name
from poolscope.operators import dimensions as D
from poolscope.operators import snapshot as S
from poolscope.operators import snapshot_sql as Q
from poolscope.plans import load as L
from poolscope.plans.store import Store
from poolscope.sources import pages as P
from poolscope.sources.paged import HttpPageTransport, RetryPolicy, ask
from tests.helpers import compare_with_sql


def pool(address, name, mint_x="mX", mint_y="mY", h24=10.0, liquidity="100", ctv="1000",
         cfv="10", bin_step=8, hide=False, **extra):
    # A made-up pool object in the API's shape (only the fields the loads use).
    obj = {"address": address, "name": name, "mint_x": mint_x, "mint_y": mint_y,
           "bin_step": bin_step, "base_fee_percentage": "0.25", "liquidity": liquidity,
           "cumulative_trade_volume": ctv, "cumulative_fee_volume": cfv, "current_price": 1.5,
           "hide": hide, "is_blacklisted": False, "volume": {"hour_24": h24}}
    obj.update(extra)
    return obj


def page(created_at, number, pools):
    return (created_at, number, json.dumps({"pairs": pools, "total": len(pools)}))


@pytest.fixture()
def made_up_pages(spark):
    # Invented pages: every kind of dirt the validator must set aside.
    rows = [
        page(100, 0, [pool("A1", "SOL-USDC"),
                      pool("A2", "X-Y", bin_step="8"),
                      pool(12345, "X-Y"),
                      pool("A4", "NOHYPHEN"),
                      pool("A5", "P-Q", liquidity="1,234"),
                      pool("A6", "P-Q", cfv="n/a"),
                      pool("A7", "A-B-C", liquidity=" 12.5 ")]),
        page(100, 1, [pool("A1", "SOL-USDC", liquidity="999"), pool("A8", "J-K", h24=0.0)]),
        (100, 2, '{"pairs": [{"address": "A9", "na'),
        (100, 3, "<html><body>502</body></html>"),
        (100, 4, '{"pairs": {}}'),
        (100, 5, '{"pairs": [], "total": 0}'),
    ]
    return spark.createDataFrame(rows, schemas.API_PAGE)


def test_pages_snapshot_and_rejects(spark, made_up_pages):
    snap = S.snapshot(P.pool_rows(made_up_pages)).orderBy("address").collect()
    assert [r.address for r in snap] == ["A1", "A6", "A7"]
    assert snap[0].liquidity == 100.0 and snap[0].page == 0
    assert snap[1].cumulative_fee_volume is None
    assert snap[2].liquidity == 12.5
    rejects = P.bad_pages(made_up_pages).unionByName(
        S.rejects(P.pool_rows(made_up_pages), distinct=False)).collect()
    keyed = {(r.page, r.pos): r for r in rejects}
    assert set(keyed) == {(0, 1), (0, 2), (0, 3), (0, 4), (2, None), (3, None), (4, None)}
    assert "bin_step" in keyed[(0, 1)].reason
    assert keyed[(0, 2)].address is None and "address" in keyed[(0, 2)].reason
    assert "hyphen" in keyed[(0, 3)].reason
    assert "liquidity" in keyed[(0, 4)].reason


def test_loads_do_not_broadcast_stored_tables(spark, made_up_pages, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create()
    snap = S.snapshot(P.pool_rows(made_up_pages)).checkpoint(eager=True)
    L.load(store, snap)
    for rows in (D.new_tokens(snap, store.tokens()), L.history_candidates(store, snap)):
        assert rows.isEmpty()
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_parse_pages_keeps_everything_in_order(spark, made_up_pages):
    rows = P.parse_pages(made_up_pages).orderBy("page", "pos").collect()
    assert len(rows) == 9
    assert rows[2].address is None and rows[1].address == "A2"
    assert rows[8].hour_24 == 0.0


def test_longest_copy_of_a_page_wins(spark):
    short = (7, 0, '{"pairs": [{"address": "Z", "na')
    full = page(7, 0, [pool("Z", "Z-W")])
    pages = spark.createDataFrame([short, full], schemas.API_PAGE)
    assert [r.address for r in S.snapshot(P.pool_rows(pages)).collect()] == ["Z"]
    assert P.bad_pages(pages).count() == 0


def test_numeric_text_and_names(spark):
    cases = ["12.5", " 12.5 ", "", "NaN", "n/a", "1,234", "1e3", "-2", ".5", "5.", "Infinity", "1e400", None]
    df = spark.createDataFrame([(c,) for c in cases], "s STRING")
    got = [r.v for r in df.select(numeric_text("s").alias("v")).collect()]
    assert got == [12.5, 12.5, None, None, None, None, 1000.0, -2.0, 0.5, 5.0, None, None, None]
    names = spark.createDataFrame([("A-B-C",), ("-X",), ("X-",), ("AB",)], "name STRING")
    sx, sy = split_name("name")
    assert [(r.x, r.y) for r in names.select(sx.alias("x"), sy.alias("y")).collect()] == \
        [("A-B", "C"), ("", "X"), ("X", ""), (None, None)]


def _landed(spark, rows):
    # Landed pool rows of two invented loads.
    out = []
    for created_at, page_no, pos, address, name, mx, my, h24, liq, hide in rows:
        obj = pool(address, name, mx, my, h24=h24, liquidity=liq, hide=hide)
        out.append((created_at, page_no, pos, json.dumps(obj)))
    df = spark.createDataFrame(out, "created_at BIGINT, page INT, pos INT, item STRING")
    return df.select("created_at", "page", "pos", F.from_json("item", schemas.POOL).alias("p")) \
        .select("created_at", "page", "pos", "p.*")


LOAD1 = [(1000, 0, 0, "P1", "SOL-USDC", "mSOL", "mUSDC", 900.0, "1000.5", False),
         (1000, 0, 1, "P2", "A-B-SOL", "mAB", "mSOL", 500.0, "200", False),
         (1000, 1, 0, "P2", "A-B-SOL", "mAB", "mSOL", 499.0, "999", False),
         (1000, 1, 1, "P3", "JUP-SOL", "mJUP", "mSOL", 0.0, "50", False)]
LOAD2 = [(2000, 0, 0, "P1", "WSOL-USDC", "mSOL", "mUSDC", 910.0, "1001", True),
         (2000, 0, 1, "P3", "JUP-SOL", "mJUP", "mSOL", 10.0, "55", False),
         (2000, 0, 2, "P2", "A-B-SOL", "mAB", "mSOL", 0.0, "200", False)]


def test_two_loads(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.create()
    r1, _ = L.load(store, S.snapshot(_landed(spark, LOAD1)))
    assert (r1.total_tokens, r1.total_pairs, r1.total_pair_history) == (3, 2, 2)
    symbols = {r.mint: r.symbol for r in store.tokens().collect()}
    assert symbols == {"mSOL": "SOL", "mUSDC": "USDC", "mAB": "A-B"}
    assert store.history().filter("liquidity = 200").count() == 1
    ids_before = {r.pair_address: r.id for r in store.pairs().collect()}
    r2, _ = L.load(store, S.snapshot(_landed(spark, LOAD2)))
    assert (r2.total_tokens, r2.total_pairs, r2.total_pair_history) == (4, 3, 4)
    p1 = store.pairs().filter("pair_address = 'P1'").first()
    assert p1.name == "SOL-USDC" and p1.hide is False
    assert {r.pair_address: r.id for r in store.pairs().collect()}.items() >= ids_before.items()
    assert store.wide_history().count() == 4
    r3, _ = L.load(store, S.snapshot(_landed(spark, LOAD2)))
    assert (r3.new_tokens_added, r3.new_pairs_added, r3.new_pair_history_added) == (0, 0, 0)
    assert (r3.total_tokens, r3.total_pairs, r3.total_pair_history) == (4, 3, 4)


def test_first_symbol_wins_for_a_new_mint(spark, tmp_path):
    rows = [(1000, 0, 0, "Q1", "AAA-USD", "mA", "mU", 5.0, "1", False),
            (1000, 0, 1, "Q2", "BBB-AAA2", "mB", "mA", 5.0, "1", False)]
    store = Store(spark, str(tmp_path / "store"))
    store.create()
    L.load(store, S.snapshot(_landed(spark, rows)))
    assert store.tokens().filter("mint = 'mA'").first().symbol == "AAA"


def test_retry_waits_double():
    waits, calls = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 4:
            raise OSError("made-up network failure")
        return "ok"

    assert ask(flaky, RetryPolicy(sleep=waits.append)) == ("ok", 4, 3.5)
    assert waits == [0.5, 1.0, 2.0]
    assert ask(lambda: (_ for _ in ()).throw(OSError("down")), RetryPolicy(3, sleep=waits.append)) == (None, 3, 1.5)
    assert waits == [0.5, 1.0, 2.0, 0.5, 1.0]
    with pytest.raises(KeyError):  # a fault of the program is no failed attempt
        ask(lambda: {}["missing"], RetryPolicy(sleep=waits.append))


def test_http_transport_checks_the_status():
    asked = []

    class Answer(io.BytesIO):
        status = 200

    def opener(url, timeout):  # made-up answers in place of a server
        asked.append((url, timeout))
        answer = Answer('{"pairs": [], "total": 0}'.encode())
        answer.status = 200 if len(asked) == 1 else 503
        return answer

    transport = HttpPageTransport("https://api.example/pools", opener=opener)
    assert transport.fetch({"created_at": 0, "page": 7}) == '{"pairs": [], "total": 0}'
    assert asked == [("https://api.example/pools?page=7&limit=100", 30)]
    with pytest.raises(OSError, match="503"):
        transport.fetch({"created_at": 0, "page": 8})


def test_paged_source_matches_page_cutoff(spark, data_root):
    folder = f"{data_root}/sf0.1"
    asked = jobs.paged_source(spark, folder)
    cut = jobs.page_cutoff(spark, folder).collect()
    per_poll = {r.created_at: r.c for r in asked.groupBy("created_at").agg(F.count("*").alias("c")).collect()}
    for r in cut:
        assert per_poll[r.created_at] == 30 * (r.last_wave + 1)


def test_stream_load_survives_restarts_and_relanded_pages(spark, data_root, tmp_path):
    from poolscope.streaming import pages as ST
    folder = f"{data_root}/sf0.1"
    pages = jobs._pages(spark, folder)
    landing = str(tmp_path / "landing")
    polls = sorted(r.created_at for r in pages.select("created_at").distinct().collect())
    store = jobs.layered_store(spark, folder, "stream-test")
    loader = ST.PageBatchLoader(store)
    ckpt = store.path("_checkpoint")
    # Land the first two polls, run, then land the rest plus a repeat of the first poll.
    pages.filter(F.col("created_at").isin(polls[:2])).write.parquet(f"{landing}/part1")
    ST.run_page_stream(ST.page_stream(spark, landing + "/*"), loader, ckpt, once=True)
    pages.filter(~F.col("created_at").isin(polls[:2])).write.parquet(f"{landing}/part2")
    pages.filter(F.col("created_at") == polls[0]).write.parquet(f"{landing}/part3")
    ST.run_page_stream(ST.page_stream(spark, landing + "/*"), loader, ckpt, once=True)
    loader.flush()
    streamed = ST.appended_history(store)
    batch = jobs.layered_store(spark, folder, "batch-test")
    _, expected = L.load(batch, S.snapshot(P.pool_rows(pages)))
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected).count() == 0
    assert ST.quarantine(store).count() == jobs.rejected_pairs(spark, folder).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [
    "snapshot_from_landed", "active_pairs", "first_per_address", "split_pair_names", "token_candidates",
    "new_tokens", "new_pairs", "pair_rows", "history_rows", "pool_churn", "wide_history",
    "history_duplicates", "double_polls", "missing_polls", "history_gaps", "counter_resets",
    "pool_activity_summary", "hourly_pair_stats", "token_pair_counts", "quote_token_share",
    "stale_pairs", "duplicate_pages", "fk_orphans",
])
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    compare_with_sql(getattr(jobs, name)(spark, folder), folder, getattr(Q, name.upper() + "_SQL"))


def test_load_history_is_idempotent_on_given_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    store = jobs.layered_store(spark, folder, "idem")
    snap = jobs._snap(spark, folder)
    first, _ = L.load(store, snap)
    again, appended = L.load(store, snap)
    assert first.new_pair_history_added > 0
    assert again.new_pair_history_added == 0 and appended.count() == 0
    assert again.total_pair_history == first.total_pair_history
    assert store.history().groupBy("pair_id", "created_at").count().filter("count > 1").count() == \
        jobs._history(spark, folder).groupBy("pair_id", "created_at").count().filter("count > 1").count()



@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sequential_loads_equal_poll_by_poll_replay(spark, data_root, scale):
    from poolscope.operators import dimensions as D
    folder = f"{data_root}/{scale}"
    snap = jobs._snap(spark, folder)
    firsts = {r.first_seen for r in D.new_pairs(snap, jobs._pairs(spark, folder)).collect()}
    firsts |= {r.first_seen for r in D.new_tokens(snap, jobs._tokens(spark, folder)).collect()}
    polls = sorted(r.created_at for r in snap.select("created_at").distinct().collect())
    chosen = sorted(firsts | set(polls[:2]))[:6]
    subset = snap.filter(F.col("created_at").isin(chosen)).checkpoint(eager=True)
    together = jobs.layered_store(spark, folder, "together")
    L.load_sequentially(together, subset)
    one_by_one = jobs.layered_store(spark, folder, "one-by-one")
    for poll in chosen:
        part = subset.filter(F.col("created_at") == F.lit(poll.isoformat(sep=" ")).cast("timestamp_ntz"))
        L.load_tokens(one_by_one, part)
        L.load_pairs(one_by_one, part)
    for table in ("tokens", "pairs"):
        a, b = getattr(together, table)(), getattr(one_by_one, table)()
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0
