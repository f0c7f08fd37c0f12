"""The run log against loads made one by one, and recovery of rejected rows by hand."""

import datetime as dt

from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.operators import snapshot as S
from poolscope.plans import load as L
from poolscope.plans.recovery import recover_rejected_history
from poolscope.plans.run_log import log_runs
from poolscope.plans.store import Store
from poolscope.sources import pages as P
from tests.test_values_by_hand import landed, page_body


def new_store(spark, path):
    store = Store(spark, str(path))
    store.create()
    return store


def test_log_equals_one_load_after_another(spark, tmp_path):
    rows = [(120, 0, page_body("P1", "P3")), (60, 0, page_body("P1", "P2")), (60, 1, page_body("P9")), (60, 1, "cut {"), (180, 0, "<html>"),
            (240, 0, '{"pairs": []}'), (300, 0, page_body("P2", "P4").replace('"bin_step": 1', '"bin_step": "1"', 1))]
    pages = spark.createDataFrame(rows, schemas.API_PAGE)
    one, all_at_once = new_store(spark, tmp_path / "one"), new_store(spark, tmp_path / "all")
    expected = []
    for poll in sorted({r[0] for r in rows}):
        given = P.latest_pages(pages.where(F.col("created_at") == poll))
        pools = P.pool_rows(given)
        snap, bad = S.snapshot(pools), S.rejects(pools, distinct=False).count() + P.bad_pages(given).count()
        r, _ = L.load(one, snap)
        expected.append((poll, given.count(), bad, snap.count(), r.new_tokens_added, r.total_tokens, r.new_pairs_added, r.total_pairs,
                         r.new_pair_history_added, r.total_pair_history))
    assert [tuple(r) for r in log_runs(all_at_once, pages).orderBy("created_at").collect()] == expected
    for table in ("tokens", "pairs", "history"):
        assert sorted(getattr(one, table)().collect()) == sorted(getattr(all_at_once, table)().collect())
    again = log_runs(all_at_once, pages).collect()
    assert {(r.new_tokens_added, r.new_pairs_added, r.new_pair_history_added, r.total_pair_history) for r in again} == {(0, 0, 0, expected[-1][-1])}
    assert all_at_once.table("run_log").count() == 2 * len(expected)


def test_recovery_by_hand(spark, tmp_path):
    data = landed(
        spark, {},                                                                 # valid
        {"created_at": 60, "name": None, "bin_step": None, "hide": None},          # a stored pool's attributes are known
        {"created_at": 120, "liquidity": "n/a"},                                   # what was measured is lost
        {"page": 1, "bin_step": None},                                             # the poll has a valid row of this pool
        {"created_at": 180, "mint_x": None, "pos": 4, "liquidity": "6"}, {"created_at": 180, "mint_x": None, "pos": 3, "liquidity": "7"},
        {"created_at": 60, "address": "N1", "hide": None, "name": "N-B", "mint_x": "mN"}, {"created_at": 120, "address": "N1", "is_blacklisted": None, "hide": True},
        {"address": "N2", "name": "none", "hide": None}, {"address": "N3", "hide": None, "volume": {"hour_24": 0.0}})
    store = new_store(spark, tmp_path)
    minute = [dt.datetime(1970, 1, 1, 0, m) for m in range(4)]
    found = sorted(map(tuple, recover_rejected_history(store, data).collect()))
    assert found == [(minute[1], "N1", 1.0, 5.0, 9.0, 2.0, False, False, False), (minute[1], "P1", 1.0, 5.0, 9.0, 2.0, False, False, True),
                     (minute[2], "N1", 1.0, 5.0, 9.0, 2.0, False, False, False), (minute[3], "P1", 1.0, 7.0, 9.0, 2.0, False, False, True)]
    assert store.history().count() == 5 and store.tokens().where("mint = 'mN'").first().symbol == "N"
    assert {r.address for r in store.table("rejects").where("reason LIKE '%hyphen%' OR address = 'N3'").collect()} == {"N2", "N3"}
    assert recover_rejected_history(store, data).count() == 0
