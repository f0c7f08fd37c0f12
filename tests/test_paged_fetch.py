"""Fetching polls in waves: where each ends, failing pages, and what is loaded."""

import json

from poolscope.plans.fetch import fetch_and_load
from poolscope.plans.store import Store
from poolscope.sources.paged import LandedPages, RetryPolicy, Transport, fetch_polls

NO_WAIT = RetryPolicy(sleep=lambda seconds: None)


def body(poll, page, traded=5.0):
    # a made-up page with one pool
    return json.dumps({"total": 1, "pairs": [{
        "address": f"P{page}", "name": "AA-BB", "mint_x": "mA", "mint_y": "mB", "bin_step": 1, "base_fee_percentage": "1",
        "liquidity": "7", "cumulative_trade_volume": "5", "cumulative_fee_volume": "1", "current_price": 2.0, "hide": False,
        "is_blacklisted": False, "volume": {"hour_24": traded}}]})


def listing(spark, polls):
    """Landed pages: poll 1 lists five active pages, poll 2 ends with an inactive pool, poll 3 with junk."""
    rows = [(1, p, body(1, p)) for p in range(5)] + [(2, p, body(2, p, 0.0 if p == 3 else 5.0)) for p in range(9)]
    rows += [(3, 0, body(3, 0)), (3, 1, "<html>"), (3, 2, body(3, 2)), (3, 0, "{")]
    return spark.createDataFrame([r for r in rows if r[0] in polls], "created_at long, page int, body string")


class Flaky(LandedPages):
    """Fails the first request of every page, and all of page 1 of poll 2."""

    def fetch(self, request):
        key = request["created_at"], request["page"]
        self.__dict__.setdefault("asked", set())
        if key == (2, 1) or key not in self.asked:
            self.asked.add(key)
            raise TimeoutError("made-up failure")
        return super().fetch(request)


def test_each_poll_ends_where_its_listing_does(spark):
    pages = listing(spark, {1, 2, 3})
    found = fetch_polls(pages, LandedPages(pages), NO_WAIT, wave_size=2).collect()
    asked = {}
    for r in found:
        asked.setdefault(r.created_at, []).append(r.page)
        assert r.wave == r.page // 2 and r.fetched and r.poll_complete and not r.listing_cut and r.attempts == 1
    assert {k: sorted(v) for k, v in asked.items()} == {1: [0, 1, 2, 3, 4, 5], 2: [0, 1, 2, 3], 3: [0, 1]}


def test_a_cut_listing_says_so(spark):
    pages = listing(spark, {1, 2})
    found = fetch_polls(pages, LandedPages(pages), NO_WAIT, wave_size=2, max_pages=3).collect()
    assert {(r.created_at, r.page, r.listing_cut) for r in found} == {(p, n, True) for p in (1, 2) for n in range(3)}


def test_incomplete_polls_are_not_loaded(spark, tmp_path):
    pages = listing(spark, {1, 2})
    store = Store(spark, str(tmp_path))
    store.create()
    fetched, report = fetch_and_load(store, pages, Flaky(pages), NO_WAIT)
    rows = {(r.created_at, r.page): r for r in fetched.collect()}
    assert (rows[1, 0].attempts, rows[1, 0].waited_seconds) == (2, 0.5)
    failed = rows[2, 1]
    assert (failed.attempts, failed.waited_seconds, failed.fetched) == (10, 255.5, False)
    # the rest of the wave is still asked, and only the other poll is loaded
    assert sum(poll == 2 for poll, _ in rows) == 30 and not any(r.poll_complete for (poll, _), r in rows.items() if poll == 2)
    assert report.new_pair_history_added == 5 and store.history().select("created_at").distinct().count() == 1


def test_no_polls(spark):
    pages = listing(spark, set())
    assert fetch_polls(pages, LandedPages(pages), NO_WAIT).count() == 0
    assert issubclass(LandedPages, Transport)
