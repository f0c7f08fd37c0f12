"""Fetch polls from a paged listing and load those that are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolscope.operators import snapshot as S
from poolscope.plans import load as L
from poolscope.plans.store import Store
from poolscope.sources import pages as P
from poolscope.sources.paged import RetryPolicy, Transport, complete_pages, fetch_polls


def fetch_and_load(store: Store, polls: DataFrame, transport: Transport,
                   policy: RetryPolicy = RetryPolicy()) -> tuple[DataFrame, L.LoadReport]:
    """Fetch ``polls`` and load every poll whose pages all arrived; returns the pages and the load's report.

    A poll with a page missing would look as if its pools had stopped trading, so none of it
    is loaded. It can be fetched again: loads add only what the store lacks.
    """
    fetched = fetch_polls(polls, transport, policy)
    pages = complete_pages(fetched)
    rows = P.pool_rows(pages, deduplicate=False).checkpoint(eager=True)
    store.append_rejects(P.bad_pages(pages, deduplicate=False).unionByName(S.rejects(rows, distinct=False)))
    report, _ = L.load(store, S.snapshot(rows))
    return fetched, report
