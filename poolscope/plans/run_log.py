"""The log of scheduled loads: what each run read, rejected and added, and how large the tables were after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import epoch_to_timestamp
from poolscope.operators import dimensions as D
from poolscope.operators import snapshot as S
from poolscope.plans import load as L
from poolscope.plans.store import Store
from poolscope.sources import pages as P

ADDED = {"tokens": "new_tokens_added", "pairs": "new_pairs_added", "pair_history": "new_pair_history_added"}


def log_runs(store: Store, pages: DataFrame) -> DataFrame:
    """Load every poll of ``pages`` and log it as a run of its own; returns the log, which is also stored.

    Loading the polls one by one would take a load for each. Instead all are loaded at once,
    with the ids that single loads would give, and each new row counts for the first poll
    that has it. Totals are running sums over the tables' sizes before.
    """
    pages = P.latest_pages(pages).checkpoint(eager=True)
    rows = S.with_validation(P.pool_rows(pages, deduplicate=False, bad=True)).checkpoint(eager=True)
    readable = rows.where("pos IS NOT NULL")
    bad = rows.where("pos IS NULL").withColumn("reason", F.lit(P.BAD_PAGE)).unionByName(readable.where("reason IS NOT NULL"))
    store.append_rejects(bad)
    snap = S.snapshot(readable.drop("reason")).checkpoint(eager=True)
    before = {"tokens": store.tokens().count(), "pairs": store.pairs().count(), "pair_history": store.history().count()}
    new_tokens = D.new_tokens(snap, store.tokens()).checkpoint(eager=True)
    L.load_tokens(store, snap, by_first_poll=True)
    new_pairs = L.load_pairs(store, snap, by_first_poll=True)
    new_history = L.load_history(store, snap)

    def per_run(df: DataFrame, name: str, time: str | Column = "created_at") -> DataFrame:
        return df.groupBy(F.col(time).alias("run") if isinstance(time, str) else time.alias("run")).agg(F.count("*").alias(name))

    log = pages.groupBy("created_at").agg(F.count("*").alias("num_pages_read")).withColumn("run", epoch_to_timestamp("created_at"))
    for counts in (per_run(bad, "num_rejected", epoch_to_timestamp("created_at")), per_run(snap, "num_pairs_with_volume"),
                   per_run(new_tokens, ADDED["tokens"], "first_seen"), per_run(new_pairs, ADDED["pairs"]),
                   per_run(new_history, ADDED["pair_history"])):
        log = log.join(counts, "run", "left")
    log = log.fillna(0)
    # one row for each poll
    so_far = Window.orderBy("created_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = ["created_at", "num_pages_read", "num_rejected", "num_pairs_with_volume"]
    for table, added in ADDED.items():
        log = log.withColumn(f"total_{table}", F.sum(added).over(so_far) + before[table])
        columns += [added, f"total_{table}"]
    log = log.select(*columns).checkpoint(eager=True)
    log.coalesce(1).write.mode("append").parquet(store.path("run_log"))
    return log
