"""Recovery of history from rejected pool rows whose faults the store can mend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.columns import epoch_seconds, numeric_text, utc_day
from poolscope.operators import snapshot as S
from poolscope.plans import load as L
from poolscope.plans.store import Store


def recoverable_rows(landed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rejected rows of active pools that are complete with what ``pairs`` holds, as snapshot rows with ``known``.

    The attributes of a stored pool are known, so its rows need a time, a price, a liquidity and
    a trade counter only. For other pools, missing flags count as false.
    """
    stored = pairs.select(F.col("pair_address").alias("address"), F.lit(True).alias("known"))
    rejected = S.with_validation(landed).where(F.col("reason").isNotNull() & S.is_active()).drop("reason")
    rows = rejected.join(stored, "address", "left").withColumns(
        {"known": F.coalesce("known", F.lit(False)), **{c: F.coalesce(c, F.lit(False)) for c in ("hide", "is_blacklisted")}})
    measured = F.col("current_price").isNotNull() & numeric_text("liquidity").isNotNull() & numeric_text("cumulative_trade_volume").isNotNull()
    mended = S.with_validation(rows).where((F.col("known") & measured) | F.col("reason").isNull())
    return S.first_listing(S.shape_rows(mended, {"known": F.col("known")}))


def recover_rejected_history(store: Store, landed: DataFrame) -> DataFrame:
    """Load ``landed``, then the rejected rows that can be mended; returns those that were added.

    Recovered rows fill gaps only: a pool and poll that has a valid row, or is stored, keeps it.
    New pools and their tokens are inserted first. What stays rejected is quarantined. A second
    run adds nothing.
    """
    L.load(store, S.snapshot(landed))
    rows = recoverable_rows(landed, store.pairs()).checkpoint(eager=True)
    ids = store.pairs().select(F.col("pair_address").alias("address"), F.col("id").alias("pair_id"))
    days = [r["day"] for r in rows.select(utc_day("created_at").alias("day")).distinct().collect()]
    there = store.history_days(days).select("pair_id", "created_at").join(ids, "pair_id").select("address", "created_at")
    missing = rows.join(there, ["address", "created_at"], "left_anti").checkpoint(eager=True)
    new_pools = missing.where("NOT known")
    L.load_tokens(store, new_pools)
    L.load_pairs(store, new_pools)
    L.load_history(store, missing)
    taken = rows.select(epoch_seconds("created_at").alias("created_at"), "page", "pos", "address")
    store.append_rejects(S.rejects(landed).join(taken, ["created_at", "page", "pos", "address"], "left_anti"))
    flags = store.pairs().select(F.col("pair_address").alias("address"), "hide", "is_blacklisted")
    return missing.drop("hide", "is_blacklisted").join(flags, "address").select(
        "created_at", "address", "price", "liquidity", "cumulative_trade_volume", "cumulative_fee_volume", "hide", "is_blacklisted", "known")
