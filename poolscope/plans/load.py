"""Loads of snapshot rows into the store: tokens, then pairs, then history.

Each step appends only keys the store lacks, so a repeated or resumed load changes
nothing. New rows are materialised (reliable checkpoint) before they are appended,
because the anti join that finds them would otherwise be re-evaluated against the
table after the append.

Stored tables are joined by shuffles: a broadcast would send them through the driver in
every load, so a backfill of many files would send them again for each file.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.functions.columns import utc_day
from poolscope.operators import dimensions as D
from poolscope.plans.store import Store, path_exists


class OrphanError(RuntimeError):
    """A write would store references to rows that do not exist."""


@dataclass
class LoadReport:
    new_tokens_added: int = 0
    total_tokens: int = 0
    new_pairs_added: int = 0
    total_pairs: int = 0
    new_pair_history_added: int = 0
    total_pair_history: int = 0

    def as_dict(self) -> dict:
        return asdict(self)


def load_tokens(store: Store, snap: DataFrame, by_first_poll: bool = False) -> int:
    """Append tokens first seen in ``snap``; returns how many were added.

    With ``by_first_poll`` ids follow (first poll, mint), as loading the polls one by
    one in time order would give them.
    """
    stored = store.tokens()
    new = D.new_tokens(snap, stored)
    new = D.assign_ids(new, ["first_seen", "mint"] if by_first_poll else "mint", D.max_id(stored))
    added = new.count()
    if added:
        store.append_tokens(new)
    return added


def load_pairs(store: Store, snap: DataFrame, by_first_poll: bool = False) -> DataFrame:
    """Append pairs first seen in ``snap`` with the ids of both tokens.

    Returns the appended rows, with ``created_at`` of the poll that first listed them.
    """
    tokens = store.tokens()
    stored = store.pairs()
    firsts = D.first_pair_rows(snap).join(stored.select("pair_address").hint("merge"), "pair_address", "left_anti")
    firsts = firsts.checkpoint(eager=True)
    # Many pools share a quote token, so ids are looked up in the few tokens that new pools name.
    named = firsts.select(F.explode(F.array("mint_x", "mint_y")).alias("mint")).distinct()
    tokens = tokens.join(named, "mint", "left_semi")
    tx = tokens.select(F.col("mint").alias("mint_x"), F.col("id").alias("mint_x_id"))
    ty = tokens.select(F.col("mint").alias("mint_y"), F.col("id").alias("mint_y_id"))
    rows = firsts.join(tx, "mint_x", "left").join(ty, "mint_y", "left")
    order = ["created_at", "pair_address"] if by_first_poll else "pair_address"
    rows = D.assign_ids(rows, order, D.max_id(stored))
    missing = rows.filter(F.col("mint_x_id").isNull() | F.col("mint_y_id").isNull()).count()
    if missing:
        raise OrphanError(f"{missing} new pairs name tokens that are not stored; load tokens first")
    if rows.count():
        store.append_pairs(rows)
    return rows


def history_candidates(store: Store, snap: DataFrame) -> DataFrame:
    """History rows of ``snap`` whose (pair_id, created_at) the store lacks.

    Only the days the snapshot covers are read from the stored history (partition
    pruning), so the anti join does not scan the whole table.
    """
    rows = D.history_rows(snap, store.pairs())
    unknown = rows.filter(F.col("pair_id").isNull()).count()
    if unknown:
        raise OrphanError(f"{unknown} history rows name pools that are not stored; load pairs first")
    days = [r["day"] for r in rows.select(utc_day("created_at").alias("day")).distinct().collect()]
    existing = store.history_days(days).select("pair_id", "created_at")
    return rows.join(existing.hint("merge"), ["pair_id", "created_at"], "left_anti").select(
        *schemas.PAIR_HISTORY.fieldNames())


def load_history(store: Store, snap: DataFrame) -> DataFrame:
    """Append one history row per new (pair_id, created_at); returns the rows appended."""
    new = history_candidates(store, snap).checkpoint(eager=True)
    if new.count():
        store.append_history(new)
    return new


def load_kept_history(store: Store, snap: DataFrame, folder: str) -> DataFrame:
    """Like :func:`load_history`, with the new rows committed to ``folder`` before the append."""
    spark = store.spark
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        history_candidates(store, snap).write.mode("overwrite").parquet(folder)
    kept = spark.read.schema(schemas.PAIR_HISTORY).parquet(folder)
    days = [r["day"] for r in kept.select(utc_day("created_at").alias("day")).distinct().collect()]
    existing = store.history_days(days).select("pair_id", "created_at")
    left = kept.join(existing.hint("merge"), ["pair_id", "created_at"], "left_anti")
    left = left.select(*schemas.PAIR_HISTORY.fieldNames()).checkpoint(eager=True)
    if not left.isEmpty():
        store.append_history(left)
    return kept


def load(store: Store, snap: DataFrame, keep: str | None = None) -> tuple[LoadReport, DataFrame]:
    """Tokens, then pairs, then history; returns the report and the appended history.

    With ``keep``, the new history rows are first written to that folder. If a stopped
    load left them there, a repeated one reports and stores those rows again, once each.
    """
    snap = snap.checkpoint(eager=True)
    report = LoadReport()
    report.new_tokens_added = load_tokens(store, snap)
    report.new_pairs_added = load_pairs(store, snap).count()
    appended = load_history(store, snap) if keep is None else load_kept_history(store, snap, keep)
    report.new_pair_history_added = appended.count()
    report.total_tokens = store.tokens().count()
    report.total_pairs = store.pairs().count()
    report.total_pair_history = store.history().count()
    return report, appended


def load_sequentially(store: Store, snap: DataFrame) -> DataFrame:
    """Load tokens and pairs as if each poll were loaded on its own, oldest first.

    A key first listed at poll p is inserted by p's load, with p's earliest listing; ids
    within a poll ascend by key. Loading all polls at once with ids ordered by (first
    poll, key) gives the same tables, and a rerun after a stop continues from the
    stored maximum. Returns the pairs table with ``first_loaded_at`` (NULL for pairs
    stored before).
    """
    snap = snap.checkpoint(eager=True)
    stored_before = store.pairs().select("pair_address").checkpoint(eager=True)
    load_tokens(store, snap, by_first_poll=True)
    load_pairs(store, snap, by_first_poll=True)
    first = D.first_pair_rows(snap).select("pair_address", F.col("created_at").alias("first_loaded_at"))
    first = first.join(stored_before, "pair_address", "left_anti")
    return store.pairs().join(first, "pair_address", "left").select(
        "id", "pair_address", "name", "mint_x_id", "mint_y_id", "hide", "is_blacklisted",
        "first_loaded_at")
