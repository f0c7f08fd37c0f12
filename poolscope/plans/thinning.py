"""Thinning of old stored history to one row per pool and hour."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.functions.columns import timestamp_literal, utc_day
from poolscope.operators import analysis as A
from poolscope.operators.readings import hour_readings
from poolscope.plans.store import HISTORY_STORED, Store, _fs, path_exists, subfolders

STAGED, REPLACED = "_thinned-", "_unthinned-"


def _swap_day(store: Store, tag: str, day: str) -> None:
    """Put a staged day in place of the stored one; a swap that was stopped is completed.

    The old folder goes aside by one rename. Where rows were stored since, the staged files
    join them.
    """
    base = store.path("pair_history")
    fs, target = _fs(store.spark, f"{base}/{day}")
    _, staged = _fs(store.spark, f"{base}/{STAGED}{tag}/{day}")
    _, aside = _fs(store.spark, f"{base}/{REPLACED}{tag}/{day}")
    fs.mkdirs(aside.getParent())
    if not fs.exists(aside) and not fs.rename(target, aside):
        raise RuntimeError(f"could not move {target} aside")
    if not fs.exists(target):
        if not fs.rename(staged, target):
            raise RuntimeError(f"could not move {staged} into place")
        return
    for file in fs.listStatus(staged):
        if not fs.rename(file.getPath(), target.suffix(f"/{file.getPath().getName()}")):
            raise RuntimeError(f"could not move {file.getPath()} into place")
    fs.delete(staged, False)


def finish_swaps(store: Store) -> list[str]:
    """Complete the days whose swap was stopped between its renames; returns their folders."""
    base, done = store.path("pair_history"), []
    for name in subfolders(store.spark, base):
        if name.startswith(REPLACED):
            tag = name[len(REPLACED):]
            for day in subfolders(store.spark, f"{base}/{name}"):
                if path_exists(store.spark, f"{base}/{STAGED}{tag}/{day}"):
                    _swap_day(store, tag, day)
                    done.append(day)
    return done


def thin_history(store: Store, keep_days: int = 7) -> list[dt.date]:
    """Keep one row per pool and clock hour of the store's own history older than ``keep_days``.

    That row is the hour's last, with missing values filled from the pool's earlier rows, so the
    rolling analysis and the growth of counters between hours stay the same. Rows from the
    whole hour ``keep_days`` before the newest poll on stay as they are. Only days that are not
    thinned yet are written, and returned. Each is swapped on its own: a stopped run leaves
    every day old or thinned, or aside until the next run puts it in place. A day that gets new
    rows while this runs is left for the next run. The old files stay under ``_unthinned-<id>``; remove them when no
    reader needs them.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1: the rolling analysis needs every row of the last day")
    finish_swaps(store)
    seen = store.history_files()
    history = store.table("pair_history", HISTORY_STORED)
    newest = A.newest_time(history)
    if newest is None:
        return []
    cut = (newest - dt.timedelta(days=keep_days)).replace(minute=0)
    old = history.where((F.col("day") <= F.lit(cut.date())) & (F.col("created_at") < timestamp_literal(cut)))
    rows = hour_readings(old).withColumn("day", utc_day("hour")).checkpoint(eager=True)
    days = sorted(r["day"] for r in rows.where("NOT thinned").select("day").distinct().collect())
    if not days:
        return []
    columns = [*schemas.PAIR_HISTORY.fieldNames(), "day"]
    rest = history.where((F.col("day") == F.lit(cut.date())) & (F.col("created_at") >= timestamp_literal(cut)))
    new = rows.select(*columns).unionByName(rest.select(*columns)).where(F.col("day").isin(days))
    tag = uuid.uuid4().hex[:12]
    new.hint("rebalance", "day").write.partitionBy("day").parquet(store.path(f"pair_history/{STAGED}{tag}"))
    now = store.history_files()
    days = [day for day in days if now[day] == seen.get(day)]
    for day in days:
        _swap_day(store, tag, f"day={day.isoformat()}")
    return days


def thinned_history(store: Store, keep_days: int = 7) -> DataFrame:
    """Thin the stored history and return all of it."""
    thin_history(store, keep_days)
    return store.history()
