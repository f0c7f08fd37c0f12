"""The stored table of closing readings, and the analysis refresh that builds on it.

Each run writes the days that its history changed as one version::

    closing_readings/version=<number>/day=YYYY-MM-DD/   readings of the days it covers
    closing_readings/_sources/<number>/                 the history files it has seen

A day's readings are those of the newest version that covers it. A version counts once its
list of history files is complete, so a run that was stopped is simply done again.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType, TimestampNTZType

from poolscope.operators import analysis as A
from poolscope.operators import readings as R
from poolscope.plans.store import Store, path_exists, subfolders

NAME = "closing_readings"
STORED = StructType([
    StructField("pair_id", LongType()), StructField("last_seen", TimestampNTZType()),
    *(StructField(c, DoubleType()) for c in A.VALUE_COLUMNS), StructField("day", DateType())])
SOURCES = "day DATE, files BIGINT, bytes BIGINT, first_day DATE, last_day DATE"
ONE_DAY = dt.timedelta(days=1)


def _versions(store: Store) -> list[tuple[str, dict, dt.date, dt.date]]:
    """Complete versions, newest first: name, history files seen, first and last day covered."""
    out = []
    for name in sorted(subfolders(store.spark, store.path(f"{NAME}/_sources")), reverse=True):
        path = store.path(f"{NAME}/_sources/{name}")
        if path_exists(store.spark, f"{path}/_SUCCESS"):
            rows = store.spark.read.schema(SOURCES).parquet(path).collect()
            seen = {r["day"]: (r["files"], r["bytes"]) for r in rows if r["day"]}
            out.append((name, seen, rows[0]["first_day"], rows[0]["last_day"]))
    return out


def _day_folders(store: Store) -> dict[dt.date, str]:
    """The folder that holds each closed day's readings."""
    folders: dict[dt.date, str] = {}
    for name, _, first, last in _versions(store):
        for k in range((last - first).days + 1):
            folders.setdefault(first + k * ONE_DAY, f"version={name}/day={first + k * ONE_DAY}")
    return folders


def read_closing_readings(store: Store, days: list[dt.date] | None = None) -> DataFrame:
    """The stored readings of ``days``, by default of every closed day; only their folders are read."""
    root, spark = store.path(NAME), store.spark
    paths = [f"{root}/{path}" for day, path in _day_folders(store).items() if days is None or day in days]
    # A day before the first history row has no folder.
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], STORED).select(*R.READING_COLUMNS)
    return spark.read.schema(STORED).option("basePath", root).parquet(*paths).select(*R.READING_COLUMNS)


def update_closing_readings(store: Store) -> list[dt.date]:
    """Bring the stored readings up to date; returns the first and last day written, if any.

    Days that have closed since the last run are added. Where rows were stored late for a
    closed day, that day and those after it are written again, from the readings of the day
    before it. No older history is read. A store's ``base`` tables count as unchanging.
    """
    history = store.history(with_day=True)
    newest = A.newest_time(history)
    if newest is None:
        return []
    last, seen = newest.date() - ONE_DAY, store.history_files()
    versions, before = _versions(store), None
    if versions:
        _, known, _, covered = versions[0]
        changed = [day for day, files in seen.items() if known.get(day) != files]
        first = min([*changed, covered + ONE_DAY])
        before = read_closing_readings(store, [first - ONE_DAY])
    else:
        first = history.agg(F.min("day").alias("d")).first()["d"]
    if first > last:
        return []
    days = history.where(F.col("day").between(F.lit(first), F.lit(last)))
    name = f"{time.time_ns():020d}"
    rows = R.closing_readings(days, first, last, before)
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(store.path(f"{NAME}/version={name}"))
    listed = [(day, *files, first, last) for day, files in seen.items()] or [(None, None, None, first, last)]
    store.spark.createDataFrame(listed, SOURCES).coalesce(1).write.parquet(store.path(f"{NAME}/_sources/{name}"))
    return [first, last]


def current_analysis(store: Store) -> DataFrame:
    """The rolling analysis of the stored history, from its last two days and the readings before them."""
    update_closing_readings(store)
    history = store.history(with_day=True)
    newest = A.newest_time(history)
    if newest is None:
        return A.analyse(history)
    first = newest.date() - ONE_DAY
    before = read_closing_readings(store, [first - ONE_DAY])
    return A.analyse(history.where(F.col("day") >= F.lit(first)), newest=newest, before=before)


def refresh_analysis(store: Store) -> DataFrame:
    """Replace the stored analysis by that of the current history."""
    return store.replace("pair_history_analysis", current_analysis(store))
