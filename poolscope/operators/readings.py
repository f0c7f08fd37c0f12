"""Closing readings: what was last known of each pool at the end of each day.

The fill of the rolling analysis needs, for a pool whose first rows of the analysed day lack
a value, the pool's latest earlier value. Kept by day, those values spare each refresh the
whole older history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import hour_floor, nan_to_null, utc_day
from poolscope.operators.analysis import VALUE_COLUMNS

READING_COLUMNS = ["day", "pair_id", "last_seen", *VALUE_COLUMNS]


def day_readings(history: DataFrame) -> DataFrame:
    """Per pool and day with rows: its last poll, and each column's last non-NULL value of the day."""
    return last_readings(history, "day", F.col("day") if "day" in history.columns else utc_day("created_at"))


def last_readings(history: DataFrame, name: str, period: Column, *extra: Column) -> DataFrame:
    """Per pool and ``period`` with rows: its last poll, each column's last non-NULL value, and ``extra`` aggregates.

    An aggregate that is combined before the shuffle. Rows of one poll rank by their values,
    as in the fill, so that repeats and the order of storing don't matter.
    """
    clean = history.select(period.alias(name), "pair_id", "created_at", *[nan_to_null(c).cast("double").alias(c) for c in VALUE_COLUMNS])

    def latest(c: str):
        order = F.struct("created_at", *VALUE_COLUMNS, F.col(c).alias("value"))
        return F.max(F.when(F.col(c).isNotNull(), order)).getField("value").alias(c)

    return clean.groupBy(name, "pair_id").agg(F.max("created_at").alias("last_seen"), *map(latest, VALUE_COLUMNS), *extra)


def hour_readings(history: DataFrame) -> DataFrame:
    """Per pool and clock hour with rows: the hour's last row, filled from the pool's earlier ones.

    ``thinned`` tells whether the hour already holds just that row.
    """
    rows = last_readings(history, "hour", hour_floor("created_at"), F.count("*").alias("_rows"))
    pool = Window.partitionBy("pair_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.last(c, ignorenulls=True).over(pool) for c in VALUE_COLUMNS}
    same = [F.col(c).eqNullSafe(value) for c, value in filled.items()]
    return rows.select("hour", "pair_id", F.col("last_seen").alias("created_at"), *[v.alias(c) for c, v in filled.items()],
                       reduce(and_, same, F.col("_rows") == 1).alias("thinned"))


def closing_readings(history: DataFrame, first: dt.date, last: dt.date, before: DataFrame | None = None) -> DataFrame:
    """One row per day from ``first`` to ``last`` and pool known by then.

    ``history`` holds the rows of those days. ``before`` holds the closing readings of the day
    before ``first``, which pools keep until they have newer ones.
    """
    found = day_readings(history).select(*READING_COLUMNS)
    if before is not None:
        found = found.unionByName(before.select(*READING_COLUMNS))
    pool = Window.partitionBy("pair_id").orderBy("day")
    so_far = pool.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A pool's readings hold from their day until the day before its next ones.
    begin = F.greatest("day", F.lit(first))
    end = F.date_sub(F.coalesce(F.lead("day").over(pool), F.lit(last + dt.timedelta(days=1))), 1)
    held = found.select(
        "pair_id", "last_seen", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in VALUE_COLUMNS],
        begin.alias("begin"), end.alias("end"))
    return held.where("begin <= end").withColumn("day", F.explode(F.sequence("begin", "end"))).select(*READING_COLUMNS)
