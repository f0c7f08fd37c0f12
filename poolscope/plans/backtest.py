"""Backtests of the screener: the analysis as of a past time, and hourly replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import hour_floor, minute_floor, timestamp_literal
from poolscope.operators import analysis as A


def analysis_as_of(history: DataFrame, as_of, horizons=A.HORIZONS, keep_order=False) -> DataFrame:
    """The analysis over the rows with created_at <= ``as_of`` only.

    The newest minute and the one-day cut come from those rows, not from ``as_of``.
    """
    return A.analyse(history.filter(F.col("created_at") <= timestamp_literal(as_of)),
                     horizons, keep_order=keep_order)


HOURLY_COLUMNS = ["pct_minutes_with_volume_1h", "fees_1h_avg", "24h_fee_to_tvl_1h_avg",
                  "geek_24h_fee_to_tvl_1h_avg"]


def hourly_screener_states(history: DataFrame) -> DataFrame:
    """Each pool's latest 1h metrics as the analysis would have given them at every hour.

    One ordered pass computes the fill, the deltas and the 60-row frames over the whole
    history. Those values do not depend on the as-of time, except that the one-day cut
    may leave a frame short: each pool's last row at hour h is used only where the rows
    its frame and deltas need lie inside h's analysed day. A row is the pool's last at
    the whole hours from its own time up to the next row's, so each (hour, pool) pair
    is produced once, without one analysis per hour.
    """
    spark = history.sparkSession
    bounds = history.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "as_of TIMESTAMP_NTZ, pair_id BIGINT, time TIMESTAMP_NTZ, "
                                         "liquidity DOUBLE, " + ", ".join(f"`{c}` DOUBLE" for c in HOURLY_COLUMNS))
    lo, hi = bounds["lo"], bounds["hi"]
    first_hour = lo.replace(minute=0, second=0, microsecond=0)
    if first_hour < lo:
        first_hour += dt.timedelta(hours=1)
    last_hour = hi.replace(minute=0, second=0, microsecond=0)

    filled = A.fill_and_cut(history, cut=False)
    metrics = A.rolling_metrics(A.with_deltas(filled), horizons=(60,))
    w = A._index_window()
    rows = metrics.select(
        "*",
        F.lead("created_at").over(w).alias("_next"),
        F.lag("time", 1).over(w).alias("_t1"),
        F.lag("time", 60).over(w).alias("_t60"))

    # Newest minute among rows at or before each hour: one row per hour of the span.
    hour_of = hour_floor("created_at")
    first_at_or_after = F.when(F.col("created_at") == hour_of, hour_of).otherwise(
        hour_of + F.expr("INTERVAL 1 HOUR"))
    per_hour = history.select(first_at_or_after.alias("as_of"), minute_floor("created_at").alias("t")) \
        .groupBy("as_of").agg(F.max("t").alias("t"))
    hours = spark.sql(
        f"SELECT explode(sequence(TIMESTAMP_NTZ'{first_hour:%Y-%m-%d %H:%M:%S}', "
        f"TIMESTAMP_NTZ'{last_hour:%Y-%m-%d %H:%M:%S}', INTERVAL 1 HOUR)) AS as_of")
    newest = hours.join(per_hour, "as_of", "left").select(
        "as_of", F.max("t").over(Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0))
        .alias("newest"))
    cut = newest.select("as_of", (F.col("newest") - F.expr("INTERVAL 1 DAY")).alias("cut"))

    # Hours at which each row is its pool's last row.
    start = F.greatest(first_at_or_after.cast("timestamp_ntz"), timestamp_literal(first_hour))
    stop = F.least(F.coalesce(F.col("_next") - F.expr("INTERVAL 1 MICROSECOND"), timestamp_literal(last_hour)),
                   timestamp_literal(last_hour))
    stop = hour_floor(stop)
    last_at = rows.withColumn("_start", start).withColumn("_stop", stop).filter(
        F.col("_start") <= F.col("_stop")).select(
        "*", F.explode(F.sequence("_start", "_stop", F.expr("INTERVAL 1 HOUR"))).alias("as_of"))
    # One row per hour of the history's span: its size is bounded by the span, not the data.
    j = last_at.join(F.broadcast(cut), "as_of")
    has_row = (F.col("_t1") >= F.col("cut")) & F.col("trade_volume").isNotNull() & \
        F.col("fee_volume").isNotNull()
    full = F.col("_t60") >= F.col("cut")
    return j.filter(has_row).select(
        "as_of", "pair_id", "time", "liquidity",
        *[F.when(full, F.col(c)).alias(c) for c in HOURLY_COLUMNS])


def _positions(rows: DataFrame, group: str, value: str, key: str) -> DataFrame:
    """Add ``position`` (from 1) by falling ``value`` and rising ``key`` within each group, and the group's ``total``.

    Groups are cut at approximate quantiles and ordered cut by cut, so no task sorts a whole
    group; the counts of the cuts before make the positions exact.
    """
    quantiles = F.percentile_approx(value, F.array(*(F.lit(k / 16) for k in range(1, 16))), F.lit(1000))
    cuts = rows.groupBy(group).agg(quantiles.alias("_cuts"))
    # one row for each group, here an hour of the history's span
    cut = F.size(F.filter("_cuts", lambda c: c > F.col(value))).alias("_cut")
    dealt = rows.join(F.broadcast(cuts), group).select(*rows.columns, cut)
    counts = dealt.groupBy(group, "_cut").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(group, "_cut", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("total"))
    inside = F.row_number().over(Window.partitionBy(group, "_cut").orderBy(F.col(value).desc(), key))
    return dealt.join(F.broadcast(counts), [group, "_cut"]).select(*rows.columns, (inside + F.col("_before")).alias("position"), "total")


def forecast_outcomes(history: DataFrame) -> DataFrame:
    """For every hour and pool of the screener, the yield it showed and what the pool earned in the next hour.

    ``forecast`` is the adjusted 1h yield as it stood at ``as_of``. ``outcome`` is the growth of
    the fee counter over the following hour, projected to a day as a percentage of the
    liquidity at ``as_of``. Only hours that the history covers to their end are used.
    """
    newest = history.agg(F.max("created_at").alias("n")).first()["n"] or dt.datetime(1970, 1, 1)
    hour = F.expr("INTERVAL 1 HOUR")
    shown = hourly_screener_states(history).select("as_of", "pair_id", F.col("geek_24h_fee_to_tvl_1h_avg").alias("forecast"))
    shown = shown.where(F.col("forecast").isNotNull() & (F.col("as_of") + hour <= timestamp_literal(newest)))
    # each pool's last filled row up to a whole hour, where the hour before it has rows
    filled = A.fill_and_cut(history, cut=False)
    floor = hour_floor("created_at")
    up_to = F.when(F.col("created_at") == floor, floor).otherwise(floor + hour)
    marks = filled.groupBy("pair_id", up_to.alias("as_of")).agg(
        F.max_by(F.struct(F.col("cumulative_fee_volume").alias("fees"), "liquidity"), "_i").alias("reading"))
    pool = Window.partitionBy("pair_id").orderBy("as_of")
    known = F.last("reading", ignorenulls=True).over(pool.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = marks.join(shown, ["pair_id", "as_of"], "full").select(
        "pair_id", "as_of", "forecast", known.alias("now"),
        F.when(F.lead("as_of").over(pool) == F.col("as_of") + hour, F.lead("reading").over(pool)).alias("later"))
    growth = F.when(F.col("later").isNull(), F.col("now.fees") - F.col("now.fees")).otherwise(F.col("later.fees") - F.col("now.fees"))
    return timeline.where("forecast IS NOT NULL").select(
        "as_of", "pair_id", "forecast", F.try_divide(growth * 2400, "now.liquidity").alias("outcome"))


def screener_backtest(history: DataFrame) -> DataFrame:
    """Whether high yields on the screener were earned: means per hour and tenth of the pools, the best shown first."""
    rows = forecast_outcomes(history).where("outcome IS NOT NULL").withColumn("shown", F.round("forecast", 6))
    placed = _positions(rows, "as_of", "shown", "pair_id")
    decile = F.ceil(10 * F.col("position") / F.col("total")).cast("int")
    return placed.groupBy("as_of", decile.alias("decile")).agg(
        F.count("*").alias("pools"), F.avg("forecast").alias("forecast"), F.avg("outcome").alias("outcome"))


def yield_alerts(history: DataFrame, pairs: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Pools whose adjusted 1h yield crossed ``threshold`` (percent per day) from one hour to the next."""
    value = F.col("geek_24h_fee_to_tvl_1h_avg")
    pool = Window.partitionBy("pair_id").orderBy("as_of")
    states = hourly_screener_states(history).where(value.isNotNull()).select(
        "as_of", "pair_id", value.alias("yield"), F.lag(value).over(pool).alias("previous_yield"), F.lag("as_of").over(pool).alias("before"))
    above = F.col("yield") >= threshold
    crossed = states.where((F.col("before") == F.col("as_of") - F.expr("INTERVAL 1 HOUR")) & (above != (F.col("previous_yield") >= threshold)))
    names = pairs.select(F.col("id").alias("pair_id"), "pair_address", "name")
    return crossed.join(names, "pair_id", "left").select(
        "as_of", "pair_id", "pair_address", "name", F.when(above, "up").otherwise("down").alias("direction"), "previous_yield", "yield")
