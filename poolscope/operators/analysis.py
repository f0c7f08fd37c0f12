"""Rolling yield analysis of pool history.

For every pool and poll of the last day of stored history this computes, over seven
horizons of N polls, the share of polls with trading, the mean liquidity, the fees
earned, the fees projected to a day as a percentage of liquidity, and the same yield
penalised by the liquidity's standard deviation.

The steps run in a fixed order, because the order changes the answer:

1. ``time`` is ``created_at`` floored to the minute; NaN counts as NULL.
2. NULL price, liquidity and counters take the pool's latest earlier value, over the
   whole history (before the cut), adding no rows.
3. Rows older than the newest ``time`` of the whole table minus one day are cut.
4. Per-poll volumes are counter differences between consecutive kept rows.
5. A horizon's frame is a kept row and the pool's N-1 previous kept rows; a metric
   needs all N inputs present.
6. Rows without both volumes are dropped.

Plan shape. Only the seeds of the fill (one aggregate row per pool) come from the
rows before the cut, so the sort by pool and time covers one day of rows, whose count
per pool is bounded by the polls in a day. Frames count rows, and long frames use
linear-time forms instead of Spark's per-row re-aggregation of a sliding frame:
running counts for the activity share, the telescoped fee counter for the fee sum,
and for the liquidity mean and deviation a merge of per-block running
``(n, mean, M2)`` summaries (Chan et al.) that stays exact when liquidity drains by
many orders of magnitude. Short frames use plain row frames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import (
    HORIZON_LABELS, minute_floor, nan_to_null, timestamp_literal,
)

# Analysis horizons in polls (minutes at one poll a minute).
HORIZONS = tuple(HORIZON_LABELS)
VALUE_COLUMNS = ("price", "liquidity", "cumulative_trade_volume", "cumulative_fee_volume")
# Frames up to this many rows are plain row frames; longer ones use linear forms.
PLAIN_FRAME_LIMIT = 60
MINUTES_PER_DAY = 1440

_ORDER_KEYS = ["created_at", "_o_price", "_o_liquidity", "_o_cumulative_trade_volume",
               "_o_cumulative_fee_volume"]


def metric_columns(horizons=HORIZONS) -> list[str]:
    """The 5 metric columns per horizon, in output order."""
    out = []
    for n in horizons:
        label = HORIZON_LABELS[n]
        out += [f"pct_minutes_with_volume_{label}", f"liquidity_{label}_avg",
                f"fees_{label}_avg", f"24h_fee_to_tvl_{label}_avg",
                f"geek_24h_fee_to_tvl_{label}_avg"]
    return out


def analysis_columns(horizons=HORIZONS) -> list[str]:
    return ["pair_id", "time", "price", "liquidity", "trade_volume", "fee_volume"] + \
        metric_columns(horizons)


def clean_history(history: DataFrame) -> DataFrame:
    """NaN becomes NULL and ``time`` is the floored minute; order keys are kept."""
    out = history.select(
        "pair_id", "created_at",
        *[nan_to_null(c).cast("double").alias(c) for c in VALUE_COLUMNS])
    return out.withColumn("time", minute_floor("created_at")).select(
        "pair_id", "created_at", "time", *VALUE_COLUMNS,
        *[F.col(c).alias(f"_o_{c}") for c in VALUE_COLUMNS])


def newest_time(history: DataFrame):
    """The newest polled minute of a history table, as a Python datetime (or None).

    Of a history partitioned by ``day``, only the newest day is read.
    """
    if "day" in history.columns:
        history = history.where(F.col("day") == F.lit(history.agg(F.max("day").alias("d")).first()["d"]))
    row = history.agg(F.max(minute_floor("created_at")).alias("t")).first()
    return row["t"] if row else None


def _seed_values(older: DataFrame) -> DataFrame:
    """Each pool's latest non-NULL value of every column among ``older`` rows.

    One aggregate row per pool; partial aggregation runs before the shuffle, so a hot
    pool costs no more than any other.
    """
    order = [F.col(k) for k in _ORDER_KEYS]
    aggs = []
    for c in VALUE_COLUMNS:
        latest = F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v"))))
        aggs.append(latest.getField("v").alias(f"_seed_{c}"))
    return older.groupBy("pair_id").agg(*aggs)


def _order_window():
    return Window.partitionBy("pair_id").orderBy(*[F.col(k).asc_nulls_first() for k in _ORDER_KEYS])


def fill_and_cut(history: DataFrame, newest=None, cut: bool = True, before: DataFrame | None = None) -> DataFrame:
    """Forward-fill over the whole history, then keep the last day when ``cut``.

    Returns pair_id, created_at, time, the four filled values, the order keys and
    ``_i``, each pool's 0-based row index in analysis order.
    ``newest`` is the newest minute; it is computed from the data when not given.
    ``before`` holds each pool's last known values (``last_seen`` and the four values) from
    before the rows of ``history``, which then need not reach back further than the cut.
    """
    clean = clean_history(history)
    if cut:
        if newest is None:
            newest = newest_time(history)
        if newest is None:
            newest = dt.datetime(1970, 1, 1)
        # The cut-off is a whole minute, so flooring created_at does not change the
        # comparison. Parquet skips no rows by zone-less times, but days skip folders.
        first = newest - dt.timedelta(days=1)
        cutoff = timestamp_literal(first)
        recent = history.where(F.col("day") >= F.lit(first.date())) if "day" in history.columns else history
        kept = clean_history(recent).filter(F.col("created_at") >= cutoff)
        older = clean.filter(F.col("created_at") < cutoff)
        if before is not None:
            older = older.unionByName(clean_history(before.withColumnRenamed("last_seen", "created_at")))
        seeds = _seed_values(older)
        kept = kept.join(seeds, "pair_id", "left")
    else:
        kept = clean
        for c in VALUE_COLUMNS:
            kept = kept.withColumn(f"_seed_{c}", F.lit(None).cast("double"))
    w = _order_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = [F.coalesce(F.last(c, ignorenulls=True).over(running), F.col(f"_seed_{c}")).alias(c)
              for c in VALUE_COLUMNS]
    return kept.select(
        "pair_id", "created_at", "time", *filled, *_ORDER_KEYS[1:],
        (F.row_number().over(w) - 1).alias("_i"))


def forward_fill(history: DataFrame) -> DataFrame:
    """Every history row with NULL values filled from the pool's latest earlier reading."""
    return fill_and_cut(history, cut=False).select(
        "pair_id", "created_at", "time", *VALUE_COLUMNS)


def trailing_day(history: DataFrame, newest=None) -> DataFrame:
    """Filled rows whose minute is at or after the newest minute minus one day."""
    return fill_and_cut(history, newest).select(
        "pair_id", "created_at", "time", *VALUE_COLUMNS)


def _index_window():
    """Pool rows by the row index: a total order, so exact repeats keep one fixed order."""
    return Window.partitionBy("pair_id").orderBy("_i")


def with_deltas(kept: DataFrame) -> DataFrame:
    """Add trade_volume and fee_volume: counter minus the previous kept row's."""
    w = _index_window()
    return kept.select(
        "*",
        (F.col("cumulative_trade_volume") - F.lag("cumulative_trade_volume").over(w)).alias("trade_volume"),
        (F.col("cumulative_fee_volume") - F.lag("cumulative_fee_volume").over(w)).alias("fee_volume"))


def counter_deltas(history: DataFrame, newest=None) -> DataFrame:
    """Per-poll volumes over the analysed day, one row per kept row."""
    return with_deltas(fill_and_cut(history, newest)).select(
        "pair_id", "created_at", "time", "trade_volume", "fee_volume")


def _block_stats(df: DataFrame, n: int) -> DataFrame:
    """Liquidity mean and sample deviation over N-row frames in linear time.

    Rows are cut into blocks of N by row index. A frame ending at row i is the head of
    its block up to i, merged with the tail of the previous block from row i-N+1;
    both are running (n, mean, M2) summaries.
    """
    blk = f"_blk{n}"
    df = df.withColumn(blk, F.floor(F.col("_i") / n))
    fwd = Window.partitionBy("pair_id", blk).orderBy("_i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy("pair_id", blk).orderBy(F.col("_i").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    liq = F.col("liquidity")
    df = df.select(
        "*",
        F.count(liq).over(fwd).alias("_hn"), F.avg(liq).over(fwd).alias("_hm"),
        (F.var_pop(liq).over(fwd) * F.count(liq).over(fwd)).alias("_hq"),
    ).select(
        "*",
        F.count(liq).over(bwd).alias("_tn"), F.avg(liq).over(bwd).alias("_tm"),
        (F.var_pop(liq).over(bwd) * F.count(liq).over(bwd)).alias("_tq"),
    )
    w = _index_window()
    tn, tm, tq = (F.lag(c, n - 1).over(w) for c in ("_tn", "_tm", "_tq"))
    df = df.select("*", tn.alias("_ltn"), tm.alias("_ltm"), tq.alias("_ltq"))
    full = (F.col("_i") % n) == (n - 1)
    hn, hm, hq = F.col("_hn"), F.col("_hm"), F.col("_hq")
    ltn, ltm, ltq = F.col("_ltn"), F.col("_ltm"), F.col("_ltq")
    mean = F.when(full, hm).otherwise((hn * hm + ltn * ltm) / F.lit(float(n)))
    m2 = F.when(full, hq).otherwise(hq + ltq + (hm - ltm) * (hm - ltm) * hn * ltn / F.lit(float(n)))
    return df.select(
        *[c for c in df.columns if c not in (blk, "_hn", "_hm", "_hq", "_tn", "_tm", "_tq",
                                              "_ltn", "_ltm", "_ltq")],
        mean.alias(f"_liq_mean_{n}"),
        F.sqrt(m2 / F.lit(float(n - 1))).alias(f"_liq_std_{n}"))


def rolling_metrics(deltas: DataFrame, horizons=HORIZONS, keep_std: bool = False) -> DataFrame:
    """Add the 5 metrics per horizon (and ``liquidity_{L}_std`` when ``keep_std``).

    After the fill, missing values can only lead a pool's rows, so a frame has all N
    inputs exactly when its first row has one. Every window orders by the row index, so
    exact repeated rows keep one order across all windows.
    """
    w = _index_window()
    active = F.sum(F.when(F.col("trade_volume") > 0, 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = deltas.withColumn("_active", active)
    for n in horizons:
        if n > PLAIN_FRAME_LIMIT:
            df = _block_stats(df, n)
    cols = []
    for n in horizons:
        label = HORIZON_LABELS[n]
        frame = w.rowsBetween(-(n - 1), Window.currentRow)
        tv_full = F.lag("trade_volume", n - 1).over(w).isNotNull()
        liq_full = F.lag("liquidity", n - 1).over(w).isNotNull()
        fv_full = F.lag("fee_volume", n - 1).over(w).isNotNull()
        n_active = F.col("_active") - F.coalesce(F.lag("_active", n).over(w), F.lit(0))
        pct = F.when(tv_full, n_active / F.lit(float(n)) * F.lit(100.0))
        if n > PLAIN_FRAME_LIMIT:
            liq_avg = F.when(liq_full, F.col(f"_liq_mean_{n}"))
            liq_std = F.when(liq_full, F.col(f"_liq_std_{n}"))
            fees = F.when(fv_full, F.col("cumulative_fee_volume")
                          - F.lag("cumulative_fee_volume", n).over(w))
        else:
            liq_avg = F.when(liq_full, F.avg("liquidity").over(frame))
            liq_std = F.when(liq_full, F.stddev_samp("liquidity").over(frame))
            fees = F.when(fv_full, F.sum("fee_volume").over(frame))
        cols += [pct.alias(f"pct_minutes_with_volume_{label}"),
                 liq_avg.alias(f"liquidity_{label}_avg"),
                 fees.alias(f"fees_{label}_avg"),
                 liq_std.alias(f"liquidity_{label}_std")]
    df = df.select("*", *cols)
    out = []
    for n in horizons:
        label = HORIZON_LABELS[n]
        fees, avg, std = (F.col(f"fees_{label}_avg"), F.col(f"liquidity_{label}_avg"),
                          F.col(f"liquidity_{label}_std"))
        scaled = fees * F.lit(100.0 * MINUTES_PER_DAY) / F.lit(float(n))
        out += [F.col(f"pct_minutes_with_volume_{label}"), avg, fees,
                F.try_divide(scaled, avg).alias(f"24h_fee_to_tvl_{label}_avg"),
                F.try_divide(scaled, avg + std).alias(f"geek_24h_fee_to_tvl_{label}_avg")]
        if keep_std:
            out.append(std)
    base = ["pair_id", "created_at", "time", "price", "liquidity", "trade_volume",
            "fee_volume", "_i", *_ORDER_KEYS[1:]]
    return df.select(*base, *out)


def analyse(history: DataFrame, horizons=HORIZONS, newest=None, keep_std: bool = False,
            keep_order: bool = False, before: DataFrame | None = None) -> DataFrame:
    """The full analysis: one row per kept poll with both volumes, 6 + 5 x horizons columns.

    ``keep_order`` also returns ``created_at`` and ``_i`` so callers can pick each
    pool's latest row. ``before`` is as in :func:`fill_and_cut`.
    """
    metrics = rolling_metrics(with_deltas(fill_and_cut(history, newest, before=before)), horizons, keep_std)
    metrics = metrics.filter(F.col("trade_volume").isNotNull() & F.col("fee_volume").isNotNull())
    cols = analysis_columns(horizons)
    if keep_std:
        cols += [f"liquidity_{HORIZON_LABELS[n]}_std" for n in horizons]
    if keep_order:
        cols += ["created_at", "_i"]
    return metrics.select(*cols)


def latest_rows(analysis: DataFrame) -> DataFrame:
    """Each pool's last analysis row (needs ``analyse(..., keep_order=True)``)."""
    last = F.max("_i").over(Window.partitionBy("pair_id"))
    return analysis.withColumn("_last", last).filter(F.col("_i") == F.col("_last")).drop("_last")


def newest_minute_report(history: DataFrame) -> DataFrame:
    """One row: the newest minute, the cut-off, and the rows and pools kept."""
    newest = newest_time(history)
    if newest is None:
        counts = history.agg(F.lit(0).cast("bigint").alias("rows_kept"),
                             F.lit(0).cast("bigint").alias("pairs_kept"))
        return counts.select(F.lit(None).cast("timestamp_ntz").alias("newest_time"),
                             F.lit(None).cast("timestamp_ntz").alias("cutoff_time"),
                             "rows_kept", "pairs_kept")
    cutoff = newest - dt.timedelta(days=1)
    kept = history.filter(minute_floor("created_at") >= timestamp_literal(cutoff))
    counts = kept.agg(F.count(F.lit(1)).alias("rows_kept"),
                      F.countDistinct("pair_id").alias("pairs_kept"))
    return counts.select(timestamp_literal(newest).alias("newest_time"),
                         timestamp_literal(cutoff).alias("cutoff_time"),
                         "rows_kept", "pairs_kept")


def horizon_labels(analysis: DataFrame) -> DataFrame:
    """Each horizon's label, and the analysis rows and pools with history enough for it."""
    enough = {n: F.col(f"fees_{label}_avg").isNotNull() for n, label in HORIZON_LABELS.items()}
    counts = analysis.agg(*(F.struct(
        F.lit(n).alias("minutes"), F.lit(HORIZON_LABELS[n]).alias("label"), F.count_if(there).alias("rows"),
        F.count_distinct(F.when(there, F.col("pair_id"))).alias("pools")).alias(f"h{n}") for n, there in enough.items()))
    return counts.select(F.inline(F.array(*counts.columns)))
