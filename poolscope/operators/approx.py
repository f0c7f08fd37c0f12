"""Approximate summaries: distinct pools per day, quantiles and hot quote tokens.

All are single aggregations with map-side partial aggregation (HyperLogLog++ sketches
and quantile summaries merge across tasks), so a hot key never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.columns import epoch_to_timestamp, nan_to_null, utc_day
from poolscope.operators.snapshot import is_active

QUANTILES = [0.5, 0.9, 0.99]
# Rank error of the quantile summaries is about 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def active_pools_per_day(history: DataFrame, pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Approximate distinct active pool addresses per UTC day, from history and snapshots."""
    addr = pairs.select(F.col("id").alias("pair_id"), F.col("pair_address").alias("address"))
    from_history = history.select("pair_id", utc_day("created_at").alias("day")).join(addr, "pair_id") \
        .select("day", "address")
    from_landed = rows.filter(is_active() & F.col("address").isNotNull()).select(
        utc_day(epoch_to_timestamp("created_at")).alias("day"), "address")
    return from_history.unionByName(from_landed).groupBy("day").agg(
        F.approx_count_distinct("address", DISTINCT_RSD).cast("double").alias("approx_pools"))


def _quantiles(col: str):
    q = F.percentile_approx(col, QUANTILES, QUANTILE_ACCURACY)
    return [q.getItem(i).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]


def liquidity_quantiles(history: DataFrame) -> DataFrame:
    """Per poll: rows with liquidity and approximate median, p90 and p99 of liquidity."""
    clean = history.select("created_at", nan_to_null("liquidity").alias("liquidity")) \
        .filter(F.col("liquidity").isNotNull())
    return clean.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("liquidity", QUANTILES, QUANTILE_ACCURACY).alias("_q")
    ).select("created_at", "n", *[F.col("_q").getItem(i).alias(n)
                                  for i, n in enumerate(["p50", "p90", "p99"])])


def yield_percentiles(latest: DataFrame, column: str = "geek_24h_fee_to_tvl_1h_avg") -> DataFrame:
    """Approximate distribution of pools' latest values of ``column`` (non-NULL only)."""
    vals = latest.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    return vals.agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("v", QUANTILES, QUANTILE_ACCURACY).alias("_q")).select(
        "n", *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def top_quote_tokens(rows: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Quote mints (mint_y) holding at least ``min_share`` of all landed rows.

    Counting per mint is combined map-side before the shuffle, so the hot mint costs
    one partial count per task; the shares are then exact, well inside the tolerance.
    """
    total = rows.agg(F.count(F.lit(1)).alias("n")).first()["n"] or 0
    if not total:
        return rows.sparkSession.createDataFrame([], "mint_y STRING, approx_share DOUBLE")
    per = rows.filter(F.col("mint_y").isNotNull()).groupBy("mint_y").agg(
        (F.count(F.lit(1)) / F.lit(float(total))).alias("approx_share"))
    return per.filter(F.col("approx_share") >= min_share)
