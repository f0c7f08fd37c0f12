"""Screener reports and summaries over the stored tables and landed snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import (
    hour_floor, minute_floor, nan_to_null, timestamp_literal, utc_day,
)
from poolscope.operators.analysis import VALUE_COLUMNS, fill_and_cut, latest_rows


def latest_pair_metrics(analysis: DataFrame, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each pool's newest analysis row with its name, token symbols and flags."""
    latest = latest_rows(analysis)
    p = pairs.select(F.col("id").alias("pair_id"), "pair_address", "name", "hide",
                     "is_blacklisted", "mint_x_id", "mint_y_id")
    tx = tokens.select(F.col("id").alias("mint_x_id"), F.col("symbol").alias("symbol_x"))
    ty = tokens.select(F.col("id").alias("mint_y_id"), F.col("symbol").alias("symbol_y"))
    cols = []
    for label in ("1h", "1d"):
        cols += [f"pct_minutes_with_volume_{label}", f"liquidity_{label}_avg", f"fees_{label}_avg",
                 f"24h_fee_to_tvl_{label}_avg", f"geek_24h_fee_to_tvl_{label}_avg"]
    return latest.join(p, "pair_id").join(tx, "mint_x_id", "left").join(ty, "mint_y_id", "left") \
        .select("pair_id", "pair_address", "name", "symbol_x", "symbol_y", "hide", "is_blacklisted",
                "time", "liquidity", *cols)


def top_pools_by_yield(analysis: DataFrame, pairs: DataFrame, horizon: str = "1h",
                       k: int = 20) -> DataFrame:
    """The k visible pools with the highest latest adjusted yield over ``horizon``.

    Ranking is a top-k report: a global order over one row per pool, after the filter.
    """
    latest = latest_rows(analysis)
    visible = pairs.filter(~F.col("hide") & ~F.col("is_blacklisted")).select(
        F.col("id").alias("pair_id"), "pair_address", "name")
    value = F.col(f"geek_24h_fee_to_tvl_{horizon}_avg")
    cand = latest.join(visible, "pair_id").filter(value.isNotNull()).select(
        "pair_id", "pair_address", "name", value.alias("yield"),
        F.col(f"24h_fee_to_tvl_{horizon}_avg").alias("fee_yield"),
        F.col(f"liquidity_{horizon}_avg").alias("liquidity_avg"))
    top = cand.orderBy(F.col("yield").desc(), F.col("pair_address").asc()).limit(k)
    w = Window.orderBy(F.col("yield").desc(), F.col("pair_address").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pair_id", "pair_address",
                      "name", "yield", "fee_yield", "liquidity_avg")


def latest_history(history: DataFrame) -> DataFrame:
    """Each pool's latest history row: largest created_at, ties by the other columns descending."""
    clean = history.select("pair_id", "created_at", *[nan_to_null(c).alias(c) for c in VALUE_COLUMNS])
    best = F.max_by(F.struct(*[F.col(c) for c in VALUE_COLUMNS]),
                    F.struct("created_at", *[F.col(c) for c in VALUE_COLUMNS]))
    return clean.groupBy("pair_id").agg(best.alias("_b"), F.max("created_at").alias("created_at")) \
        .select("pair_id", "created_at", "_b.*")


def token_exposure(history: DataFrame, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per token used by some pool: pools touching it and their latest liquidity in total."""
    latest = latest_history(history).select("pair_id", "liquidity", F.lit(True).alias("_has"))
    sides = pairs.select(F.col("id").alias("pair_id"),
                         F.array_distinct(F.array("mint_x_id", "mint_y_id")).alias("_ids")) \
        .select("pair_id", F.explode("_ids").alias("token_id"))
    per = sides.join(latest, "pair_id", "left")
    agg = per.groupBy("token_id").agg(
        F.count(F.lit(1)).alias("pools"),
        F.sum("liquidity").alias("total_liquidity"),
        F.count_if(F.col("_has").isNull()).alias("pools_without_history"))
    t = tokens.select(F.col("id").alias("token_id"), "mint", "symbol")
    return agg.join(t, "token_id").select("token_id", "mint", "symbol", "pools", "total_liquidity",
                                          "pools_without_history")


def pool_activity_summary(history: DataFrame) -> DataFrame:
    """Per pool: rows, first and last poll, distinct minutes, and counter growth."""
    order = F.struct("created_at", *[nan_to_null(c) for c in VALUE_COLUMNS])

    def growth(c):
        value = nan_to_null(c)
        keyed = F.when(value.isNotNull(), order)
        return F.max_by(value, keyed) - F.min_by(value, keyed)

    return history.groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
        F.count_distinct(minute_floor("created_at")).alias("minutes"),
        growth("cumulative_trade_volume").alias("trade_growth"),
        growth("cumulative_fee_volume").alias("fee_growth"))


def daily_pair_volume(history: DataFrame) -> DataFrame:
    """Trade and fee volume per pool and UTC day from the filled counters."""
    filled = fill_and_cut(history, cut=False)
    w = Window.partitionBy("pair_id").orderBy("_i")
    d = filled.select(
        "pair_id", utc_day("created_at").alias("day"),
        (F.col("cumulative_trade_volume") - F.lag("cumulative_trade_volume").over(w)).alias("tv"),
        (F.col("cumulative_fee_volume") - F.lag("cumulative_fee_volume").over(w)).alias("fv"))
    return d.groupBy("pair_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("tv").alias("trade_volume"),
        F.sum("fv").alias("fee_volume"))


def hourly_pair_stats(history: DataFrame) -> DataFrame:
    """Hourly price candles and mean liquidity per pool."""
    clean = history.select("pair_id", "created_at", *[nan_to_null(c).alias(c) for c in VALUE_COLUMNS])
    order = F.struct("created_at", *[F.col(c) for c in VALUE_COLUMNS])
    keyed = F.when(F.col("price").isNotNull(), order)
    return clean.groupBy("pair_id", hour_floor("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("price", keyed).alias("open_price"), F.max_by("price", keyed).alias("close_price"),
        F.min("price").alias("low_price"), F.max("price").alias("high_price"),
        F.avg("liquidity").alias("avg_liquidity"))


def stale_pairs(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Stored pools with no history in the last day before the newest stored poll."""
    newest = history.agg(F.max("created_at").alias("n")).first()["n"]
    last = history.groupBy("pair_id").agg(F.max("created_at").alias("last_seen"))
    p = pairs.select(F.col("id").alias("pair_id"), "pair_address").join(last, "pair_id", "left")
    if newest is None:
        return p.select("pair_id", "pair_address", "last_seen")
    cutoff = timestamp_literal(newest - dt.timedelta(days=1))
    return p.filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select(
        "pair_id", "pair_address", "last_seen")


def token_pair_counts(tokens: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stored pools per token on each side (zero when none)."""
    x = pairs.groupBy(F.col("mint_x_id").alias("token_id")).agg(F.count(F.lit(1)).alias("pairs_as_x"))
    y = pairs.groupBy(F.col("mint_y_id").alias("token_id")).agg(F.count(F.lit(1)).alias("pairs_as_y"))
    t = tokens.select(F.col("id").alias("token_id"), "mint", "symbol")
    return t.join(x, "token_id", "left").join(y, "token_id", "left").select(
        "token_id", "mint", "symbol", F.coalesce("pairs_as_x", F.lit(0)).alias("pairs_as_x"),
        F.coalesce("pairs_as_y", F.lit(0)).alias("pairs_as_y"))


def quote_token_share(rows: DataFrame, tokens: DataFrame) -> DataFrame:
    """How landed rows spread over quote mints (mint_y), NULL as its own group.

    Grouping by mint_y is skew-safe: partial aggregation combines the hot mint's rows
    on every task before the shuffle. Distinct pools are counted from distinct
    (mint_y, address) pairs, which are also combined map-side.
    """
    total = rows.agg(F.count(F.lit(1)).alias("n")).first()["n"] or 0
    per = rows.groupBy("mint_y").agg(F.count(F.lit(1)).alias("rows"))
    pools = rows.filter(F.col("address").isNotNull()).select("mint_y", "address").distinct() \
        .groupBy("mint_y").agg(F.count(F.lit(1)).alias("pools"))
    sym = tokens.select(F.col("mint").alias("mint_y"), "symbol")
    out = per.join(pools, per["mint_y"].eqNullSafe(pools["mint_y"]), "left") \
        .select(per["mint_y"], "rows", F.coalesce("pools", F.lit(0)).alias("pools"))
    return out.join(sym, "mint_y", "left").select(
        "mint_y", "symbol", "rows", "pools",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"))


def pool_churn(snap: DataFrame) -> DataFrame:
    """Per poll: active pools, pools that joined and left since the previous poll.

    Each (poll, pool) is compared with the previous poll of the whole listing: a pool
    joined when its own previous appearance was not the previous poll, and left the
    previous poll when its next appearance is not this one.
    """
    polls = snap.select("created_at").distinct()
    w_poll = Window.orderBy("created_at")
    seq = polls.select("created_at", F.row_number().over(w_poll).alias("seq"))
    keyed = snap.select("created_at", "address").join(seq, "created_at")
    w = Window.partitionBy("address").orderBy("seq")
    marks = keyed.select("seq", "address", F.lag("seq").over(w).alias("prev"),
                         F.lead("seq").over(w).alias("next"))
    per = marks.groupBy("seq").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("prev").isNull() | (F.col("prev") != F.col("seq") - 1)).alias("joined"))
    left = marks.filter(F.col("next").isNull() | (F.col("next") != F.col("seq") + 1)) \
        .groupBy((F.col("seq") + 1).alias("seq")).agg(F.count(F.lit(1)).alias("left"))
    return seq.join(per, "seq", "left").join(left, "seq", "left").select(
        "created_at", F.coalesce("active", F.lit(0)).alias("active"),
        F.when(F.col("seq") > 1, F.coalesce("joined", F.lit(0))).alias("joined"),
        F.when(F.col("seq") > 1, F.coalesce("left", F.lit(0))).alias("left"))


def pair_attribute_changes(snap: DataFrame, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Stored pools whose snapshots show another name, flag or token than stored."""
    tx = tokens.select(F.col("id").alias("mint_x_id"), F.col("mint").alias("stored_mint_x"))
    ty = tokens.select(F.col("id").alias("mint_y_id"), F.col("mint").alias("stored_mint_y"))
    p = pairs.join(tx, "mint_x_id", "left").join(ty, "mint_y_id", "left").select(
        F.col("pair_address").alias("address"), F.col("name").alias("stored_name"),
        F.col("hide").alias("stored_hide"), F.col("is_blacklisted").alias("stored_is_blacklisted"),
        "stored_mint_x", "stored_mint_y")
    j = snap.join(p, "address")

    def text(c):
        return F.when(c.isNull(), None).otherwise(c.cast("string"))

    attrs = F.array(*[
        F.struct(F.lit(a).alias("attribute"), text(F.col(f"stored_{a}")).alias("old_value"),
                 text(F.col(a)).alias("new_value"))
        for a in ("name", "hide", "is_blacklisted", "mint_x", "mint_y")])
    changes = j.select("address", "created_at", F.inline(attrs)).filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changes.groupBy(F.col("address").alias("pair_address"), "attribute", "new_value").agg(
        F.first("old_value").alias("old_value"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    ).select("pair_address", "attribute", "old_value", "new_value", "first_seen", "last_seen", "rows")


def sample_rows(tokens: DataFrame, pairs: DataFrame, history: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each table in key order, as a load preview (a top-k)."""
    def first(df, table, order, id_col, created, label):
        top = df.orderBy(*order).limit(n)
        w = Window.orderBy(*order)
        return top.select(F.lit(table).alias("table_name"),
                          F.row_number().over(w).cast("int").alias("rank"),
                          F.col(id_col).alias("id"), created.alias("created_at"), label.alias("label"))

    hist_order = [F.col("created_at").asc_nulls_first(), F.col("pair_id").asc_nulls_first()] + \
        [F.col(c).asc_nulls_first() for c in VALUE_COLUMNS]
    null_ts = F.lit(None).cast("timestamp_ntz")
    return first(tokens, "tokens", [F.col("id")], "id", null_ts, F.col("mint")).unionByName(
        first(pairs, "pairs", [F.col("id")], "id", null_ts, F.col("pair_address"))).unionByName(
        first(history, "pair_history", hist_order, "pair_id", F.col("created_at"),
              F.lit(None).cast("string")))


def poll_counts(rows: DataFrame) -> DataFrame:
    """Per landed poll: pages, listed rows, rejects, active pools and duplicate listings."""
    from poolscope.operators.snapshot import is_active, snapshot, with_validation
    distinct_rows = with_validation(rows.dropDuplicates(rows.columns))
    per = distinct_rows.groupBy("created_at").agg(
        F.count_distinct("page").cast("int").alias("pages_read"),
        F.count(F.lit(1)).alias("listed_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
        F.count_if(F.col("reason").isNull() & is_active()).alias("_valid_active"))
    snap = snapshot(rows).groupBy("created_at").agg(F.count(F.lit(1)).alias("num_pairs_with_volume"))
    snap = snap.select(
        F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                         F.col("created_at")).alias("created_at"), "num_pairs_with_volume")
    out = per.join(snap, "created_at", "left")
    n = F.coalesce("num_pairs_with_volume", F.lit(0))
    return out.select("created_at", "pages_read", "listed_rows", "rejected_rows",
                      n.alias("num_pairs_with_volume"),
                      (F.col("_valid_active") - n).alias("duplicate_listings"))
