"""Reports across pools: liquidity by token and day, price differences within a market, and the API's own figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import epoch_seconds, nan_to_null, utc_day
from poolscope.operators.analysis import VALUE_COLUMNS
from poolscope.operators.snapshot import snapshot


def token_liquidity_daily(history: DataFrame, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per day with history and token: the pools that touch it and their latest liquidity in total.

    A pool keeps its latest reading until it has a newer one. Only the changes of readings are
    shuffled to the tokens and summed up over time, not a row per pool and day; a token that
    most pools trade costs one row a day and task. Sums are exact decimals, since adding and
    taking away doubles would leave remainders.
    """
    clean = history.select("pair_id", utc_day("created_at").alias("day"), "created_at",
                           *[nan_to_null(c).alias(c) for c in VALUE_COLUMNS])
    last = clean.groupBy("pair_id", "day").agg(F.max(F.struct("created_at", *VALUE_COLUMNS)).getField("liquidity").alias("liquidity"))
    # days are numbered: there are few, and readings last from one to the next
    days = last.select("day").distinct().withColumn("n", F.row_number().over(Window.orderBy("day")))
    pool = Window.partitionBy("pair_id").orderBy("day")
    exact = F.col("liquidity").cast("decimal(38,10)")
    readings = last.select("pair_id", "day", F.coalesce(exact, F.lit(0).cast("decimal(38,10)")).alias("amount"),
                           exact.isNotNull().cast("int").alias("known"))
    changes = readings.select(
        "pair_id", "day", F.when(F.lag("day").over(pool).isNull(), 1).otherwise(0).alias("pools"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(pool), F.lit(0))).alias(c) for c in ("amount", "known")])
    sides = pairs.select(F.col("id").alias("pair_id"), F.explode(F.array_distinct(F.array("mint_x_id", "mint_y_id"))).alias("token_id"))
    per_day = changes.join(sides, "pair_id").groupBy("token_id", "day").agg(*[F.sum(c).alias(c) for c in ("pools", "amount", "known")])
    token = Window.partitionBy("token_id").orderBy("n")
    so_far = token.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one row per day of the history: bounded by its span
    totals = per_day.join(F.broadcast(days), "day").select(
        "token_id", "n", (F.lead("n").over(token) - 1).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("pools", "amount", "known")])
    newest = days.agg(F.max("n").alias("newest"))
    held = totals.join(F.broadcast(newest)).withColumn("n", F.explode(F.sequence("n", F.coalesce("until", "newest"))))
    names = tokens.select(F.col("id").alias("token_id"), "mint", "symbol")
    return held.join(F.broadcast(days), "n").join(names, "token_id").select(
        "day", "token_id", "mint", "symbol", F.col("pools").cast("bigint").alias("pools"),
        F.when(F.col("known") > 0, F.col("amount").cast("double")).alias("total_liquidity"))


TOKEN_LIQUIDITY_DAILY_SQL = """
WITH clean AS (
  SELECT pair_id, created_at, created_at::DATE AS day, CASE WHEN NOT isnan(price) THEN price END AS price,
    CASE WHEN NOT isnan(liquidity) THEN liquidity END AS liquidity, cumulative_trade_volume AS trade, cumulative_fee_volume AS fee
  FROM pair_history
), readings AS (
  SELECT d.day, c.pair_id, c.liquidity,
    row_number() OVER (PARTITION BY d.day, c.pair_id ORDER BY created_at DESC, price DESC NULLS LAST, liquidity DESC NULLS LAST,
                       trade DESC NULLS LAST, fee DESC NULLS LAST) AS place
  FROM (SELECT DISTINCT day FROM clean) d JOIN clean c ON c.day <= d.day
), sides AS (
  SELECT id AS pair_id, mint_x_id AS token_id FROM pairs UNION SELECT id, mint_y_id FROM pairs
)
SELECT day, token_id, any_value(mint) AS mint, any_value(symbol) AS symbol, count(*) AS pools, sum(liquidity) AS total_liquidity
FROM readings JOIN sides USING (pair_id) JOIN tokens ON tokens.id = token_id
WHERE place = 1 GROUP BY day, token_id
"""


def market_price_spread(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per poll and market, the lowest and highest price among its pools, where several were polled.

    A market is two tokens, whichever side each is on; prices of pools that quote them the
    other way round are inverted. Prices that are no positive number are left out.
    """
    markets = pairs.where("mint_x_id <> mint_y_id").select(
        F.col("id").alias("pair_id"), F.least("mint_x_id", "mint_y_id").alias("token_a"),
        F.greatest("mint_x_id", "mint_y_id").alias("token_b"), (F.col("mint_x_id") > F.col("mint_y_id")).alias("inverted"))
    priced = history.where((F.col("price") > 0) & (F.col("price") < float("inf"))).select("created_at", "pair_id", "price")
    price = F.when(F.col("inverted"), 1 / F.col("price")).otherwise(F.col("price"))
    rows = priced.join(markets, "pair_id").select("created_at", "token_a", "token_b", "pair_id", price.alias("price"))
    # the smallest id wins among pools at the same price, so ids count downwards for the highest
    found = rows.groupBy("created_at", "token_a", "token_b").agg(
        F.count_distinct("pair_id").alias("pools"), F.min(F.struct("price", "pair_id")).alias("low"),
        F.max(F.struct("price", (-F.col("pair_id")).alias("id"))).alias("high"))
    low, high = F.col("low.price"), F.col("high.price")
    return found.where("pools >= 2").select(
        "created_at", "token_a", "token_b", "pools", low.alias("low_price"), high.alias("high_price"),
        (100 * (high - low) / low).alias("spread_pct"), F.col("low.pair_id").alias("low_pair_id"), (-F.col("high.id")).alias("high_pair_id"))


MARKET_PRICE_SPREAD_SQL = """
WITH prices AS (
  SELECT DISTINCT created_at, least(mint_x_id, mint_y_id) AS token_a, greatest(mint_x_id, mint_y_id) AS token_b, pair_id,
    CASE WHEN mint_x_id < mint_y_id THEN price ELSE 1 / price END AS price
  FROM pair_history JOIN pairs ON pairs.id = pair_id
  WHERE mint_x_id <> mint_y_id AND price > 0 AND isfinite(price)
), markets AS (
  SELECT created_at, token_a, token_b, count(DISTINCT pair_id) AS pools, min(price) AS low_price, max(price) AS high_price
  FROM prices GROUP BY ALL HAVING count(DISTINCT pair_id) >= 2
)
SELECT m.*, 100 * (high_price - low_price) / low_price AS spread_pct,
  min(pair_id) FILTER (WHERE price = low_price) AS low_pair_id, min(pair_id) FILTER (WHERE price = high_price) AS high_pair_id
FROM markets m JOIN prices USING (created_at, token_a, token_b) GROUP BY ALL
"""


def reported_volume_check(landed: DataFrame) -> DataFrame:
    """Per pool, the API's own figures for the last hour beside the growth of its counters.

    The growth is counted from the pool's latest snapshot row that is at least an hour older:
    the last row of a time-range frame, which follows gaps without a join.
    """
    hour = {"trade_hour": F.col("volume.hour_1"), "fee_hour": F.col("fees.hour_1")}
    rows = snapshot(landed, hour).select(
        "address", epoch_seconds("created_at").alias("at"), *[nan_to_null(c).alias(c) for c in hour], "cumulative_trade_volume", "cumulative_fee_volume")
    older = Window.partitionBy("address").orderBy("at").rangeBetween(Window.unboundedPreceding, -3600)
    rows = rows.withColumn("base", F.last(F.struct("cumulative_trade_volume", "cumulative_fee_volume")).over(older))
    measures = [F.struct(F.lit(name).alias("measure"), F.col(f"{name}_hour").alias("reported"),
                         (F.col(f"cumulative_{name}_volume") - F.col(f"base.cumulative_{name}_volume")).alias("counted"))
                for name in ("trade", "fee")]
    both = rows.select("address", F.inline(F.array(*measures))).where("reported IS NOT NULL AND counted IS NOT NULL")
    return both.groupBy("address", "measure").agg(
        F.count("*").alias("polls"), F.avg("reported").alias("reported"), F.avg("counted").alias("counted"),
        F.max(F.abs(F.col("reported") - F.col("counted"))).alias("max_difference"))


def pool_net_yield(readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per closed day and pool, what a liquidity provider earned: fees less the loss from the move of the price.

    ``readings`` are closing readings. The loss is that of an evenly split position against
    holding both tokens, in a form that gives the same when the pool's sides are swapped.
    """
    pool = Window.partitionBy("pair_id").orderBy("day")
    fees, price = F.col("cumulative_fee_volume"), F.col("price")
    days = readings.select("day", "pair_id", price, fees, F.lag("price").over(pool).alias("opened"),
                           F.lag("liquidity").over(pool).alias("placed"), F.lag(fees).over(pool).alias("before"))
    sound = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("price", "opened", "placed")]
    known = days.where(sound[0] & sound[1] & sound[2] & fees.isNotNull() & F.col("before").isNotNull())
    fee_pct = 100 * (fees - F.col("before")) / F.col("placed")
    loss = 100 * F.pow(F.sqrt(price) - F.sqrt("opened"), 2) / (price + F.col("opened"))
    names = pairs.select(F.col("id").alias("pair_id"), "pair_address", "name")
    return known.join(names, "pair_id", "left").select(
        "day", "pair_id", "pair_address", "name", fee_pct.alias("fee_pct"), (0 - loss).alias("price_loss_pct"), (fee_pct - loss).alias("net_pct"))


POOL_NET_YIELD_SQL = """
WITH history AS (
  SELECT pair_id, created_at, created_at::DATE AS day, CASE WHEN NOT isnan(price) THEN price END AS price,
    CASE WHEN NOT isnan(liquidity) THEN liquidity END AS liquidity, cumulative_trade_volume AS trade, cumulative_fee_volume AS fee
  FROM (SELECT * FROM older_history UNION ALL SELECT * FROM pair_history)
), filled AS (
  SELECT pair_id, day, row_number() OVER (PARTITION BY pair_id, day ORDER BY created_at DESC, price DESC NULLS LAST,
      liquidity DESC NULLS LAST, trade DESC NULLS LAST, fee DESC NULLS LAST) AS place,
    last_value(price IGNORE NULLS) OVER so_far AS price, last_value(liquidity IGNORE NULLS) OVER so_far AS liquidity,
    last_value(fee IGNORE NULLS) OVER so_far AS fee
  FROM history
  WINDOW so_far AS (PARTITION BY pair_id ORDER BY created_at, price NULLS FIRST, liquidity NULLS FIRST, trade NULLS FIRST, fee NULLS FIRST
                    ROWS UNBOUNDED PRECEDING)
), days AS (
  SELECT pair_id, day::DATE AS day
  FROM (SELECT DISTINCT pair_id FROM history), (SELECT unnest(generate_series(min(day), max(day) - 1, INTERVAL 1 DAY)) AS day FROM history)
), closing AS (
  SELECT d.day, pair_id, price, liquidity, fee
  FROM days d ASOF JOIN (SELECT * FROM filled WHERE place = 1) f USING (pair_id, day)
)
SELECT c.day, c.pair_id, pair_address, name, 100 * (c.fee - o.fee) / o.liquidity AS fee_pct,
  -100 * pow(sqrt(c.price / o.price) - 1, 2) / (1 + c.price / o.price) AS price_loss_pct, fee_pct + price_loss_pct AS net_pct
FROM closing c JOIN closing o ON o.pair_id = c.pair_id AND o.day = c.day - 1 LEFT JOIN pairs ON pairs.id = c.pair_id
WHERE c.fee IS NOT NULL AND o.fee IS NOT NULL AND c.price > 0 AND isfinite(c.price) AND o.price > 0 AND isfinite(o.price)
  AND o.liquidity > 0 AND isfinite(o.liquidity)
"""
