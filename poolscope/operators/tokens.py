"""Reports on tokens through the pools that trade them: hours without history, and prices in one common token."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import hour_floor, minute_floor, timestamp_literal
from poolscope.operators.reports import latest_history


def _sides(pairs: DataFrame) -> DataFrame:
    """Each pool once for every token that it trades."""
    return pairs.select(F.col("id").alias("pair_id"), F.explode(F.array_distinct(F.array("mint_x_id", "mint_y_id"))).alias("token_id"))


def token_history_gaps(history: DataFrame, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Every clock hour in which no pool of a token has history, from the token's first hour to the newest.

    ``cause`` tells an outage of the poller, in which nothing was stored, from a token that
    nobody traded. Pools and hours are reduced to distinct ones before they meet the tokens.
    """
    seen = history.select("pair_id", hour_floor("created_at").alias("hour")).distinct()
    polled = history.select(minute_floor("created_at").alias("minute")).distinct().groupBy(
        hour_floor("minute").alias("hour")).agg(F.count("*").alias("polled_minutes"))
    newest = history.agg(hour_floor(F.max("created_at")).alias("n")).first()["n"] or "1970-01-01 00:00:00"
    sides, hour = _sides(pairs), F.expr("INTERVAL 1 HOUR")
    active = seen.join(sides, "pair_id").select("token_id", "hour").distinct()
    following = F.lead("hour").over(Window.partitionBy("token_id").orderBy("hour"))
    bounds = active.select("token_id", (F.col("hour") + hour).alias("begin"),
                           (F.coalesce(following, timestamp_literal(newest) + hour) - hour).alias("end"))
    gaps = bounds.where("begin <= end").select("token_id", F.explode(F.sequence("begin", "end", hour)).alias("hour"))
    named = tokens.select(F.col("id").alias("token_id"), "mint", "symbol").join(
        sides.groupBy("token_id").agg(F.count("*").alias("pools")), "token_id")
    minutes = F.coalesce("polled_minutes", F.lit(0))
    # one row for each hour of the history's span
    return gaps.join(F.broadcast(polled), "hour", "left").join(named, "token_id").select(
        "token_id", "hour", "mint", "symbol", "pools", minutes.alias("polled_minutes"),
        F.when(minutes == 0, "outage").otherwise("inactivity").alias("cause"))


TOKEN_HISTORY_GAPS_SQL = """
WITH history AS (
  SELECT pair_id, created_at FROM older_history UNION ALL SELECT pair_id, created_at FROM pair_history
), sides AS (
  SELECT id AS pair_id, mint_x_id AS token_id FROM pairs UNION SELECT id, mint_y_id FROM pairs
), active AS (
  SELECT DISTINCT token_id, date_trunc('hour', created_at) AS hour FROM history JOIN sides USING (pair_id)
), watched AS (
  SELECT token_id, unnest(generate_series(min(hour), (SELECT date_trunc('hour', max(created_at)) FROM history), INTERVAL 1 HOUR)) AS hour
  FROM active GROUP BY token_id
), polled AS (
  SELECT date_trunc('hour', created_at) AS hour, count(DISTINCT date_trunc('minute', created_at)) AS minutes FROM history GROUP BY ALL
)
SELECT token_id, hour, mint, symbol, (SELECT count(*) FROM sides s WHERE s.token_id = w.token_id) AS pools,
  coalesce(minutes, 0) AS polled_minutes, CASE WHEN minutes IS NULL THEN 'outage' ELSE 'inactivity' END AS cause
FROM watched w ANTI JOIN active USING (token_id, hour) JOIN tokens ON tokens.id = token_id LEFT JOIN polled USING (hour)
"""


def main_token(pairs: DataFrame) -> int | None:
    """The token that most pools trade; the smallest id if several."""
    row = _sides(pairs).groupBy("token_id").count().orderBy(F.desc("count"), "token_id").first()
    return row and row["token_id"]


def token_prices(history: DataFrame, pairs: DataFrame, tokens: DataFrame, base: int | None = None) -> DataFrame:
    """Every traded token's price in ``base`` (default: the token that most pools trade).

    Prices spread from the base pool by pool, as in a breadth-first search: each round prices
    the tokens that share a usable pool with one priced in the round before, through the pool
    with the most liquidity. There are as many rounds as the longest chain has pools. Between
    two tokens only the best pool counts, so a round joins one row for each pair of tokens.
    """
    base = main_token(pairs) if base is None else base
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("price", "liquidity")]
    pools = latest_history(history).where(usable[0] & usable[1]).select("pair_id", "price", "liquidity").join(
        pairs.where("mint_x_id <> mint_y_id").select(F.col("id").alias("pair_id"), "mint_x_id", "mint_y_id"), "pair_id")
    # a pool's price is that of one x in y: known in y, x costs that many times as much
    ways = F.array(F.struct(F.col("mint_y_id").alias("known"), F.col("mint_x_id").alias("token_id"), F.lit(True).alias("times")),
                   F.struct(F.col("mint_x_id").alias("known"), F.col("mint_y_id").alias("token_id"), F.lit(False).alias("times")))
    rank = F.struct("liquidity", (-F.col("pair_id")).alias("id"))
    links = pools.select("pair_id", "price", "liquidity", F.inline(ways)).groupBy("known", "token_id").agg(
        F.max_by(F.struct("pair_id", "price", "liquidity", "times"), rank).alias("pool")).select(
        "known", "token_id", "pool.*").checkpoint(eager=True)
    reached = history.sparkSession.createDataFrame([(base, 1.0, 0, None)], "token_id BIGINT, value DOUBLE, hops INT, via_pair_id BIGINT")
    priced, hops = reached, 0
    while not reached.isEmpty():
        hops += 1
        last = reached.select(F.col("token_id").alias("known"), "value")
        value = F.when(F.col("times"), F.col("value") * F.col("price")).otherwise(F.col("value") / F.col("price"))
        reached = links.join(last, "known").join(priced.select("token_id"), "token_id", "left_anti").groupBy("token_id").agg(
            F.max_by(F.struct(value.alias("value"), "pair_id"), rank).alias("best")).select(
            "token_id", "best.value", F.lit(hops).alias("hops"), F.col("best.pair_id").alias("via_pair_id")).checkpoint(eager=True)
        priced = priced.unionByName(reached)
    traded = tokens.withColumnRenamed("id", "token_id").join(_sides(pairs).select("token_id").distinct(), "token_id")
    return traded.join(priced, "token_id", "left").select(
        "token_id", "mint", "symbol", F.col("value").alias("price"), "hops", "via_pair_id")
