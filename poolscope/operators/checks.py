"""Store checks and history diagnostics: keys, references, repeats, gaps, resets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.functions.columns import (
    epoch_to_timestamp, minute_floor, nan_to_null, timestamp_literal,
)


def wide_history(history: DataFrame, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """History joined to its pair and both tokens (inner joins), as the wide view shows it."""
    p = pairs.select(F.col("id").alias("pair_id"), "pair_address", "name", "bin_step",
                     "base_fee_percentage", "hide", "is_blacklisted", "mint_x_id", "mint_y_id")
    tx = tokens.select(F.col("id").alias("mint_x_id"), F.col("mint").alias("mint_x"),
                       F.col("symbol").alias("symbol_x"))
    ty = tokens.select(F.col("id").alias("mint_y_id"), F.col("mint").alias("mint_y"),
                       F.col("symbol").alias("symbol_y"))
    # the small tables meet first, so the history is shuffled once and never by a hot token
    return history.join(p.join(tx, "mint_x_id").join(ty, "mint_y_id"), "pair_id").select(
        *schemas.WIDE_HISTORY_COLUMNS)


def fk_orphans(tokens: DataFrame, pairs: DataFrame, history: DataFrame) -> DataFrame:
    """References that point nowhere, grouped by missing id (NULL ids form one group)."""
    ids = tokens.select(F.col("id").alias("ref"))
    pair_ids = pairs.select(F.col("id").alias("ref"))

    def missing(df, table, column, refs):
        # counted before the join, so that at most one row for each id is shuffled
        counts = df.groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("rows"))
        return counts.join(refs, "ref", "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("ref").alias("missing_id"), "rows")

    return missing(pairs, "pairs", "mint_x_id", ids).unionByName(
        missing(pairs, "pairs", "mint_y_id", ids)).unionByName(
        missing(history, "pair_history", "pair_id", pair_ids))


def constraint_violations(tokens: DataFrame, pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Declared keys and not-null columns that fail, with the violating row counts."""
    parts = []

    def unique(df, table, column):
        dup = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")) \
            .filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violating_rows"))
        return dup.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                          F.lit("unique").alias("check_name"), F.col("violating_rows").cast("bigint"))

    def not_null(df, table, columns):
        def is_missing(c):
            dtype = dict(df.dtypes)[c]
            base = F.col(c).isNull()
            return base | F.isnan(F.col(c)) if dtype in ("double", "float") else base
        counts = df.agg(*[F.count_if(is_missing(c)).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violating_rows"))
            for c in columns])).alias("s")).select("s.*")
        return stacked.select(F.lit(table).alias("table_name"), "column_name",
                              F.lit("not_null").alias("check_name"), "violating_rows")

    parts += [unique(tokens, "tokens", "id"), unique(tokens, "tokens", "mint"),
              unique(pairs, "pairs", "id"), unique(pairs, "pairs", "pair_address")]
    parts.append(not_null(tokens, "tokens", ["id", "mint"]))
    parts.append(not_null(pairs, "pairs", schemas.PAIRS.fieldNames()))
    parts.append(not_null(history, "pair_history",
                          ["created_at", "pair_id", "price", "liquidity", "cumulative_trade_volume"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violating_rows") > 0)


def history_duplicates(history: DataFrame) -> DataFrame:
    """(pair_id, created_at) stored more than once, with the number of distinct versions.

    NaN is compared as text so that NaN equals NaN, and NULL equals NULL.
    """
    values = ["price", "liquidity", "cumulative_trade_volume", "cumulative_fee_volume"]
    version = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")).alias(c)
                         for c in values])
    return history.groupBy("pair_id", "created_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("distinct_versions"),
    ).filter(F.col("copies") >= 2)


def double_polls(history: DataFrame) -> DataFrame:
    """Minutes holding two or more distinct poll times."""
    h = history.withColumn("minute", minute_floor("created_at"))
    per_pair = h.groupBy("minute", "pair_id").agg(F.count_distinct("created_at").alias("_polls"))
    pairs_twice = per_pair.groupBy("minute").agg(
        F.count_if(F.col("_polls") >= 2).alias("pairs_twice"))
    per_minute = h.groupBy("minute").agg(
        F.count_distinct("created_at").cast("int").alias("polls"),
        F.count(F.lit(1)).alias("rows"))
    return per_minute.filter(F.col("polls") >= 2).join(pairs_twice, "minute").select(
        "minute", "polls", "rows", "pairs_twice")


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Raw pages that landed more than once for one poll and page number."""
    return pages.groupBy("created_at", "page").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        (F.count_distinct("body") == 1).alias("identical"),
    ).filter(F.col("copies") >= 2)


def missing_polls(history: DataFrame) -> DataFrame:
    """Minutes strictly inside the history's span with no history row at all.

    The span's minutes are generated per day of the span (one ``sequence`` per day),
    so no single row holds the whole range.
    """
    minutes = history.select(minute_floor("created_at").alias("minute")).distinct()
    bounds = minutes.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    days = bounds.select(F.explode(F.sequence(
        F.to_date("lo").cast("timestamp_ntz"), F.to_date("hi").cast("timestamp_ntz"),
        F.expr("INTERVAL 1 DAY"))).alias("day"), "lo", "hi").repartition(
        int(history.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    span = days.select(F.explode(F.sequence(
        F.greatest("day", "lo"),
        F.least(F.col("day") + F.expr("INTERVAL 1439 MINUTES"), F.col("hi")),
        F.expr("INTERVAL 1 MINUTE"))).alias("minute"), "lo", "hi")
    inside = span.filter((F.col("minute") > F.col("lo")) & (F.col("minute") < F.col("hi")))
    return inside.select("minute").join(minutes, "minute", "left_anti")


def history_gaps(history: DataFrame) -> DataFrame:
    """Stretches between two consecutive minutes of a pool more than a minute apart."""
    per_minute = history.select("pair_id", "created_at", minute_floor("created_at").alias("m")) \
        .groupBy("pair_id", "m").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    w = Window.partitionBy("pair_id").orderBy("m")
    gaps = per_minute.select(
        "pair_id", "m", "first",
        F.lag("m").over(w).alias("prev_m"), F.lag("last").over(w).alias("prev_last"))
    gap_minutes = F.timestamp_diff("MINUTE", F.col("prev_m"), F.col("m"))
    return gaps.filter(F.col("prev_m").isNotNull() & (gap_minutes > 1)).select(
        "pair_id", F.col("prev_last").alias("gap_start"), F.col("first").alias("gap_end"),
        (gap_minutes - 1).cast("bigint").alias("missing_minutes"))


def counter_resets(history: DataFrame) -> DataFrame:
    """Polls where a pool's trade or fee counter fell below its previous row's value."""
    values = ["price", "liquidity", "cumulative_trade_volume", "cumulative_fee_volume"]
    clean = history.select("pair_id", "created_at", *[nan_to_null(c).alias(c) for c in values]).distinct()
    w = Window.partitionBy("pair_id").orderBy(
        "created_at", *[F.col(c).asc_nulls_first() for c in values])
    out = None
    for name, c in (("trade", "cumulative_trade_volume"), ("fee", "cumulative_fee_volume")):
        prev = F.lag(c).over(w)
        part = clean.select("pair_id", "created_at", F.lit(name).alias("counter"),
                            prev.alias("previous_value"), F.col(c).alias("value"))
        part = part.filter(F.col("previous_value").isNotNull() & F.col("value").isNotNull()
                           & (F.col("value") < F.col("previous_value")))
        out = part if out is None else out.unionByName(part)
    return out


def freshness(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Per table: its newest created_at, the lag behind ``as_of`` in seconds and lateness.

    ``as_of`` is a naive UTC datetime given by the caller; the clock is never read.
    Epoch-second columns are read as UTC.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    parts = []
    for name, df in tables.items():
        col = F.col("created_at")
        ts = epoch_to_timestamp(col) if dict(df.dtypes)["created_at"] in ("bigint", "int") else col
        newest = df.agg(F.max(ts).alias("newest"))
        lag = F.timestamp_diff("SECOND", F.col("newest"), timestamp_literal(as_of))
        parts.append(newest.select(F.lit(name).alias("table_name"), "newest",
                                   lag.cast("bigint").alias("lag_seconds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("late", F.col("lag_seconds") > 60)
