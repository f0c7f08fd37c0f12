"""Token and pair dimensions and history rows from snapshot rows.

Dimensions are insert-only: a mint or address already stored keeps its row. A new
key takes its attributes from its earliest snapshot row and an id above the stored
maximum, in ascending key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import split_name


def token_offers(snap: DataFrame) -> DataFrame:
    """Each snapshot row's two (mint, symbol) offers, x side first.

    A row offering the same (mint, symbol) on both sides offers it once.
    """
    sx, sy = split_name("name")
    both = F.array(
        F.struct(F.col("mint_x").alias("mint"), sx.alias("symbol"), F.lit("x").alias("side"),
                 F.lit(0).alias("side_rank")),
        F.struct(F.col("mint_y").alias("mint"), sy.alias("symbol"), F.lit("y").alias("side"),
                 F.lit(1).alias("side_rank")))
    offers = snap.select("created_at", "page", "pos", "address", "mint_x", "mint_y", "name",
                         F.inline(both))
    same = (F.col("mint_x") == F.col("mint_y")) & (sx.eqNullSafe(sy))
    return offers.filter(~((F.col("side") == "y") & same)).select(
        "created_at", "page", "pos", "address", "mint", "symbol", "side", "side_rank")


def _offer_order() -> Column:
    return F.struct("created_at", "side_rank", "page", "pos", "address")


def token_candidates(snap: DataFrame) -> DataFrame:
    """One row per distinct (mint, symbol) with its earliest offer and offer count."""
    offers = token_offers(snap)
    return offers.groupBy("mint", "symbol").agg(
        F.min_by(F.struct("created_at", "side"), _offer_order()).alias("_first"),
        F.count(F.lit(1)).alias("offers"),
    ).select("mint", "symbol", F.col("_first.created_at").alias("first_seen"),
             F.col("_first.side").alias("side"), "offers")


def chosen_symbols(snap: DataFrame) -> DataFrame:
    """Per mint: the symbol of its earliest offer and the earliest offer time."""
    offers = token_offers(snap)
    return offers.groupBy("mint").agg(
        F.min_by("symbol", _offer_order()).alias("symbol"),
        F.min("created_at").alias("first_seen"))


def token_symbol_conflicts(snap: DataFrame, tokens: DataFrame) -> DataFrame:
    """Mints offered with two or more symbols, the symbol a load keeps and the stored one."""
    offers = token_offers(snap)
    # Snapshot names always hold a hyphen, so both symbols are non-NULL.
    per_mint = offers.groupBy("mint").agg(
        F.count_distinct("symbol").cast("int").alias("n_symbols"),
        F.min_by("symbol", _offer_order()).alias("load_symbol"))
    stored = tokens.select("mint", F.col("symbol").alias("stored_symbol"))
    return per_mint.filter(F.col("n_symbols") >= 2).join(stored, "mint", "left").select(
        "mint", "n_symbols", "load_symbol", "stored_symbol")


def new_tokens(snap: DataFrame, tokens: DataFrame) -> DataFrame:
    """Mints offered by the snapshot that the stored tokens lack."""
    return chosen_symbols(snap).join(tokens.select("mint").hint("merge"), "mint", "left_anti").select(
        "mint", "symbol", "first_seen")


def assign_ids(df: DataFrame, key, start: int, partitions: int | None = None) -> DataFrame:
    """Add ``id``: start + 1, start + 2, ... in ascending order of ``key`` (a column
    name or a list of them).

    The rows are range-partitioned by key and materialised (a reliable checkpoint), then
    each partition adds its row numbers to the count of all earlier partitions, so no
    single task sees all keys.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [key] if isinstance(key, str) else list(key)
    ranged = df.repartitionByRange(max(partitions, 1), *[F.col(k) for k in keys]).withColumn(
        "_part", F.spark_partition_id())
    ranged = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*[F.col(k) for k in keys])))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition, so this side's size is bounded by the partition count.
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        "id", (F.lit(start) + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn")).cast("bigint"))
    return out.drop("_part", "_rn", "_offset")


def max_id(table: DataFrame) -> int:
    row = table.agg(F.max("id").alias("m")).first()
    return max(int(row["m"]) if row and row["m"] is not None else 0, 0)


def new_pairs(snap: DataFrame, pairs: DataFrame) -> DataFrame:
    """Addresses in the snapshot that the stored pairs lack, with their earliest name."""
    per = snap.groupBy("address").agg(
        F.min_by(F.struct("name", "created_at"), F.struct("created_at", "page", "pos")).alias("_f"),
        F.count_distinct("created_at").alias("polls"))
    return per.join(pairs.select(F.col("pair_address").alias("address")), "address", "left_anti") \
        .select("address", F.col("_f.name").alias("name"), F.col("_f.created_at").alias("first_seen"),
                "polls")


def pair_rows(snap: DataFrame, tokens: DataFrame) -> DataFrame:
    """Snapshot rows shaped as pair-dimension rows, with both token ids looked up."""
    tx = tokens.select(F.col("mint").alias("mint_x"), F.col("id").alias("mint_x_id"))
    ty = tokens.select(F.col("mint").alias("mint_y"), F.col("id").alias("mint_y_id"))
    return snap.join(tx, "mint_x", "left").join(ty, "mint_y", "left").select(
        "created_at", F.col("address").alias("pair_address"), "name", "mint_x_id", "mint_y_id",
        "bin_step", "base_fee_percentage", "hide", "is_blacklisted")


def first_pair_rows(snap: DataFrame) -> DataFrame:
    """Per address, the attributes of its earliest snapshot row by (created_at, page, pos)."""
    attrs = F.struct("name", "mint_x", "mint_y", "bin_step", "base_fee_percentage", "hide",
                     "is_blacklisted", "created_at")
    return snap.groupBy("address").agg(
        F.min_by(attrs, F.struct("created_at", "page", "pos")).alias("_f")
    ).select(F.col("address").alias("pair_address"), "_f.*")


def history_rows(snap: DataFrame, pairs: DataFrame) -> DataFrame:
    """Snapshot rows shaped as history rows, with the pair id of each address."""
    ids = pairs.select(F.col("pair_address").alias("address"), F.col("id").alias("pair_id"))
    return snap.join(ids.hint("merge"), "address", "left").select(
        "created_at", "pair_id", "price", "liquidity", "cumulative_trade_volume",
        "cumulative_fee_volume", "address")
