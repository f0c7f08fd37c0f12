"""How pools' attributes change over time, from snapshots: versions, and changes of the base fee.

The stored pair dimension keeps the attributes of a pool's first load and never changes. These
operators read the later ones from the snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("name", "bin_step", "base_fee_percentage", "hide", "is_blacklisted")


def _differs(columns, window) -> Column:
    """Whether a row differs from the one before it; NULL equals NULL."""
    now, before = F.struct(*columns), F.lag(F.struct(*columns)).over(window)
    return F.coalesce(~now.eqNullSafe(before), F.lit(True))


def pair_versions(snap: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every version of each pool's attributes, with the time from and until which it held.

    A pool's stored row comes first, without a beginning, then its snapshot rows in order of
    time. A row that differs from the one before starts a version, also where it goes back to
    earlier values. Polls that don't list the pool end nothing.
    """
    stored = pairs.select("pair_address", *ATTRIBUTES, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    seen = snap.select(F.col("address").alias("pair_address"), *ATTRIBUTES, F.col("created_at").alias("valid_from"))
    pool = Window.partitionBy("pair_address").orderBy(F.col("valid_from").asc_nulls_first())
    starts = stored.unionByName(seen).withColumn("_new", _differs(ATTRIBUTES, pool)).where("_new")
    return starts.select("pair_address", F.row_number().over(pool).alias("version"), *ATTRIBUTES, "valid_from",
                         F.lead("valid_from").over(pool).alias("valid_to"))


def fee_changes(snap: DataFrame) -> DataFrame:
    """Every change of a pool's base fee between snapshots, with the fees earned before and after.

    A stretch is an unbroken run of a pool's rows with one base fee. Fees earned in it are the
    growth of the fee counter between its first and last known value.
    """
    pool = Window.partitionBy("address").orderBy("created_at")
    rows = snap.select("address", "created_at", "name", "base_fee_percentage", "cumulative_fee_volume",
                       F.when(_differs(["base_fee_percentage"], pool), 1).otherwise(0).alias("_new"))
    rows = rows.withColumn("stretch", F.sum("_new").over(pool.rowsBetween(Window.unboundedPreceding, 0)))
    known = F.when(F.col("cumulative_fee_volume").isNotNull(), F.col("created_at"))
    stretches = rows.groupBy("address", "stretch").agg(
        F.min("created_at").alias("begin"), F.max("created_at").alias("end"), F.min_by("name", "created_at").alias("name"),
        F.first("base_fee_percentage").alias("fee"),
        (F.max_by("cumulative_fee_volume", known) - F.min_by("cumulative_fee_volume", known)).alias("earned"))
    order = Window.partitionBy("address").orderBy("stretch")
    before = {c: F.lag(c).over(order) for c in ("fee", "begin", "end", "earned")}
    return stretches.select(
        "address", F.col("begin").alias("changed_at"), "name", before["fee"].alias("old_fee"), F.col("fee").alias("new_fee"),
        before["begin"].alias("before_from"), before["end"].alias("before_to"), F.col("end").alias("after_to"),
        before["earned"].alias("fees_before"), F.col("earned").alias("fees_after"), "stretch").where("stretch > 1").drop("stretch")
