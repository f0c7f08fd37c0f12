"""Validated, active, deduplicated snapshots from landed pool rows.

A landed pool row has the poll time (epoch seconds), its page and position, and the
32 pool fields, NULL where a field was missing or of another type. A row is valid
when its required fields are present, its name has a hyphen, and its liquidity, trade
counter and base fee are numeric text. A non-numeric fee counter only becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.functions.columns import epoch_to_timestamp, numeric_text, split_name

REQUIRED = ("address", "name", "mint_x", "mint_y", "bin_step", "hide", "is_blacklisted",
            "current_price")
NUMERIC = ("liquidity", "cumulative_trade_volume", "base_fee_percentage")


def hour_24():
    return F.col("volume").getField("hour_24")


def is_active():
    """Traded in the last 24 hours: volume.hour_24 > 0 (NULL and NaN are not)."""
    h = F.col("volume").getField("hour_24")
    return F.coalesce((h > 0) & ~F.isnan(h), F.lit(False))


def reject_reason():
    """Text naming every failed check, or NULL for a valid row."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c} missing or mistyped")) for c in REQUIRED]
    checks.append(F.when(F.col("volume").getField("hour_24").isNull(),
                         F.lit("volume.hour_24 missing or mistyped")))
    checks.append(F.when(F.col("name").isNotNull() & ~F.col("name").contains("-"),
                         F.lit("name without hyphen")))
    checks += [F.when(numeric_text(c).isNull(), F.lit(f"{c} not a number")) for c in NUMERIC]
    reason = F.concat_ws("; ", *checks)
    return F.when(reason != "", reason)


def with_validation(rows: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid) to landed pool rows."""
    return rows.withColumn("reason", reject_reason())


def shape_rows(valid: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Landed rows with the columns of a snapshot and those of ``extra``, numbers parsed."""
    return valid.select(
        epoch_to_timestamp("created_at").alias("created_at"),
        "address", "name", "mint_x", "mint_y", "bin_step",
        numeric_text("base_fee_percentage").alias("base_fee_percentage"),
        numeric_text("liquidity").alias("liquidity"),
        numeric_text("cumulative_trade_volume").alias("cumulative_trade_volume"),
        numeric_text("cumulative_fee_volume").alias("cumulative_fee_volume"),
        F.col("current_price").alias("price"),
        "hide", "is_blacklisted", "page", "pos", *(c.alias(name) for name, c in extra.items()))


def valid_active(rows: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Valid rows with volume.hour_24 > 0, shaped as snapshot rows (not deduplicated).

    ``extra`` adds columns computed from the landed row.
    """
    return shape_rows(with_validation(rows).filter(F.col("reason").isNull() & is_active()), extra or {})


def first_listing(shaped: DataFrame, position: tuple[str, str] = ("page", "pos")) -> DataFrame:
    """Per (created_at, address), the row with the lowest position, then the largest trade counter.

    Rows still tied (a page landed twice with other values) go by liquidity and then by every
    other column in order, largest first and NULL last, so the order of landing never counts.

    An aggregate (with map-side partial aggregation), not a window, so repeated
    listings are combined before the shuffle.
    """
    cols = shaped.columns
    first = ["cumulative_trade_volume", "liquidity"]
    others = [c for c in cols if c not in (*first, *position, "created_at", "address")]
    order = F.struct(*((-F.col(c)).alias(f"_{c}") for c in position), *first, *others)
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_best")
    return shaped.groupBy("created_at", "address").agg(best).select("_best.*")


def snapshot(rows: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """The snapshot every load uses: one row per poll and active pool, with ``extra`` columns."""
    return first_listing(valid_active(rows, extra))


def rejects(rows: DataFrame, distinct: bool = True) -> DataFrame:
    """Invalid landed rows with the reason; exact repeats count once when ``distinct``."""
    bad = with_validation(rows).filter(F.col("reason").isNotNull())
    if distinct:
        bad = bad.dropDuplicates([c for c in rows.columns])
    return bad.select("created_at", "page", "pos", "address", "reason")


def active_pairs(rows: DataFrame) -> DataFrame:
    """Rows listed as active (volume.hour_24 > 0); nothing is deduplicated."""
    return rows.filter(is_active()).select(
        "created_at", "page", "pos", "address", hour_24().alias("hour_24"))


def first_per_address(rows: DataFrame) -> DataFrame:
    """Per (created_at, address) among active listings: the first by (page, pos)."""
    active = rows.filter(is_active() & F.col("address").isNotNull())
    return active.groupBy("created_at", "address").agg(
        F.min(F.struct("page", "pos")).alias("_first"),
        F.count(F.lit(1)).alias("listings"),
    ).select("created_at", "address", "_first.page", "_first.pos", "listings")


def split_pair_names(rows: DataFrame) -> DataFrame:
    """Each distinct name split at its last hyphen into the two symbols."""
    names = rows.select("name").filter(F.col("name").isNotNull()).distinct()
    sx, sy = split_name("name")
    return names.select("name", sx.alias("symbol_x"), sy.alias("symbol_y"),
                        F.col("name").contains("-").alias("has_hyphen"))


def replay_snapshot(pool_rows_by_line: DataFrame) -> DataFrame:
    """Snapshot of replayed archive rows, positioned by (line_no, pos)."""
    shaped = valid_active(pool_rows_by_line)
    best = first_listing(shaped)
    cols = [c for c in best.columns if c not in ("page", "pos")]
    return best.select(*cols, F.col("page").alias("line_no"), "pos")
