"""Shards of equal row counts along a Hilbert curve over several metadata columns.

Rows that are alike in all chosen columns lie near each other on the curve, so each shard
covers a small box of the metadata space and a reader can skip most files by the minimum
and maximum of any of these columns. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolscope.llm.tables import stored


def hilbert_positions(dimensions: int, bits: int) -> list[int]:
    """Curve position of every cell of a grid, by cell number (first dimension highest).

    The curve is built by recursion: each cell's Gray-code rank picks the subcube, and the
    subcube's entry point and direction turn the axes for the next finer bit.
    """
    full = (1 << dimensions) - 1

    def turn(x: int, by: int) -> int:
        by %= dimensions
        return ((x >> by) | (x << (dimensions - by))) & full

    positions = []
    for cell in range(1 << (dimensions * bits)):
        entry = direction = position = 0
        for bit in reversed(range(bits)):
            corner = sum((cell >> (d * bits + bit) & 1) << d for d in range(dimensions))
            rank = turn(corner ^ entry, direction + 1)
            shift = 1
            while shift < dimensions:  # Gray code to its rank
                rank ^= rank >> shift
                shift *= 2
            position = position << dimensions | rank
            start = 0 if rank == 0 else ((rank - 1) // 2 * 2) ^ ((rank - 1) // 2 * 2 >> 1)
            low = rank if rank & 1 else rank - 1
            step = 0 if rank == 0 else ((low + 1) & -(low + 1)).bit_length() - 1
            entry ^= turn(start, dimensions - direction - 1)
            direction = (direction + step % dimensions + 1) % dimensions
        positions.append(position)
    return positions


def _as_number(df: DataFrame, name: str) -> Column:
    """An order-preserving number: text by its first seven bytes, other types by value."""
    column = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, T.StringType):
        head = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return column.cast("double")


def curve_index(df: DataFrame, dimensions: Sequence[str], bits: int = 4) -> Column:
    """The Hilbert position of each row's cell; nulls share the lowest cell of their dimension.

    Each dimension is cut at its approximate quantiles into ``2**bits`` ranges. The lookup
    table holds ``2**(bits * len(dimensions))`` numbers, so keep that under 20,000.
    """
    if bits * len(dimensions) > 14:
        raise ValueError("the grid has too many cells: use fewer bits or dimensions")
    cells = 1 << bits
    shares = [k / cells for k in range(1, cells)]
    cuts = df.agg(*(F.percentile_approx(_as_number(df, d), shares, 10000).alias(f"q{i}")
                    for i, d in enumerate(dimensions))).first()
    cell = F.lit(0)
    for i, d in enumerate(dimensions):
        bounds = sorted(set(cuts[i] or []))
        value = _as_number(df, d)
        level = sum((F.coalesce(value >= b, F.lit(False)).cast("int") for b in bounds), F.lit(0))
        cell = cell * cells + level
    table = F.lit(hilbert_positions(len(dimensions), bits))
    return F.get(table, cell)


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], order: Sequence[str], shards: int = 40,
                   bits: int = 4) -> DataFrame:
    """Give every row a ``shard`` (0 to ``shards`` - 1) and a gapless ``slot`` in it.

    Rows are ordered by curve index, then by the ``order`` columns, and cut into runs whose
    row counts differ by one at most. With fewer rows than shards some shards stay empty;
    repeated rows get slots of their own. ``shard``, ``slot`` and ``curve`` in the input are
    replaced. Select the columns to carry first: they are sorted and written once.

    The global rank is the row's number in its sorted partition plus the rows of the
    partitions before, so no task sees more than its own range of the curve.
    """
    df = df.drop("shard", "slot", "curve")
    placed = df.withColumn("curve", curve_index(df, dimensions, bits))
    keys = ["curve", *order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the id has the partition's number above bit 33 and the row's number in it below
    rows = stored(placed.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                  .withColumn("_id", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("_id", 33)
    counts = {r["part"]: r["n"] for r in rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before, total = [0] * (max(counts, default=0) + 1), 0
    for k in range(len(before)):  # one number for each partition
        before[k], total = total, total + counts.get(k, 0)
    rank = F.get(F.lit(before).cast("array<bigint>"), part.cast("int")) + F.col("_id").bitwiseAND((1 << 33) - 1)
    size, extra = divmod(total, shards)
    large = extra * (size + 1)  # the first `extra` shards hold one row more
    r = F.col("_rank")
    in_large = r < large
    return (rows.withColumn("_rank", rank)
            .withColumn("shard", F.when(in_large, F.expr(f"_rank div {size + 1}"))
                        .otherwise(extra + F.expr(f"(_rank - {large}) div {max(size, 1)}")).cast("int"))
            .withColumn("slot", F.when(in_large, r % (size + 1)).otherwise((r - large) % max(size, 1)).cast("long"))
            .drop("_id", "_rank"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` as one folder per shard, each in slot order."""
    parts = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (sharded.repartitionByRange(parts, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
