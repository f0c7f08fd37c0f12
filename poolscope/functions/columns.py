"""Scalar column expressions: number parsing, name splitting, time handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal with an optional sign and exponent, surrounded by optional white space.
NUMERIC_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


# The analysis horizons in minutes, with their labels in metric column names.
HORIZON_LABELS = {5: "5m", 15: "15m", 30: "30m", 60: "1h", 360: "6h", 720: "12h", 1440: "1d"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def numeric_text(c: str | Column) -> Column:
    """Parse numeric text to a double; NULL unless it is a finite decimal number.

    White space around the number is allowed; '', 'NaN', 'n/a', '1,234' and values
    that overflow a double are not numbers.
    """
    c = _col(c)
    digits = F.regexp_extract(c, NUMERIC_TEXT, 1)
    value = digits.try_cast("double")
    return F.when(
        c.rlike(NUMERIC_TEXT) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def split_name(name: str | Column) -> tuple[Column, Column]:
    """Split a pool name at its last hyphen into the two token symbols.

    'A-B-C' gives ('A-B', 'C'); '-X' gives ('', 'X'); a name without a hyphen gives
    NULL for both.
    """
    name = _col(name)
    pattern = r"(?s)^(.*)-([^-]*)$"
    has = name.contains("-")
    return (F.when(has, F.regexp_extract(name, pattern, 1)),
            F.when(has, F.regexp_extract(name, pattern, 2)))


def symbol_x(name: str | Column) -> Column:
    return split_name(name)[0]


def symbol_y(name: str | Column) -> Column:
    return split_name(name)[1]


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds as a zone-less UTC timestamp, independent of the session zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), _col(c).cast("decimal(18,6)"))


def epoch_seconds(c: str | Column) -> Column:
    """A zone-less UTC timestamp as whole epoch seconds."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def minute_floor(c: str | Column) -> Column:
    """A zone-less timestamp floored to its minute."""
    # date_trunc would pass through the session's time zone, whose clock may change
    t = _col(c)
    return t - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), t))


def timestamp_literal(value) -> Column:
    """A zone-less timestamp literal from a naive datetime or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def hour_floor(c: str | Column) -> Column:
    """A zone-less timestamp floored to its hour."""
    t = _col(c)
    return t - F.make_dt_interval(mins=F.extract(F.lit("MINUTE"), t), secs=F.extract(F.lit("SECOND"), t))


def timestamp_text(c: str | Column) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss``, whatever the session's time zone."""
    # date_format would pass through the session's time zone, whose clock may change
    return F.substring(_col(c).cast("string"), 1, 19)


def utc_day(c: str | Column) -> Column:
    """The date of a zone-less UTC timestamp."""
    return F.to_date(_col(c))
