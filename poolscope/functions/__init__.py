"""Column expressions shared by the jobs; all built-in Spark functions."""

from poolscope.functions.columns import (
    epoch_to_timestamp, HORIZON_LABELS, minute_floor, nan_to_null, numeric_text,
    split_name, symbol_x, symbol_y, utc_day,
)
