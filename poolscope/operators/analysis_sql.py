"""Reference SQL (DuckDB dialect) for the analysis, written with plain row frames.

These statements restate the analysis in its most direct form, with no linear-time
tricks, so tests can compare the Spark plans with them over the same tables
registered as views. Ratios divide by NULLIF(..., 0) where Spark uses try_divide. NaN is matched by
its text form as well, since isnan() misses some NaN bit patterns.
"""

from __future__ import annotations

from poolscope.functions.columns import HORIZON_LABELS
from poolscope.operators.analysis import HORIZONS

_VALUES = ("price", "liquidity", "cumulative_trade_volume", "cumulative_fee_volume")


def _prefix(as_of: str | None = None) -> str:
    where = f"WHERE created_at <= TIMESTAMP '{as_of}'" if as_of else ""
    clean = ",\n    ".join(f"CASE WHEN isnan({c}) OR lower({c}::VARCHAR) LIKE '%nan%' THEN NULL ELSE {c} END AS {c}" for c in _VALUES)
    order = ", ".join(f"{c} NULLS FIRST" for c in _VALUES)
    fill = ",\n    ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _VALUES)
    return f"""WITH raw AS (
  SELECT pair_id, created_at, date_trunc('minute', created_at) AS time,
    {clean}
  FROM pair_history {where}
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY created_at, {order}) AS rn FROM raw
), filled AS (
  SELECT pair_id, created_at, time, rn,
    {fill}
  FROM ordered
  WINDOW w AS (PARTITION BY pair_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), kept AS (
  SELECT * FROM filled WHERE time >= (SELECT max(time) FROM filled) - INTERVAL 1 DAY
), deltas AS (
  SELECT *,
    cumulative_trade_volume - lag(cumulative_trade_volume) OVER (PARTITION BY pair_id ORDER BY rn) AS trade_volume,
    cumulative_fee_volume - lag(cumulative_fee_volume) OVER (PARTITION BY pair_id ORDER BY rn) AS fee_volume
  FROM kept
)"""


def _metrics(n: int) -> list[str]:
    label = HORIZON_LABELS[n]
    w = f"(PARTITION BY pair_id ORDER BY rn ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    liq_ok = f"count(liquidity) OVER {w} = {n}"
    fee_ok = f"count(fee_volume) OVER {w} = {n}"
    avg = f"CASE WHEN {liq_ok} THEN avg(liquidity) OVER {w} END"
    std = f"CASE WHEN {liq_ok} THEN stddev_samp(liquidity) OVER {w} END"
    fees = f"CASE WHEN {fee_ok} THEN sum(fee_volume) OVER {w} END"
    return [
        f"CASE WHEN count(trade_volume) OVER {w} = {n} THEN "
        f"sum(CASE WHEN trade_volume > 0 THEN 1 ELSE 0 END) OVER {w}::DOUBLE / {n} * 100 END "
        f"AS pct_minutes_with_volume_{label}",
        f"{avg} AS liquidity_{label}_avg",
        f"{fees} AS fees_{label}_avg",
        f"({fees}) * 144000.0 / {n} / NULLIF({avg}, 0) AS \"24h_fee_to_tvl_{label}_avg\"",
        f"({fees}) * 144000.0 / {n} / NULLIF(({avg}) + ({std}), 0) "
        f"AS \"geek_24h_fee_to_tvl_{label}_avg\"",
        f"{std} AS liquidity_{label}_std",
    ]


def analysis_sql(as_of: str | None = None) -> str:
    """The full analysis, plus liquidity_{L}_std and the row order (rn)."""
    metrics = ",\n  ".join(m for n in HORIZONS for m in _metrics(n))
    return _prefix(as_of) + f""", metrics AS (
  SELECT pair_id, time, created_at, rn, price, liquidity, trade_volume, fee_volume,
  {metrics}
  FROM deltas
)
SELECT * FROM metrics WHERE trade_volume IS NOT NULL AND fee_volume IS NOT NULL"""


def _select(columns: list[str], as_of: str | None = None) -> str:
    return f"SELECT {', '.join(columns)} FROM ({analysis_sql(as_of)})"


def _quoted(name: str) -> str:
    return f'"{name}"'


def _labels(pattern: str) -> list[str]:
    return [_quoted(pattern.format(HORIZON_LABELS[n])) for n in HORIZONS]


PAIR_HISTORY_ANALYSIS_SQL = _select(
    ["pair_id", "time", "price", "liquidity", "trade_volume", "fee_volume"]
    + [_quoted(c) for n in HORIZONS for c in (
        f"pct_minutes_with_volume_{HORIZON_LABELS[n]}", f"liquidity_{HORIZON_LABELS[n]}_avg",
        f"fees_{HORIZON_LABELS[n]}_avg", f"24h_fee_to_tvl_{HORIZON_LABELS[n]}_avg",
        f"geek_24h_fee_to_tvl_{HORIZON_LABELS[n]}_avg")])

FORWARD_FILL_SQL = _prefix() + """
SELECT pair_id, created_at, time, price, liquidity, cumulative_trade_volume, cumulative_fee_volume
FROM filled"""

TRAILING_DAY_SQL = _prefix() + """
SELECT pair_id, created_at, time, price, liquidity, cumulative_trade_volume, cumulative_fee_volume
FROM kept"""

COUNTER_DELTAS_SQL = _prefix() + """
SELECT pair_id, created_at, time, trade_volume, fee_volume FROM deltas"""

NEWEST_MINUTE_SQL = """
WITH t AS (SELECT pair_id, date_trunc('minute', created_at) AS time FROM pair_history),
n AS (SELECT max(time) AS newest_time FROM t)
SELECT newest_time, newest_time - INTERVAL 1 DAY AS cutoff_time,
  (SELECT count(*) FROM t WHERE time >= newest_time - INTERVAL 1 DAY) AS rows_kept,
  (SELECT count(DISTINCT pair_id) FROM t WHERE time >= newest_time - INTERVAL 1 DAY) AS pairs_kept
FROM n"""

ACTIVE_MINUTES_SQL = _select(["pair_id", "time"] + _labels("pct_minutes_with_volume_{}"))
ROLLING_LIQUIDITY_SQL = _select(["pair_id", "time"] + _labels("liquidity_{}_avg"))
ROLLING_FEES_SQL = _select(["pair_id", "time"] + _labels("fees_{}_avg"))
LIQUIDITY_STDDEV_SQL = _select(["pair_id", "time"] + _labels("liquidity_{}_std"))
FEE_YIELD_SQL = _select(["pair_id", "time"] + _labels("24h_fee_to_tvl_{}_avg"))
ADJUSTED_FEE_YIELD_SQL = _select(["pair_id", "time"] + _labels("geek_24h_fee_to_tvl_{}_avg"))

HORIZON_LABELS_SQL = f"WITH a AS ({PAIR_HISTORY_ANALYSIS_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT {n} AS minutes, '{label}' AS label, count("fees_{label}_avg") AS rows,
  count(DISTINCT pair_id) FILTER ("fees_{label}_avg" IS NOT NULL) AS pools FROM a""" for n, label in HORIZON_LABELS.items())
