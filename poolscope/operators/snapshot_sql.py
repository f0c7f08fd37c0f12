"""Reference SQL (DuckDB dialect) for snapshots, dimensions and history diagnostics.

Each statement restates a query directly over the tables registered as views under
their names, for tests to compare the Spark jobs with.
"""

from __future__ import annotations

_NUM = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'"


def _num(c: str) -> str:
    value = f"TRY_CAST(regexp_extract({c}, {_NUM}, 1) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({c}, {_NUM}) AND isfinite({value}) THEN {value} END)"


def _is_nan(c: str) -> str:
    return f"(isnan({c}) OR lower({c}::VARCHAR) LIKE '%nan%')"


_H24 = "volume.hour_24"

VALID = " AND ".join([
    *(f"{c} IS NOT NULL" for c in ("address", "name", "mint_x", "mint_y", "bin_step", "hide",
                                   "is_blacklisted", "current_price", _H24)),
    "contains(name, '-')",
    *(f"{_num(c)} IS NOT NULL" for c in ("liquidity", "cumulative_trade_volume", "base_fee_percentage")),
])
ACTIVE = f"({_H24} > 0 AND NOT {_is_nan(_H24)})"

SNAPSHOT_CTE = f"""snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT make_timestamp(created_at * 1000000) AS created_at, address, name, mint_x, mint_y,
      bin_step, {_num('base_fee_percentage')} AS base_fee_percentage,
      {_num('liquidity')} AS liquidity, {_num('cumulative_trade_volume')} AS cumulative_trade_volume,
      {_num('cumulative_fee_volume')} AS cumulative_fee_volume, current_price AS price,
      hide, is_blacklisted, page, pos,
      row_number() OVER (PARTITION BY created_at, address
                         ORDER BY page, pos, {_num('cumulative_trade_volume')} DESC,
                                  {_num('liquidity')} DESC, name DESC, mint_x DESC, mint_y DESC, bin_step DESC,
                                  {_num('base_fee_percentage')} DESC, {_num('cumulative_fee_volume')} DESC NULLS LAST,
                                  current_price DESC, hide DESC, is_blacklisted DESC) AS rn
    FROM pool_snapshots WHERE {VALID} AND {ACTIVE}
  ) WHERE rn = 1
)"""

_SPLIT_X = "CASE WHEN contains(name, '-') THEN regexp_extract(name, '^(.*)-([^-]*)$', 1) END"
_SPLIT_Y = "CASE WHEN contains(name, '-') THEN regexp_extract(name, '^(.*)-([^-]*)$', 2) END"

OFFERS_CTE = f"""offers AS (
  SELECT created_at, page, pos, mint_x AS mint, {_SPLIT_X} AS symbol, 'x' AS side, 0 AS side_rank FROM snap
  UNION ALL
  SELECT created_at, page, pos, mint_y, {_SPLIT_Y}, 'y', 1 FROM snap
  WHERE NOT (mint_x = mint_y AND {_SPLIT_X} IS NOT DISTINCT FROM {_SPLIT_Y})
)"""

SNAPSHOT_FROM_LANDED_SQL = f"WITH {SNAPSHOT_CTE} SELECT * FROM snap"

ACTIVE_PAIRS_SQL = f"""SELECT created_at, page, pos, address, {_H24} AS hour_24
FROM pool_snapshots WHERE {ACTIVE}"""

FIRST_PER_ADDRESS_SQL = f"""SELECT created_at, address, arg_min(page, (page, pos)) AS page,
  arg_min(pos, (page, pos)) AS pos, count(*) AS listings
FROM pool_snapshots WHERE {ACTIVE} AND address IS NOT NULL GROUP BY created_at, address"""

SPLIT_PAIR_NAMES_SQL = f"""SELECT name, {_SPLIT_X} AS symbol_x, {_SPLIT_Y} AS symbol_y,
  contains(name, '-') AS has_hyphen
FROM (SELECT DISTINCT name FROM pool_snapshots WHERE name IS NOT NULL)"""

TOKEN_CANDIDATES_SQL = f"""WITH {SNAPSHOT_CTE}, {OFFERS_CTE}
SELECT mint, symbol, arg_min(created_at, (created_at, side_rank, page, pos)) AS first_seen,
  arg_min(side, (created_at, side_rank, page, pos)) AS side, count(*) AS offers
FROM offers GROUP BY mint, symbol"""

NEW_TOKENS_SQL = f"""WITH {SNAPSHOT_CTE}, {OFFERS_CTE}
SELECT mint, arg_min(symbol, (created_at, side_rank, page, pos)) AS symbol, min(created_at) AS first_seen
FROM offers WHERE mint NOT IN (SELECT mint FROM tokens) GROUP BY mint"""

NEW_PAIRS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT address, arg_min(name, (created_at, page, pos)) AS name, min(created_at) AS first_seen,
  count(DISTINCT created_at) AS polls
FROM snap WHERE address NOT IN (SELECT pair_address FROM pairs) GROUP BY address"""

PAIR_ROWS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT s.created_at, s.address AS pair_address, s.name, tx.id AS mint_x_id, ty.id AS mint_y_id,
  s.bin_step, s.base_fee_percentage, s.hide, s.is_blacklisted
FROM snap s LEFT JOIN tokens tx ON tx.mint = s.mint_x LEFT JOIN tokens ty ON ty.mint = s.mint_y"""

HISTORY_ROWS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT s.created_at, p.id AS pair_id, s.price, s.liquidity, s.cumulative_trade_volume,
  s.cumulative_fee_volume, s.address
FROM snap s LEFT JOIN pairs p ON p.pair_address = s.address"""

POOL_CHURN_SQL = f"""WITH {SNAPSHOT_CTE},
polls AS (SELECT created_at, row_number() OVER (ORDER BY created_at) AS seq FROM (SELECT DISTINCT created_at FROM snap)),
m AS (SELECT p.seq, s.address FROM snap s JOIN polls p USING (created_at))
SELECT p.created_at,
  (SELECT count(*) FROM m WHERE m.seq = p.seq) AS active,
  CASE WHEN p.seq > 1 THEN (SELECT count(*) FROM m WHERE m.seq = p.seq
       AND m.address NOT IN (SELECT address FROM m m2 WHERE m2.seq = p.seq - 1)) END AS joined,
  CASE WHEN p.seq > 1 THEN (SELECT count(*) FROM m WHERE m.seq = p.seq - 1
       AND m.address NOT IN (SELECT address FROM m m2 WHERE m2.seq = p.seq)) END AS "left"
FROM polls p"""

WIDE_HISTORY_SQL = """SELECT h.created_at, p.pair_address, p.name, p.bin_step, p.base_fee_percentage,
  p.hide, p.is_blacklisted, tx.mint AS mint_x, tx.symbol AS symbol_x, ty.mint AS mint_y,
  ty.symbol AS symbol_y, h.price, h.liquidity, h.cumulative_trade_volume, h.cumulative_fee_volume
FROM pair_history h JOIN pairs p ON h.pair_id = p.id
JOIN tokens tx ON p.mint_x_id = tx.id JOIN tokens ty ON p.mint_y_id = ty.id"""

HISTORY_DUPLICATES_SQL = """SELECT pair_id, created_at, count(*) AS copies,
  count(DISTINCT (coalesce(price::VARCHAR, '~'), coalesce(liquidity::VARCHAR, '~'),
                  coalesce(cumulative_trade_volume::VARCHAR, '~'),
                  coalesce(cumulative_fee_volume::VARCHAR, '~'))) AS distinct_versions
FROM pair_history GROUP BY pair_id, created_at HAVING count(*) >= 2"""

DOUBLE_POLLS_SQL = """WITH h AS (SELECT *, date_trunc('minute', created_at) AS minute FROM pair_history)
SELECT minute, count(DISTINCT created_at)::INT AS polls, count(*) AS rows,
  (SELECT count(*) FROM (SELECT pair_id FROM h h2 WHERE h2.minute = h.minute GROUP BY pair_id
                         HAVING count(DISTINCT created_at) >= 2)) AS pairs_twice
FROM h GROUP BY minute HAVING count(DISTINCT created_at) >= 2"""

MISSING_POLLS_SQL = """WITH m AS (SELECT DISTINCT date_trunc('minute', created_at) AS minute FROM pair_history),
b AS (SELECT min(minute) AS lo, max(minute) AS hi FROM m)
SELECT g.minute FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MINUTE) AS g(minute)
WHERE g.minute > b.lo AND g.minute < b.hi AND g.minute NOT IN (SELECT minute FROM m)"""

HISTORY_GAPS_SQL = """WITH m AS (
  SELECT pair_id, date_trunc('minute', created_at) AS m, min(created_at) AS first, max(created_at) AS last
  FROM pair_history GROUP BY 1, 2
), l AS (
  SELECT *, lag(m) OVER (PARTITION BY pair_id ORDER BY m) AS prev_m,
    lag(last) OVER (PARTITION BY pair_id ORDER BY m) AS prev_last FROM m
)
SELECT pair_id, prev_last AS gap_start, first AS gap_end,
  (date_diff('minute', prev_m, m) - 1)::BIGINT AS missing_minutes
FROM l WHERE prev_m IS NOT NULL AND date_diff('minute', prev_m, m) > 1"""

_CLEAN = ", ".join(
    f"CASE WHEN {_is_nan(c)} THEN NULL ELSE {c} END AS {c}"
    for c in ("price", "liquidity", "cumulative_trade_volume", "cumulative_fee_volume"))
_ORDER = ("created_at, price NULLS FIRST, liquidity NULLS FIRST, cumulative_trade_volume NULLS FIRST, "
          "cumulative_fee_volume NULLS FIRST")

COUNTER_RESETS_SQL = f"""WITH c AS (SELECT DISTINCT pair_id, created_at, {_CLEAN} FROM pair_history),
l AS (SELECT *, lag(cumulative_trade_volume) OVER w AS pt, lag(cumulative_fee_volume) OVER w AS pf
      FROM c WINDOW w AS (PARTITION BY pair_id ORDER BY {_ORDER}))
SELECT pair_id, created_at, 'trade' AS counter, pt AS previous_value, cumulative_trade_volume AS value
FROM l WHERE pt IS NOT NULL AND cumulative_trade_volume < pt
UNION ALL
SELECT pair_id, created_at, 'fee', pf, cumulative_fee_volume
FROM l WHERE pf IS NOT NULL AND cumulative_fee_volume IS NOT NULL AND cumulative_fee_volume < pf"""

POOL_ACTIVITY_SUMMARY_SQL = f"""WITH c AS (SELECT pair_id, created_at, {_CLEAN} FROM pair_history),
o AS (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY {_ORDER}) AS rn FROM c)
SELECT pair_id, count(*) AS rows, min(created_at) AS first_seen, max(created_at) AS last_seen,
  count(DISTINCT date_trunc('minute', created_at)) AS minutes,
  arg_max(cumulative_trade_volume, rn) FILTER (WHERE cumulative_trade_volume IS NOT NULL)
    - arg_min(cumulative_trade_volume, rn) FILTER (WHERE cumulative_trade_volume IS NOT NULL) AS trade_growth,
  arg_max(cumulative_fee_volume, rn) FILTER (WHERE cumulative_fee_volume IS NOT NULL)
    - arg_min(cumulative_fee_volume, rn) FILTER (WHERE cumulative_fee_volume IS NOT NULL) AS fee_growth
FROM o GROUP BY pair_id"""

HOURLY_PAIR_STATS_SQL = f"""WITH c AS (SELECT pair_id, created_at, {_CLEAN} FROM pair_history),
o AS (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY {_ORDER}) AS rn FROM c)
SELECT pair_id, date_trunc('hour', created_at) AS hour, count(*) AS rows,
  arg_min(price, rn) FILTER (WHERE price IS NOT NULL) AS open_price,
  arg_max(price, rn) FILTER (WHERE price IS NOT NULL) AS close_price,
  min(price) AS low_price, max(price) AS high_price, avg(liquidity) AS avg_liquidity
FROM o GROUP BY 1, 2"""

TOKEN_PAIR_COUNTS_SQL = """SELECT t.id AS token_id, t.mint, t.symbol,
  (SELECT count(*) FROM pairs p WHERE p.mint_x_id = t.id) AS pairs_as_x,
  (SELECT count(*) FROM pairs p WHERE p.mint_y_id = t.id) AS pairs_as_y
FROM tokens t"""

QUOTE_TOKEN_SHARE_SQL = """SELECT s.mint_y, t.symbol, count(*) AS rows, count(DISTINCT s.address) AS pools,
  count(*)::DOUBLE / (SELECT count(*) FROM pool_snapshots) AS share
FROM pool_snapshots s LEFT JOIN tokens t ON t.mint = s.mint_y GROUP BY s.mint_y, t.symbol"""

STALE_PAIRS_SQL = """WITH l AS (SELECT pair_id, max(created_at) AS last_seen FROM pair_history GROUP BY 1)
SELECT p.id AS pair_id, p.pair_address, l.last_seen
FROM pairs p LEFT JOIN l ON l.pair_id = p.id
WHERE l.last_seen IS NULL OR l.last_seen < (SELECT max(created_at) FROM pair_history) - INTERVAL 1 DAY"""

DUPLICATE_PAGES_SQL = """SELECT created_at, page, count(*)::INT AS copies, count(DISTINCT body) = 1 AS identical
FROM api_pages GROUP BY 1, 2 HAVING count(*) >= 2"""

FK_ORPHANS_SQL = """SELECT 'pairs' AS table_name, 'mint_x_id' AS column_name, mint_x_id AS missing_id, count(*) AS rows
FROM pairs WHERE mint_x_id IS NULL OR mint_x_id NOT IN (SELECT id FROM tokens) GROUP BY 3
UNION ALL
SELECT 'pairs', 'mint_y_id', mint_y_id, count(*) FROM pairs
WHERE mint_y_id IS NULL OR mint_y_id NOT IN (SELECT id FROM tokens) GROUP BY 3
UNION ALL
SELECT 'pair_history', 'pair_id', pair_id, count(*) FROM pair_history
WHERE pair_id IS NULL OR pair_id NOT IN (SELECT id FROM pairs) GROUP BY 3"""

PAIR_VERSIONS_SQL = f"""WITH {SNAPSHOT_CTE}, seen AS (
  SELECT pair_address, name, bin_step, base_fee_percentage, hide, is_blacklisted, NULL::TIMESTAMP AS since FROM pairs
  UNION ALL
  SELECT address, name, bin_step, base_fee_percentage, hide, is_blacklisted, created_at FROM snap
), compared AS (
  SELECT *, row(name, bin_step, base_fee_percentage, hide, is_blacklisted) AS now, lag(now) OVER pool AS before,
    row_number() OVER pool AS place
  FROM seen WINDOW pool AS (PARTITION BY pair_address ORDER BY since NULLS FIRST)
)
SELECT pair_address, (row_number() OVER pool)::INT AS version, name, bin_step, base_fee_percentage, hide, is_blacklisted,
  since AS valid_from, lead(since) OVER pool AS valid_to
FROM compared WHERE place = 1 OR now IS DISTINCT FROM before
WINDOW pool AS (PARTITION BY pair_address ORDER BY since NULLS FIRST)"""

REPORTED_VOLUME_CHECK_SQL = f"""WITH {SNAPSHOT_CTE}, hours AS (
  SELECT s.*, h.trade_hour, h.fee_hour FROM snap s JOIN (
    SELECT make_timestamp(created_at * 1000000) AS created_at, address, page, pos, max(volume.hour_1) AS trade_hour, max(fees.hour_1) AS fee_hour
    FROM pool_snapshots GROUP BY ALL) h USING (created_at, address, page, pos)
), based AS (
  SELECT a.address, a.trade_hour, a.fee_hour, a.cumulative_trade_volume - b.cumulative_trade_volume AS trade_growth,
    a.cumulative_fee_volume - b.cumulative_fee_volume AS fee_growth
  FROM hours a ASOF JOIN snap b ON a.address = b.address AND a.created_at - INTERVAL 1 HOUR >= b.created_at
), measured AS (
  SELECT address, 'trade' AS measure, trade_hour AS reported, trade_growth AS counted FROM based
  UNION ALL SELECT address, 'fee', fee_hour, fee_growth FROM based
)
SELECT address, measure, count(*) AS polls, avg(reported) AS reported, avg(counted) AS counted, max(abs(reported - counted)) AS max_difference
FROM measured WHERE reported IS NOT NULL AND NOT isnan(reported) AND counted IS NOT NULL GROUP BY ALL"""
