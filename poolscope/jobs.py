"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the tables it needs from ``folder`` (one ``<name>.parquet`` per table),
runs the operators and returns the result DataFrame without collecting it. Jobs that
write (loads, archives, streams, compaction) put new rows in a fresh folder under the
session's checkpoint folder and read the stored tables in place, without changing them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.functions.columns import HORIZON_LABELS
from poolscope.operators import analysis as A
from poolscope.operators import approx as X
from poolscope.operators import checks as C
from poolscope.operators import dimensions as D
from poolscope.operators import markets as M
from poolscope.operators import reports as R
from poolscope.operators import snapshot as S
from poolscope.operators import tokens as T
from poolscope.operators import versions as V
from poolscope.plans import archive as ARC
from poolscope.plans import backtest as BT
from poolscope.plans import forecast as FC
from poolscope.plans import load as L
from poolscope.plans import maintenance as MT
from poolscope.plans import readings as RD
from poolscope.plans import rebuild as RB
from poolscope.plans import recovery as RC
from poolscope.plans import run_log as RL
from poolscope.plans import thinning as TH
from poolscope.plans.store import Store, store_columns
from poolscope.session import fresh_folder
from poolscope.sources import archive as AR
from poolscope.sources import paged as PG
from poolscope.sources import pages as P
from poolscope.sources.tables import read_table
from poolscope.streaming import pages as ST


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_history")


def _all_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).unionByName(read_table(spark, folder, "older_history"))


# ---- analysis ---------------------------------------------------------------------

def pair_history_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling activity, liquidity, fee and yield metrics over seven horizons."""
    return A.analyse(_history(spark, folder))


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history with missing values filled from each pool's earlier readings."""
    return A.forward_fill(_history(spark, folder))


def trailing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Filled history cut to the last day before the newest minute."""
    return A.trailing_day(_history(spark, folder))


def newest_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The newest polled minute, the cut-off of the analysed day, rows and pools kept."""
    return A.newest_minute_report(_history(spark, folder))


def counter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per-poll trade and fee volumes over the analysed day."""
    return A.counter_deltas(_history(spark, folder))


def _metric_subset(spark: SparkSession, folder: str, pattern: str, keep_std=False) -> DataFrame:
    out = A.analyse(_history(spark, folder), keep_std=keep_std)
    return out.select("pair_id", "time",
                      *[pattern.format(HORIZON_LABELS[n]) for n in A.HORIZONS])


def active_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Share of polls with trading over each horizon."""
    return _metric_subset(spark, folder, "pct_minutes_with_volume_{}")


def rolling_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean liquidity over each horizon."""
    return _metric_subset(spark, folder, "liquidity_{}_avg")


def rolling_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Fees earned (a sum) over each horizon."""
    return _metric_subset(spark, folder, "fees_{}_avg")


def liquidity_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of liquidity over each horizon."""
    return _metric_subset(spark, folder, "liquidity_{}_std", keep_std=True)


def fee_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Fees projected to a day as a percentage of mean liquidity."""
    return _metric_subset(spark, folder, "24h_fee_to_tvl_{}_avg")


def adjusted_fee_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Projected daily fee yield penalised for unstable liquidity."""
    return _metric_subset(spark, folder, "geek_24h_fee_to_tvl_{}_avg")


def horizon_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis horizons, their labels in column names, and the pools with history enough for each."""
    return A.horizon_labels(pair_history_analysis(spark, folder))


# ---- snapshots from landed rows and raw pages ---------------------------------------

def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pool_snapshots")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def snapshot_from_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, active, deduplicated snapshot of the landed pool rows."""
    return S.snapshot(_landed(spark, folder))


def snapshot_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, active, deduplicated snapshot parsed from raw page bodies."""
    return S.snapshot(P.pool_rows(_pages(spark, folder)))


def rejected_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable pages and invalid pool objects, each with a reason."""
    return RB.page_rejects(P.pool_rows(_pages(spark, folder), bad=True))


def parse_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed pool object of the raw pages, unfiltered."""
    return P.parse_pages(_pages(spark, folder))


def page_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, the wave where paging stops and why."""
    return P.page_cutoff(_pages(spark, folder))


def active_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows of pools that traded in the last 24 hours."""
    return S.active_pairs(_landed(spark, folder))


def first_per_address(spark: SparkSession, folder: str) -> DataFrame:
    """The first active listing per poll and address."""
    return S.first_per_address(_landed(spark, folder))


def split_pair_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pool names split at the last hyphen."""
    return S.split_pair_names(_landed(spark, folder))


def poll_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed poll: pages, listed rows, rejects, active pools, duplicate listings."""
    return R.poll_counts(_landed(spark, folder))


def duplicate_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw pages that landed more than once."""
    return C.duplicate_pages(_pages(spark, folder))


# ---- dimensions ---------------------------------------------------------------------

def _snap(spark: SparkSession, folder: str) -> DataFrame:
    return S.snapshot(_landed(spark, folder))


def _tokens(spark, folder):
    return read_table(spark, folder, "tokens")


def _pairs(spark, folder):
    return read_table(spark, folder, "pairs")


def token_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (mint, symbol) offered by the snapshots."""
    return D.token_candidates(_snap(spark, folder))


def token_symbol_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mints offered with several symbols, the symbol a load keeps and the stored one."""
    return D.token_symbol_conflicts(_snap(spark, folder), _tokens(spark, folder))


def new_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Mints in the snapshots that the stored tokens lack."""
    return D.new_tokens(_snap(spark, folder), _tokens(spark, folder))


def new_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses in the snapshots that the stored pairs lack."""
    return D.new_pairs(_snap(spark, folder), _pairs(spark, folder))


def pair_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows as pair-dimension rows with token ids looked up."""
    return D.pair_rows(_snap(spark, folder), _tokens(spark, folder))


def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows as history rows with pair ids looked up."""
    return D.history_rows(_snap(spark, folder), _pairs(spark, folder))


def layered_store(spark: SparkSession, folder: str, name: str = "store") -> Store:
    """A store whose new rows go under the checkpoint folder, over the folder's tables."""
    store = Store(spark, fresh_folder(spark, name), {
        "tokens": _tokens(spark, folder), "pairs": _pairs(spark, folder), "pair_history": _history(spark, folder)})
    store.create()
    return store


def load_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token table after loading the landed snapshots."""
    store = layered_store(spark, folder)
    L.load_tokens(store, _snap(spark, folder).checkpoint(eager=True))
    return store.tokens()


def load_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pair table after loading tokens, then pairs, from the landed snapshots."""
    store = layered_store(spark, folder)
    snap = _snap(spark, folder).checkpoint(eager=True)
    L.load_tokens(store, snap)
    L.load_pairs(store, snap)
    return store.pairs()


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """History rows appended by loading the landed snapshots (after tokens and pairs)."""
    store = layered_store(spark, folder)
    _, appended = L.load(store, _snap(spark, folder))
    return appended


def refresh_load(spark: SparkSession, folder: str) -> DataFrame:
    """The load report of one full load of the landed snapshots."""
    landed = _landed(spark, folder)
    store = layered_store(spark, folder)
    snap = S.snapshot(landed).checkpoint(eager=True)
    rejects = S.rejects(landed).checkpoint(eager=True)
    store.append_rejects(rejects)
    report, _ = L.load(store, snap)
    counts = {
        "num_pages_read": landed.select("created_at", "page").distinct().count(),
        "num_pairs_with_volume": snap.count(),
        "num_rejected": rejects.count(),
        **report.as_dict(),
    }
    order = ["num_pages_read", "num_pairs_with_volume", "num_rejected", "new_tokens_added",
             "total_tokens", "new_pairs_added", "total_pairs", "new_pair_history_added",
             "total_pair_history"]
    return spark.createDataFrame([tuple(int(counts[k]) for k in order)],
                                 ", ".join(f"{k} BIGINT" for k in order))


def wide_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row with its pool's attributes and both tokens; also the view v_pair_history."""
    wide = C.wide_history(_history(spark, folder), _pairs(spark, folder), _tokens(spark, folder))
    wide.createOrReplaceTempView("v_pair_history")
    return wide


def create_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create the store's tables and wide view where absent; list their columns."""
    layered_store(spark, folder).register_views()
    return store_columns(spark)


# ---- checks -------------------------------------------------------------------------

def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """References to tokens or pairs that are not stored."""
    return C.fk_orphans(_tokens(spark, folder), _pairs(spark, folder), _history(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Failing key and not-null checks of the stored tables."""
    return C.constraint_violations(_tokens(spark, folder), _pairs(spark, folder),
                                   _history(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows of each stored table in key order."""
    return R.sample_rows(_tokens(spark, folder), _pairs(spark, folder), _history(spark, folder))


def freshness_check(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Whether each time-stamped table is more than a minute behind ``as_of``.

    Without ``as_of`` the newest poll time found in the tables is used.
    """
    tables = {"pair_history": _history(spark, folder), "pool_snapshots": _landed(spark, folder),
              "api_pages": _pages(spark, folder)}
    report = C.freshness(tables, as_of or "1970-01-01 00:00:00")
    if as_of is None:
        newest = report.agg(F.max("newest").alias("n")).first()["n"]
        report = C.freshness(tables, newest)
    return report


def history_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """History rows stored more than once for one pool and poll."""
    return C.history_duplicates(_history(spark, folder))


def double_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes holding two different polls."""
    return C.double_polls(_history(spark, folder))


def missing_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes inside the history's span with no row at all."""
    return C.missing_polls(_history(spark, folder))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches where a pool has no stored history between two of its rows."""
    return C.history_gaps(_history(spark, folder))


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Polls where a pool's cumulative counter fell."""
    return C.counter_resets(_history(spark, folder))


# ---- reports ------------------------------------------------------------------------

def _ordered_analysis(spark, folder):
    return A.analyse(_history(spark, folder), keep_order=True)


def latest_pair_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Screener view: each pool's newest rolling metrics with name, tokens and flags."""
    return R.latest_pair_metrics(_ordered_analysis(spark, folder), _pairs(spark, folder),
                                 _tokens(spark, folder))


def top_pools_by_yield(spark: SparkSession, folder: str, horizon: str = "1h", k: int = 20) -> DataFrame:
    """Visible pools ranked by their latest adjusted daily fee yield."""
    return R.top_pools_by_yield(_ordered_analysis(spark, folder), _pairs(spark, folder), horizon, k)


def token_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Total latest pool liquidity touching each token."""
    return R.token_exposure(_history(spark, folder), _pairs(spark, folder), _tokens(spark, folder))


def pool_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each pool's whole stored history summarised."""
    return R.pool_activity_summary(_history(spark, folder))


def daily_pair_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Trade and fee volume per pool and UTC day."""
    return R.daily_pair_volume(_history(spark, folder))


def hourly_pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly price candles and mean liquidity per pool."""
    return R.hourly_pair_stats(_history(spark, folder))


def stale_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pools with no history in the last day."""
    return R.stale_pairs(_pairs(spark, folder), _history(spark, folder))


def token_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pools per token on each side."""
    return R.token_pair_counts(_tokens(spark, folder), _pairs(spark, folder))


def quote_token_share(spark: SparkSession, folder: str) -> DataFrame:
    """How landed rows spread over quote tokens."""
    return R.quote_token_share(_landed(spark, folder), _tokens(spark, folder))


def pool_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Pools joining and leaving the active set per landed poll."""
    return R.pool_churn(_snap(spark, folder))


def pair_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pools whose snapshots now show another name, flag or token."""
    return R.pair_attribute_changes(_snap(spark, folder), _pairs(spark, folder), _tokens(spark, folder))


def pair_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each pool's name, fee and flags, and when it held."""
    return V.pair_versions(_snap(spark, folder), _pairs(spark, folder))


def pool_fee_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of pools' base fees over all landed snapshots, with the fees earned before and after."""
    return V.fee_changes(S.snapshot(_landed(spark, folder).unionByName(read_table(spark, folder, "later_snapshots"))))


def token_liquidity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Total pool liquidity per token and day."""
    return M.token_liquidity_daily(_history(spark, folder), _pairs(spark, folder), _tokens(spark, folder))


def market_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """At every poll, how far the prices of pools that trade the same two tokens lie apart."""
    return M.market_price_spread(_history(spark, folder), _pairs(spark, folder))


def pool_net_yield(spark: SparkSession, folder: str) -> DataFrame:
    """What liquidity providers earned per pool and closed day: fees less the loss from price moves."""
    return M.pool_net_yield(closing_readings(spark, folder), _pairs(spark, folder))


def stored_history_gaps_by_token(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which no pool of a token has history, and whether the poller was down."""
    return T.token_history_gaps(_all_history(spark, folder), _pairs(spark, folder), _tokens(spark, folder))


def token_prices(spark: SparkSession, folder: str, base: int | None = None) -> DataFrame:
    """Every traded token's price in one common token, through chains of pools."""
    return T.token_prices(_history(spark, folder), _pairs(spark, folder), _tokens(spark, folder), base)


def reported_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """The API's own hourly volume and fees per pool, beside the growth of its counters."""
    return M.reported_volume_check(_landed(spark, folder))


# ---- archive ------------------------------------------------------------------------

def _archive_lines(spark, folder):
    return read_table(spark, folder, "archive_lines")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every raw page as a gzipped JSON line per UTC day; returns the lines read back."""
    path = fresh_folder(spark, "archive")
    ARC.archive_pages(_pages(spark, folder), path)
    return AR.read_archive(spark, path)


def archive_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines decoded into archive time, pool count and listed total."""
    return AR.decode_report(_archive_lines(spark, folder))


def archive_replay(spark: SparkSession, folder: str, offset_hours: int = 2) -> DataFrame:
    """Snapshot rows rebuilt from the archive files."""
    return ARC.replay(_archive_lines(spark, folder), offset_hours)


def archive_backfill(spark: SparkSession, folder: str, offset_hours: int = 2) -> DataFrame:
    """Load archived polls into a copy of the store, file by file; one report row per file."""
    store = layered_store(spark, folder)
    return ARC.backfill(spark, store, _archive_lines(spark, folder), offset_hours)


# ---- approximate summaries ----------------------------------------------------------

def approx_active_pools_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active pools per UTC day over history and landed snapshots."""
    return X.active_pools_per_day(_history(spark, folder), _pairs(spark, folder), _landed(spark, folder))


def approx_liquidity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and upper quantiles of liquidity per stored poll."""
    return X.liquidity_quantiles(_history(spark, folder))


def approx_yield_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distribution of pools' latest adjusted 1h fee yield."""
    return X.yield_percentiles(A.latest_rows(_ordered_analysis(spark, folder)))


def approx_top_quote_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Quote mints carrying a large share of landed rows."""
    return X.top_quote_tokens(_landed(spark, folder))


# ---- backtests ----------------------------------------------------------------------

def analysis_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The analysis as it stood at ``as_of`` (default: six hours before the newest row)."""
    history = _history(spark, folder)
    if as_of is None:
        newest = history.agg(F.max("created_at").alias("n")).first()["n"]
        as_of = newest - dt.timedelta(hours=6)
    return BT.analysis_as_of(history, as_of)


def closing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each pool's last known readings at the end of every closed day, as the store keeps them."""
    store = Store(spark, fresh_folder(spark, "store"), {"pair_history": _all_history(spark, folder)})
    store.create()
    RD.update_closing_readings(store)
    return RD.read_closing_readings(store)


def hourly_screener_states(spark: SparkSession, folder: str) -> DataFrame:
    """Each pool's latest 1h metrics as they stood at every whole hour of the history."""
    return BT.hourly_screener_states(_history(spark, folder))


def screener_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The yields that the screener showed each hour beside what pools earned in the next."""
    return BT.screener_backtest(_history(spark, folder))


def pool_yield_alerts(spark: SparkSession, folder: str, threshold: float = 1.0) -> DataFrame:
    """Pools whose adjusted 1h yield crossed ``threshold`` from one hour to the next."""
    return BT.yield_alerts(_history(spark, folder), _pairs(spark, folder), threshold)


def fee_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each pool's forecast fees beside the actual ones, for the last two days of the older history."""
    return FC.backtest_forecast(read_table(spark, folder, "older_history"))


# ---- streams ------------------------------------------------------------------------

def _landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The api_pages table as a stream, be it one file or a folder of part files.

    The path is a pattern, since Spark streams a plain path only if it is a folder.
    """
    return ST.page_stream(spark, f"{folder.rstrip('/')}/api_pages[.]parquet", file_glob="*")


def _stream_run(spark: SparkSession, folder: str, options) -> Store:
    """Run the page stream over the folder's api_pages table until it is consumed."""
    store = layered_store(spark, folder, "stream-store")
    stream = _landed_pages(spark, folder)
    loader = ST.PageBatchLoader(store, options)
    ST.run_page_stream(stream, loader, store.path("_checkpoint"), once=True)
    if options.load:
        loader.flush()
    return store


def stream_refresh_load(spark: SparkSession, folder: str) -> DataFrame:
    """History rows appended by the streaming load of the raw pages."""
    store = _stream_run(spark, folder, ST.StreamOptions())
    return ST.appended_history(store)


def stream_analysis_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored analysis after the streaming load's final micro-batch."""
    store = _stream_run(spark, folder, ST.StreamOptions(analysis=True))
    return store.current("pair_history_analysis")


def stream_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of bad pages and invalid pool objects kept by the page stream."""
    store = _stream_run(spark, folder, ST.StreamOptions(load=False, snapshots=False))
    return ST.quarantine(store)


def stream_pool_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Pools joining and leaving per poll, from the snapshots the page stream keeps."""
    store = _stream_run(spark, folder, ST.StreamOptions(load=False, quarantine=False))
    return R.pool_churn(ST.snapshot_state(store))


def stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines written by the archive stream, read back."""
    root = fresh_folder(spark, "stream-archive")
    stream = _landed_pages(spark, folder)
    ST.run_archive_stream(stream, f"{root}/archive", f"{root}/_checkpoint", once=True)
    return AR.read_archive(spark, f"{root}/archive")


# ---- replays and maintenance --------------------------------------------------------

def sequential_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The pair table after loading every landed poll on its own, oldest first."""
    store = layered_store(spark, folder)
    return L.load_sequentially(store, _snap(spark, folder))


def compact_history_day(spark: SparkSession, folder: str, day=None, files: int = 1) -> DataFrame:
    """One day of a copy of the stored history, rewritten into ``files`` files.

    Without ``day`` the oldest day of the history is compacted.
    """
    history = _history(spark, folder)
    if day is None:
        day = history.agg(F.min("created_at").alias("t")).first()["t"].date()
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    store = Store(spark, fresh_folder(spark, "compaction"))
    store.create()
    store.append_history(history.where(F.to_date("created_at") == F.lit(day)))
    return MT.compact_history_day(store, day, files)


def thin_old_history(spark: SparkSession, folder: str, keep_days: int = 7) -> DataFrame:
    """A copy of all stored history, thinned to one row per pool and hour before the last ``keep_days``."""
    store = Store(spark, fresh_folder(spark, "thinning"))
    store.create()
    store.append_history(_all_history(spark, folder))
    return TH.thinned_history(store, keep_days)


def store_rebuild(spark: SparkSession, folder: str, offset_hours: int = 2) -> DataFrame:
    """The wide history of a store that is rebuilt from raw pages, landed rows and archive files alone."""
    store = Store(spark, fresh_folder(spark, "rebuilt"))
    store.create()
    return RB.rebuild(store, _pages(spark, folder), _landed(spark, folder), _archive_lines(spark, folder), offset_hours)


def minute_refresh(spark: SparkSession, folder: str, archive: bool = False) -> DataFrame:
    """The per-minute job over the raw pages; returns the stored analysis after the run."""
    store = layered_store(spark, folder)
    pages = _pages(spark, folder)
    run_time = pages.agg(F.max("created_at").alias("t")).first()["t"]
    run_time = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(run_time or 0))
    archive_path = store.path("archive") if archive else None
    _, _, analysis = MT.minute_refresh(store, pages, run_time, archive_path)
    return analysis


def minute_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per poll of the raw pages: what its load read, rejected and added, and the tables' sizes after it."""
    return RL.log_runs(layered_store(spark, folder), _pages(spark, folder))


def recover_rejected_history(spark: SparkSession, folder: str) -> DataFrame:
    """History rows recovered from rejected landed rows whose faults the store can mend."""
    return RC.recover_rejected_history(layered_store(spark, folder), _landed(spark, folder))


def paged_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every page the poller asks for, per poll, answered from the landed api_pages."""
    pages = _pages(spark, folder)
    return PG.paged_fetch_report(PG.fetch_polls(pages.select("created_at"), PG.LandedPages(pages)))
