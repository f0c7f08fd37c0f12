"""Rebuild of a lost store from raw data: fetched pages, landed pool rows and archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.operators import snapshot as S
from poolscope.plans import load as L
from poolscope.plans.store import Store
from poolscope.sources import archive as AR
from poolscope.sources import pages as P


def page_rejects(rows: DataFrame) -> DataFrame:
    """Unreadable pages and invalid pool objects among rows that ``pool_rows`` read with ``bad``."""
    reason = F.when(F.col("pos").isNull(), P.BAD_PAGE).otherwise(F.col("reason"))
    return S.with_validation(rows).withColumn("reason", reason).where("reason IS NOT NULL").select(*schemas.REJECTS.fieldNames())


def _from(rows: DataFrame, source: int) -> DataFrame:
    return rows.withColumn("source", F.lit(source))


def rebuild(store: Store, pages: DataFrame, landed: DataFrame, lines: DataFrame, offset_hours: int = 2) -> DataFrame:
    """Fill ``store`` from raw data alone; returns its wide history, also open to SQL as ``v_pair_history``.

    Where several sources hold a pool's row of one poll, the fetched page wins, then the landed
    row, then the archive, whose times are ``offset_hours`` ahead of UTC. Bad pages, lines and
    pool objects are quarantined. Every step adds only what the store lacks: a stopped run is
    completed by running again, and a run after a whole one changes nothing.
    """
    archived = AR.replay_pages(lines, offset_hours).drop("file_name")
    # the bodies are parsed once, for the rows and for the rejects
    parsed = _from(P.pool_rows(pages, bad=True), 0).unionByName(
        _from(P.pool_rows(archived, deduplicate=False, bad=True), 2)).checkpoint(eager=True)
    store.append_rejects(page_rejects(parsed).unionByName(AR.bad_lines(lines)).unionByName(S.rejects(landed)).distinct())
    rows = parsed.unionByName(_from(landed, 1))
    snap = S.first_listing(S.valid_active(rows, {"source": F.col("source")}), ("source", "page", "pos"))
    L.load(store, snap.drop("source"))
    store.register_views()
    return store.wide_history()
