"""Store maintenance: compaction of closed history days and the per-minute refresh."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.operators import checks as C
from poolscope.operators import snapshot as S
from poolscope.plans import load as L
from poolscope.plans.archive import archive_pages
from poolscope.plans.readings import refresh_analysis
from poolscope.plans.store import HISTORY_STORED, Store, _fs, path_exists
from poolscope.sources import pages as P


def compact_history_day(store: Store, day: dt.date, files: int = 1) -> DataFrame:
    """Rewrite one day of the store's own history into ``files`` files without changing its rows.

    The new files are written into a hidden staging folder first (readers skip names
    starting with '_'), then the day folder is swapped by two renames. The old files stay
    under ``_replaced-<id>``, for readers that still use them; remove them when none does.
    Tables that the store only reads as its base are left out.
    """
    spark = store.spark
    base = store.path("pair_history")
    day_dir = f"{base}/day={day.isoformat()}"
    if not path_exists(spark, day_dir):
        return store.history_days([day]).drop("day")
    tag = uuid.uuid4().hex[:12]
    staging = f"{base}/_staging-{tag}"
    rows = store.table("pair_history", HISTORY_STORED).where(F.col("day") == F.lit(day)).drop("day")
    rows.coalesce(max(files, 1)).write.mode("errorifexists").parquet(f"{staging}/day={day.isoformat()}")
    fs, day_path = _fs(spark, day_dir)
    jvm = spark.sparkContext._jvm
    old = jvm.org.apache.hadoop.fs.Path(f"{base}/_replaced-{tag}")
    if not fs.rename(day_path, old):
        raise RuntimeError(f"could not move {day_dir} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(f"{staging}/day={day.isoformat()}"), day_path):
        fs.rename(old, day_path)
        raise RuntimeError(f"could not move the compacted files into {day_dir}")
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return store.history_days([day]).drop("day")


def minute_refresh(store: Store, pages: DataFrame, run_time, archive_path: str | None = None):
    """The scheduled job: pages to snapshot, tokens, pairs, history, then the analysis.

    Returns (load report as a dict, freshness DataFrame, stored analysis DataFrame).
    """
    pages = pages.checkpoint(eager=True)
    if archive_path:
        archive_pages(pages, archive_path)
    rows = P.pool_rows(pages).checkpoint(eager=True)
    rejects = P.bad_pages(pages).unionByName(S.rejects(rows, distinct=False)).checkpoint(eager=True)
    store.append_rejects(rejects)
    snap = S.snapshot(rows).checkpoint(eager=True)
    report, _ = L.load(store, snap)
    counts = report.as_dict() | {"num_pages_read": P.latest_pages(pages).count(),
                                 "num_pairs_with_volume": snap.count(), "num_rejected": rejects.count()}
    analysis = refresh_analysis(store)
    fresh = C.freshness({"pair_history": store.history(), "api_pages": pages}, run_time)
    return counts, fresh, analysis
