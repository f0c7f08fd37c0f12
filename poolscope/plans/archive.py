"""Archive jobs: write pages, replay archived polls, and backfill the store from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.operators import snapshot as S
from poolscope.plans import load as L
from poolscope.plans.store import Store
from poolscope.sources import archive as AR
from poolscope.sources import pages as P

BACKFILL_REPORT = ("file_name STRING, polls BIGINT, snapshot_rows BIGINT, new_tokens_added BIGINT, "
                   "new_pairs_added BIGINT, new_pair_history_added BIGINT")


def archive_pages(pages: DataFrame, path: str) -> None:
    """Append every page as an archive line under its UTC day folder."""
    AR.write_archive(AR.envelope_lines(pages), path)


def replay(lines: DataFrame, offset_hours: int = 2) -> DataFrame:
    """Validated, active, deduplicated snapshot rows rebuilt from archive lines."""
    pages = AR.replay_pages(lines, offset_hours)
    rows = P.pool_rows(pages.drop("file_name"), deduplicate=False)
    return S.replay_snapshot(rows)


def backfill(spark: SparkSession, store: Store, lines: DataFrame, offset_hours: int = 2) -> DataFrame:
    """Load archived polls file by file in ascending file name; one report row per file.

    Each file's snapshot goes through the idempotent loads (tokens, pairs, history), so
    a backfill stopped between files resumes by running again, and a second run adds
    nothing.
    """
    files = [r["file_name"] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    report = []
    for name in files:
        snap = replay(lines.filter(F.col("file_name") == name), offset_hours)
        snap = snap.select(*[c for c in snap.columns if c != "line_no"], F.col("line_no").alias("page"))
        snap = snap.checkpoint(eager=True)
        counts = snap.agg(F.count_distinct("created_at").alias("polls"),
                          F.count(F.lit(1)).alias("rows")).first()
        load_report, _ = L.load(store, snap)
        report.append((name, counts["polls"], counts["rows"], load_report.new_tokens_added,
                       load_report.new_pairs_added, load_report.new_pair_history_added))
    return spark.createDataFrame(report, BACKFILL_REPORT)
