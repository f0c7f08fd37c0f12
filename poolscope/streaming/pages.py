"""Continuous loading of raw API pages with Structured Streaming.

Pages are read as a file stream. Polls are kept in slots of ten minutes, and every
micro-batch runs, in order:

1. keep the batch's raw pages (``raw_pages/slot=<s>/batch=<id>``, rewritten on a replay);
2. rebuild the quarantine and the snapshots of the slots it touched from all their pages,
   so late and repeated pages count as in a single batch load (longest body wins);
3. load the slots whose wait for late pages has passed: tokens, then pairs, then history
   (each appends only missing keys). A page later still adds its missing rows at once;
4. optionally publish a new analysis;
5. note which slots still wait (``progress/batch=<id>``).

Every write is idempotent, so the at-least-once replay of a micro-batch after a
failure or restart neither loses nor doubles rows. The checkpoint folder holds the
stream's progress. ``PageBatchLoader.flush`` loads what still waits when a source ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from poolscope import schemas
from poolscope.operators import snapshot as S
from poolscope.plans import load as L
from poolscope.plans.readings import refresh_analysis
from poolscope.plans.store import Store, path_exists
from poolscope.sources import archive as AR
from poolscope.sources import pages as P

#: Seconds of poll time in a slot.
SLOT = 600
REJECTS_STORED = schemas.with_field(schemas.REJECTS, "slot", LongType())
SNAPSHOTS_STORED = schemas.with_field(schemas.SNAPSHOT, "slot", LongType())
APPENDED = schemas.with_field(schemas.PAIR_HISTORY, "batch", LongType())
PROGRESS = "open ARRAY<BIGINT>, newest BIGINT"


def slot_of(name: str) -> Column:
    """The epoch second at which a row's slot begins; -1 for rows without a poll time."""
    return F.coalesce(F.col(name) - F.pmod(name, F.lit(SLOT)), F.lit(-1)).cast("bigint")


def slot_of_time(name: str) -> Column:
    """The same for a zone-less UTC time."""
    return F.coalesce(F.unix_date(F.to_date(name)).cast("bigint") * 86400 + F.hour(name) * 3600
                      + F.floor(F.minute(name) * 60 / SLOT) * SLOT, F.lit(-1)).cast("bigint")


def _write_slots(rows: DataFrame, path: str, *parts: str) -> None:
    """Replace the partitions that ``rows`` touch; a large slot is written by several tasks."""
    rows.hint("rebalance", "slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *parts).parquet(path)


def page_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int = 1000) -> DataFrame:
    """Raw pages landing as Parquet files in ``folder`` (declared schema).

    The file limit bounds a micro-batch after an outage; the next one goes on from there.
    """
    reader = spark.readStream.schema(schemas.API_PAGE).option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


@dataclass
class StreamOptions:
    load: bool = True
    quarantine: bool = True
    snapshots: bool = True
    analysis: bool = False
    #: Seconds of poll time that a slot waits for late pages before it is loaded.
    wait: int = SLOT


class PageBatchLoader:
    """The ``foreachBatch`` function of the page stream."""

    def __init__(self, store: Store, options: StreamOptions | None = None):
        self.store = store
        self.options = options or StreamOptions()

    def _replace_slots(self, name: str, rows: DataFrame, slots: list[int]) -> None:
        """Replace the rows of ``slots`` in table ``name`` by ``rows``, which have their slot.

        Each slot also gets one empty row, which readers skip: a dynamic overwrite would
        leave the old rows of a slot that has none now.
        """
        empty = self.store.spark.createDataFrame([(s,) for s in slots], "slot BIGINT")
        _write_slots(rows.unionByName(empty, allowMissingColumns=True), self.store.path(name), "slot")

    def _read_slots(self, name: str, schema: StructType, slots: list[int]) -> DataFrame:
        """Some slots of a table; the folders of others are not even listed."""
        path = self.store.path(name)
        reader = self.store.spark.read.schema(schema).option("basePath", path)
        return reader.parquet(*(f"{path}/slot={s}" for s in slots)).select(*schema.fieldNames())

    def _open_slots(self, batch_id: int) -> tuple[list[int], int]:
        """The slots not loaded after a micro-batch, and the newest slot seen by then."""
        path = f"{self.store.path('progress')}/batch={batch_id}"
        if not path_exists(self.store.spark, path):
            return [], 0
        row = self.store.spark.read.schema(PROGRESS).parquet(path).first()
        return row["open"], row["newest"]

    def _load_slots(self, slots: list[int], batch_id: int) -> None:
        store = self.store
        if slots and self.options.load:
            snap = self._read_slots("snapshots", schemas.SNAPSHOT, slots).where("address is not null")
            L.load(store, snap, keep=f"{store.path('appended')}/batch={batch_id}")
        if self.options.analysis and (slots or not path_exists(store.spark, store.path("pair_history_analysis"))):
            refresh_analysis(store)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, store, options = batch.sparkSession, self.store, self.options
        batch = batch.withColumns({"slot": slot_of("created_at"), "batch": F.lit(batch_id).cast("bigint")})
        slots = sorted(r["slot"] for r in batch.select("slot").distinct().collect())
        if slots:
            _write_slots(batch, store.path("raw_pages"), "slot", "batch")
            pages = self._read_slots("raw_pages", schemas.API_PAGE, slots)
            rows = P.pool_rows(pages).checkpoint(eager=True)
            if options.quarantine:
                bad = P.bad_pages(pages).unionByName(S.rejects(rows, distinct=False))
                self._replace_slots("rejects", bad.withColumn("slot", slot_of("created_at")), slots)
            if options.snapshots or options.load:
                snap = S.snapshot(rows)
                self._replace_slots("snapshots", snap.withColumn("slot", slot_of_time("created_at")), slots)
        waiting, newest = self._open_slots(batch_id - 1)
        newest = max([newest, *slots])
        due = {s for s in {*waiting, *slots} if s + SLOT + options.wait <= newest}
        self._load_slots(sorted(due), batch_id)
        spark.createDataFrame([(sorted({*waiting, *slots} - due), newest)], PROGRESS).coalesce(1).write.mode(
            "overwrite").parquet(f"{store.path('progress')}/batch={batch_id}")

    def flush(self) -> None:
        """Load the polls that still wait for late pages, as after the last page of a source.

        A later batch may load the same polls again, which adds only what is missing.
        """
        last = self.store.table("progress").agg(F.max("batch").alias("b")).first()["b"]
        self._load_slots(self._open_slots(last)[0], -1 - last)


def run_page_stream(stream: DataFrame, loader: PageBatchLoader, checkpoint: str,
                    once: bool = False, interval: str = "1 minute") -> None:
    """Run the loader over the page stream; ``once`` processes what has landed and stops."""
    writer = stream.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()


def run_archive_stream(stream: DataFrame, path: str, checkpoint: str, once: bool = False,
                       interval: str = "1 minute"):
    """Archive landing pages as gzipped JSON lines, one folder per UTC day.

    The file sink commits each micro-batch's files in its log, so a restart neither
    loses nor repeats a line; readers of ``path`` see committed files only.
    """
    # The streaming text sink takes the day as text; folder names are the same as batch writes.
    lines = AR.envelope_lines(stream).select("line", F.col("day").cast("string").alias("day"))
    writer = lines.writeStream.format("text").partitionBy("day").option("compression", "gzip") \
        .option("checkpointLocation", checkpoint).option("path", path)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def appended_history(store: Store) -> DataFrame:
    """History rows the stream appended, over all micro-batches."""
    if not path_exists(store.spark, store.path("appended")):
        return store.spark.createDataFrame([], schemas.PAIR_HISTORY)
    return store.table("appended", APPENDED).drop("batch")


def quarantine(store: Store) -> DataFrame:
    return store.table("rejects", REJECTS_STORED).where("reason is not null").drop("slot")


def snapshot_state(store: Store) -> DataFrame:
    return store.table("snapshots", SNAPSHOTS_STORED).where("address is not null").drop("slot")
