"""The store: Parquet folders for the dimensions, the history and derived tables.

Layout under one root folder::

    tokens/            insert-only token dimension
    pairs/             insert-only pair dimension
    pair_history/      append-only history, partitioned by day=YYYY-MM-DD
    pair_history_analysis/   versions of the analysis; readers take the newest complete one
    closing_readings/  each pool's last known values per closed day
    rejects/           quarantined pages and pool objects

Tables are read with their declared schemas; writes are appends of new rows only, so a
repeated load leaves every table unchanged. The page stream adds folders of its own.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from poolscope import schemas
from poolscope.functions.columns import utc_day

HISTORY_STORED = StructType(schemas.PAIR_HISTORY.fields + [StructField("day", DateType())])

# Column defaults declared by the store.
COLUMN_DEFAULTS = {("pairs", "hide"): "false", ("pairs", "is_blacklisted"): "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none where it does not exist."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


class Store:
    """Tables of one deployment, rooted at ``root`` (any Hadoop file system path).

    ``base`` may hold existing ``tokens``, ``pairs`` and ``pair_history`` tables. They are
    read in place together with the store's own rows, and never copied or changed.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base or {}
        self._versions: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---- creation -------------------------------------------------------------------

    def create(self) -> list[str]:
        """Create every missing table as an empty folder; existing data is untouched.

        Returns the names of the tables it created.
        """
        made = []
        for name, schema, parts in (
            ("tokens", schemas.TOKENS, None),
            ("pairs", schemas.PAIRS, None),
            ("pair_history", HISTORY_STORED, ["day"]),
        ):
            if not path_exists(self.spark, self.path(name)):
                empty = self.spark.createDataFrame([], schema)
                writer = empty.write.mode("errorifexists")
                if parts:
                    writer = writer.partitionBy(*parts)
                writer.parquet(self.path(name))
                made.append(name)
        return made

    # ---- reads ----------------------------------------------------------------------

    def _over_base(self, name: str, own: DataFrame) -> DataFrame:
        if name not in self.base:
            return own
        base = self.base[name]
        if "day" in own.columns:
            base = base.withColumn("day", utc_day("created_at"))
        return base.select(*own.columns).unionByName(own)

    def tokens(self) -> DataFrame:
        return self._over_base("tokens", self.table("tokens", schemas.TOKENS))

    def pairs(self) -> DataFrame:
        return self._over_base("pairs", self.table("pairs", schemas.PAIRS))

    def history(self, with_day: bool = False) -> DataFrame:
        df = self._over_base("pair_history", self.table("pair_history", HISTORY_STORED))
        return df if with_day else df.drop("day")

    def history_days(self, days: list) -> DataFrame:
        """History of the given days only; the day filter prunes partitions."""
        df = self.history(with_day=True)
        return df.filter(F.col("day").isin(days)) if days else df.limit(0)

    def history_files(self) -> dict[dt.date, tuple[int, int]]:
        """Number and total size of the store's own history files, by day."""
        found = {}
        for name in subfolders(self.spark, self.path("pair_history")):
            if name.startswith("day="):
                fs, folder = _fs(self.spark, self.path(f"pair_history/{name}"))
                total = fs.getContentSummary(folder)
                found[dt.date.fromisoformat(name[4:])] = (total.getFileCount(), total.getLength())
        return found

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    # ---- writes ---------------------------------------------------------------------

    def append_tokens(self, rows: DataFrame) -> None:
        rows.select(*schemas.TOKENS.fieldNames()).hint("rebalance").write.mode("append").parquet(self.path("tokens"))

    def append_pairs(self, rows: DataFrame) -> None:
        rows.select(*schemas.PAIRS.fieldNames()).hint("rebalance").write.mode("append").parquet(self.path("pairs"))

    def append_rejects(self, rows: DataFrame) -> int:
        """Append quarantined rows not already stored; returns how many were added."""
        new = rows.select(*schemas.REJECTS.fieldNames())
        if path_exists(self.spark, self.path("rejects")):
            stored = self.table("rejects", schemas.REJECTS)
            new = new.join(stored, [new[c].eqNullSafe(stored[c]) for c in schemas.REJECTS.fieldNames()],
                           "left_anti")
        new = new.checkpoint(eager=True)
        added = new.count()
        if added:
            new.hint("rebalance").write.mode("append").parquet(self.path("rejects"))
        return added

    def append_history(self, rows: DataFrame) -> None:
        out = rows.select(*schemas.PAIR_HISTORY.fieldNames()).withColumn("day", utc_day("created_at"))
        # Few files for each day, and several tasks for a large day.
        out.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.path("pair_history"))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish a new version of a derived table and return it as read back.

        Readers see the version before until the new one is complete. Of the versions that
        this object wrote, the newest two stay, so that running readers can finish.
        """
        path = f"{self.path(name)}/{time.time_ns():020d}"
        rows.write.parquet(path)
        made = self._versions.setdefault(name, [])
        made.append(path)
        while len(made) > 2:
            fs, old = _fs(self.spark, made.pop(0))
            fs.delete(old, True)
        return self.spark.read.parquet(path)

    def current(self, name: str) -> DataFrame:
        """The newest complete version of a derived table."""
        fs, folder = _fs(self.spark, self.path(name))
        versions = sorted((s.getPath().toString() for s in fs.listStatus(folder)), reverse=True)
        return self.spark.read.parquet(next(v for v in versions if path_exists(self.spark, f"{v}/_SUCCESS")))

    def wide_history(self) -> DataFrame:
        from poolscope.operators.checks import wide_history
        return wide_history(self.history(), self.pairs(), self.tokens())

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables and the wide view ``v_pair_history`` to SQL as temp views."""
        self.tokens().createOrReplaceTempView(f"{prefix}tokens")
        self.pairs().createOrReplaceTempView(f"{prefix}pairs")
        self.history().createOrReplaceTempView(f"{prefix}pair_history")
        self.wide_history().createOrReplaceTempView(f"{prefix}v_pair_history")


def store_columns(spark: SparkSession) -> DataFrame:
    """Columns of the registered tables and the wide view, in order.

    Names and types are those that SQL users see. Parquet keeps no NOT NULL, so whether a
    column may be null comes from the declared schemas.
    """
    nullable = {"symbol_x", "symbol_y"} | {
        f.name for s in (schemas.TOKENS, schemas.PAIRS, schemas.PAIR_HISTORY) for f in s.fields if f.nullable}
    rows = [(table, f.name, i, f.dataType.simpleString().upper(), f.name in nullable,
             COLUMN_DEFAULTS.get((table, f.name)))
            for table in ("tokens", "pairs", "pair_history", "v_pair_history")
            for i, f in enumerate(spark.table(table).schema.fields, 1)]
    return spark.createDataFrame(
        rows, "table_name STRING, column_name STRING, position INT, data_type STRING, "
              "nullable BOOLEAN, column_default STRING")
