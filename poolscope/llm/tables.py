"""Tables of the text jobs: reading them, and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.plans.store import _fs
from poolscope.session import fresh_folder

#: The six ASCII white-space characters that separate words and pad lines.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage and survives lost executors; later joins also see plain scans,
    whose skewed partitions Spark can split.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``stored``, but the new folder is removed at the end of the block."""
    spark, path = df.sparkSession, fresh_folder(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, made = _fs(spark, path)
        fs.delete(made, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query of the block as soon as it ends.

    Otherwise they stay until the JVM next collects garbage, so those of many queries add up.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def columns_only(df: DataFrame, *names: str) -> DataFrame:
    """The named columns, whatever else ``df`` holds."""
    return df.select(*(F.col(f"`{n}`") for n in names))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches of few rows, so that a worker holds few texts as Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
