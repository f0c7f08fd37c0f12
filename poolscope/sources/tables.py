"""Read the stored and landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolscope import schemas

TABLE_SCHEMAS = {
    "tokens": schemas.TOKENS,
    "pairs": schemas.PAIRS,
    "pair_history": schemas.PAIR_HISTORY,
    "older_history": schemas.PAIR_HISTORY,
    "pool_snapshots": schemas.LANDED_POOL,
    "later_snapshots": schemas.LANDED_POOL,
    "api_pages": schemas.API_PAGE,
    "archive_lines": schemas.ARCHIVE_LINE,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet``, one file or a folder of part files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
