"""Raw API pages: one response body per (poll, page).

A body is ``{"pairs": [pool, ...], "total": n}``. Bodies are read with declared
schemas: first down to the list of pool objects (kept as JSON text), then each object
with the pool schema. JSON types count: a field sent with another JSON type (a
quoted number for ``bin_step``, a number for a text field) reads as NULL, which the
VARIANT type of each value tells apart from a missing field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType

from poolscope import schemas

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def latest_pages(pages: DataFrame) -> DataFrame:
    """One body per (created_at, page): the longest copy when a page landed twice."""
    best = F.max_by(F.col("body"), F.struct(F.length("body"), F.col("body")))
    return pages.groupBy("created_at", "page").agg(best.alias("body"))


def with_envelope(pages: DataFrame) -> DataFrame:
    """Add ``items``: the body's pool objects as JSON text, NULL for an unreadable body."""
    # Parsers ignore what follows an object. Inside a larger one, text after the body breaks
    # off the reading before the last field, so one pass both reads and checks it.
    wrapped = F.concat(F.lit('{"body": ['), "body", F.lit('], "whole": true}'))
    read = F.from_json(wrapped, schemas.WRAPPED_PAGE)
    whole = read.getField("whole") & (F.size(read.getField("body")) == 1)
    return pages.withColumn("items", F.when(whole, read.getField("body")[0].getField("pairs")))


def _variant_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _guard(value: Column, kind: Column, data_type) -> Column:
    """Keep ``value`` only when the JSON value's type fits the declared type."""
    if isinstance(data_type, StringType):
        ok = kind == "STRING"
    elif isinstance(data_type, IntegerType):
        ok = kind.rlike(_INTEGER_TYPES)
    elif isinstance(data_type, DoubleType):
        ok = kind.rlike(_NUMBER_TYPES)
    elif isinstance(data_type, BooleanType):
        ok = kind == "BOOLEAN"
    else:
        return value
    return F.when(ok, value)


def pool_rows(pages: DataFrame, deduplicate: bool = True, bad: bool = False) -> DataFrame:
    """Explode page bodies into landed pool rows (the ``pool_snapshots`` shape).

    ``pos`` is the 0-based index in ``pairs``; unreadable bodies and empty pages give
    no rows. Fields of another JSON type are NULL. With ``bad``, an unreadable body gives one
    row of NULLs, also for ``pos``.
    """
    if deduplicate:
        pages = latest_pages(pages)
    read = with_envelope(pages)
    if bad:
        nothing = F.array(F.lit(None).cast("string"))
        exploded = read.select("created_at", "page", F.col("items").isNull().alias("bad"), F.posexplode(F.coalesce("items", nothing)).alias("pos", "item"))
        exploded = exploded.withColumn("pos", F.when(~F.col("bad"), F.col("pos")))
    else:
        exploded = read.select("created_at", "page", F.posexplode("items").alias("pos", "item"))
    parsed = exploded.select(
        "created_at", "page", F.col("pos").cast("int").alias("pos"),
        F.from_json("item", schemas.POOL).alias("p"),
        F.try_parse_json("item").alias("v"))
    cols = []
    for field in schemas.POOL.fields:
        value = F.col("p").getField(field.name)
        if field.name == "volume":
            kind = F.schema_of_variant(F.variant_get(F.col("v"), "$.volume.hour_24", "variant"))
            h24 = F.when(kind.rlike(_NUMBER_TYPES), value.getField("hour_24"))
            value = F.when(value.isNotNull(), value.withField("hour_24", h24))
        else:
            value = _guard(value, _variant_type(F.col("v"), field.name), field.dataType)
        cols.append(value.alias(field.name))
    return parsed.select("created_at", "page", "pos", *cols)


BAD_PAGE = "unreadable page: not a JSON object with a pairs array"


def bad_pages(pages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Pages whose body is not a JSON object with a ``pairs`` array, as reject rows."""
    if deduplicate:
        pages = latest_pages(pages)
    return with_envelope(pages).filter(F.col("items").isNull()).select(
        "created_at", "page", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("address"),
        F.lit(BAD_PAGE).alias("reason"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per listed pool object with its key fields, no filtering."""
    rows = pool_rows(pages)
    return rows.select("created_at", "page", "pos", "address", "name", "mint_x", "mint_y",
                       "liquidity", F.col("volume").getField("hour_24").alias("hour_24"))


def page_cutoff(pages: DataFrame, wave_size: int = 30, max_waves: int = 100) -> DataFrame:
    """Where the poller stops paging, per poll.

    Walking waves of ``wave_size`` pages from 0, a poll stops at the first wave whose
    last pool row so far is inactive ('inactive'), else at the first wave holding a
    page without pool rows, missing or unreadable ('empty'), else after ``max_waves``
    waves ('limit'). Works on per-(poll, wave) summaries: at most ``max_waves`` rows
    per poll reach the window.
    """
    latest = with_envelope(latest_pages(pages)).select(
        "created_at", "page", F.floor(F.col("page") / wave_size).cast("int").alias("wave"),
        F.coalesce(F.size("items"), F.lit(0)).alias("n_items"))
    rows = pool_rows(pages).select(
        "created_at", F.floor(F.col("page") / wave_size).cast("int").alias("wave"),
        "page", "pos", F.col("volume").getField("hour_24").alias("h24"))
    last_row = rows.groupBy("created_at", "wave").agg(
        F.max_by(F.struct(F.col("h24").alias("h")), F.struct("page", "pos")).alias("last_row"))
    waves = latest.filter(F.col("wave") < max_waves).groupBy("created_at", "wave").agg(
        F.count(F.when(F.col("n_items") > 0, 1)).alias("full_pages"))
    waves = waves.join(last_row, ["created_at", "wave"], "left")
    w = Window.partitionBy("created_at").orderBy("wave")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waves = waves.select(
        "created_at", "wave",
        (F.col("full_pages") < wave_size).alias("empty"),
        F.last("last_row", ignorenulls=True).over(running).getField("h").alias("h_upto"),
        (F.coalesce(F.lag("wave").over(w), F.lit(-1)) + 1).alias("first_gap"))
    present = waves.filter((F.col("h_upto") == 0) | F.col("empty")).select(
        "created_at", "wave",
        F.when(F.col("h_upto") == 0, "inactive").otherwise("empty").alias("reason"))
    gaps = waves.filter(F.col("first_gap") < F.col("wave")).select(
        "created_at", F.col("first_gap").alias("wave"), F.lit("empty").alias("reason"))
    after = waves.groupBy("created_at").agg((F.max("wave") + 1).alias("wave")) \
        .filter(F.col("wave") < max_waves).select("created_at", "wave", F.lit("empty").alias("reason"))
    stops = present.unionByName(gaps).unionByName(after).groupBy("created_at").agg(
        F.min_by("reason", "wave").alias("stop_reason"), F.min("wave").alias("last_wave"))
    polls = latest.select("created_at").distinct().join(stops, "created_at", "left").select(
        "created_at",
        F.coalesce("last_wave", F.lit(max_waves - 1)).cast("int").alias("last_wave"),
        F.coalesce("stop_reason", F.lit("limit")).alias("stop_reason"))
    read = latest.join(polls, "created_at").filter(
        F.col("page") < (F.col("last_wave") + 1) * wave_size).groupBy("created_at").agg(
        F.count(F.lit(1)).cast("int").alias("pages_read"))
    return polls.join(read, "created_at", "left").select(
        "created_at", "last_wave", F.coalesce("pages_read", F.lit(0)).cast("int").alias("pages_read"),
        "stop_reason")
