"""Fetching polls page by page, in waves, from a paged listing of pools.

All polls that are still being read take part in each wave of 30 pages. The requests of a
wave are rows of one DataFrame, so they are dealt to executors and sent from there, and the
number of Spark jobs follows the waves, not the polls. A failed request is repeated up to 10
times, with waits that double from half a second. After a wave a poll ends when

* one of its pages failed for good: the poll is incomplete, and must not be loaded;
* its last pool so far is inactive, or a page was empty or unreadable: the listing is over;
* it has asked for ``max_pages``: the listing is cut, which the result says.
"""

from __future__ import annotations

import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.session import fresh_folder
from poolscope.sources import pages as P

EMPTY_BODY = '{"pairs": [], "total": 0}'
ANSWERS = "created_at long, page int, attempts int, waited_seconds double, fetched boolean, body string"


@dataclass(frozen=True)
class RetryPolicy:
    """How often a request is sent, and how long to wait in between."""

    attempts: int = 10
    first_wait: float = 0.5
    #: Called with each wait in seconds; a backtest against stored answers need not really wait.
    sleep: Callable[[float], None] = time.sleep


class Answer(NamedTuple):
    body: str | None
    attempts: int
    waited: float


def ask(fetch: Callable[[], str], policy: RetryPolicy = RetryPolicy()) -> Answer:
    """Call ``fetch`` until it answers; without a body if every attempt failed.

    Error statuses, timeouts and broken connections are failures. Other errors are faults of
    the program and are raised.
    """
    waited = 0.0
    for attempt in range(1, policy.attempts + 1):
        try:
            return Answer(fetch(), attempt, waited)
        except (OSError, HTTPException):
            if attempt < policy.attempts:
                wait = policy.first_wait * 2 ** (attempt - 1)
                policy.sleep(wait)
                waited += wait
    return Answer(None, policy.attempts, waited)


class Transport:
    """How pages are asked for. Subclasses are sent to the executors."""

    def attach(self, requests: DataFrame) -> DataFrame:
        """Add columns that ``fetch`` needs to the requests (``created_at``, ``page``)."""
        return requests

    def fetch(self, request: dict) -> str:
        """The body of one page. Failures raise an ``OSError``."""
        raise NotImplementedError


class LandedPages(Transport):
    """Answers from a table of landed pages, as a stand-in for the server.

    Of a page that landed twice, the longest copy is returned; one that never landed is an
    empty listing.
    """

    def __init__(self, pages: DataFrame):
        self.pages = pages

    def __getstate__(self):
        return {}  # the table stays with Spark; requests carry its bodies

    def attach(self, requests: DataFrame) -> DataFrame:
        return requests.join(P.latest_pages(self.pages).withColumnRenamed("body", "answer"), ["created_at", "page"], "left")

    def fetch(self, request: dict) -> str:
        return EMPTY_BODY if request["answer"] is None else request["answer"]


class HttpPageTransport(Transport):
    """Asks a paged JSON API for its current listing: ``<url>?page=<n>&limit=<size>``.

    A request that takes over 30 seconds or is answered by another status than 200 fails. A
    body that is not UTF-8 is an answer, if an unreadable one.
    """

    def __init__(self, url: str, limit: int = 100, timeout: float = 30, opener: Callable = urllib.request.urlopen):
        self.url, self.limit, self.timeout, self.opener = url, limit, timeout, opener

    def connection(self, request: dict) -> Callable:
        """What opens the request's address, like ``urllib.request.urlopen``."""
        return self.opener

    def fetch(self, request: dict) -> str:
        query = urllib.parse.urlencode({"page": request["page"], "limit": self.limit})
        with self.connection(request)(f"{self.url}?{query}", timeout=self.timeout) as answer:
            if answer.status != 200:
                raise OSError(f"page {request['page']} was answered with status {answer.status}")
            return answer.read().decode("utf-8", errors="replace")


def fetch_pages(requests: DataFrame, transport: Transport, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Send requests (``created_at``, ``page``) from the executors; one answer each.

    ``body`` is NULL where every attempt failed, and ``fetched`` is false.
    """
    # Ship this module and the transport's own by value, so executors need no install.
    for name in {__name__, type(transport).__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[name])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = batch.slice(at, 100).to_pylist()
                found = [ask(lambda row=row: transport.fetch(row), policy) for row in rows]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["created_at"] for r in rows], pa.int64()), pa.array([r["page"] for r in rows], pa.int32()),
                    pa.array([a.attempts for a in found], pa.int32()), pa.array([a.waited for a in found], pa.float64()),
                    pa.array([a.body is not None for a in found]), pa.array([a.body for a in found], pa.string())],
                    ["created_at", "page", "attempts", "waited_seconds", "fetched", "body"])

    return transport.attach(requests).mapInArrow(send, ANSWERS)


def _going_on(answers: DataFrame) -> DataFrame:
    """The polls whose listing goes on after this wave."""
    sizes = P.with_envelope(answers).select("created_at", F.coalesce(F.size("items"), F.lit(0)).alias("items"), "fetched")
    full = sizes.groupBy("created_at").agg(F.min(F.col("fetched") & (F.col("items") > 0)).alias("full")).where("full")
    rows = P.pool_rows(answers.where("fetched").select("created_at", "page", "body"), deduplicate=False)
    last = rows.groupBy("created_at").agg(F.max_by(
        F.struct(F.col("volume").getField("hour_24").alias("traded")), F.struct("page", "pos")).alias("last"))
    return full.join(last, "created_at").where("last.traded IS NULL OR last.traded <> 0").select("created_at")


def fetch_polls(polls: DataFrame, transport: Transport, policy: RetryPolicy = RetryPolicy(), wave_size: int = 30,
                max_pages: int = 3000) -> DataFrame:
    """Fetch each poll of ``polls`` (``created_at``) until its listing ends.

    One row per page asked: ``created_at, page, wave, attempts, waited_seconds, fetched, body``,
    ``poll_complete`` (every page asked of the poll was fetched) and ``listing_cut`` (the page
    limit ended the poll, so the server may have more). Each wave is stored before the next, so
    no answered request is sent again, also when an executor is lost.
    """
    spark = polls.sparkSession
    root = fresh_folder(spark, "fetched-pages")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    going_on = polls.select(F.col("created_at").cast("long")).distinct()
    waves = range(-(-max_pages // wave_size))
    for wave in waves:
        first, last = wave * wave_size, min((wave + 1) * wave_size, max_pages) - 1
        requests = going_on.select("created_at", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("page"))
        fetch_pages(requests.repartition(tasks, "created_at", "page"), transport, policy).write.parquet(f"{root}/wave={wave}")
        answers = spark.read.schema(ANSWERS).parquet(f"{root}/wave={wave}")
        going_on = _going_on(answers).checkpoint(eager=True)
        if going_on.isEmpty():
            break
    fetched = spark.read.schema(f"{ANSWERS}, wave int").parquet(root)
    ends = fetched.groupBy("created_at").agg(F.min("fetched").alias("poll_complete"))
    cut = going_on.withColumn("listing_cut", F.lit(True))
    ends = ends.join(cut, "created_at", "left").withColumn("listing_cut", F.coalesce("listing_cut", F.lit(False)))
    return fetched.join(ends, "created_at")


def complete_pages(fetched: DataFrame) -> DataFrame:
    """The pages of polls that were fetched whole, as raw pages for a load."""
    return fetched.where("poll_complete").select("created_at", "page", "body")


def paged_fetch_report(fetched: DataFrame) -> DataFrame:
    """One row per page asked: created_at, page, wave and the pool objects in its body."""
    return P.with_envelope(fetched).select(
        "created_at", "page", "wave", F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("fetched_pairs"))


def retry_report(fetched: DataFrame) -> DataFrame:
    """One row per page asked: its attempts and waits, and whether it and its whole poll were fetched."""
    return fetched.select("created_at", "page", "attempts", "waited_seconds", "fetched", "poll_complete")
