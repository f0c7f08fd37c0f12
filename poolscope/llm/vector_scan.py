"""Nearest-neighbour search that reads only as many dimensions as each candidate needs.

Vectors are dealt to lists by their nearest centroid, and a query looks at the lists whose
centroids are nearest. Within a list, vectors are rotated at random, so that the first
dimensions are a fair sample of all. A candidate is given up as soon as its distance over
the dimensions read so far makes it unlikely that the whole distance beats the query's
k-th best. What remains is measured exactly on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that centroids are fitted on, at most: those with the smallest hash of their id.
MAX_FITTED = 10_000
#: Dimensions read between two tests.
STEP = 16
#: How far, in standard errors, a partial distance must lie above the best before a candidate goes.
CERTAINTY = 3.0
#: Vectors and queries that one group holds, about; larger lists are split.
GROUP_VECTORS, GROUP_QUERIES = 8192, 2048


class Index(NamedTuple):
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    def lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The nearest ``count`` lists of each vector, nearest first."""
        far = (self.centroids ** 2).sum(1) - 2 * vectors @ self.centroids.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]


def usable(column: Column) -> Column:
    """Whether a vector is not null, not all zero, and holds finite numbers only."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(column.isNotNull() & finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _probes(index: Index, x: np.ndarray, recall: float, k: int = 10) -> int:
    """How many lists hold the share ``recall`` of the ``k`` nearest neighbours within a sample."""
    asked, nearest = x[:256], index.lists(x, 1)[:, 0]
    far = (x ** 2).sum(1) - 2 * asked @ x.T
    far[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    found = np.argsort(far, axis=1, kind="stable")[:, :min(k, len(x) - 1)]
    if not found.size:
        return 1
    order = np.argsort(index.lists(asked, len(index.centroids)), axis=1)  # each list's place for a query
    return int(np.quantile(np.take_along_axis(order, nearest[found], axis=1), recall, method="higher")) + 1


def fit_index(vectors: DataFrame, lists: int | None = None, recall: float = 0.96) -> Index | None:
    """Fit centroids on a bounded sample of ``vectors`` (``vec_id``, ``embedding``); None if there are none.

    The vectors' most common length is the index's dimension. A query looks at as many
    lists as hold the share ``recall`` of its nearest neighbours in the sample.
    """
    sizes = vectors.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n"))
    top = sizes.orderBy(F.desc("n"), "d").first()
    if top is None:
        return None
    sample = vectors.where(F.size("embedding") == top["d"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_FITTED)
    x = np.array(list({r[0]: r[1] for r in sample.select("vec_id", "embedding").toLocalIterator()}.values()), np.float32)
    k = min(lists or max(1, min(256, round(math.sqrt(top["n"]) / 2))), len(x))
    random = np.random.default_rng(0)
    centroids = x[random.choice(len(x), k, replace=False)]
    for _ in range(12):
        nearest = ((centroids ** 2).sum(1) - 2 * x @ centroids.T).argmin(1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    rotation = np.linalg.qr(random.normal(size=(top["d"], top["d"])))[0].astype(np.float32)
    index = Index(centroids, rotation, k)
    return index._replace(probes=_probes(index, x, recall))


def scan_list(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray,
              k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest vectors of each query in one list, as (query id, vector id, distance)."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # equal vectors are measured once; their ids follow each other, smallest first
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize)))[:, 0]
    _, first, group = np.unique(rows, return_index=True, return_inverse=True)
    members = np.argsort(group, kind="stable")
    # a repeated row is dropped, so that it takes one place only
    members = members[(np.diff(group[members], prepend=-1) != 0) | (np.diff(ids[members], prepend=0) != 0)]
    starts = np.concatenate([[0], np.cumsum(np.bincount(group[members]))])
    distinct = vectors[first]
    turned, turned_queries = distinct @ rotation, queries @ rotation
    dimensions = turned.shape[1]
    exact = distinct.astype(np.float64)
    for query, turned_query, own in zip(queries.astype(np.float64), turned_queries, query_ids, strict=True):
        limit, best = np.inf, []
        at, width = 0, 4 * k
        while at < len(distinct):
            alive = np.arange(at, min(at + width, len(distinct)))
            at, width = at + width, 1024
            partial = np.zeros(len(alive), np.float32)
            for d in range(0, dimensions, STEP):
                partial += ((turned[alive, d:d + STEP] - turned_query[d:d + STEP]) ** 2).sum(1)
                read = min(d + STEP, dimensions)
                slack = (1 + CERTAINTY / math.sqrt(read)) ** 2 if read < dimensions else 1.001
                near = partial * (dimensions / read) <= limit * slack
                alive, partial = alive[near], partial[near]
                if not len(alive):
                    break
            distance = ((exact[alive] - query) ** 2).sum(1)
            for g, value in zip(alive, distance, strict=True):
                if value <= limit:
                    same = ids[members[starts[g]:starts[g + 1]][:k + 1]]
                    best += [(value, int(i)) for i in same[same != own][:k]]
            nearest: dict[int, float] = {}
            for value, i in sorted(best):  # an id with several vectors counts by its nearest
                nearest.setdefault(i, value)
            best = [(value, i) for i, value in nearest.items()][:k]
            limit = best[-1][0] if len(best) == k else np.inf
        for value, i in best:
            yield int(own), i, math.sqrt(value)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, index: Index | None = None) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``; ``score`` is the Euclidean distance. Ties
    go to the smaller id, a query never finds its own id, and with fewer than ``k``
    candidates all are returned. Rows without an id, unusable vectors (see ``usable``) and
    those of another dimension take no part. Repeated rows with one id count once. Lists
    of any size are split into groups of bounded size, so one common vector does no harm.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    wanted = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    clean = [df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(wanted)
             for df in (queries, vectors)]
    index = index or fit_index(clean[1])
    if index is None:
        return spark.createDataFrame([], schema)
    dimension = index.centroids.shape[1]
    clean = [df.where(F.size("embedding") == dimension) for df in clean]

    def assign(count: int):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(1)
                x = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), dimension)
                lists = index.lists(x, count) if len(x) else np.zeros((0, count), np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(lists), pa.list_(pa.int32()))],
                                                 ["vec_id", "embedding", "lists"])
        return deal

    fields = "vec_id long, embedding array<float>, lists array<int>"
    asked, there = (df.mapInArrow(assign(n), fields).withColumn("list", F.explode("lists")).drop("lists")
                    for df, n in zip(clean, (index.probes, 1), strict=True))

    def groups(df: DataFrame, most: int) -> Column:
        sizes = {r["list"]: r["n"] for r in df.groupBy("list").agg(F.count("*").alias("n")).collect()}
        return F.get(F.lit([-(-sizes.get(i, 0) // most) or 1 for i in range(len(index.centroids))]), F.col("list"))

    parts, blocks = groups(there, GROUP_VECTORS), groups(asked, GROUP_QUERIES)
    own = F.xxhash64("vec_id")

    def spread(mine: Column, other: Column, names: tuple[str, str]) -> list[Column]:
        return [F.pmod(own, mine).cast("int").alias(names[0]), F.explode(F.sequence(F.lit(0), other - 1)).alias(names[1])]

    there = there.select("*", *spread(parts, blocks, ("part", "block")))
    asked = asked.select("*", *spread(blocks, parts, ("block", "part")))

    def scan(left: pa.Table, right: pa.Table) -> pa.Table:
        def arrays(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = t.column("embedding").combine_chunks().flatten().to_numpy()
            return flat.reshape(t.num_rows, dimension), t.column("vec_id").to_numpy()

        found = list(scan_list(*arrays(left), *arrays(right), index.rotation, k)) if len(left) and len(right) else []
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    keys = ["list", "part", "block"]
    found = asked.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(scan, "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
