"""Ranked lexical search: the best documents for each query text, by summed term impacts.

1. Each document becomes the counts of its terms that some query asks for, and its length.
   Corpus statistics are sums over all documents.
2. Documents are searched in blocks. In a block every term has a list of documents by
   falling impact, and a query is answered by the Best Position Algorithm: its lists are
   read downwards together; each document met is looked up in all lists at once, which
   gives its whole score and its place in every list. The best position of a list is the end
   of the unbroken run of places seen so far. A document not met yet can score no more than
   the impacts at the best positions together, so reading stops once that sum lies strictly
   below the k-th best score. (Documents of equal score may still follow before that.)
3. The blocks' winners are ranked: a few rows for each query and task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.llm.hashing import batch_words
from poolscope.llm.tables import slices, stored

#: Distinct query terms that workers hold at once; more queries are searched in several passes.
PASS_TERMS = 2_000_000
#: Impacts in a block of documents.
BLOCK = 2_000_000

# letters and digits of ASCII and all bytes of other characters form terms; the rest separates them
_TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's terms, in order, with A-Z in lower case."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    data = _TERM_BYTES[np.frombuffer(values.buffers()[2] or b"", np.uint8)]
    clean = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(values), [None, values.buffers()[1], pa.py_buffer(data)], 0, values.offset)
    return batch_words(clean)


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and ``term`` (a hash), once each; rows of one id are one query."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(t).view(np.int64) for t in _terms(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(t) for t in found]))),
                 pa.array(np.concatenate(found))], ["item_id", "term"])

    return queries.select(F.col("item_id").cast("long"), "text").mapInArrow(split, "item_id long, term long").distinct()


def _count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all terms), and the ``terms`` of the vocabulary (as places in it) with their ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, terms, counts = [], [], []
            for found in _terms(batch.column(1)):
                place = np.searchsorted(vocabulary, found)
                place = place[vocabulary[np.minimum(place, len(vocabulary) - 1)] == found]
                known, times = np.unique(place, return_counts=True)
                sizes.append(len(found))
                terms.append(known.astype(np.int32))
                counts.append(times)
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(terms)),
                 pa.ListArray.from_arrays(ends, np.concatenate(counts).astype(np.int64))], ["doc_id", "n", "terms", "counts"])

    return documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<long>")


class ImpactLists:
    """One block of documents: for every term the documents by falling impact, and each document's places there."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids, self.terms, self.impacts = ids, terms, impacts
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((-impacts, terms))
        self.listed, self.falling = owner[order], impacts[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.begin = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def _look_up(self, documents: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole scores of some documents, and their places in the lists of the wanted terms."""
        sizes = self.first[documents + 1] - self.first[documents]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(self.first[documents] - ends + sizes, sizes)
        counted = wanted[self.terms[entries]]
        sums = np.concatenate([[0], np.cumsum(np.where(counted, self.impacts[entries], 0))])
        return sums[ends] - sums[ends - sizes], self.place[entries[counted]]

    def search(self, query: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and ids for the terms of ``query``, among this block and those found before."""
        query = query[self.begin[query] < self.begin[query + 1]]
        position, end = self.begin[query], self.begin[query + 1]
        read, step = position.copy(), 16
        wanted = np.zeros(len(self.begin) - 1, bool)
        wanted[query] = True
        seen, met = np.zeros(len(self.listed), bool), np.zeros(len(self.ids), bool)
        while True:
            open_lists = position < end
            limit = int(self.falling[position[open_lists]].sum())
            # a score of 0 is no match, so nothing is left once no unseen document can have more
            if limit == 0 or (len(best[0]) == k and limit < best[0][-1]):
                return best
            stop = np.minimum(read + step, end)
            found = np.unique(np.concatenate([self.listed[a:b] for a, b in zip(read, stop, strict=True)]))
            found = found[~met[found]]
            if len(found):
                met[found] = True
                scores, places = self._look_up(found, wanted)
                seen[places] = True
                scores, ids = np.concatenate([best[0], scores]), np.concatenate([best[1], self.ids[found]])
                order = np.lexsort((ids, -scores))[:k]
                order = order[scores[order] > 0]
                best = scores[order], ids[order]
            for i in np.flatnonzero(open_lists):
                run = seen[position[i]:end[i]]
                gap = int(run.argmin())
                position[i] = end[i] if run[gap] else position[i] + gap
            read, step = np.maximum(stop, position), 2 * step


def _search_pass(documents: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The candidates of every task for the queries of one pass."""
    spark = documents.sparkSession
    pairs = np.array([tuple(r) for r in wanted.where("term IS NOT NULL").collect()], np.int64).reshape(-1, 2)
    vocabulary, place = np.unique(pairs[:, 1].view(np.uint64), return_inverse=True)
    if not len(vocabulary):
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    order = np.argsort(pairs[:, 0], kind="stable")
    items, begin = np.unique(pairs[order, 0], return_index=True)
    queries = np.split(place[order], begin[1:])
    counted = stored(_count_terms(documents, vocabulary), "term-counts")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        held[row["t"]] = row["count"]
    n_documents, length = total["n"], total["length"]
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        block: list[pa.RecordBatch] = []

        def search() -> None:
            rows = pa.Table.from_batches(block).combine_chunks()
            ids, n = (rows.column(c).to_numpy() for c in ("doc_id", "n"))
            terms, counts = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
            sizes = rows.column("terms").combine_chunks().value_lengths().to_numpy().astype(np.int64)
            m = np.repeat(10 + (90 * n * n_documents) // length, sizes)
            impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * m))
            lists = ImpactLists(ids, sizes, terms, impacts, len(vocabulary))
            for i, query in enumerate(queries):
                best[i] = lists.search(query, k, best[i])
            block.clear()

        held_now = 0
        for batch in batches:
            for part in slices([batch], 2000):
                block.append(part)
                held_now += len(part.column("terms").flatten())
                if held_now >= BLOCK:
                    search()
                    held_now = 0
        if block:
            search()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(items, [len(b[0]) for b in best])), pa.array(np.concatenate([b[1] for b in best])),
             pa.array(np.concatenate([b[0] for b in best]))], ["item_id", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each query.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in
    lower case. With N documents that have terms, L terms in all of them, and df documents that
    hold a term, its weight w is ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms
    that holds it tf times gains ``w * (10**9 tf div (1000 tf + 8m))``, where
    ``m = 10 + 90 n N div L``. Only scores above 0 count; equal ones go by ascending ``doc_id``.

    Rows of ``queries`` with one ``item_id`` are one query. Rows of either table without an id
    are left out, and repeated ids of documents are documents of their own. Null texts hold
    no terms, and a query without terms or matches has no rows.
    """
    wanted = stored(_query_terms(queries.where("item_id IS NOT NULL")), "query-terms")
    passes = -(-wanted.count() // PASS_TERMS) or 1
    found = None
    for at in range(passes):
        part = _search_pass(documents, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == at), k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
