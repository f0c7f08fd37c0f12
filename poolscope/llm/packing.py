"""Packing of documents into training sequences by patterns of lengths.

A pattern is a few piece lengths that fill a sequence. Non-negative least squares finds how
often to repeat each pattern so that together they use the corpus's histogram of lengths;
the counts are rounded down, and what is left over is packed greedily, longest first. All
of this works on the histogram, which has one entry for each length at most. Each piece
then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from poolscope.llm.encoding import encoder
from poolscope.llm.tables import slices, stored


class Pattern(NamedTuple):
    """Lengths that share a sequence, longest first, and the number of such sequences."""

    lengths: tuple[int, ...]
    repeats: int


def candidate_patterns(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Patterns of one to four lengths of the histogram that fill a sequence exactly, or nearly.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the last entry is a full sequence.
    """
    size = len(counts) - 1
    there = np.flatnonzero(counts)
    common = there[np.argsort(-counts[there], kind="stable")][:24]

    def closest(room: int) -> int:
        """The longest length that fits in ``room``, or 0."""
        k = int(np.searchsorted(there, room, "right"))
        return int(there[k - 1]) if k else 0

    found = set()
    for a in map(int, there):
        found.add(tuple(x for x in (a, closest(size - a)) if x))
        for b in map(int, common):
            if a + b <= size:
                c = closest(size - a - b)
                found.add(tuple(sorted((x for x in (a, b, c) if x), reverse=True)))
                if c and size - a - b - c:
                    found.add(tuple(sorted((x for x in (a, b, c, closest(size - a - b - c)) if x), reverse=True)))
    return sorted(p for p in found if sum(p) >= 0.995 * size)


def fit_repeats(counts: np.ndarray, patterns: list[tuple[int, ...]], steps: int = 400) -> np.ndarray:
    """Repeat counts x >= 0 that minimise |A x - counts|², where A counts lengths in patterns.

    Multiplicative steps keep x positive and never increase the error.
    """
    row = np.array([n for p in patterns for n in p])
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    target = np.bincount(column, counts[row], len(patterns))
    x = np.full(len(patterns), counts.sum() / max(len(row), 1))
    for _ in range(steps):
        used = np.bincount(row, x[column], len(counts))
        x *= target / np.maximum(np.bincount(column, used[row], len(patterns)), 1e-12)
    return x


def plan_patterns(histogram: dict[int, int], size: int) -> list[Pattern]:
    """Patterns that together use every piece of the histogram exactly once."""
    left = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = []

    def take(lengths: tuple[int, ...], most: int) -> None:
        kinds, times = np.unique(lengths, return_counts=True)
        repeats = min(most, int((left[kinds] // times).min()))
        if repeats > 0:
            left[kinds] -= repeats * times
            plan.append(Pattern(lengths, repeats))

    take((size,), int(left[size]))
    patterns = candidate_patterns(left)
    if patterns:
        repeats = fit_repeats(left.astype(float), patterns)
        for k in np.argsort(-repeats, kind="stable"):
            take(patterns[k], int(repeats[k]))
    while left.any():
        # the longest piece, then always the longest that fits; repeated while its lengths last
        lengths, room, free = [], size, left.copy()
        while True:
            there = np.flatnonzero(free[:room + 1])
            if not len(there):
                break
            n = int(there[-1])
            # one piece may leave a gap that two others fill exactly
            if lengths and n < room:
                pairs = there[(there <= room) & (room - there >= there)]
                exact = pairs[(free[room - pairs] > 0) & ((2 * pairs != room) | (free[pairs] > 1))]
                if len(exact):
                    a = int(exact[-1])
                    lengths += [room - a, a]
                    break
            lengths.append(n)
            free[n] -= 1
            room -= n
        take(tuple(lengths), int(left.max()))
    return plan


class Places:
    """Where the r-th piece of each length goes."""

    def __init__(self, plan: list[Pattern], size: int) -> None:
        slots: dict[int, list[tuple[int, int, int]]] = {}
        first = 0
        for lengths, repeats in plan:
            offset = 0
            for n in lengths:
                slots.setdefault(n, []).append((repeats, first, offset))
                offset += n
            first += repeats
        self.sequences = first
        # one sorted key for all lengths: ranks stay far below the step between lengths
        order = sorted(slots)
        self.starts = np.zeros(size + 2, np.int64)
        ranks, firsts, offsets = [], [], []
        for n in order:
            self.starts[n] = len(ranks)
            rank = 0
            for repeats, sequence, offset in slots[n]:
                ranks.append(rank)
                firsts.append(sequence)
                offsets.append(offset)
                rank += repeats
        self.lengths = np.repeat(np.array(order, np.int64), [len(slots[n]) for n in order])
        self.ranks, self.firsts, self.offsets = (np.array(x, np.int64) for x in (ranks, firsts, offsets))
        self.keys = (self.lengths << 48) + self.ranks

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, by length and rank."""
        k = np.searchsorted(self.keys, (lengths << 48) + ranks, "right") - 1
        return self.firsts[k] + ranks - self.ranks[k], self.offsets[k]


def token_pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """Encode ``text`` by a byte-level tokenizer file and cut documents longer than ``size``.

    The first piece of a cut document may be shorter, the others are full. Each piece has
    its ``start`` in the document, ``length``, CRC-32, and its rank among the pieces of
    that length in its task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part = encoder(tokenizer, spaces=True), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in slices(batches):
            keys, pieces, starts, lengths, sums, ranks = [], [], [], [], [], []
            for key, ids in zip(batch.column(0).to_pylist(), code.encode(batch.column(1).to_pylist()), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                head = len(ids) % size or size
                for piece, end in enumerate(range(head, len(ids) + 1, size)):
                    start = max(end - size, 0) if piece else 0
                    keys.append(key)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
                    ranks.append(seen[end - start])
                    seen[end - start] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()), pa.array(ranks, pa.int64()),
                 pa.array([part] * len(keys), pa.int32())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "part"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, rank long, part int")


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Place every document's pieces in sequences of at most ``size`` tokens, as few as the plan finds.

    Null and empty texts hold the end id alone. Rows are packed one by one, so repeated
    rows and null ids all get places. Returns one row for each piece; ``offset`` is its
    place in the sequence, gapless from 0.
    """
    pieces = stored(token_pieces(documents, tokenizer, size), "token-pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    by_part = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(by_part), F.lit(0))), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_patterns(histogram, size), size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, rank = batch.columns
            sequence, offset = places.find(batch.column("length").to_numpy(), rank.to_numpy())
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(counts.select("part", "length", "before"), ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
