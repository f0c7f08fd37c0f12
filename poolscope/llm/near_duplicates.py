"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Each text becomes its set of five-word shingles and a signature of it. Texts with equal
   sets are one node, named by the smallest ``doc_id``.
2. Every tree of the forest sorts all nodes by its own part of the signature. Neighbours
   in that order have the longest common prefix, so a crowded region is compared at great
   depth and a sparse one at little; ``MIN_DEPTH`` values must agree.
3. Candidates whose whole signatures agree loosely are joined into families. The limit lies
   far below that of a link, so a link is never split between two families.
4. Inside a family all full sets are compared, and links are confirmed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.components import components
from poolscope.llm.hashing import batch_words, mix, shingles
from poolscope.llm.tables import slices, stored

#: Trees, and signature values that each can sort by. A pair with similarity 0.75 agrees in
#: ``MIN_DEPTH`` values of some tree with a probability of 1 - (1 - 0.75 ** 3) ** 24 = 0.999998.
TREES, DEPTH, MIN_DEPTH = 24, 4, 3
#: Share of signature values that must agree to join a family; 0.75 lies 5.6 standard errors above.
LOOSE = 0.5
#: Sets compared at once. A larger family is compared block by block.
FAMILY_BLOCK = 2048

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64)


def signature(members: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of shingle hashes, 16 bits for each value."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(members), 1 << 14):
        part = members[at:at + (1 << 14)]
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
            lowest[k] = min(lowest[k], (part * factor + shift).min())
    return (mix(lowest) >> np.uint64(48)).astype(">u2")


def _signed(documents: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, a, b, signatures = [], [], [], []
            for words in batch_words(batch.column(1)):
                members = shingles(words)
                sizes.append(len(members))
                a.append(int(mix(members).sum().astype(np.int64)) if len(members) else None)
                b.append(int(mix(members ^ np.uint64(0x5555555555555555)).sum().astype(np.int64)) if len(members) else None)
                signatures.append(signature(members).tobytes() if len(members) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def forest_candidates(nodes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of neighbours in the trees' sorted orders, from ``node`` and ``signature``.

    Each node is paired with the one before it and with the first of its region, so there
    are at most two pairs for each node and tree, however many nodes are alike.
    """
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(n, TREES, 2 * DEPTH)
            keys = np.ascontiguousarray(values.transpose(1, 0, 2)).view(">u8").astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(TREES, dtype=np.int32), n)), pa.array(keys.reshape(-1)),
                 pa.array(np.tile(batch.column(0).to_numpy(), TREES))], ["tree", "key", "node"])

    below = 16 * (DEPTH - MIN_DEPTH)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, head = TaskContext.get().partitionId(), None, None
        for batch in batches:
            tree, key, node = (c.to_numpy() for c in batch.columns)
            if not len(node):
                continue
            region = np.stack([tree.astype(np.int64), key >> below], axis=1)
            if last is None:  # a region may begin in the part before: the first and last rows are kept
                yield _pairs([node[0]], [region[0]], part, "first")
                last, head = (region[0], node[0]), node[0]
            before = np.concatenate([[last[0]], region[:-1]])
            new = (region != before).any(1)
            begins = np.maximum.accumulate(np.where(new, np.arange(len(node)), -1))
            heads = np.where(begins < 0, head, node[begins])
            previous = np.concatenate([[last[1]], node[:-1]])
            for other in (previous, heads):
                there = ~new & (other != node)
                yield _pairs(node[there], region[there], part, "pair", other[there])
            last, head = (region[-1], node[-1]), heads[-1]
        if last is not None:
            yield _pairs([last[1]], [last[0]], part, "last")

    planted = nodes.select("node", "signature").mapInArrow(
        plant, "tree int, key long, node long")
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = planted.repartitionByRange(parts, "tree", "key", "node").sortWithinPartitions("tree", "key", "node")
    found = stored(order.mapInArrow(neighbours, "a long, b long, part int, kind string, tree long, prefix long"), "neighbours")
    # two rows for each part tell where a region goes on in the next part
    ends = sorted(found.where("kind <> 'pair'").collect(), key=lambda r: (r["part"], r["kind"] == "last"))
    across = [(x["a"], y["a"]) for x, y in zip(ends[:-1], ends[1:], strict=True)
              if x["kind"] == "last" and (x["tree"], x["prefix"]) == (y["tree"], y["prefix"]) and x["a"] != y["a"]]
    pairs = found.where("kind = 'pair'").select("a", "b")
    more = nodes.sparkSession.createDataFrame(across, "a long, b long")
    return pairs.union(more).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _pairs(a, region, part: int, kind: str, b=None) -> pa.RecordBatch:
    region = np.array(region, np.int64).reshape(len(a), 2)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(a, np.int64)), pa.array(np.array(a if b is None else b, np.int64)),
         pa.array(np.full(len(a), part, np.int32)), pa.array([kind] * len(a), pa.string()), pa.array(region[:, 0].copy()),
         pa.array(region[:, 1].copy())], ["a", "b", "part", "kind", "tree", "prefix"])


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through others.

    Two sets are linked if their intersection is at least ``percent`` percent of their union.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = counts > 1  # shingles of one set alone are in no intersection
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(1, min(4096, (1 << 23) // n))
    for at in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, [at, at + width])
        block = np.zeros((n, width), np.float32)
        block[row[lo:hi], column[lo:hi] - at] = 1
        common += block @ block.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    first = np.full(n, -1)
    for k in range(n):
        if first[k] < 0:
            reached, todo = np.zeros(n, bool), [k]
            reached[k] = True
            while len(todo):
                new = linked[todo].any(0) & ~reached
                reached |= new
                todo = np.flatnonzero(new)
            first[reached] = k
    return first


def confirmed_links(documents: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all linked members of each family, from ``node`` and ``family``.

    Members are dealt to blocks of bounded size, and every two blocks are compared once, so
    no task holds a whole large family. A task returns one link for each member at most.
    """
    sizes = families.groupBy("family").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / FAMILY_BLOCK).cast("int")
    dealt = (families.join(sizes, "family").withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .select("node", "family", "block", "blocks"))
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(dealt.hint("merge"), "node")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            members = [shingles(w).view(np.int64) for w in batch_words(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "family", "block", "blocks")), pa.array(members, pa.list_(pa.int64()))],
                ["node", "family", "block", "blocks", "members"])

    hashed = texts.select("node", "family", "block", "blocks", "text").mapInArrow(
        sets, "node long, family long, block int, blocks int, members array<bigint>")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = hashed.withColumn("other", other).where("blocks = 1 or block <> other")
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        members = [np.asarray(m.values, np.int64) if m.is_valid else np.zeros(0, np.int64) for m in table.column("members")]
        filled = np.array([k for k, m in enumerate(members) if len(m)], np.int64)
        if len(filled) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        first = linked_sets([members[k].view(np.uint64) for k in filled], percent)
        a, b = nodes[filled], nodes[filled[first]]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return met.select("family", "low", "high", "node", "members").groupBy("family", "low", "high").applyInArrow(
        compare, "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked if they share at least ``percent`` percent of the union of their
    five-word shingles (75 or more); ``component_id`` is the smallest ``doc_id`` reachable,
    and the document that has it is kept. Texts without words are linked with nothing.
    Rows that share a ``doc_id`` are one document. Rows without one are kept, with a null
    component.
    """
    if percent < 75:
        raise ValueError("the forest is built for similarities of 75 percent or more")
    signed = stored(_signed(documents), "signatures")
    nodes = stored(signed.where("doc_id is not null and n_shingles > 0").groupBy("set_a", "set_b")
                   .agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature")), "nodes")
    pairs = stored(forest_candidates(nodes), "candidates")
    signatures = nodes.select("node", "signature")

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, len(_FACTORS))
                    for c in ("x", "y"))
            near = pa.array((x == y).mean(1) >= LOOSE)
            yield batch.select(["a", "b"]).filter(near)

    loose = (pairs.join(signatures.select(F.col("node").alias("a"), F.col("signature").alias("x")), "a")
             .join(signatures.select(F.col("node").alias("b"), F.col("signature").alias("y")), "b")
             .select("a", "b", "x", "y").mapInArrow(agreeing, "a long, b long"))
    joined = components(loose)
    families = joined.select("node", F.col("root").alias("family"))
    families = stored(families.union(families.select(F.col("family").alias("node"), "family").distinct()), "families")
    roots = components(confirmed_links(documents, families, percent))
    # rows of one id are one document, so an id's nodes and copies share the smallest root
    named = nodes.select("set_a", "set_b", "node").join(roots, "node", "left").select(
        "set_a", "set_b", F.coalesce("root", "node").alias("root"))
    return (signed.drop("signature").join(stored(named, "roots"), ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
