"""Token ids in patched frame-of-reference blocks.

A segment is one byte string that holds the ids of many documents, in this order (numbers
are little-endian):

* ``TIDB``, the number of ids and of documents (32 bits each), and the bytes of the
  document part (32 bits);
* the document part: the ids of each document, counted, as a block list;
* the ids, as a block list.

A block list holds blocks of 256 values: for all blocks their minimum (32 bits), bit width
(8), number of exceptions (16) and start byte (32), then the blocks. In a block each value
less the minimum is packed in ``width`` bits, chosen so that nine tenths of the block fit;
the others follow as exceptions, first all places (8 bits), then all values less the
minimum (32 bits). The start bytes let a reader decode any block alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.encoding import encoder
from poolscope.llm.tables import slices, stored

BLOCK = 256
#: Share of a block's values that its bit width must hold.
FITTING = 0.9
#: A segment is closed once it has so many ids; a longer document has one of its own.
SEGMENT_IDS = 1 << 19

SEGMENT_SCHEMA = "part int, ids_before long, n_ids long, doc_ids array<bigint>, segment binary"
_HEAD = np.dtype([("low", "<u4"), ("width", "u1"), ("out", "<u2"), ("start", "<u4")])


def _bit_length(x: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(x.astype(np.float64) + 1)).astype(np.int64)


def pack_blocks(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values as a block list."""
    n = -(-len(values) // BLOCK)
    if not n:
        return b""
    grid = np.full(n * BLOCK, values[-1], np.uint32)
    grid[:len(values)] = values
    grid = grid.reshape(n, BLOCK)
    head = np.zeros(n, _HEAD)
    head["low"] = grid.min(1)
    grid = grid - head["low"][:, None]
    place = int(FITTING * BLOCK)
    width = _bit_length(np.partition(grid, place, axis=1)[:, place])
    over = (grid.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    head["width"], head["out"] = width, over.sum(1)
    sizes = width * (BLOCK // 8) + head["out"].astype(np.int64) * 5
    ends = np.cumsum(sizes)
    head["start"] = ends - sizes
    body = np.zeros(int(ends[-1]), np.uint8)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        if w:
            bits = (grid[rows][:, :, None] >> np.arange(w, dtype=np.uint32)) & np.uint32(1)
            packed = np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1)
            body[(ends - sizes)[rows][:, None] + np.arange(packed.shape[1])] = packed
    block, spot = np.nonzero(over)
    if len(block):
        rank = np.arange(len(block)) - np.searchsorted(block, block)
        base = (ends - sizes + width * (BLOCK // 8))[block]
        body[base + rank] = spot
        at = base + head["out"][block] + 4 * rank
        body[at[:, None] + np.arange(4)] = grid[block, spot].astype("<u4").view(np.uint8).reshape(-1, 4)
    return head.tobytes() + body.tobytes()


def unpack_blocks(data: bytes | memoryview, count: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """Decode blocks ``first`` to ``last`` (not included) of a block list of ``count`` values."""
    n = -(-count // BLOCK)
    head = np.frombuffer(data, _HEAD, n)[first:last]
    body = np.frombuffer(data, np.uint8, offset=n * _HEAD.itemsize)
    out = np.zeros((len(head), BLOCK), np.uint32)
    width, start = head["width"].astype(np.int64), head["start"].astype(np.int64)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        if w:
            packed = body[start[rows][:, None] + np.arange(w * (BLOCK // 8))]
            bits = np.unpackbits(packed, axis=1).reshape(len(rows), BLOCK, w)
            values = np.zeros((len(rows), BLOCK), np.uint32)
            for k in range(w):
                values |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
            out[rows] = values
    outs = head["out"].astype(np.int64)
    if outs.sum():
        block = np.repeat(np.arange(len(head)), outs)
        rank = np.arange(len(block)) - np.repeat(np.cumsum(outs) - outs, outs)
        base = (start + width * (BLOCK // 8))[block]
        at = base + outs[block] + 4 * rank
        out[block, body[base + rank]] = body[at[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
    out += head["low"][:, None]
    return out.reshape(-1)[:count - first * BLOCK]


def write_segment(documents: list[np.ndarray]) -> bytes:
    """One segment with the ids of these documents."""
    sizes = np.array([len(d) for d in documents], np.uint32)
    lengths = pack_blocks(sizes)
    ids = np.concatenate(documents).astype(np.uint32) if documents else np.zeros(0, np.uint32)
    counts = np.array([len(ids), len(documents), len(lengths)], "<u4").tobytes()
    return b"TIDB" + counts + lengths + pack_blocks(ids)


def read_segment(segment: bytes) -> list[np.ndarray]:
    """The ids of each document of a segment."""
    if segment[:4] != b"TIDB":
        raise ValueError("not a token segment")
    n_ids, n_docs, n_bytes = (int(x) for x in np.frombuffer(segment, "<u4", 3, 4))
    view = memoryview(segment)[16:]
    sizes = unpack_blocks(view[:n_bytes], n_docs)
    return np.split(unpack_blocks(view[n_bytes:], n_ids), np.cumsum(sizes.astype(np.int64))[:-1]) if n_docs else []


def write_token_table(documents: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode ``text`` by a word-level tokenizer file and store segments in ascending ``doc_id`` order.

    Each document's ids are followed by ``end_id``; a null or empty text has only that.
    Rows without ``doc_id`` come first, repeated ids follow each other. Returns the stored
    table: one row for each segment, with the ids before it in its part. Parts are ranges
    of ``doc_id`` in order. Spark writes the table, so it can lie on any shared storage,
    and a task that is run again replaces its own rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part = encoder(tokenizer, spaces=False), TaskContext.get().partitionId()
        before, size, keys, held = 0, 0, [], []

        def close() -> pa.RecordBatch:
            row = [[part], [before], [size], [keys], [write_segment(held)]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)],
                                              ["part", "ids_before", "n_ids", "doc_ids", "segment"])

        for batch in slices(batches):
            for key, ids in zip(batch.column(0).to_pylist(), code.encode(batch.column(1).to_pylist()), strict=True):
                keys.append(key)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= SEGMENT_IDS:
                    yield close()
                    before, size, keys, held = before + size, 0, [], []
        if keys:
            yield close()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(encode, SEGMENT_SCHEMA), "token-segments")


def read_token_table(table: DataFrame) -> DataFrame:
    """Decode a stored table: per document its place in the whole sequence, size and CRC-32.

    Only one number for each part goes to Spark's driver, to place the parts.
    """
    sizes = {r["part"]: r["n"] for r in table.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                documents = read_segment(row["segment"])
                lengths = np.array([len(d) for d in documents], np.int64)
                start = before[row["part"]] + row["ids_before"] + np.cumsum(lengths) - lengths
                sums = [zlib.crc32(d.astype("<u4").tobytes()) for d in documents]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return table.select("part", "ids_before", "doc_ids", "segment").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
