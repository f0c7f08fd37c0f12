"""The trie of conversation prefixes, for prompt caching and for finding shared openings.

A node is a distinct sequence of first turns. Conversations are sorted by the digests of
their turns, so that the members of a node lie side by side, and dealt to shards by range.

* Splitters are the paths at which one shard ends and the next begins. A node that is a
  prefix of a splitter may have members in several shards; these nodes are the *skeleton*.
  The trie of splitter paths is broadcast as two numbers for each shard, the depths that its
  first path shares with the shard before and with its own last path: the shard holds the
  paths themselves.
* Each shard finishes all other nodes alone, in one pass over its sorted rows.
* For skeleton nodes the shards return partial sums, which are reduced. There are at most
  as many as shards times the depth of the turns that splitters share.

The sort ends with the conversation's id, so a conversation that a third of all users
repeat word for word is spread over many shards like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from poolscope.llm.tables import slices, stored
from poolscope.session import checkpoint_root

#: Bytes of a turn's digest.
TURN = 16
_WORD = r"[^\x20\x09-\x0D]+"
_ROW = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("parent_conv_id", pa.int64()),
    # of a skeleton node's part in a shard, or of the skeleton node above a finished one
    ("start", pa.int32()), ("parent_start", pa.int32()), ("words", pa.int64()), ("shard", pa.int32()), ("ends", pa.binary())])
_ROW_TYPE = from_arrow_schema(_ROW)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (the turns' digests, joined) and ``words`` of each turn.

    Turns are ordered by ``turn``, null first, then by digest; a null role or text is empty.
    ``conversations`` may name ids that exist even without turns. Rows without an id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN)
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("t"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(ids.distinct(), allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return (int(differ.argmax()) if differ.any() else n) // TURN


def _splitters(shards: DataFrame) -> list[tuple[int, int, int]]:
    """For each shard with rows, in order: its number, and the turns that its first path shares
    with the last one of the shard before and with its own last one."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch.slice(0, 1), batch.slice(batch.num_rows - 1)
        if last is not None:
            yield pa.RecordBatch.from_arrays([*first.columns, last.column(1)], ["shard", "first", "last"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, first, last = (batch.column(c).to_pylist() for c in (1, 2, 3))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([shared_turns(x or b"", y) for x, y in zip(other, first, strict=True)], pa.int32())
                                    for other in (before, last))], ["shard", "shared", "kept"])

    ends = shards.select("shard", "path").mapInArrow(edges, "shard int, first binary, last binary")
    met = ends.select("shard", F.lag("last").over(Window.orderBy("shard")).alias("before"), "first", "last")
    return sorted(map(tuple, met.mapInArrow(compare, "shard int, shared int, kept int").collect()))


def skeleton_starts(splitters: list[tuple[int, int, int]]) -> dict[int, list[int]]:
    """For each shard, where the skeleton nodes on its first path begin: the shard, by depth.

    A skeleton node is named by that shard and its depth. The root is always one.
    """
    starts: dict[int, list[int]] = {}
    came, before, open_still = [], None, 0
    for shard, shared, kept in splitters:
        if before is None:
            came = [shard]
        else:
            came = [came[d] if d < len(came) and d <= open_still else before for d in range(shared + 1)]
        starts[shard], before, open_still = came, shard, kept
    return starts


class _Node:
    """An open node: the sums of its finished children, and the ids of conversations that end in it.

    ``start`` is set for nodes known to be in the skeleton. Other nodes keep their children's
    rows until their own lowest member is known.
    """

    __slots__ = ("words", "start", "lowest", "members", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, words: int, start: int | None = None):
        self.words, self.start, self.lowest = words, start, None
        self.members = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []
        self.waiting: list[tuple] = []

    def count(self, lowest: int, members: int) -> None:
        self.lowest = lowest if self.lowest is None else min(self.lowest, lowest)
        self.members += members


def _close(stack: list[_Node], shard: int, out: list[tuple]) -> None:
    """Take the deepest node off the stack: finish it, or report this shard's part of it."""
    node, depth = stack.pop(), len(stack)
    parent = stack[-1] if stack else None
    ends = ",".join(map(str, node.ends)).encode()
    if parent:
        parent.count(node.lowest, node.members)
    if node.start is not None:
        out.append((node.lowest, depth, node.members, node.children, node.leaves, node.saved, None, None,
                    node.start, parent and parent.start, node.words, shard, ends))
        return
    out.extend((*row, node.lowest, *[None] * 5) for row in node.waiting)
    leaves, saved = node.leaves or 1, node.saved + (node.members - 1) * node.words
    row = (node.lowest, depth, node.members, node.children, leaves, saved, hashlib.sha256(ends).hexdigest())
    parent.children += 1
    parent.leaves += leaves
    parent.saved += saved
    if parent.start is None:
        parent.waiting.append(row)
    else:
        out.append((*row, None, None, parent.start, None, None, None))


def _walk(splitters: list[tuple[int, int, int]]) -> Callable:
    """The pass over a sorted shard that finishes its own nodes and sums up its part of the skeleton."""
    starts = skeleton_starts(splitters)
    goes_on = {a[0]: b[1] for a, b in zip(splitters[:-1], splitters[1:], strict=True)}

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROW, strict=True)], schema=_ROW)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Node] = []
        before, shard, out = b"", None, []
        for batch in slices(batches, 5000):
            for shard, conv, path, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if stack:
                    common = shared_turns(before, path)
                    while len(stack) > common + 1:
                        _close(stack, shard, out)
                else:
                    stack = [_Node(w, start) for w, start in zip([0, *words], starts[shard], strict=False)]
                stack += [_Node(w) for w in words[len(stack) - 1:]]
                stack[-1].ends.append(conv)
                stack[-1].count(conv, 1)
                before = path
            if out:
                yield table(out)
                out = []
        for node in stack[:goes_on.get(shard, 0) + 1]:
            if node.start is None:  # it goes on in the next shard
                node.start = shard
                out.extend((*row, None, None, shard, None, None, None) for row in node.waiting)
        while stack:
            _close(stack, shard, out)
        if out:
            yield table(out)

    return walk


def _end_hashes(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end in each skeleton node, read shard by shard."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
                (*name, state.hexdigest()), (pa.int32(), pa.int64(), pa.string()), strict=True)], ["start", "depth", "ends_sha256"])

        for batch in slices(batches, 100):
            for start, depth, ends in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                if (start, depth) == name:
                    state.update(b",")
                elif name:
                    yield finished()
                if (start, depth) != name:
                    name, state = (start, depth), hashlib.sha256()
                state.update(ends)
        if name:
            yield finished()

    dealt = parts.where("length(ends) > 0").select("start", "depth", "ends", "shard").repartition("start", "depth")
    return dealt.sortWithinPartitions("start", "depth", "shard").mapInArrow(digest, "start int, depth long, ends_sha256 string")


def _skeleton(parts: DataFrame) -> DataFrame:
    """The finished skeleton nodes: parts of each node are reduced, then summed up towards the root."""
    reduced = parts.groupBy("start", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("words").alias("words"), F.max("parent_start").alias("parent_start"))
    nodes = {(r["start"], r["depth"]): r.asDict() for r in reduced.join(_end_hashes(parts), ["start", "depth"], "left").collect()}
    for (_, depth), node in sorted(nodes.items(), key=lambda item: -item[0][1]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["ends_sha256"] = node["ends_sha256"] or hashlib.sha256().hexdigest()
        node["parent_conv_id"] = None
        if depth:
            parent = nodes[node["parent_start"], depth - 1]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    columns = [*_ROW.names[:8], "start"]
    return parts.sparkSession.createDataFrame([tuple(n[c] for c in columns) for n in nodes.values()], _ROW_TYPE[:9])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (``role``, ``text``), the empty one included.

    ``conv_id`` is the smallest member: a conversation that starts with the sequence.
    ``depth`` is the number of turns, ``n_convs`` that of the members, ``n_children`` that of the
    sequences one turn longer. Over the node and all below it, ``n_leaves`` counts those without
    children, and ``saved_tokens`` sums the words of last turns that a cache of prefixes would
    not read again. ``ends_sha256`` is the SHA-256 of the ids of members without further turns,
    ascending and joined by commas.

    Turns are ordered as in :func:`conversation_paths`. Repeated rows are repeated turns. An empty
    table gives no rows.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (paths.repartitionByRange(count, "path", "conv_id").sortWithinPartitions("path", "conv_id")
              .select(F.spark_partition_id().alias("shard"), "conv_id", "path", "words").checkpoint())
    found = stored(shards.mapInArrow(_walk(_splitters(shards)), _ROW_TYPE), "trie-nodes")
    skeleton = _skeleton(found.where("shard IS NOT NULL"))
    # at most one row for each shard and turn that splitters share
    above = F.broadcast(skeleton.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")))
    own = found.where("shard IS NULL").join(above, ["parent_start", "depth"], "left")
    own = own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return own.select(*columns).unionByName(skeleton.select(*columns))
