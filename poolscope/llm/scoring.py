"""Scores of whole texts by an attention model trained on the corpus, beside a word-count baseline.

Words are lower-cased (A-Z) and spelled in subword ids of a public vocabulary's first ranks.
The model is trained in rounds on every window of all training texts: each part of them
trains it, and the weights are averaged. Word counts cover all training texts. They give
the baseline, and half the weight of a word's probability in the score.

Both halves are probabilities of the next word, so the score is one of the whole text. The
ids of "the" also begin "there", so a word's probability includes that it ends: that the
next id begins a word or ends the text. Given that, the next word is drawn from those ids
alone. Ids that begin a word have groups of their own in the model, so that their share is
a sum over groups.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.llm.attention import GROUP, WINDOW, Weights, keep_memory, log_probabilities, new_weights, train, windows
from poolscope.llm.encoding import WordCache
from poolscope.llm.hashing import batch_words
from poolscope.llm.tables import brief_shuffles, slices, stored, stored_meanwhile

#: Ranks of the vocabulary in use: the single bytes and the first merges.
RANKS = 2047
#: The id that ends a text; ids that begin a word follow it, from the next group on all others.
END = 0
#: Number of ids, with those that fill up the groups of the first kind.
IDS = RANKS + 1 + GROUP
#: Rounds of training, and in each round the steps of a part (at least) and the windows of a step.
ROUNDS, STEPS, BATCH = 4, 200, 32
#: Windows that are mixed before they are packed in batches.
MIXED = ROUNDS * STEPS * BATCH
#: A word this frequent is common: at most this many words can be, so their counts fit in each worker.
COMMON = 1_000_000
_SPELLERS: dict[str, tuple[WordCache, int]] = {}


def speller(path: str) -> tuple[WordCache, int]:
    """This worker's cache of words in subword ids, from a file of ranks, and how many groups begin words."""
    if path not in _SPELLERS:
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        code = tiktoken.Encoding("first ranks", pat_str=r"(?s).+", special_tokens={},
                                 mergeable_ranks={t: r for t, r in ranks.items() if r < RANKS})
        begins = [r for t, r in ranks.items() if r < RANKS and t.startswith(b" ")]
        groups = -(-(len(begins) + 1) // GROUP)
        place = {r: k for k, r in enumerate(begins, END + 1)}
        place |= {r: k for k, r in enumerate((r for r in range(RANKS) if r not in place), groups * GROUP)}

        def spell(word: bytes) -> bytes:
            return array("I", [place[r] for r in code.encode_ordinary(" " + word.decode())]).tobytes()

        _SPELLERS[path] = WordCache(spell), groups
    return _SPELLERS[path]


#: Characters of text whose ids are looked up at once.
HELD = 1 << 20


def streams(texts: pa.Array, path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of each text, with the end id last, and how many ids each of its tokens has."""
    spell = speller(path)[0]
    held: list[list[bytes]] = []

    def flush() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, sizes = spell.lookup([w for words in held for w in words])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = 0
        for words in held:
            last = at + len(words)
            yield np.append(ids[ends[at]:ends[last]], np.uint32(END)), np.append(sizes[at:last], 1)
            at = last

    size = 0
    for text in texts.to_pylist():
        held.append((text or "").encode().lower().split())
        size += len(text or "")
        if size > HELD:
            yield from flush()
            held, size = [], 0
    yield from flush()


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and its count ``n`` over all texts; hash 0 is the end of a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = np.concatenate([*batch_words(batch.column(0)), np.zeros(batch.num_rows, np.uint64)])
            word, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def training_windows(documents: DataFrame, ranks: str) -> DataFrame:
    """All windows of all texts, mixed and packed in batches of ``BATCH``; ``batch`` numbers them.

    A window is stored as its ids and the two before its first target, with a bit for each
    target that counts. The ids are compressed here, since they are kept on disk and then
    shuffled, and the usual codecs of both hardly shorten them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        random = np.random.default_rng(part)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number
            ids, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            order = random.permutation(len(ids))
            groups = [order[at:at + BATCH] for at in range(0, len(order), BATCH)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part << 33 | number + k for k in range(len(groups))], pa.int64()),
                 pa.array([pa.compress(ids[g].tobytes(), "zstd", asbytes=True) for g in groups], pa.binary()),
                 pa.array([counts[g].tobytes() for g in groups], pa.binary())], ["batch", "ids", "counts"])
            number += len(groups)

        for batch in slices(batches):
            for stream, _ in streams(batch.column(0), ranks):
                _, before, targets, counts = windows(stream, END)
                held.append((np.hstack([before, targets[:, -2:]]).astype(np.int16), np.packbits(counts, axis=1)))
                size += len(counts)
                if size >= MIXED:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return documents.select("text").mapInArrow(cut, "batch long, ids binary, counts binary")


def unpacked(ids: bytes, counts: bytes) -> tuple[np.ndarray, ...]:
    """A stored batch in the form that ``windows`` returns."""
    counted = np.unpackbits(np.frombuffer(counts, np.uint8)).reshape(-1, WINDOW).astype(bool)
    size = len(counted) * (WINDOW + 2) * np.dtype(np.int16).itemsize
    x = np.frombuffer(pa.decompress(ids, size, "zstd"), np.int16).reshape(-1, WINDOW + 2).astype(np.int64)
    return x[:, 1:-1], x[:, :-2], x[:, 2:], counted


def fit_attention(documents: DataFrame, ranks: str) -> Weights:
    """Train the model on every window of ``documents``, in rounds.

    Batches are dealt evenly to rounds and parts. In a round, each part starts from the last
    round's mean and takes one step for each of its batches. The number of parts follows
    the number of batches, so a part's work stays the same however large the corpus is.
    Only a corpus too small for ``ROUNDS * STEPS`` steps is gone over again. Spark does
    the averaging, and one model comes back. A task trains many parts and adds up their
    weights, so what is shuffled for the mean grows with the cluster, not with the corpus.
    The windows and what a round shuffles are removed from disk once they are used.
    """
    with brief_shuffles(documents.sparkSession), stored_meanwhile(training_windows(documents, ranks), "training-windows") as batches:
        return _fit(batches)


def _fit(batches: DataFrame) -> Weights:
    """The model trained on stored batches of windows."""
    weights = new_weights(IDS)
    names = list(weights)
    count = batches.count()
    few, parts = count < ROUNDS * STEPS, max(1, count // (ROUNDS * STEPS))
    place = F.pmod(F.xxhash64("batch"), F.lit(ROUNDS * parts))
    tasks = min(parts, 3 * batches.sparkSession.sparkContext.defaultParallelism)

    def learner(start: Weights, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def learn(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = {name: np.zeros(start[name].shape) for name in names}, 0
            rows = (row for table in tables for row in zip(table["part"].to_pylist(), table["ids"], table["counts"], strict=True))
            for _, part in groupby(rows, lambda row: row[0]):
                if few:
                    again = list(part)
                    part = (again[step % len(again)] for step in range(turn * STEPS, (turn + 1) * STEPS))
                learned = train(start, (unpacked(ids.as_buffer(), counts.as_buffer()) for _, ids, counts in part), 0.01 * 0.5 ** turn)
                for name in names:
                    total[name] += learned[name]
                n += 1
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(names)), pa.int32()), pa.array([total[name].tobytes() for name in names]),
                                                  pa.array([n] * len(names))], ["name", "weights", "n"])
        return learn

    def mean(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0
        for table in tables:
            name = table.column("name")[:1]
            for row in table.column("weights"):
                total = total + np.frombuffer(row.as_buffer())
            n += sum(table.column("n").to_pylist())
        yield pa.RecordBatch.from_arrays([name, pa.array([(total / n).astype(np.float32).tobytes()])], ["name", "weights"])

    for turn in range(ROUNDS):
        own = batches if few else batches.where(place % ROUNDS == turn)
        part = F.lit(0) if few else F.floor(place / ROUNDS)
        rows = (own.withColumn("part", part.cast("int")).repartitionById(tasks, F.col("part") % tasks)
                .sortWithinPartitions("part", "batch").mapInArrow(learner(weights, turn), "name int, weights binary, n long")
                .groupBy("name").applyInArrow(mean, "name int, weights binary").collect())
        weights = weights | {names[r["name"]]: np.frombuffer(r["weights"], np.float32).reshape(weights[names[r["name"]]].shape)
                             for r in rows}
    return weights


def _spelled(texts: pa.Array, ranks: str, weights: Weights) -> np.ndarray:
    """The model's natural log probability of every token of all texts, in order.

    That of a word is the chance of its first id among those that begin words, of its further
    ids, and of a new word or the end after them.
    """
    keep_memory()
    out, held, size, groups = [], [], 0, speller(ranks)[1]

    def flush() -> None:
        ids, before, targets, counted = (np.concatenate(x) for x in zip(*(h[1] for h in held), strict=True))
        some = [slice(at, at + 64) for at in range(0, len(ids), 64)]
        parts = [[x[counted[k]] for x in log_probabilities(weights, ids[k], before[k], targets[k], groups, counted[k])] for k in some]
        own, begins = (np.concatenate(x).astype(np.float64) for x in zip(*parts, strict=True))
        sizes = np.concatenate([h[0] for h in held])
        first = np.cumsum(sizes) - sizes
        begins = begins[first]
        ended = np.append(begins[1:], 0)
        ended[np.cumsum([len(h[0]) for h in held]) - 1] = 0  # nothing follows the end of a text
        out.append(np.add.reduceat(own, first) - begins + ended)

    for stream, sizes in streams(texts, ranks):
        held.append((sizes, windows(stream, END)))
        size += len(stream)
        if size > 1 << 16:
            flush()
            held, size = [], 0
    if held:
        flush()
    return np.concatenate(out)


def score_texts(documents: DataFrame, training: Column, ranks: str) -> DataFrame:
    """Score every row's whole text, after learning from the rows where ``training`` holds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens
    are the words and one end. ``base_score`` sums log10 of the add-one word probabilities,
    ``score`` is the model's log10 probability of the text. A null text is empty and has
    the end alone; a null ``training`` holds the row out. Repeated rows are scored alike.

    Common words are counted in each worker; only the rarer ones, few in each text, are
    joined with the counts, so no key of that join holds many rows. They bring along the
    model's probabilities, so that both scores treat all known words alike.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.where("training")
    with brief_shuffles(documents.sparkSession):
        counts = stored(count_words(learned), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    size, floor = total["n"], total["n"] + total["v"] + 1
    common = counts.where(F.col("n") * COMMON >= size).orderBy("word").toPandas()
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64),
                                           fit_attention(learned, ranks)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, times, weights = shared.value
        part, number = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            texts, rows = batch.column(1), batch.num_rows
            tokens = [np.append(own, np.uint64(0)).view(np.int64) for own in batch_words(texts)]
            n_tokens = np.array([len(own) for own in tokens])
            token, text = np.concatenate(tokens), np.repeat(np.arange(rows), n_tokens)
            spelled = _spelled(texts, ranks, weights)
            place = np.minimum(np.searchsorted(words, token), max(len(words) - 1, 0))
            found = words[place] == token if len(words) else np.zeros(len(token), bool)
            usual = np.log((times[place[found]] + 1) / floor)
            known, base, both = (np.bincount(text[found], x, rows) for x in (
                None, usual, np.logaddexp(spelled[found], usual) - np.log(2)))
            # the other tokens, by text and word: each word once, with what every place of it has
            text, token, spelled = text[~found], token[~found], spelled[~found]
            order = np.lexsort((token, text))
            text, token, spelled = text[order], token[order], spelled[order]
            first = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | (np.diff(token, prepend=0) != 0))
            each = pa.ListArray.from_arrays(pa.array(np.append(first, len(token)), pa.int32()), pa.array(spelled))
            bounds = pa.array(np.searchsorted(text[first], np.arange(rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(part << 33 | number + np.arange(rows)), batch.column(0), batch.column(2), pa.array(n_tokens),
                 pa.array(known), pa.array(base / np.log(10)), pa.array(both / np.log(10)),
                 pa.ListArray.from_arrays(bounds, pa.array(token[first])), pa.ListArray.from_arrays(bounds, each)],
                ["row", "doc_id", "training", "n_tokens", "known", "base", "score", "rare", "spelled"])
            number += rows

    scored = stored(rows.select("doc_id", "text", "training").mapInArrow(
        score, "row long, doc_id long, training boolean, n_tokens long, known long, base double, score double, "
               "rare array<bigint>, spelled array<array<double>>"), "scores")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("r")).select(
        "row", F.col("r.rare").alias("word"), F.col("r.spelled").alias("spelled"))
    times, usual = F.size("spelled"), F.log((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(floor)))

    def both(x: Column) -> Column:
        """Log of the mean of both probabilities; a word never seen in training has the spelled one alone."""
        more = F.greatest(x, usual) + F.log1p(F.exp(-F.abs(x - usual)))
        return F.when(F.col("n") > 0, more).otherwise(x) - math.log(2)

    part = (rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("more"),
        F.sum(times * usual / math.log(10)).alias("rest"),
        F.sum(F.aggregate("spelled", F.lit(0.0), lambda total, x: total + both(x)) / math.log(10)).alias("mixed")))
    zero = F.lit(0)
    return scored.drop("rare", "spelled").join(part, "row", "left").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", (F.col("known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rest", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("mixed", zero)).alias("score"))
