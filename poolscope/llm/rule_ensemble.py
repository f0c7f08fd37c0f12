"""A text-quality classifier made of a few readable rules.

Small boosted trees over text statistics supply candidate rules: each path from a root is
a conjunction of comparisons. Logistic regression with a lasso penalty then weighs them and
leaves most at zero. The rest compile into one Spark column expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolscope.llm.hashing import batch_words, windows
from poolscope.llm.tables import slices

#: Statistics of a text, all from its characters and words alone.
STATISTICS = ("log_words", "word_length", "symbol_rate", "bar_rate", "shout_rate", "capital_share", "digit_share",
              "end_rate", "distinct_share", "stutter_share", "repeat_share", "log_lines", "line_repeat_share")
#: Labelled documents used to fit, at most: those with the smallest hash of their id.
MAX_LABELLED = 20_000


class Test(NamedTuple):
    """One comparison: a statistic above or at most a threshold."""

    statistic: int
    above: bool
    threshold: float


class RuleModel(NamedTuple):
    bias: float
    rules: list[tuple[tuple[Test, ...], float]]


def _statistics(text: str | None, words: np.ndarray) -> tuple[float, ...]:
    text = text or ""
    n, data = max(len(words), 1), text.encode()
    size = max(len(data), 1)
    lines = text.split("\n")

    def without(marks: bytes) -> int:
        return len(data) - len(data.translate(None, marks))

    runs = windows(words, 3)
    return (math.log1p(len(words)), len(text) / n, without(b"#$%&*<>") / n, without(b"|") / n, without(b"!") / n,
            without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size, without(b"0123456789") / size, without(b".?!") / n,
            len(np.unique(words)) / n, float((words[1:] == words[:-1]).sum()) / n,
            1 - len(np.unique(runs)) / max(len(runs), 1), math.log(len(lines)), 1 - len(set(lines)) / len(lines))


def with_statistics(documents: DataFrame, whole: bool = False) -> DataFrame:
    """``doc_id`` and the statistics of each whole text; a null text counts as empty.

    With ``whole``, a struct ``row`` of all input columns stands in place of ``doc_id``.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(0).field("text") if whole else batch.column(1)
            rows = [_statistics(t, w) for t, w in zip(texts.to_pylist(), batch_words(texts), strict=True)]
            values = np.array(rows, np.float64).reshape(len(rows), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in values.T)],
                                             [batch.schema.names[0], *STATISTICS])

    given = documents.select(*([F.struct("*").alias("row")] if whole else [F.col("doc_id").cast("long"), "text"]))
    return given.mapInArrow(measure, T.StructType([given.schema[0], *(T.StructField(s, T.DoubleType()) for s in STATISTICS)]))


def _passes(x: np.ndarray, rule: tuple[Test, ...]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for t in rule:
        out &= (x[:, t.statistic] > t.threshold) == t.above
    return out


def _grow(x: np.ndarray, slope: np.ndarray, cuts: list[np.ndarray], path: tuple[Test, ...], depth: int,
          rules: set[tuple[Test, ...]], out: np.ndarray, rows: np.ndarray) -> None:
    """Split where the squared mean slopes gain most; note each path, and give leaves their mean."""
    if path:
        rules.add(tuple(sorted(path)))
    best, split = 1e-6 * len(slope), None
    if depth and len(rows) >= 20:
        total, n = slope[rows].sum(), len(rows)
        for k, points in enumerate(cuts):
            bins = np.searchsorted(points, x[rows, k], "left")  # bin b holds values up to points[b]
            low = np.cumsum(np.bincount(bins, slope[rows], len(points) + 1))[:-1]
            m = np.cumsum(np.bincount(bins, minlength=len(points) + 1))[:-1]
            with np.errstate(all="ignore"):
                gain = np.where((m >= 5) & (n - m >= 5), low ** 2 / m + (total - low) ** 2 / (n - m) - total ** 2 / n, 0)
            if len(gain) and gain.max() > best:
                best, split = gain.max(), (k, float(points[gain.argmax()]))
    if split is None:
        out[rows] = slope[rows].mean() if len(rows) else 0
        return
    above = x[rows, split[0]] > split[1]
    for side in (False, True):
        _grow(x, slope, cuts, (*path, Test(split[0], side, split[1])), depth - 1, rules, out, rows[above == side])


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 0.002,
              steps: int = 600) -> RuleModel:
    """Fit the ensemble to statistics ``x`` and labels 0 or 1.

    With fewer than 20 rows, or one label only, the model is the smoothed share of label 1.
    """
    base = (y.sum() + 1) / (len(y) + 2)
    bias = math.log(base / (1 - base))
    if len(y) < 20 or y.min() == y.max():
        return RuleModel(bias, [])
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 65)[1:-1])) for c in x.T]
    found: set[tuple[Test, ...]] = set()
    margin, random = np.full(len(y), bias), np.random.default_rng(0)
    for _ in range(trees):
        slope, step = y - 1 / (1 + np.exp(-margin)), np.zeros(len(y))
        _grow(x, slope, cuts, (), depth, found, step, np.flatnonzero(random.random(len(y)) < 0.7))
        margin += 2 * step
    rules = sorted(found)
    r = np.stack([_passes(x, rule) for rule in rules], axis=1).astype(np.float32)
    mean, spread = r.mean(0), r.std(0) + 0.05
    z = (r - mean) / spread
    rate = 4 / (np.linalg.norm(z.T @ (z @ np.ones(z.shape[1], np.float32))) / np.sqrt(z.shape[1]) / len(y) + z.shape[1] / 4 + 1)
    w = v = np.zeros(len(rules))
    b, t = bias, 1.0
    for _ in range(steps):  # accelerated proximal gradient
        error = 1 / (1 + np.exp(-(z @ v + b))) - y
        new = v - rate * (z.T @ error) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        b -= error.mean()
        after = (1 + math.sqrt(1 + 4 * t * t)) / 2
        w, v, t = new, new + (t - 1) / after * (new - w), after
    weights = w / spread
    return RuleModel(float(b - weights @ mean), [(rules[k], float(weights[k])) for k in np.flatnonzero(w)])


def score_column(model: RuleModel) -> Column:
    """The model as a column expression over the statistics, from 0 to 1."""
    total = F.lit(model.bias)
    for rule, weight in model.rules:
        holds = F.lit(True)
        for t in rule:
            value = F.col(STATISTICS[t.statistic])
            holds = holds & ((value > t.threshold) if t.above else (value <= t.threshold))
        total = total + F.when(holds, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> RuleModel:
    """Fit to labelled documents: rows of ``labels`` with ``doc_id`` and ``quality`` (0 or 1).

    Over ``max_labelled`` labels, those with the smallest hash of their id are used, so the
    model's cost stays the same at any size. Null labels and labels without a document are
    ignored.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    # labels stay apart from the statistics until both are small
    quality = {r["doc_id"]: r["quality"] for r in chosen.collect()}
    rows = sorted({tuple(r) for r in with_statistics(texts).collect()})
    x = np.array([r[1:] for r in rows], np.float64).reshape(len(rows), len(STATISTICS))
    return fit_rules(x, np.array([quality[r[0]] for r in rows], np.float64))


def score_quality(documents: DataFrame, model: RuleModel, whole: bool = False) -> DataFrame:
    """``doc_id`` (or the ``whole`` row as a struct ``row``) and ``score`` of every row, from its text alone."""
    return with_statistics(documents, whole).select("row" if whole else "doc_id", score_column(model).alias("score"))
