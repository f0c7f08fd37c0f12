"""Cleaning by lines first: drop lines that fail a rule, then documents that lose too much.

A line fails as navigation (mostly short items between separators), as boilerplate (largely
a notice that sites repeat), as symbols (marks set among the words), as shouting (mostly
capitals), as stutter (words said again at once) or for its punctuation (a long line
without a single mark that ends a clause).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poolscope.llm.hashing import batch_words, windows
from poolscope.llm.tables import slices

WINDOW = 8
_ASCII_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_SEPARATORS = re.compile(r"\s[|>»·•/]\s")
_CLAUSE_END = re.compile(r"[.!?:;,…。！？：；，、]")
_BOILERPLATE = re.compile(
    r"all rights reserved|copyright (?:\(c\)|©|\d{4})|cookie policy|privacy policy|terms of (?:use|service)"
    r"|accept cookies|sign up for|log in to|enable javascript|subscribe to our", re.IGNORECASE)


class Limits(NamedTuple):
    """Limits of the line rules and of the verdict."""

    separators: float = 0.3   # separators for each word
    symbols: float = 0.5      # symbol characters for each word
    capitals: float = 0.7     # share of capitals among letters, in lines of 5 words or more
    unmarked_words: int = 60  # a line with more words needs a mark that ends a clause
    stutter: float = 0.3      # share of words equal to the word before, in lines of 8 words or more
    lost: float = 0.4         # share of a document's characters that may be dropped
    notices: float = 0.15     # share of a line's words that lie in phrases of notices


def failed_rule(line: str, limits: Limits = Limits()) -> str | None:
    """The first rule that a line fails, if any; a line without words passes."""
    spoken = line.split()
    words = len(spoken)
    if not words:
        return None
    if words >= 4 and len(_SEPARATORS.findall(line)) > limits.separators * words:
        return "navigation"
    if sum(len(x.split()) for x in _BOILERPLATE.findall(line)) > limits.notices * words:
        return "boilerplate"
    if sum(map(line.count, "#*$%&|<>")) > limits.symbols * words:
        return "symbols"
    if words >= 5 and line != line.lower():
        letters = sum(map(str.isalpha, line))
        if sum(map(str.isupper, line)) > limits.capitals * letters:
            return "shouting"
    if words >= 8 and sum(map(str.__eq__, spoken, spoken[1:])) > limits.stutter * words:
        return "stutter"
    if words > limits.unmarked_words and not _CLAUSE_END.search(line):
        return "punctuation"
    return None


def clean_text(text: str | None, limits: Limits = Limits()) -> tuple[str, int, int]:
    """The text without failing lines, the number of these, and the characters lost with them."""
    lines = (text or "").split("\n")
    kept = [x for x in lines if failed_rule(x, limits) is None]
    return "\n".join(kept), len(lines) - len(kept), sum(map(len, lines)) - sum(map(len, kept))


def repeated_words(words: np.ndarray, width: int = WINDOW) -> int:
    """Words of one text that lie in a run of ``width`` words found twice or more."""
    runs = windows(words, width)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = np.diff(runs[order].astype(np.uint64)) == 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, n_bad_lines long, n_lost_chars long, kept boolean")


def _measure(text: str | None, words: np.ndarray, limits: Limits) -> tuple:
    text = text or ""
    data = text.encode()
    lines = [x for x in data.split(b"\n") if x.strip(_ASCII_SPACE)]
    repeated = repeated_words(words)
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    clean, bad, lost = clean_text(text, limits)
    spaces = len(data) - len(data.translate(None, _ASCII_SPACE))
    return (clean, len(words), len(text) - spaces, len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed, bad, lost, not failed and lost <= limits.lost * len(text))


def apply_line_rules(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Clean ``text`` line by line and judge each document.

    All columns stay; ``text`` loses its failing lines, and the columns of ``COLUMNS`` are
    added, replacing any of these names. The counts are of the whole text before cleaning:
    words, their characters, symbol characters, lines equal to an earlier line, and words
    in repeated runs of eight. ``base_failed`` marks fewer than 20 words or over 30 percent
    repeated words; ``kept`` is false for these and where over ``limits.lost`` of the text
    went with its failing lines. A null text counts as empty, stays null and is not kept.
    Each text is measured alone, one batch at a time, so nothing is shuffled.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    documents = documents.drop(*names)
    place = documents.columns.index("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(place)
            rows = [_measure(t, w, limits) for t, w in
                    zip(texts.to_pylist(), batch_words(texts, lower=False), strict=True)]
            clean, *measured = zip(*rows, strict=True) if rows else [[]] * (len(names) + 1)
            columns = list(batch.columns)
            columns[place] = pa.array([c if ok else None for c, ok in zip(clean, texts.is_valid().to_pylist(), strict=True)],
                                      pa.string())
            types = [pa.bool_() if n in ("base_failed", "kept") else pa.int64() for n in names]
            columns += [pa.array(v, t) for v, t in zip(measured, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])

    return documents.mapInArrow(judge, f"{fields}, {COLUMNS}")
