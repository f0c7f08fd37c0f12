"""Vectorised hashes of the words and word shingles of whole Arrow batches.

Texts are handled as UTF-8 bytes. Words are the runs between ASCII white space
(space and bytes 9 to 13); A-Z may be lower-cased, other letters stay as they are.
Hashes depend on the bytes alone, so every executor gives the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the working memory, whatever the length of a text.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_TABLE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _TABLE.copy()
_LOWER[65:91] = _TABLE[97:123]
_POWERS: dict[int, np.ndarray] = {}


def _block_hashes(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word of one block that cuts no word."""
    if not _POWERS:
        _POWERS[1], _POWERS[-1] = _powers(_BASE), _powers(_INVERSE)
    n = len(data)
    gap = np.ones(n + 2, bool)
    gap[1:-1] = _SPACE[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(table[data] * _POWERS[1][:n], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _POWERS[-1][starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and 64-bit hash of every word of a UTF-8 buffer of any length."""
    table = _LOWER if lower else _TABLE
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            cuts = np.flatnonzero(_SPACE[data[at:end]])
            if len(cuts):
                end = at + int(cuts[-1]) + 1
            else:  # one word longer than a block: hash it piece by piece
                more = np.flatnonzero(_SPACE[data[end:]])
                end = end + int(more[0]) if len(more) else len(data)
                total = np.uint64(end - at)
                for k in range(at, end, BLOCK):
                    part = table[data[k:min(k + BLOCK, end)]]
                    if not _POWERS:
                        _POWERS[1], _POWERS[-1] = _powers(_BASE), _powers(_INVERSE)
                    total = mix(np.array([total + (part * _POWERS[1][:len(part)]).sum()]))[0]
                starts.append(np.array([at]))
                hashes.append(np.array([total], np.uint64))
                at = end
                continue
        s, h = _block_hashes(data[at:end], table)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; a null text is empty."""
    return np.frombuffer((text or "").encode(), np.uint8)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; none if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out = mix(out) + words[k:k + n]
    return mix(out)


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Distinct shingles of a text, ascending; a shorter text is one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(windows(words, min(width, len(words))))


def batch_words(texts: pa.Array, lower: bool = True) -> Iterator[np.ndarray]:
    """The word hashes of each text of an Arrow array, in order."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(values):  # short texts are hashed together, a long one alone
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK // 2, "right")) - 1)
        last = min(last, len(values))
        lo, hi = int(offsets[first]), int(offsets[last])
        if last == first + 1:
            yield word_hashes(data[lo:hi], lower)[1]
        else:
            # a space after each text keeps words of neighbouring texts apart
            sizes = np.diff(offsets[first:last + 1])
            joined = np.full(hi - lo + last - first, 32, np.uint8)
            shift = np.repeat(np.arange(last - first), sizes)
            joined[np.arange(hi - lo) + shift] = data[lo:hi]
            starts, hashes = word_hashes(joined, lower)
            bounds = np.searchsorted(starts, offsets[first:last + 1] - lo + np.arange(last - first + 1))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield hashes[a:b]
        first = last
