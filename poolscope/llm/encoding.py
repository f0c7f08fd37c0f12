"""Whole-text encoding with a ``tokenizers`` file, each distinct word encoded once per worker.

The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``. Texts are cut
only where the tokenizer's own splitting pattern always cuts, so that the ids of the parts
joined are the ids of the whole. The cache is bounded and emptied when full.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import regex

#: Bytes of text whose words are held at once.
BLOCK = 1 << 21
#: Distinct words kept by one worker.
CACHED_WORDS = 500_000

#: Splitting patterns of the two kinds of tokenizer file, as those files state them.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte-level vocabularies spell each byte as one letter: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_LETTERS = {b: chr(256 + k) for k, b in enumerate(_OTHERS)}

# a space before white space or the end belongs to a run that must not be cut
_SPACE_RUN = re.compile(r" (?:\s|$)")
# letters beyond these may compose or change class when normalised
_PLAIN = re.compile("[\x00-\u012f\u0131-\u024f]*")


class _Numbers(dict):
    """Numbers new keys from 0 as they are looked up, and notes them in ``new``."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class _Column:
    """Numbers that are appended in time proportional to their count."""

    def __init__(self, dtype: type) -> None:
        self.values, self.size = np.zeros(1024, dtype), 0

    def extend(self, new: np.ndarray) -> None:
        end = self.size + len(new)
        if end > len(self.values):
            grown = np.zeros(2 * end, self.values.dtype)
            grown[:self.size] = self.values[:self.size]
            self.values = grown
        self.values[self.size:end] = new
        self.size = end


class WordCache:
    """The ids of words, each encoded once by ``encode_word`` and kept until the cache is full."""

    def __init__(self, encode_word: Callable[[bytes], bytes]) -> None:
        self.encode_word = encode_word
        self._clear()

    def _clear(self) -> None:
        self.known = _Numbers()
        self.ids, self.starts, self.sizes = _Column(np.uint32), _Column(np.int64), _Column(np.int64)

    def lookup(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        if len(self.known) > CACHED_WORDS:
            self._clear()
        index = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if self.known.new:
            codes = list(map(self.encode_word, self.known.new))
            self.known.new.clear()
            sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
            self.starts.extend(self.ids.size + np.cumsum(sizes) - sizes)
            self.sizes.extend(sizes)
            self.ids.extend(np.frombuffer(b"".join(codes), np.uint32))
        sizes = self.sizes.values[index]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts.values[index] - ends + sizes, sizes)
        places += np.arange(len(places))
        return self.ids.values[places], sizes


class TextEncoder:
    """Encodes texts; ``spaces`` says whether the tokenizer keeps white space in its tokens."""

    def __init__(self, path: str, spaces: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.spaces, self.lead = spaces, " " * spaces
        self.pattern = regex.compile(BYTE_LEVEL if spaces else WORD_LEVEL)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.words, self.parts = WordCache(self._encode_word), {}

    def _uncut(self, text: str) -> bool:
        """Whether the text must be encoded as one: it holds special tokens or runs of space."""
        return any(s in text for s in self.special) or self.spaces and bool(_SPACE_RUN.search(text))

    def _encode_part(self, part: str) -> bytes:
        """The ids of text that the splitting pattern leaves whole, as 32-bit integers."""
        if part.isascii() and part.isprintable():
            part = part.replace(" ", BYTE_LETTERS[32])
        else:
            part = self.normalizer.normalize_str(part) if self.normalizer else part
            part = part.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word part by part; parts such as punctuation recur in many words."""
        text = word.decode()
        if not _PLAIN.fullmatch(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.parts) > CACHED_WORDS:
            self.parts.clear()
        code = b""
        for part in [text] if text.removeprefix(self.lead).isalpha() else self.pattern.findall(text):
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = self._encode_part(part)
            code += ids
        return code

    def _words(self, text: str) -> Iterator[list[bytes] | np.ndarray]:
        """The text's words in blocks, or its ids where it can't be cut at spaces."""
        if self._uncut(text):
            yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            return
        data, at = text.encode(), 0
        while at < len(data):
            end = len(data)
            if end - at > BLOCK:
                cut = data.rfind(b" ", at + 1, at + BLOCK)
                cut = cut if cut > 0 else data.find(b" ", at + BLOCK)
                end = cut if cut > 0 else end
            if self.spaces:
                first, *rest = data[at:end].split(b" ")
                yield [first] * bool(first) + [b" " + w for w in rest]
            else:
                yield data[at:end].lower().split()
            at = end

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Yield each text's ids in order; a null text has none."""
        held: list[bytes] = []
        bounds: list[int] = []
        size = 0

        def flush() -> Iterator[np.ndarray]:
            ids, sizes = self.words.lookup(held)
            ends = np.concatenate([[0], np.cumsum(sizes)])[[0, *bounds]]
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                yield ids[a:b]

        for text in texts:
            if text and (len(text) > BLOCK // 4 or self._uncut(text)):
                yield from flush()
                held, bounds, size = [], [], 0
                parts = [p if isinstance(p, np.ndarray) else self.words.lookup(p)[0] for p in self._words(text)]
                yield np.concatenate(parts)
                continue
            for words in self._words(text or ""):
                held += words
            bounds.append(len(held))
            size += len(text or "")
            if size > BLOCK:
                yield from flush()
                held, bounds, size = [], [], 0
        yield from flush()


_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def encoder(path: str, spaces: bool) -> TextEncoder:
    """This worker's encoder for a tokenizer file; it outlives a task, as workers do."""
    key = (path, spaces)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(path, spaces)
    return _ENCODERS[key]
