"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer reads a text's characters and writes piece ids. It composes three parts:

* the normaliser, which puts a space before the text and writes spaces as U+2581;
* the pieces, compiled into an automaton over characters: one arc for each piece that the text
  holds at a place, and for a character without a piece an arc that writes the ids of its
  UTF-8 bytes;
* the merge rules of the byte-pair model: its states are the last pieces, and a piece may
  follow another at no cost if merging the two texts gives these two pieces again, else
  at infinite cost. The pieces' merge trees tell which.

The shortest path in the tropical semiring (least sum of costs) is then the one path that
the model's merges lead to, so ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.encoding import WordCache
from poolscope.llm.tables import slices

SPACE = "▁"
#: Text that the usual normalisers change: wide and joined letters, an accent of its own, runs of spaces.
ODD_TEXT = "Ａ ﬁ  e\u0301 "
#: Remembered piece pairs, at most.
CACHED_PAIRS = 2_000_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceTransducer:
    """Encodes and decodes with the pieces of a SentencePiece byte-pair model file."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize(ODD_TEXT) != SPACE + ODD_TEXT.replace(" ", SPACE):
            raise ValueError(f"{path} changes texts before it encodes them, which this transducer does not")
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        texts = model.id_to_piece(list(range(size)))
        self.pieces = {t: i for i, t in enumerate(texts) if not special[i]}
        self.ranks = {t: -model.get_score(i) for t, i in self.pieces.items() if len(t) > 1}
        self.longest = max(map(len, self.pieces))
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.late: set[str] = set()
        self.automaton: dict = {}
        for piece in self.pieces:
            state = self.automaton
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = piece
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.follows: dict[tuple[str, str], bool] = {}
        self.surface = [t.replace(SPACE, " ").encode() for t in texts]
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        for i in range(size):
            if model.is_control(i):
                self.surface[i] = b""
        self.words = WordCache(self._encode_word)

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text as the model was trained to: best score first."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts[:-1], parts[1:], strict=True)]
            best = min(ranks)
            if best == np.inf:
                break
            k = ranks.index(best)
            if len(parts) == 2:
                self.halves[text] = (parts[0], parts[1])
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _rank(self, piece: str) -> float:
        """When the piece is merged; single characters are there from the start."""
        return self.ranks[piece] if len(piece) > 1 else -np.inf

    def tree(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that a piece is merged from; none for a character, or where merging leads elsewhere."""
        if piece not in self.halves:
            self.halves[piece] = None
            if len(piece) > 1 and self.merge(piece) == [piece]:
                if max(map(self._rank, self.halves[piece])) > self._rank(piece):
                    self.late.add(piece)
            elif len(piece) > 1:
                self.halves[piece] = None
        return self.halves[piece]

    def _keeps_apart(self, a: str, b: str) -> bool:
        """Whether merging the text of two pieces gives these two, by comparing their merge trees.

        Merges go by rank, of equal ones the left first. Taken back from the last one, they show
        all pairs of pieces that met at the border: a pair that merges before the next merge on
        either side would have joined the two.
        """
        if a + b in self.ranks:
            return False
        while True:
            left, right = self.tree(a), self.tree(b)
            if not left and not right:
                return True
            if left and (not right or self.ranks[a] > self.ranks[b]):
                until, a, tied = self.ranks[a], left[1], False
            else:
                until, b, tied = self.ranks[b], right[0], True
            met = self.ranks.get(a + b)
            if met is not None and (met < until or tied and met == until):
                return False

    def cost(self, last: str, piece: str) -> float:
        """The weight of the arc from ``last`` to ``piece``; an empty ``last`` starts a word."""
        key = (last, piece)
        free = self.follows.get(key)
        if free is None:
            if len(self.follows) > CACHED_PAIRS:
                self.follows.clear()
            free = all(len(p) < 2 or self.tree(p) for p in key)
            if free and last:
                # where a part has a later rank than its whole, the order of merges is not that of ranks
                late = self.late and any(p in self.late for k in key for p in self._parts(k))
                free = self.merge(last + piece) == [last, piece] if late else self._keeps_apart(last, piece)
            self.follows[key] = free
        return 0.0 if free else np.inf

    def _parts(self, piece: str) -> Iterator[str]:
        yield piece
        for part in self.tree(piece) or ():
            yield from self._parts(part)

    def _arcs(self, text: str, at: int) -> list[str]:
        """The pieces that the text holds at a place, shortest first, or the character itself if there is none."""
        state, found = self.automaton, []
        for character in text[at:at + self.longest]:
            state = state.get(character)
            if state is None:
                break
            if "" in state:
                found.append(state[""])
        return found or [text[at]]

    def shortest_path(self, text: str) -> list[str]:
        """The pieces on the cheapest path; a character without a piece stands for its bytes.

        Costs are 0 or infinite, so the first path to the end at finite cost is the shortest.
        Long arcs are tried first. At each place one state can be reached at finite cost, that
        of its prefix's own encoding, so a place that led nowhere is not tried again.
        """
        n, at, path = len(text), 0, [""]
        open_arcs, reached = [self._arcs(text, 0)] if text else [], bytearray(n + 1)
        while at < n:
            last, arcs = path[-1], open_arcs[-1]
            while arcs:
                piece = arcs.pop()
                end = at + len(piece)
                # bytes merge with nothing
                if not reached[end] and (piece not in self.pieces or self.cost(last if last in self.pieces else "", piece) == 0):
                    reached[end], at = 1, end
                    path.append(piece)
                    open_arcs.append(self._arcs(text, at) if at < n else [])
                    break
            else:
                open_arcs.pop()
                at -= len(path.pop())
        return path[1:]

    def _encode_word(self, word: bytes) -> bytes:
        ids = array("I")
        for piece in self.shortest_path(word.decode()):
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one.

        No piece holds a line feed, or a space after another character, so the text is cut
        there and each distinct part is encoded once.
        """
        if not text:
            return np.zeros(0, np.uint32)
        found = _WORD.finditer(SPACE + text.replace(" ", SPACE))
        parts, held = [], []
        for match in found:
            held.append(match[0].encode())
            if len(held) == 1 << 18:
                parts.append(self.words.lookup(held)[0])
                held = []
        parts.append(self.words.lookup(held)[0])
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: bytes are joined, and the space put before the text is taken off."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode(errors="replace")


_TRANSDUCERS: dict[str, PieceTransducer] = {}


def transducer(path: str) -> PieceTransducer:
    """This worker's transducer for a model file."""
    if path not in _TRANSDUCERS:
        _TRANSDUCERS[path] = PieceTransducer(path)
    return _TRANSDUCERS[path]


def piece_summary(documents: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_pieces``, ``ids_crc32``, and whether the text came back.

    ``restored`` is true if decoding gives the text again; only a text that itself holds
    U+2581 comes back changed, with spaces. A null text counts as empty.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = transducer(model)
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                ids = code.encode(text)
                rows.append((len(ids), zlib.crc32(ids.astype("<u4").tobytes()), code.decode(ids) == (text or "")))
            sizes, sums, same = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(same, pa.bool_())],
                ["doc_id", "n_pieces", "ids_crc32", "restored"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        check, "doc_id long, n_pieces long, ids_crc32 long, restored boolean")
