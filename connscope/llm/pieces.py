"""SentencePiece token ids by exact backtracking.

A merging vocabulary joins the best pair of neighbours again and again.  The same ids come
out of one pass from left to right: take the longest piece that begins here, and keep it if
it can stand beside the piece before it.  That is so if merging the text of both afresh
gives back these two.  Otherwise try the next shorter piece, and if none is left, go back
one piece.  Positions from which no piece leads on are marked in a bitfield, so that none is
tried twice.

Texts are first cut where no piece can reach across, as before most spaces and punctuation
marks, and each different word that this gives is encoded once.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.words import hash_ranges, text_blocks, text_bytes

SPACE = "▁"  # stands for a space in pieces
REMEMBERED = 500_000  # words, and pairs of pieces, that a task remembers at a time


def merge(text: str, order: dict[str, float]) -> list[str]:
    """``text`` merged pair by pair: whichever join comes first in ``order`` first, and from the left among equals."""
    parts = list(text)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    waiting = [(order[a + b], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in order]
    heapify(waiting)
    while waiting:
        _, left, a, b = heappop(waiting)
        right = after[left]
        if parts[left] != a or right == len(parts) or parts[right] != b:
            continue  # one of the two has been merged since
        parts[left], parts[right], after[left] = a + b, "", after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        for i in (before[left], left):
            if i >= 0 and after[i] < len(parts) and (rank := order.get(parts[i] + parts[after[i]])) is not None:
                heappush(waiting, (rank, i, parts[i], parts[after[i]]))
    return [part for part in parts if part]


class PieceEncoder:
    """Encodes texts with the pieces of a stored merging vocabulary with byte fallback."""

    def __init__(self, model: bytes) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = {i: library.id_to_piece(i) for i in range(library.get_piece_size())}
        self.bytes = np.zeros(256, np.uint32)
        for i in names:
            if library.is_byte(i):
                self.bytes[int(names[i][3:5], 16)] = i
        self.ids = {name: i for i, name in names.items() if not (
            library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        self.prepare({name: -library.get_score(i) for name, i in self.ids.items() if len(name) > 1},
                     {c for name in self.ids for c in name})
        # No piece reaches across two characters that stand side by side in none of them.  Told apart by the last
        # byte of the one and the first byte of the other, which may miss such a place but never makes one up.
        self.joined = np.zeros((256, 256), bool)
        for name in self.order:
            for left, right in zip(name, name[1:]):
                self.joined[left.encode()[-1], right.encode()[0]] = True

    def prepare(self, order: dict[str, float], characters: set[str]) -> None:
        """Take in the pieces that joins give, in the ``order`` of merging, and single ``characters``."""
        self.order = order
        # A piece that merging never arrives at is none.
        pieces = characters | {name for name in order if merge(name, order) == [name]}
        self.shorter = {name: next((name[:n] for n in range(len(name) - 1, 0, -1) if name[:n] in pieces), "") for name in pieces}
        self.automaton = ahocorasick.Automaton()
        for name in pieces:
            self.automaton.add_word(name, len(name))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[bytes, np.ndarray] = {}

    def fits(self, left: str, right: str) -> bool:
        """Whether two pieces can stand side by side."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = merge(left + right, self.order) == [left, right]
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of ``word``; characters that no piece holds stand alone."""
        longest = [1] * len(word)
        for last, size in self.automaton.iter(word):
            longest[last + 1 - size] = size  # longer ones end later
        failed = bytearray(len(word) // 8 + 1)
        found: list[str] = []
        at, piece = 0, word[:longest[0]] if word else ""
        while at < len(word):
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not found or self.fits(found[-1], piece)):
                    break
                piece = self.shorter.get(piece, "")
            if piece:
                found.append(piece)
                at = end
                piece = word[at:at + longest[at]] if at < len(word) else ""
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                piece = self.shorter.get(piece, "")
        return found

    def encode_word(self, word: bytes) -> np.ndarray:
        known = self.words.get(word)
        if known is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            ids: list[int] = []
            for piece in self.split(word.decode()):
                ids.extend([self.ids[piece]] if piece in self.ids else self.bytes[list(piece.encode())])
            known = np.array(ids, np.uint32)
            if len(word) < 100:
                self.words[word] = known
        return known

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, between those of the begin and the end."""
        raw, bounds = text_bytes(pa.array([self.library.normalize(text) for text in texts], pa.large_string()))
        edges = [np.array([self.library.bos_id()], np.uint32), np.array([self.library.eos_id()], np.uint32)]
        if not len(raw):
            return [np.concatenate(edges)] * len(texts)
        begins = (raw & 0xC0) != 0x80  # the first byte of a character
        begins[1:] &= ~self.joined[raw[:-1], raw[1:]]
        begins[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(raw))
        _, first, word = np.unique(hash_ranges(raw, starts, ends), return_index=True, return_inverse=True)
        ids = [self.encode_word(raw[a:b].tobytes()) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        sizes = np.array([len(own) for own in ids])
        begin, size = (np.cumsum(sizes) - sizes)[word], sizes[word]
        upto = np.concatenate([[0], np.cumsum(size)])
        flat = np.concatenate(ids)[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
        cuts = upto[np.searchsorted(starts, bounds)]
        return [np.concatenate([edges[0], flat[a:b], edges[1]]) for a, b in zip(cuts[:-1], cuts[1:])]


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a worker."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model_path: str, *, with_ids: bool = False) -> DataFrame:
    """Encode the text of each row of ``docs`` (doc_id, text), with begin and end ids, and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers) and
    decoded_sha256 (of the decoded text), and with ``with_ids`` the ids and the decoded text
    themselves.  A null or empty text has the begin and the end id only.  Repeated rows and
    rows without a doc_id are encoded like any others; other columns are ignored.  The
    vocabulary is read where the job is started and sent along with it.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    fields = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        fields |= {"ids": pa.list_(pa.int32()), "decoded": pa.string()}
        schema += ", ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for start, stop in text_blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    text = encoder.library.decode(ids.tolist())
                    rows.append((doc, len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                                 hashlib.sha256(text.encode()).hexdigest(), *([ids, text] if with_ids else [])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), fields.values())], list(fields))

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)
