"""Finding benchmark items inside documents, with a budget of changed characters.

An item that may differ by k characters is cut into k + 1 pieces; wherever it
occurs, at least one piece is unchanged.  One automaton finds all pieces of all
items in a single pass over a text.  The same rule holds for every run of pieces,
so most chance hits fail as soon as the pieces next to them are looked for.  The
surroundings of the others are checked with Myers' bit-parallel edit distance.
Short items count only as they are, and between word borders.
"""

from __future__ import annotations

import re
import unicodedata
import uuid
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.words import text_blocks

ERROR_SHARE = 0.08  # of an item's characters may differ
LEAST_CHARS = 25  # of an item that may differ at all
BLOCK_CHARS = 8_000_000  # benchmark text searched for at once
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff]")


def within_word(text: str, place: int) -> bool:
    """Whether the characters before and at ``place`` belong to one word."""
    if not 0 < place < len(text):
        return False
    left, right = text[place - 1], text[place]
    if unicodedata.category(right)[0] == "M":  # an accent or vowel sign of the letter before it
        return True
    if _UNSPACED.match(left) or _UNSPACED.match(right):
        return False
    return (left.isalnum() or unicodedata.category(left)[0] == "M") and right.isalnum()


def plain(text: str) -> str:
    """Lower case, and one space for any white space: how items and documents are compared."""
    return " ".join(text.lower().split())


@lru_cache(4096)
def runs_around(first: int, last: int) -> list[tuple[tuple[int, int], ...]]:
    """For each piece from ``first`` to ``last``, ever longer runs of pieces around it.

    Runs come from halving.  If n pieces hold fewer than n errors, so does one of
    the halves, by its own number of pieces.  Some unchanged piece therefore lies
    only in runs with fewer errors than pieces.
    """
    if first == last:
        return [()]
    middle = (first + last) // 2
    return [(*runs, (first, last)) for part in ((first, middle), (middle + 1, last)) for runs in runs_around(*part)]


class Item:
    """A benchmark item, ready to be looked for."""

    def __init__(self, number: int, text: str, error_share: float, least_chars: int = LEAST_CHARS) -> None:
        self.number, self.text = number, text
        self.short = len(text) < least_chars
        self.budget = 0 if self.short else int(len(text) * error_share)

    @cached_property
    def places(self) -> dict[str, int]:
        """Where each character stands, as bits."""
        places: dict[str, int] = {}
        for i, char in enumerate(self.text):
            places[char] = places.get(char, 0) | 1 << i
        return places

    def cuts(self, parts: int) -> list[int]:
        return [i * len(self.text) // parts for i in range(parts + 1)]

    def pieces(self) -> Iterator[tuple[str, int]]:
        """The budget-plus-one pieces and where each begins."""
        cuts = self.cuts(self.budget + 1)
        for a, b in zip(cuts, cuts[1:]):
            yield self.text[a:b], a

    @cached_property
    def halves(self) -> list[tuple[str, int]]:
        """Both halves of every piece and where each begins."""
        cuts = self.cuts(self.budget + 1)
        ends = [c for a, b in zip(cuts, cuts[1:]) for c in (a, (a + b) // 2)] + cuts[-1:]
        return [(self.text[a:b], a) for a, b in zip(ends, ends[1:])]

    def may_match(self, text: str, begin: int, piece: int) -> bool:
        """Whether every run of pieces around an unchanged ``piece`` can have fewer errors than pieces.

        An error changes one half of a piece at most, and moves the others by one
        place, so a half that is not found near its place stands for an error.
        """
        errors, first, last = 0, piece, piece
        for start, stop in runs_around(0, self.budget)[piece]:
            budget = stop - start
            for half, offset in self.halves[2 * start: 2 * first] + self.halves[2 * last + 2: 2 * stop + 2]:
                place = begin + offset
                if half and text.find(half, max(0, place - budget), max(0, place + len(half) + budget)) < 0:
                    errors += 1
                    if errors > budget:
                        return False
            first, last = start, stop
        return True

    def distance(self, window: str) -> int:
        """The fewest edits between the item and any part of ``window``."""
        ones = (1 << len(self.text)) - 1
        last = 1 << len(self.text) - 1
        more, less = ones, 0  # where the distance grows or falls from one row to the next
        now = best = len(self.text)
        for char in window:
            match = self.places.get(char, 0)
            still = (((match & more) + more) ^ more) | match | less
            up = less | ~(still | more) & ones
            down = more & still
            if up & last:
                now += 1
            elif down & last:
                now -= 1
                best = min(best, now)
            up, down = up << 1 & ones, down << 1 & ones
            more = down | ~(still | up) & ones
            less = up & still
        return best


class Finder:
    """All items of a block, looked for together."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, least_chars: int = LEAST_CHARS) -> None:
        self.automaton = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[Item, int, int]]] = {}
        for number, text in items:
            item = Item(number, text, error_share, least_chars)
            for i, (piece, begin) in enumerate(item.pieces()):
                pieces.setdefault(piece, []).append((item, begin + len(piece), i))
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, uses)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The items that ``text`` holds, with their distances."""
        text = plain(text)
        found: dict[int, int] = {}
        checked: set[tuple[Item, int]] = set()  # several items may share a number
        for last, uses in self.automaton.iter(text):
            for item, end, piece in uses:
                begin = last + 1 - end
                if found.get(item.number) == 0 or (item, begin) in checked:
                    continue
                if item.short:
                    if not within_word(text, begin) and not within_word(text, last + 1):
                        found[item.number] = 0
                    continue
                if not item.may_match(text, begin, piece):
                    continue
                checked.add((item, begin))
                if text.startswith(item.text, max(begin, 0)):
                    found[item.number] = 0
                    continue
                distance = item.distance(text[max(0, begin - item.budget): begin + len(item.text) + item.budget])
                if distance <= item.budget:
                    found[item.number] = min(distance, found.get(item.number, distance))
        return found


_FINDERS: dict[str, Finder] = {}  # the latest of this worker, for its next tasks


def _finder(key: str, items: list[tuple[int, str]], error_share: float, least_chars: int) -> Finder:
    if key not in _FINDERS:
        _FINDERS.clear()
        _FINDERS[key] = Finder(items, error_share, least_chars)
    return _FINDERS[key]


def mark_leaks(docs: DataFrame, benchmark: DataFrame, *, error_share: float = ERROR_SHARE,
               least_chars: int = LEAST_CHARS) -> DataFrame:
    """Add ``leaks`` to ``docs``: the benchmark items (item_id, distance) that its whole text holds.

    ``benchmark`` has item_id and text.  Items are searched for in blocks of
    bounded size, so a large benchmark takes more passes, not more memory.  Items
    of fewer than ``least_chars`` characters are held only if they stand there unchanged, between
    word borders.  Items that are null or blank are not searched for, and items
    without an item_id neither.  A null text holds nothing.  All columns of
    ``docs`` are kept, except one named ``leaks``.
    """
    names = [c for c in docs.columns if c != "leaks"]
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int64())]))
    out = docs.select(*names).withColumn("leaks", F.lit(None).cast("array<struct<item_id:bigint,distance:bigint>>"))
    schema = out.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        wanted = [(r["item_id"], text) for r in rows if (text := plain(r["text"]))]

        def run(batches: Iterator[pa.RecordBatch], wanted=wanted, key=uuid.uuid4().hex) -> Iterator[pa.RecordBatch]:
            finder = _finder(key, wanted, error_share, least_chars) if wanted else None
            for batch in batches:
                texts = batch.column(len(names))
                for a, b in text_blocks(texts):
                    part = batch.slice(a, b - a)
                    leaks = [before or [] for before in part.column(len(names) + 1).to_pylist()]
                    if finder:
                        for i, text in enumerate(part.column(len(names)).to_pylist()):
                            if text:
                                leaks[i] += [{"item_id": n, "distance": d} for n, d in sorted(finder.find(text).items())]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:len(names)], pa.array(leaks, kind)], [*names, "leaks"])

        out = out.select(*names, F.col("text").cast("string").alias("__text"), "leaks").mapInArrow(run, schema)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item that a document holds: doc_id, item_id, distance."""
    return mark_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
