"""The main text of web pages, as the maximum-scoring run of words and tags.

Words count for the main text and tags against it.  How much a tag counts is
learned from pages that label their main text themselves, with an ``article`` or
``main`` element.  One scan over a page finds the contiguous run with the highest
sum.  The element that encloses it is taken whole, since short lists and links at
its ends cost more than their words give.  Menus, adverts and other furniture count
for nothing and are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000
SHOWN = 20  # times that a class must stand outside labelled main texts to be learned from
MOST, LEAST, BORDER = 2.0, 0.05, 5.0  # words that a tag can cost, and that the edge of a labelled main text does

# Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|svg|iframe|object|select|textarea|title"
# Elements that hold a page's furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
# Names of furniture in an element's class or role, for those that no labelled page shows.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "respond",
    "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Last words of compound names that say nothing of the content, as in "comment-list".
HOLDERS = {"area", "bar", "block", "box", "container", "inner", "item", "items", "list", "section", "slot", "wrap", "wrapper"}
# Elements that do not end a block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements whose end tag may be missing, and the tags that end them then.  A paragraph ends with any block.
OPEN_ENDED = {"p": set(), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
              "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that can stand within a paragraph, beside the inline ones.
EMBEDDED = {*VOID, "audio", "button", "canvas", "map", "picture", "video"} - {"hr"}
_UNCOUNTED = {*OPEN_ENDED, *INLINE, *VOID}
# Elements that divide a page into its parts.
PARTS = {"html", "head", "body", "main", "article", "section", "div"}

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<svg(?=[\s/])[^>]*/>|<({_RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>""",
    re.I | re.S)
_MARKS = re.compile(r"""(?<![\w-])(?:class|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ID = re.compile(r"""(?<![\w-])id\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_LAYOUT = re.compile(r"(?:^|[-_])(?:has|with|no|without)[-_]")  # as in "with-sidebar": says what stands beside it


def names_of(attributes: str | None) -> list[str]:
    """The names in an element's class and role."""
    return [name for mark in _MARKS.findall(attributes or "") for name in mark.strip("\"'").lower().split()]


def names_furniture(name: str) -> bool:
    """Whether a class stands for furniture: by its whole name, or by what a compound name is about."""
    if name in FURNITURE_NAMES:
        return True
    words = re.split(r"[-_]+", name)
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    # the header of an entry holds its headline
    return words[-1] in FURNITURE_NAMES and words[-1] != "header" and not _LAYOUT.search(name)


def is_furniture(name: str, attributes: str | None, learned: dict[str, bool]) -> bool:
    """Whether an element is furniture: by its own name, or by a class that is ``learned`` or named so.

    An id is mostly the anchor of a heading.  It counts only if it is all that a plain box has.
    """
    if name in FURNITURE:
        return True
    marks = names_of(attributes)
    if not marks and name == "div" and attributes and (anchor := _ID.search(attributes)):
        return anchor[1].strip("\"'").lower() in FURNITURE_NAMES
    return any(learned[mark] if mark in learned else names_furniture(mark) for mark in marks)


def ends_unclosed(element: str, name: str, closing: str) -> bool:
    """Whether a tag that stands directly in an open ``element`` ends it, be it with or without its end tag."""
    if name in INLINE or name in EMBEDDED:
        return False
    if element == "p" or name in OPEN_ENDED[element]:
        return True
    return bool(closing) and name not in OPEN_ENDED  # the end of what ``element`` stands in


def tokens(page: str, learned: dict[str, bool]) -> Iterator[tuple[str, str, bool]]:
    """The page as ("", text, furniture) and (tag name, "/" or "", furniture) in order."""
    hidden, depth, last = "", 0, 0  # inside the furniture element ``hidden``, ``depth`` elements deep
    for found in _TOKEN.finditer(page):
        if found.start() > last:
            yield "", page[last:found.start()], depth > 0
        last = found.end()
        if not found[3]:
            continue
        name, closing = found[3].lower(), found[2]
        if depth == 1 and hidden in OPEN_ENDED and ends_unclosed(hidden, name, closing):
            depth = 0
            if closing and name == hidden:
                yield name, closing, True
                continue
        if depth:
            # an element that may stay open is left by the end of any other, one that may not by its own
            if name not in _UNCOUNTED if hidden in OPEN_ENDED else name == hidden:
                depth += -1 if closing else 1
                if not depth:
                    yield name, closing, True
                    continue
        elif (not closing and name not in VOID and name not in ("html", "head", "body", "main", "article")
              and is_furniture(name, found[4], learned)):
            hidden, depth = name, 1
        yield name, closing, depth > 0
    if last < len(page):
        yield "", page[last:], depth > 0


def count_tags(page: str) -> Counter:
    """For a page that labels its main text: (tag, "" for a word or "." and a class, inside it) -> how often."""
    counts: Counter = Counter()
    depth = 0
    for name, value, furniture in tokens(page, {}):
        if name in ("article", "main"):
            depth = max(0, depth + (-1 if value else 1))
        elif name:
            counts[name, depth > 0 and not furniture] += 1
        else:
            counts["", depth > 0 and not furniture] += len(value.split())
    if not any(inside for _, inside in counts):
        return Counter()
    opened: list[tuple[str, list[str]]] = []
    depth = 0
    for found in _TOKEN.finditer(page):
        name, closing = (found[3] or "").lower(), found[2]
        if name in ("article", "main"):
            depth = max(0, depth + (-1 if closing else 1))
            for _, names in opened:  # what holds the main text is no furniture
                counts.update((f".{mark}", True) for mark in names)
            opened = []
        elif closing:
            place = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), len(opened))
            counts.update((f".{mark}", depth > 0) for _, names in opened[place:] for mark in names)
            del opened[place:]
        elif name and name not in VOID and (not opened or depth == 0 or names_of(found[4])):
            opened.append((name, names_of(found[4])))
    return counts


class Weights(NamedTuple):
    tags: dict[str, float]  # what each tag takes from a run's score, a word giving 1
    classes: dict[str, bool]  # whether a class is furniture


def fit_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Learn from about ``sample_pages`` pages with an ``article`` or ``main`` element.

    They are chosen by a hash of their html.  A tag that is as usual inside the
    main text as words are costs little, one usual outside costs several words.  A class
    that always stands outside is furniture; one that stands inside is judged by its name.
    """
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = sample_pages / max(1, labelled.count())
    chosen = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share * (1 << 30)).select("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                counts.update(count_tags(page.as_py()))
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.bool_()),
             pa.array([counts[k] for k in keys], pa.int64())], ["tag", "inside", "times"])

    found = chosen.mapInArrow(run, "tag string, inside boolean, times bigint").groupBy("tag", "inside").agg(
        F.sum("times").alias("times")).collect()
    times = {(r["tag"], r["inside"]): r["times"] for r in found}
    words = math.log((times.get(("", True), 0) + 1) / (times.get(("", False), 0) + 1))
    odds = {tag: math.log((times.get((tag, True), 0) + 1) / (times.get((tag, False), 0) + 1))
            for tag, _ in times if tag and tag[0] != "."}
    classes = {tag[1:]: True for (tag, inside), n in times.items()
               if tag[:1] == "." and not inside and n >= SHOWN and (tag, True) not in times}
    return Weights({tag: min(MOST, max(LEAST, words - own)) for tag, own in odds.items()} | {"article": BORDER, "main": BORDER},
                   classes)


def enclosing_span(parts: list[tuple[str, str, bool]], first: int, last: int) -> tuple[int, int]:
    """The run ``parts[first:last]``, extended to the ends of the content element that encloses it.

    That is the innermost ``article`` or ``main``, or else the innermost ``section``
    or ``div``.  A run in none of these takes in whole what it begins and ends in,
    and what stands beside that up to the next part of the page.
    """
    opened, elements, names = [], [], Counter()
    for i, (name, closing, furniture) in enumerate(parts):
        if furniture or name not in PARTS:
            continue
        if not closing:
            opened.append((name, i))
            names[name] += 1
        elif names[name]:
            ended = ""
            while ended != name:  # elements left open within it end with it
                ended, begin = opened.pop()
                names[ended] -= 1
                elements.append((ended, begin, i))
    elements += [(name, begin, len(parts)) for name, begin in reversed(opened)]
    for kinds in (("article", "main"), ("section", "div")):
        for name, begin, end in elements:  # inner ones come first
            if name in kinds and begin < first and last <= end:
                return begin, end
    begins = [begin for _, begin, end in elements if begin < first < end < last]
    ends = [end + 1 for _, begin, end in elements if first < begin < last <= end]
    first, last = min(begins, default=first), min(len(parts), max(ends, default=last))
    borders = [name in PARTS and not furniture for name, _, furniture in parts]
    while first and not borders[first - 1]:
        first -= 1
    while last < len(parts) and not borders[last]:
        last += 1
    return first, last


def main_text(page: str | None, weights: Weights) -> str:
    """The main text of a page, its blocks joined by line breaks."""
    parts = list(tokens(page or "", weights.classes))
    best = score = 0.0
    start, span = 0, (0, 0)
    for i, (name, value, furniture) in enumerate(parts):
        if furniture:
            score -= 0.01  # so that a run doesn't end with it
        elif name:
            score -= weights.tags.get(name, 0.5)
        else:
            score += len(value.split())
        if score <= 0:
            score, start = 0.0, i + 1
        elif score > best:
            best, span = score, (start, i + 1)
    if best:
        span = enclosing_span(parts, *span)
    blocks = [[]]
    for name, value, furniture in parts[span[0]:span[1]]:
        if name and name not in INLINE:
            blocks.append([])
        elif not furniture:
            blocks[-1].append(" " if name == "br" else "" if name else value)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of the main text of each row of ``pages`` (page_id, url, html).

    A header inside an article is left out like any other.  A null or empty html has the
    empty text.  Repeated rows give repeated rows;
    other columns are ignored.
    """
    weights = fit_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py(), weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")
