"""The Merkle manifest against one built directly from the rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from connscope.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number long, tree string"


def hashed(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc, source, lang, n_chars, text) -> str:
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text)))


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def climb(levels: list[list[str]], place: int, folded: str) -> tuple[str, str]:
    proof = ""
    for level in levels[:-1]:
        first = place // 8 * 8
        run = level[first:first + 8]
        proof += "".join(run[:place - first] + run[place - first + 1:])
        run[place - first] = folded
        folded, place = hashed(*run), place // 8
    return proof, folded


def expected(rows: list[tuple]) -> Counter:
    groups: dict = {}
    for doc, text, lang, source, n_chars in rows:
        back = text and text.replace("A", "a")
        groups.setdefault(lang, []).append(
            ((doc is not None, doc or 0), leaf(doc, source, lang, n_chars, text), leaf(doc, source, lang, n_chars, back), doc))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [levels_of([own for _, own, _, _ in sorted(groups[x], key=lambda m: m[:2])]) for x in order]
    last = levels_of([tree[-1][0] for tree in trees])
    found: Counter = Counter()
    for number, lang in enumerate(order):
        for place, (_, own, back, doc) in enumerate(sorted(groups[lang], key=lambda m: m[:2])):
            below, folded = climb(trees[number], place, back)
            above, folded = climb(last, number, folded)
            found[doc, own, trees[number][-1][0], last[-1][0], hashed(below + above), folded, folded == last[-1][0]] += 1
    return found


def verified(spark, rows: list[tuple], **settings) -> Counter:
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    return Counter(map(tuple, manifest.verify_documents(docs, F.translate("text", "A", "a"), **settings).collect()))


@pytest.mark.parametrize("few_nodes", [20_000, 1])
def test_equals_a_manifest_built_directly(spark, few_nodes):
    rows = [(i * 7 % 1000, ("A" if i % 3 else "b") + f" text {i}", "en", "web", i) for i in range(600)]
    rows += [(i, f"é{i}", lang, None, None) for lang in (None, "", "de", "fr", "Z", "ü", "a", "b", "c") for i in range(9)]
    rows += [(1, None, "lone", "x", 1), (None, "A", "en", None, None), (None, None, None, None, None), (5, "", "de", "", 0)]
    rows += rows[3:6] + [(3, "A" * 100_000, "en", "long", None)]
    assert verified(spark, rows, few_nodes=few_nodes) == expected(rows)


def test_small_tables(spark):
    for rows in ([(1, "A", None, None, None)], [(1, "A", "x", None, None), (2, "b", "y", None, None)],
                 [(i, "A", "x", None, None) for i in range(9)], []):
        found = verified(spark, rows) if rows else Counter()
        assert found == expected(rows) if rows else not found
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.verify_documents(empty).count() == 0
