"""Operators on documents against brute-force answers over small tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from connscope.llm import decontamination, language, language_model, near_duplicates, packing, sharding
from connscope.llm.tokens import TokenEncoder

SCHEMA = "doc_id long, text string, lang string, value string, leaks string, score string, print string"
WORDS = "the of and on thing ring stone water light over under green seven walk talk sing".split()


def table(spark, rows):
    """Rows of (doc_id, text, lang) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "v", "l", "s", "p") for r in rows], SCHEMA)


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + str(chance.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base, long = prose(1, 60), prose(2, 3000)
    texts = [base, base, base.upper(), base + " end", base.replace(" ", "\n", 5), " ".join(base.split()[:50]),
             base + " " + prose(3, 30), long, long + " tail", prose(4, 4), prose(4, 4), "one", "", "   ", None, "é ü\tß",
             "x  y\n\n z "]
    found = [(i * 3 + 1, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)]
    return found + [found[0], (4, base, "en"), (None, base, None), (None, None, "en")]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def test_near_duplicates_equal_brute_force(spark, rows):
    sets = [(d, shingles(t)) for d, t, _ in rows if d is not None]
    lowest = {i: d for i, (d, _) in enumerate(sets)}
    for _ in sets:
        for i, (_, x) in enumerate(sets):
            for j, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    lowest[i] = min(lowest[i], lowest[j])
    want = Counter((d, len(s), lowest[i], d == lowest[i]) for i, (d, s) in enumerate(sets))
    want.update((None, len(shingles(t)), None, True) for d, t, _ in rows if d is None)
    assert Counter(map(tuple, near_duplicates.near_duplicates(table(spark, rows)).collect())) == want


def test_family_of_near_copies_stays_whole(spark, monkeypatch):
    """Long lists are compared with their centres and, where those fail, with the whole family."""
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 3)
    base = prose(7, 120).split()
    chance, rows = random.Random(5), []
    for i in range(60):
        words = list(base)
        for _ in range(chance.randrange(5)):
            words[chance.randrange(120)] = f"new{i}"
        rows.append((i, " ".join(words), None))
    test_near_duplicates_equal_brute_force(spark, rows)


def test_sets_just_below_the_sketch_size_are_linked_with_longer_ones(spark):
    rows, want = [], {}
    for short in range(60, 64):
        for long in range(78, 85):
            for _ in range(5):
                first, words = len(rows), [f"w{len(rows)}x{i}" for i in range(long + 4)]
                rows += [(first, " ".join(words[:short + 4]), None), (first + 1, " ".join(words), None)]
                want |= {first: first, first + 1: first if 100 * short >= 75 * long else first + 1}
    found = near_duplicates.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_scores_equal_a_direct_computation(spark, rows):
    found = language_model.score_texts(table(spark, rows), F.col("doc_id") % 4 == 0).collect()
    tokens = {i: ["^", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "$"] for i, (_, t, _) in enumerate(rows)}
    training = [tokens[i] for i, (d, _, _) in enumerate(rows) if d is None or d % 4]
    one, two = Counter(w for t in training for w in t[1:]), Counter(p for t in training for p in zip(t, t[1:]))
    n, v = sum(one.values()), len(one)
    want = []
    for i, (doc, _, _) in enumerate(rows):
        base = score = 0.0
        for before, word in zip(tokens[i], tokens[i][1:]):
            p = (one[word] + 0.1) / (n + 0.1 * (v + 1))
            seen = len(training) if before == "^" else one[before]
            base += math.log10(p)
            score += math.log10((two[before, word] + 20 * p) / (seen + 20))
        want.append((doc, bool(doc) and doc % 4 == 0, len(tokens[i]) - 1, sum(w in one for w in tokens[i][1:]), n,
                     round(base, 6), round(score, 6)))
    got = [(*r[:5], round(r[5], 6), round(r[6], 6)) for r in found]
    assert Counter(got) == Counter(want)


def distance(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        now = [i]
        for j, y in enumerate(text, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (x != y)))
        row = now
    return min(row)


def test_bit_parallel_distance():
    chance = random.Random(1)
    for _ in range(300):
        item, text = ("".join(chance.choices("abc", k=n)) for n in (chance.randint(1, 12), chance.randint(0, 20)))
        assert decontamination.Item(0, item, 0.1).distance(text) == distance(item, text)


def test_leaks_equal_brute_force():
    chance = random.Random(4)
    held = 0
    for share in (0.08, 0.2, 0.3):
        for _ in range(150):
            items = [(i, "".join(chance.choices("abc", (5, 2, 1), k=chance.randint(1, 70)))) for i in range(6)]
            text = ""
            for _, item in chance.sample(items, 3):  # made-up passages with random edits
                chars = list(item)
                for _ in range(chance.randint(0, 1 + int(1.3 * share * len(item)))):
                    at = chance.randrange(len(chars) + 1)
                    chars[at: at + chance.randint(0, 1)] = chance.choice(["", "a", "b", "x"])
                text += "".join(chars) + "".join(chance.choices("abcx", k=chance.randint(0, 9)))
            far = {i: distance(item, text) for i, item in items}
            want = {i: far[i] for i, item in items if far[i] <= int(len(item) * share)}
            found = decontamination.Finder(items, share, least_chars=0).find(text)
            assert found == want
            held += sum(d > 0 for d in want.values())
    assert held > 300


def test_leaks_with_edits_are_found(spark, rows):
    items = {1: prose(11, 30), 2: prose(12, 40), 3: "too short", 4: None, 5: prose(13, 30)}
    typos = items[1].replace("t", "T", 3).replace("a", "", 2).replace(" ", "\n ", 4)
    more = [(100, "before " + typos + " after", None), (101, prose(14, 50) + items[2], None),
            (102, items[5][: len(items[5]) // 2], None)]
    benchmark = spark.createDataFrame([*items.items(), (None, items[5])], "item_id long, text string")
    found = decontamination.mark_leaks(table(spark, rows + more), benchmark)
    assert found.columns == [*(n for n in table(spark, rows).columns if n != "leaks"), "leaks"]
    assert found.count() == len(rows + more)
    held = {(r.doc_id, leak.item_id): leak.distance for r in found.where("size(leaks) > 0").collect() for leak in r.leaks}
    assert held == {(100, 1): 2, (101, 2): 0}


def test_items_that_share_a_number_and_their_beginning_are_all_found():
    start = prose(15, 6)
    items = [(1, f"{start} {prose(16, 30)}"), (1, f"{start} {prose(17, 30)}")]
    for order in (items, items[::-1]):
        assert [decontamination.Finder(order, 0.08).find(f"so {text} end") for _, text in items] == [{1: 0}, {1: 0}]


def test_short_items_are_found_between_word_borders(spark):
    items = [(1, "Who wrote  Emma?"), (2, "art"), (3, "日本の首都はどこ"), (4, " \n"), (5, "कि"), (6, "")]
    texts = ["So who wrote\nemma? Austen", "who wrote emma", "a party, smart arts", "smart (Art)", "問題日本の首都はどこですか", "किताब की", "वह कि"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0), (3, 2, 0), (4, 3, 0), (6, 5, 0)]


def test_languages_of_held_out_texts(spark, rows):
    words = {"en": "the of and that with from this have not are", "de": "der die und nicht mit von dass ist ein auf"}
    chance = random.Random(3)
    made = [(1000 + i, " ".join(chance.choices(words[lang].split(), k=12)), lang)
            for i, lang in enumerate(["en", "de"] * 60)]
    found = language.held_out_languages(table(spark, made + [(1, None, "en"), (2, "12 ½ ²!?", "de"), (3, "", None)])).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(made) + 3
    assert all(got[d].lang_pred == lang and 0 < got[d].score <= 1 and not got[d].rejected for d, _, lang in made)
    assert all(got[d].lang_pred == "und" and got[d].score == 0 and got[d].rejected for d in (1, 2, 3))
    assert {d for d in got if got[d].held_out} == {d for d in got if zlib.crc32(str(d).encode()) % 5 == 0}


def test_texts_in_an_unlearned_language_are_rejected_at_any_length(spark):
    words = {"en": "the of and that with from this have not are was but they you his her would there been when",
             "de": "der die und nicht mit von dass ist ein auf werden auch sich einer haben nach noch wird durch sind"}
    other = "että kuin myös ovat kanssa jälkeen hänen sekä vuonna mutta olla joka tämä niin mukaan kaikki vielä"
    chance = random.Random(5)
    text = lambda source: " ".join(chance.choices(source.split(), k=chance.choice([5, 8, 15, 60, 200])))
    made = [(i, text(words[lang]), lang) for i, lang in enumerate(["en", "de"] * 200)]
    made += [(1000 + i, text(other), None) for i in range(100)]
    got = language.held_out_languages(table(spark, made)).collect()
    trigrams = {d: int((language.trigram_counts(pa.array([t])) > 0).sum()) for d, t, _ in made}
    for short in (True, False):
        known, unknown = ([r.rejected for r in got if (r.doc_id < 1000) is kind and (trigrams[r.doc_id] < 60) is short]
                          for kind in (True, False))
        assert len(unknown) > 20 and np.mean(known) < 0.02 and np.mean(unknown) > 0.9


def test_shards(spark, rows):
    tree, grown = sharding.regular_tree(12, racks=2, rack_size=3), sharding.regular_tree(13, racks=2, rack_size=3)
    many = [*rows, *((10_000 + i, str(i), None) for i in range(600))]
    found = sharding.assign_shards(table(spark, many), tree, grown).collect()
    assert len(found) == len(many)
    assert all(r.grown_shard in (r.shard, 12) for r in found) and any(r.grown_shard == 12 for r in found)
    for shard in range(12):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own))) and len(own) > 20
    size = Counter((d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t, _ in many)
    assert size == Counter((r.doc_id, r.size, r.text_crc32) for r in found)


def test_more_weight_draws_rows_into_its_own_subtree_only(spark):
    tree = sharding.regular_tree(12, racks=2, rack_size=3)
    heavier = [s._replace(weight=3.0) if s.number == 4 else s for s in tree]
    ids = spark.range(3000).select(sharding.shard_of(F.col("id"), tree).alias("a"),
                                   sharding.shard_of(F.col("id"), heavier).alias("b")).where("a <> b").collect()
    assert ids and all(r.b < 6 for r in ids)  # shards 0 to 5 are the region of shard 4


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_the_tokenizers_library(tokenizer, rows):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(tokenizer)
    texts = [t for _, t, _ in rows] + ["a", " a", "a ", "\n", "it's 'the\n'S", "<|endoftext|> x", "a  b", "a\t b",
                                       "x　\ny c", "日本語 テキスト\n中"]
    for got, text in zip(TokenEncoder(tokenizer).encode(pa.array(texts)), texts):
        assert list(got) == direct.encode(text or "", add_special_tokens=False).ids


def test_sequences_hold_every_id_once(spark, rows, tokenizer):
    encode = TokenEncoder(tokenizer).encode
    found = packing.pack_documents(table(spark, rows), tokenizer, length=64, with_ids=True).collect()
    texts = Counter((d, tuple(encode(pa.array([t], pa.string()))[0]) + (1,)) for d, t, _ in rows)
    stream = sorted(found, key=lambda r: (r.sequence_id, r.offset))
    assert [r.sequence_id * 64 + r.offset for r in stream] == [sum(r.length for r in stream[:i]) for i in range(len(stream))]
    whole, held = Counter(), []
    for r in stream:
        held = held + r.ids if r.start else r.ids
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        if len(held) == r.doc_tokens:
            whole[r.doc_id, tuple(held)] += 1
    assert whole == texts


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_documents_table(spark, tokenizer):
    none = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    tree = sharding.regular_tree(4)
    for found in (near_duplicates.near_duplicates(none), language_model.score_texts(none, F.lit(False)),
                  decontamination.mark_leaks(none, benchmark), language.held_out_languages(none),
                  sharding.assign_shards(none, tree, tree), packing.pack_documents(none, tokenizer)):
        assert found.count() == 0
