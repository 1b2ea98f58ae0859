"""Operators on pages, embeddings and conversations against brute-force answers and round trips."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from connscope.llm import chat, embeddings, main_text, warc


def test_archived_pages_come_back(spark):
    pages = [(1, "http://a/", "<p>x</p>"), (5, "http://b/ü?q=1 2", "<p>x</p>"), (3, None, None), (4, "http://c/", ""),
             (6, "http://d/\r\nX: y", "é" * 5000), (-2, "http://e/", "<p>x</p>"), (6, "http://d/\r\nX: y", "é" * 5000),
             (None, "http://g/", "<p>x</p>"), (None, None, "<p>only here</p>"), (None, None, "<p>only here</p>"),
             *((100 + i, f"http://f/{i}", f"<html><p>page number {i} of many</p></html>") for i in range(200))]
    table = spark.createDataFrame([(*p, "d", "o") for p in pages],
                                  "page_id long, url string, html string, digest string, original string")
    largest = {}
    for number, _, html in pages:
        known = [n for n in (number, largest.get(html or "")) if n is not None]
        largest[html or ""] = max(known, default=None)
    want = Counter()
    for number, _, html in pages:
        data, first = (html or "").encode(), largest[html or ""]
        want[number, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
             "response" if first == number else "revisit", None if first == number else first] += 1
    assert Counter(map(tuple, warc.archive_pages(table).collect())) == want
    assert warc.archive_pages(table.limit(0)).count() == 0


def test_records_are_frames_of_their_own():
    records = [warc.build_record(i, f"http://a/{i}", b"<p>some words of page %d</p>" % i * 9, None, "2026-01-01T00:00:00Z")
               for i in range(300)]
    data = warc.build_archive(records)
    assert len(data) < sum(map(len, records)) / 3
    assert [warc.page_of(h["WARC-Record-ID"]) for h, _ in warc.read_archive(data)] == list(range(300))


def test_vectors_equal_brute_force(spark):
    chance = np.random.default_rng(1)
    base = chance.standard_normal((12, 16))
    rows = [(int(i), (base[i % 12] + chance.standard_normal(16) * (i // 12) * 0.03).tolist(), int(i % 3)) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, rows[0][1], None), (203, None, 0), (204, [0.0] * 16, 0),
             (205, [float("nan")] * 16, 0), (206, [None] * 16, 0), (207, [], 0), (208, [1.0, 2.0], 0), rows[3]]
    table = spark.createDataFrame([(*r, "k") for r in rows], "vec_id long, embedding array<float>, label int, keys string")
    usable = [v is not None and label is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v)
              for _, v, label in rows]
    unit = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if ok else None
            for (_, v, _), ok in zip(rows, usable)]
    near = [[i != j and usable[i] and usable[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j])
             and unit[i] @ unit[j] >= 0.98 for j in range(len(rows))] for i in range(len(rows))]
    lowest = [r[0] for r in rows]
    for _ in rows:
        lowest = [min([lowest[i], *(lowest[j] for j in range(len(rows)) if near[i][j])]) for i in range(len(rows))]
    want = Counter((r[0], sum(near[i]), lowest[i], r[0] == lowest[i]) for i, r in enumerate(rows))
    assert max(map(sum, near)) > 3
    assert Counter(map(tuple, embeddings.near_duplicate_vectors(table).collect())) == want
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_compared_share_falls_while_recall_holds():
    chance = np.random.default_rng(8)
    base = chance.standard_normal((1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    away = chance.standard_normal(base.shape)
    away -= (away * base).sum(axis=1, keepdims=True) * base
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    shares = []
    for largest in (1000, 1_000_000, 100_000_000):
        plan = embeddings.plan_tables(largest, 0.98)
        keys, others = (embeddings.bucket_keys(v, *plan) for v in (base, 0.98 * base + (1 - 0.98 ** 2) ** 0.5 * away))
        assert (keys == others).any(axis=1).mean() >= 0.999  # pairs at exactly the least cosine
        shares.append(np.mean([(keys[:, t, None] == keys[None, :, t]).mean() - 1 / len(keys) for t in range(6)]))
    assert shares[0] > 20 * shares[1] > 400 * shares[2]


def test_archives_reach_object_stores_by_sparks_names():
    assert warc.arrow_uri("s3a://bucket/a b") == "s3://bucket/a b"
    assert warc.arrow_uri("file:/tmp/x") == warc.arrow_uri("file:///tmp/x") == "file:///tmp/x"
    assert warc.arrow_uri("hdfs://name/x") == "hdfs://name/x"


def test_windows_keep_to_their_tokens_in_any_script(spark):
    import os

    from tokenizers import Tokenizer

    real = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    said = ["日本語の文章です。😀🎉 " * 5, "Это русский текст, и он не очень короткий. " * 4, "plain words of an English turn " * 6, "हिन्दी में " * 8]
    rows = [(c, i, ("user", "assistant")[i % 2], said[(i + c) % 4 if c < 4 else c % 4]) for c in range(8) for i in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns).collect()
    assert len(windows) > 16 and max(len(real.encode(w.text).ids) for w in windows) <= chat.TOKENS
    measured = chat.format_windows(turns.withColumn("size", F.lit(1000)), turn_tokens="size")
    assert measured.where("size(split(text, '</turn>')) > 3").isEmpty()


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 8)
    test_vectors_equal_brute_force(spark)


def test_conversations_come_back_from_their_windows(spark):
    # made-up turns, some of which imitate the template's marks
    turns = [(1, i, ("system", "user", "assistant")[min(i, 1 + i % 2)], f"turn {i} " + "word " * (60 * (i % 7))) for i in range(40)]
    turns += [(2, 0, None, "<\\turn <turn a>\n</turn>\n>\n"), (2, 1, "a>\n<turn", ""), (2, 2, "assistant", "x>\\\n</turn>"),
              (3, 0, "assistant", None), (3, None, "user", "x"), (3, 0, "assistant", None), (4, 0, "assistant", "long " * 5000)]
    table = spark.createDataFrame([(*t, "w") for t in turns], "conv_id long, turn long, role string, text string, window string")
    windows = chat.format_windows(table, tokens=600, history_tokens=100).collect()
    assert max(w.window for w in windows) > 5
    assert all(len(w.text.encode()) / 4 <= 600 for w in windows if w.conv_id == 1)
    assert all(w.text.startswith("<turn system>") for w in windows if w.conv_id == 1)
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    for conv in (1, 2, 3, 4):
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == conv))
        said = "".join(f"{r}\n{x}\n" for _, _, r, x in own)
        targets = "".join(x for _, _, r, x in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == (
            len(own), hashlib.sha256(said.encode()).hexdigest(), len(targets), hashlib.sha256(targets.encode()).hexdigest())
    assert chat.conversation_digests(table.limit(0)).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<div class="top-menu"><ul><li><a href="/">Home</a></li><li><a href="/x">More of this</a></li></ul></div>
<{0}><h1>A &amp; B</h1><p>One two <b>th</b>ree,&nbsp;four.<div class="ads">Buy this thing now</div><p>Five
 six  seven.<!-- <p>no</p> --></p><div id="comments"><p>First comment of a reader</p></div></{0}>
<footer>&copy; somebody</footer></body></html>"""


def test_main_text_of_labelled_and_other_pages(spark):
    pages = [(i, f"http://a/{i}", PAGE.format("article")) for i in range(20)]
    pages += [(100, "u", PAGE.format("section")), (101, None, None), (102, "u", ""), (103, "u", "plain words only"),
              (104, "u", "<p>never closed <b"), pages[0]]
    table = spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, text string")
    got = main_text.extract_main_text(table).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got)
    assert text[0] == text[100] == "A & B\nOne two three, four.\nFive six seven."
    assert (text[101], text[102], text[103]) == ("", "", "plain words only")
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_furniture_without_end_tags():
    def kept(page):
        return main_text.main_text(page, main_text.Weights({}, {})).split("\n")

    story, more = "one two three four five six", "seven eight nine ten eleven"
    assert kept(f"<p>{story}<p class=ad>buy <b>this</b> <input> now<p>{more}") == [story, more]
    assert kept(f"<div><p>{story}<p class=notice>we moved</div>{more}") == [story, more]
    assert kept(f"<ul><li>{story}<li class=promo><p>buy</p><ul><li>a<li>b</ul> now<li>{more}</ul>") == [story, more]
    assert kept(f"<table><tr><td>{story}<td class=ad>buy<tr><td>{more}</table>") == [story, more]
    assert kept(f"<div class=ad>buy<p>now<div>a</div>b</div><p>{more}") == [more]
    assert kept(f"<html><head><title>t</title><body class='page with-sidebar'><div id=has-menu>{story}</div>") == [story]


def test_names_that_only_sound_like_furniture():
    def kept(page):
        return main_text.main_text(page, main_text.Weights({}, {})).split("\n")

    story = "one two three four five six"
    assert kept(f"<article><h2 id='share-prices-fall'>Shares</h2><p>{story}</article>") == ["Shares", story]
    assert kept(f"<article><section id='search-algorithms'><p>{story}</section></article>") == [story]
    assert kept(f"<div class='post comments-open'><p>{story}</div>") == [story]
    assert kept(f"<article><svg class='i'/><p>{story}<svg><text>icon</text></svg></article>") == [story]
    assert kept(f"<article><title-bar>Bar</title-bar><p>{story}</article>") == ["Bar", story]
    for name in ("cookie-notice", "comment-list", "site_footer", "sidebar"):
        assert kept(f"<article><p>{story}</p><div class='x {name}'>not this</div><p>{story}</article>") == [story, story]
    assert kept(f"<article><div class='entry-header'><h1>Shares</h1></div><p>{story}</article>") == ["Shares", story]


def test_classes_are_learned_from_labelled_pages(spark):
    story = "one two three four five six seven"
    page = "<div class='{0}'><div class=zz>buy this now</div><{1} class=story><p>{2}</p><div class=tip>try it</div></{1}></div>"
    rows = [(i, f"u{i}", page.format("wrap", "article", f"{i} {story}")) for i in range(60)]
    rows.append((100, "u", f"<div class=page><p>{story}</p><div class=zz>buy this now</div><div class=tip>try it</div><p>{story}</p></div>"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert main_text.fit_weights(table).classes == {"zz": True}
    assert main_text.extract_main_text(table).where("page_id = 100").first().text == f"{story}\ntry it\n{story}"


def test_short_lists_and_links_at_the_ends_are_kept():
    weights = {"li": 2.0, "ul": 2.0, "a": 2.0, "p": 0.5, "div": 1.0, "article": 5.0, "main": 5.0}
    story = "one two three four five six seven eight nine ten"
    items = "<ul>" + "<li>a b</li>" * 20 + "</ul>"
    ends = "<ul><li>Low cost</li><li class=ad>buy</li><li>Fast start</li></ul>"
    body = f"{ends}<p>{story}</p>{items}<div><p>{story} more</p></div>{ends}<p>See <a>here</a></p>"
    want = ["Low cost", "Fast start", story, *["a b"] * 20, f"{story} more", "Low cost", "Fast start", "See here"]
    menu = "<div><a>Home</a> <a>News</a></div>"
    for page in (f"<body>{menu}<article>{body}</article>{menu}</body>", f"{menu}<main><div>{body}</div></main>{menu}",
                 f"<body>{menu}<div><p>{story}</p>{ends}</div>{menu}", f"<body>{menu}<p>{story}</p>{ends}{menu}</body>"):
        short = "<article>" not in page and "<main>" not in page
        assert main_text.main_text(page, main_text.Weights(weights, {})).split("\n") == ([story, "Low cost", "Fast start"] if short else want)
    two = f"<article>{ends}<p>{story * 3}</p></article><article><p>{story * 3}</p>{ends}</article>"
    assert main_text.main_text(f"<body>{menu}{two}{menu}", main_text.Weights({}, {})).split("\n") == [
        "Low cost", "Fast start", story * 3, story * 3, "Low cost", "Fast start"]
