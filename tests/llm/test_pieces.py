"""SentencePiece ids against the library's own, text by text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from connscope.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "   ", "a", " two  spaces ", "line\nbreaks\r\n\tand tabs", "<s> </s> <unk> <0x41>", "▁ ▁▁x", "é 你好，世界 😀\x00",
         "a" * 3000, "=" * 999, " " * 777, "你好的" * 2000, "ab" * 5000, "word " * 300_000, "ﬁ ½ ² ｆｕｌｌ"]


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return pieces.PieceEncoder(file.read())


def test_ids_equal_the_library(encoder):
    assert [ids.tolist() for ids in encoder.encode(TEXTS)] == encoder.library.encode(TEXTS, add_bos=True, add_eos=True)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.text(), st.text("abcdehionrst .,\n▁0é好")), min_size=1, max_size=8))
def test_ids_of_random_texts(encoder, texts):
    texts = [text.encode("utf-8", "ignore").decode() for text in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == encoder.library.encode(texts, add_bos=True, add_eos=True)


def test_backtracking_equals_merging_under_random_orders():
    """Small invented vocabularies, in which longest pieces are often wrong."""
    chance = np.random.default_rng(3)
    for _ in range(200):
        names = {"".join(chance.choice(list("abc"), chance.integers(2, 6))) for _ in range(25)}
        order = {name: float(chance.integers(0, 12)) for name in names}
        encoder = pieces.PieceEncoder.__new__(pieces.PieceEncoder)
        encoder.prepare(order, set("abc"))
        for _ in range(20):
            word = "".join(chance.choice(list("abcd"), chance.integers(0, 30)))
            assert encoder.split(word) == pieces.merge(word, order)


def test_documents(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(1, None), (None, "no id"), (1, "a"), (1, "a")]
    docs = spark.createDataFrame([(*row, 5, "x") for row in rows], "doc_id long, text string, n_tokens int, ids string")
    want = Counter()
    for doc, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want[doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
             hashlib.sha256(library.decode(ids).encode()).hexdigest()] += 1
    assert Counter(map(tuple, pieces.encode_documents(docs, MODEL).collect())) == want
    assert pieces.encode_documents(docs.limit(0), MODEL).count() == 0
    whole = pieces.encode_documents(docs.where("doc_id = 4"), MODEL, with_ids=True).first()
    assert whole["decoded"] == " two  spaces " and whole["ids"] == library.encode(whole["decoded"], add_bos=True, add_eos=True)
