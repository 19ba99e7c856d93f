"""Piece counts against cutting the longest piece off again and again."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatwise.llm import token_counts as C
from tests.llm.support import documents, prose


def plain_count(word, pieces):
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), None)
        if size is None:
            return 1
        word, n = word[size:], n + 1
    return n


@settings(max_examples=400, deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=6).map(str.encode), max_size=14), st.text("abcd", max_size=14).map(str.encode))
def test_counts_equal_greedy_cutting(pieces, word):
    assert C.PieceCounter(pieces).count(word) == plain_count(word, pieces)


def test_documents_with_a_public_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], C.VOCABULARY_FILE)
    pieces = set(C.read_pieces(path))
    texts = [None, "", " \n", "The quick  brown fox", "Größe 漢字 \U0001f600 \x00", "antidisestablishmentarianism " * 3, prose(1, 400), "x" * 5000]
    docs = documents(spark, texts).withColumn("n_tokens", F.lit("other")).withColumn("counted", F.lit(0))
    got = C.count_tokens(docs, pieces, kept_words=3).orderBy("doc_id").collect()
    want = [[plain_count(b" " + w, pieces) for w in (t or "").encode().split()] for t in texts]
    assert [tuple(r) for r in got] == [(i, len(w), sum(w)) for i, w in enumerate(want)]
    assert C.count_tokens(docs.where("false"), pieces).count() == 0


@pytest.mark.parametrize("pieces", [[], [b""]])
def test_empty_vocabulary_knows_nothing(pieces):
    assert C.PieceCounter(pieces).count(b"ab") == 1
    assert C.PieceCounter(pieces).count(b"") == 0
