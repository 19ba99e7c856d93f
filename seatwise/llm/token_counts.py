"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is held as a trie with failure links: where no piece goes on, the link
leads to the state after the longest matches that are settled by then, and the number of
pieces settled on the way was counted when the trie was built (Song et al., "Fast
WordPiece Tokenization"). So a word's count takes time in proportion to its length, and
no piece is ever cut out.

Words repeat, so each Python process keeps the counts of words it has met lately.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seatwise.llm import text as T

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
KEPT_WORDS = 200_000


class PieceCounter:
    """Number of greedy longest-match pieces of a byte string."""

    def __init__(self, pieces: Iterable[bytes]):
        self.next: dict[int, int] = {}  # (state, byte) packed in one integer -> state
        ends, children = [False], [[]]
        for piece in pieces:
            state = 0
            for byte in piece:
                step = state << 8 | byte
                if step not in self.next:
                    self.next[step] = len(ends)
                    children[state].append(byte)
                    ends.append(False)
                    children.append([])
                state = self.next[step]
            ends[state] = state > 0
        self.fail: list[int] = [-1] * len(ends)  # -1: no match can go on
        self.settled: list[int] = [0] * len(ends)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte in children[parent]:
                state = self.next[parent << 8 | byte]
                waiting.append(state)
                if ends[state]:
                    self.fail[state], self.settled[state] = 0, 1
                    continue
                link, settled = self.fail[parent], self.settled[parent]
                while link >= 0 and link << 8 | byte not in self.next:
                    settled += self.settled[link]
                    link = self.fail[link]
                if link >= 0:
                    self.fail[state], self.settled[state] = self.next[link << 8 | byte], settled

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; a word that the vocabulary cannot spell is one unknown piece."""
        state = pieces = 0
        for byte in word:
            while (step := self.next.get(state << 8 | byte)) is None:
                pieces += self.settled[state]
                state = self.fail[state]
                if state < 0:
                    return 1
            state = step
        while state:
            pieces += self.settled[state]
            state = self.fail[state]
            if state < 0:
                return 1
        return pieces


class _Counts(dict):
    """Counts of words as they follow a space, worked out when first asked for."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        self[word] = n = self.counter.count(b" " + word)
        return n


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, pieces: Iterable[bytes], kept_words: int = KEPT_WORDS) -> DataFrame:
    """Words and tokens of every document.

    Each word is matched with the space before it; white space otherwise has no tokens.
    Returns doc_id, n_words and n_tokens, one row per row of ``docs``. A null or empty text
    has none of either. ``pieces`` is one tokenizer's vocabulary, which the driver sends to
    every executor. Columns other than doc_id and text are ignored.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))
    counted = StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType())])

    @F.arrow_udf(counted)
    def counts(texts: pa.Array) -> pa.Array:
        known, words, tokens = _Counts(counter.value), [], []
        for text in T.utf8(texts):
            split = text.split()
            words.append(len(split))
            tokens.append(sum(map(known.__getitem__, split)))
            if len(known) > kept_words:
                known.clear()
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], counted.names)

    return docs.select("doc_id", counts(F.col("text")).alias("counted")).select("doc_id", "counted.*")


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table.

    ``vocabulary`` is the path of a rank file that the driver can read; by default
    the 50k byte vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(T.read(spark, root, "documents"), read_pieces(path))
