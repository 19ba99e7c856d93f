"""Passages that an earlier document already has, cut from all later ones.

A window is 13 consecutive words. A word goes if a window over it also occurs in a document of
smaller doc_id. Comparing windows by a 64-bit hash would do, but most windows are found nowhere
else, and moving them all costs more than the texts. So the work is done in two passes:

1. Each window names an anchor, the run of 5 words in it with the smallest hash. Equal
   windows name equal anchors, and neighbouring windows mostly share one, so there are five times
   fewer. Only anchors that two documents have can lie in a repeated window.
2. The windows on those anchors are hashed, and the smallest doc_id of each decides.

A passage that very many documents share is no bottleneck: a document adds one row per
window, spread over all tasks by hash, so even a window in every document is a small part of
all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from seatwise.llm import text as T

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
_KEPT_WORDS = 200_000


class _Hashes(dict):
    """Hashes of the words met lately."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _KEPT_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes; empty if there are fewer."""
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (runs ^ (runs >> np.uint64(32))).view(np.int64)


def window_anchors(words: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The anchor of each window: its smallest hash of a run of ``anchor`` words."""
    runs = run_hashes(words, anchor)
    if len(words) < window:
        return runs[:0]
    return np.lib.stride_tricks.sliding_window_view(runs, window - anchor + 1).min(1)


def covered(starts: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:n_words] > 0


_LONGS = ArrayType(LongType())
_CUT = StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])


def cut_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Every document without the words that repeat a passage of a document with a smaller doc_id.

    Returns doc_id, text (the kept words joined by single spaces), n_words (before) and
    n_removed; one row per row of ``docs``. Windows are judged on the texts as given, not on what
    is left of them. Null and empty texts, and texts shorter than a window, lose nothing; null
    becomes empty. Rows of one doc_id do not repeat each other. A row without a doc_id
    keeps its whole text and takes nothing from others. Other columns are ignored.
    """

    @F.arrow_udf(_LONGS)
    def anchors(texts: pa.Array) -> pa.Array:
        known = _Hashes()
        return pa.array([np.unique(window_anchors(known.of(t.split()), window, anchor)) for t in T.utf8(texts)], pa.list_(pa.int64()))

    @F.arrow_udf(_LONGS)
    def windows(texts: pa.Array, shared: pa.Array) -> pa.Array:
        known, rows = _Hashes(), []
        for text, wanted in zip(T.utf8(texts), shared, strict=True):
            words = known.of(text.split())
            on_shared = np.isin(window_anchors(words, window, anchor), wanted.values.to_numpy())
            rows.append(np.unique(run_hashes(words, window)[on_shared]))
        return pa.array(rows, pa.list_(pa.int64()))

    @F.arrow_udf(_CUT)
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        known, rows = _Hashes(), []
        for text, gone in zip(T.utf8(texts), repeated, strict=True):
            words = kept = text.split()
            if gone.is_valid:
                starts = np.flatnonzero(np.isin(run_hashes(known.of(words), window), gone.values.to_numpy()))
                kept = [w for w, out in zip(words, covered(starts, len(words), window).tolist(), strict=True) if not out]
            rows.append({"text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null")
    same = Window.partitionBy("hash")
    shared = (
        named.select("doc_id", F.explode(anchors("text")).alias("hash"))
        .select("doc_id", "hash", F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last"))
        .where("first < last")
        .groupBy("doc_id")
        .agg(F.collect_list("hash").alias("hashes"))
    )
    repeated = (
        named.join(shared, "doc_id")
        .select("doc_id", F.explode(windows("text", "hashes")).alias("hash"))
        .withColumn("first", F.min("doc_id").over(same))
        .where("first < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("hash").alias("hashes"))
    )
    nameless = docs.where("doc_id is null").withColumn("hashes", F.lit(None).cast(_LONGS))
    return (
        named.join(repeated, "doc_id", "left")
        .unionAll(nameless)
        .select("doc_id", cut("text", "hashes").alias("cut"))
        .select("doc_id", "cut.*")
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words cut from each row of ``documents``, with the SHA-256 of what is kept."""
    return cut_repeats(T.read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
