"""Mix sources to target weights in blocks of fixed length.

The documents of a source are laid end to end and cut into blocks of equally many words.
Each source gets as many slots of the mix as its target asks for. How many of them fall into each
output shard is a multinomial draw, and the slots run through the source's blocks in a
pseudorandom order: a keyed permutation of the block numbers, a new one for each pass, that
is computed per slot and never stored. Slots and blocks then meet in a join on the block number.

Every block is used once before any is used again, so no document is repeated more often than
its source's target needs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from seatwise.llm import text as T
from seatwise.sources.workspace import write_step

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 17
_RUN = 4096  # slots that one row stands for until they are written out
_PACK_DOCS = 5000  # documents whose words one task counts up in order


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source with its number, size, documents, and the words to take from it.

    Sources in code point order, null last, have ``weights`` in turn. Together they get ``share``
    times all words, none more than ``most`` times its own; what that leaves over goes to the others
    by weight. So the target is the smaller of ``most`` sizes and ``level`` weights, where
    ``level`` makes the sum right: the largest of the levels that follow from taking the
    sources that fill up first, one after the other, as full.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("number", number)
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("number") % len(weights) + 1))
        .withColumn("most", most * F.col("source_size"))
        .withColumn("level", (share * F.sum("source_size").over(everything) - before) / others)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "number", "source_size", "documents", "target")
    )


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(slots: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The block for each slot: pass ``slot // size`` over the blocks in an order set by key and pass.

    A four-round Feistel network permutes the next power of four; numbers beyond ``size`` go
    through it again until they fall inside.
    """
    slots, sizes, keys = (np.asarray(a).astype(np.uint64) for a in (slots, sizes, keys))
    key = _mixed(keys + np.uint64(0x9E3779B97F4A7C15) * (slots // sizes + np.uint64(1)))
    bits = np.ceil(np.log2(np.maximum(sizes, 2).astype(float)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    out, todo = slots % sizes, np.arange(len(slots))
    while len(todo):
        left, right = out[todo] >> bits[todo], out[todo] & mask[todo]
        for turn in range(1, 5):
            left, right = right, left ^ (_mixed(right + key[todo] * np.uint64(2 * turn + 1)) & mask[todo])
        out[todo] = left << bits[todo] | right
        todo = todo[out[todo] >= sizes[todo]]
    return out.astype(np.int64)


@F.arrow_udf(LongType())
def _block(slots: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
    return pa.array(permuted(*(a.to_numpy(zero_copy_only=False) for a in (slots, sizes, keys))))


_DRAWN = StructType([StructField(n, LongType()) for n in ("shard", "first", "slots")])


@F.arrow_udf(ArrayType(_DRAWN))
def _drawn(slots: pa.Array, shards: pa.Array, keys: pa.Array) -> pa.Array:
    """How many of a source's slots fall into each output shard, and the first of them."""
    rows = []
    for n, parts, key in zip(*(a.to_pylist() for a in (slots, shards, keys)), strict=True):
        counts = np.random.default_rng(key % (1 << 63)).multinomial(n, np.full(parts, 1 / parts))
        firsts = np.cumsum(counts) - counts
        rows.append([{"shard": int(i), "first": int(firsts[i]), "slots": int(counts[i])} for i in np.flatnonzero(counts)])
    return pa.array(rows, pa.list_(pa.struct([(f, pa.int64()) for f in _DRAWN.names])))


def draw_slots(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The mix as rows (number, shard, slot, block): which block of which source fills each slot."""
    blocks = F.ceil(F.col("source_size") / block_words)
    # Slots are counted in blocks of the source's mean length, as the last block may be short.
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("bigint")
    spread = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        targets.where("source_size > 0")
        .select("number", blocks.cast("bigint").alias("blocks"), slots.alias("slots"), F.xxhash64(F.lit(seed), "number").alias("key"))
        .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_blocks).cast("bigint"))
        .where("slots > 0")
        .select("number", "blocks", "key", F.explode(_drawn("slots", "shards", "key")).alias("drawn"))
        # Long runs of slots are cut, so that many tasks write them out.
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("drawn.slots") - 1) / _RUN))))
        .repartition(spread, "number", "drawn.shard", "part")
        .withColumn("last", F.least(F.col("drawn.slots"), (F.col("part") + 1) * _RUN) - 1)
        .withColumn("nth", F.explode(F.sequence(F.col("part") * _RUN, F.col("last"))))
        .select("number", "blocks", "key", "drawn.shard", (F.col("drawn.first") + F.col("nth")).alias("slot"))
        .select("number", "shard", "slot", _block("slot", "blocks", "key").alias("block"))
    )


def lay_out(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` with its source's columns and ``offset``, the words before each document in its source.

    A source is counted up in packs of documents, which are then shifted by the packs before
    them, so a large source is spread over many tasks. ``pack`` and ``nth`` tell equal rows apart.
    """
    packs = F.ceil(F.col("documents") / _PACK_DOCS).cast("bigint")
    rows = (
        sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("pack", F.pmod(F.xxhash64("doc_id"), packs))
    )
    ordered = Window.partitionBy("number", "pack").orderBy("doc_id", "size")
    totals = rows.groupBy("number", "pack").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("number").orderBy("pack").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("number", "pack", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("shift"))
    return (
        rows.withColumn("nth", F.row_number().over(ordered))
        .withColumn("inside", F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(shifts, ["number", "pack"])
        .withColumn("offset", F.col("shift") + F.col("inside"))
        .drop("shift", "inside", "documents")
    )


def _first_and_last(block_words: int) -> tuple[Column, Column]:
    return F.floor(F.col("offset") / block_words), F.floor((F.col("offset") + F.col("size") - 1) / block_words)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", "text").withColumn("size", T.word_count(F.col("text")))


def taken_words(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """How many words of every document the mix takes.

    Returns doc_id, size (words of the text), source_size, target (words asked of its source)
    and taken (repeats counted); one row per row of ``docs``. The same rows and ``seed`` give the
    same mix. Null and empty texts have size 0. A null source is a source of its own, the last.
    Repeated rows are documents of their own. Other columns are ignored.
    """
    sized = write_step(_sized(docs).drop("text"), "mix-sizes")
    targets = write_step(source_targets(sized, weights, share, most), "mix-targets")
    slots = write_step(draw_slots(targets, block_words, shard_blocks, seed), "mix-slots")
    times = slots.groupBy("number", "block").agg(F.count("*").alias("times"))
    first, last = _first_and_last(block_words)
    blocks = F.when(F.col("size") > 0, F.sequence(first, last))
    inside = F.least(F.col("offset") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest("offset", F.col("block") * block_words)
    return (
        lay_out(sized, targets)
        .withColumn("block", F.explode_outer(blocks))
        .join(times, ["number", "block"], "left")
        .groupBy("doc_id", "size", "source_size", "target", "number", "pack", "nth")
        .agg(F.coalesce(F.sum(inside * F.col("times")), F.lit(0)).cast("bigint").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mixed_blocks(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: shard, slot (in order within its source), source and text of every block.

    A block is ``block_words`` words joined by spaces, from one or more documents of a source;
    a source's last block may be shorter. Takes what ``taken_words`` reports.
    """
    pieces_of = ArrayType(StructType([StructField("block", LongType()), StructField("text", StringType())]))

    @F.arrow_udf(pieces_of)
    def pieces(texts: pa.Array, offsets: pa.Array) -> pa.Array:
        rows = []
        for text, offset in zip(T.utf8(texts), offsets.to_pylist(), strict=True):
            words, at, row = text.split(), 0, []
            while at < len(words):
                block, into = divmod(offset + at, block_words)
                row.append({"block": block, "text": b" ".join(words[at:at + block_words - into])})
                at += block_words - into
            rows.append(row)
        kind = pa.list_(pa.struct([("block", pa.int64()), ("text", pa.binary())]))
        return pa.array(rows, kind).cast(pa.list_(pa.struct([("block", pa.int64()), ("text", pa.string())])))

    sized = _sized(docs)
    targets = write_step(source_targets(sized.drop("text"), weights, share, most), "mix-targets")
    blocks = (
        lay_out(sized, targets)
        .select("number", "source", "offset", F.explode(pieces("text", "offset")).alias("piece"))
        .groupBy("number", "piece.block")  # the keys of the join below, which so needs no further shuffle
        .agg(F.first("source").alias("source"), F.array_sort(F.collect_list(F.struct("offset", "piece.text"))).alias("pieces"))
        .select("number", "source", "block", F.array_join("pieces.text", " ").alias("text"))
    )
    # Written first: Spark would take rows that are spun out of a few for a few, and broadcast them.
    slots = write_step(draw_slots(targets, block_words, shard_blocks, seed), "mix-slots")
    return slots.join(blocks, ["number", "block"]).select("shard", "slot", "source", "text")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each row of ``documents``."""
    return taken_words(T.read(spark, root, "documents"))
