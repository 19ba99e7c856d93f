"""Benchmark items inside documents: MinHash containment search with an exact check.

Items are short and documents long, so what counts is containment, the share of an
item's five-word shingles that a document has. A document that contains an item holds
most of any selection of its shingle hashes too. Items are partitioned by size, and each partition
keeps so many hashes that a document with the required share of
shingles must have at least one of them; so the search misses nothing. It keeps those that the fewest items have, and
of these the smallest: a phrase that many items share, such as the wording of a question, brings no document
together with all of them. Documents stream past these few hashes, and each document and item that meet are then
compared shingle by shingle. An item shorter than a shingle is one shingle of its own length.

All steps are DataFrame expressions. The item tables are written first, so Spark knows
their size and broadcasts them only while they are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import text as T
from seatwise.sources.workspace import write_step

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


# Characters of scripts that put no spaces between words (Thai and Lao, Burmese, Khmer, Japanese and Chinese); each counts as a word.
# Ranges, since looking up the script of every character takes much longer.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty array for null."""
    spaced = F.regexp_replace(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), r"[^\p{L}\p{M}\p{N}]+", " ")
    spaced = F.trim(spaced)
    return F.when(F.coalesce(F.length(spaced), F.lit(0)) > 0, F.split(spaced, " ")).otherwise(F.array().cast("array<string>"))


def _shingles(text: Column, size: int, form) -> Column:
    """``form`` of each run of ``size`` words; none if there are fewer.

    The words are bound to a variable of an outer ``transform``: named twice, they
    would be cut from the text again for every shingle.
    """

    def runs(words: Column) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: form(F.slice(words, i, size)))

    return F.transform(F.array(plain_words(text)), runs)[0]


def _joined(shingle: Column) -> Column:
    return F.array_join(shingle, " ")


def item_shingles(items: DataFrame, size: int, containment: float) -> DataFrame:
    """Items with their distinct shingles and the hashes to search for.

    A partition holds the items of 2**p up to 2**(p + 1) - 1 shingles. An item of n shingles
    may lack floor((1 - containment) * n) of them, and the partition searches for one hash more
    than its largest items may lack.
    """
    sized = (
        items.select("item_id", F.array_distinct(_shingles(F.col("text"), size, _joined)).alias("shingles"))
        .where(F.size("shingles") > 0)
        .distinct()
        .withColumn("n_shingles", F.size("shingles"))
        .withColumn("partition", F.floor(F.log2("n_shingles")))
        .withColumn("item", F.xxhash64("item_id", "shingles"))
    )
    lacking = F.floor((1 - containment) * F.pow(F.lit(2.0), F.col("partition") + 1) + 1e-9).cast("int")
    hashes = F.transform("shingles", lambda s: F.xxhash64(F.split(s, " ")))
    each = sized.select("item", (lacking + 1).alias("wanted"), F.explode(hashes).alias("hash"))
    holders = each.groupBy("hash").agg(F.count("*").alias("items"))
    rarest = each.join(holders, "hash").groupBy("item", "wanted").agg(F.array_sort(F.collect_list(F.struct("items", "hash"))).alias("all"))
    chosen = rarest.select("item", F.slice("all.hash", F.lit(1), F.col("wanted")).alias("rarest"))
    return sized.join(chosen, "item").select("item", "item_id", "n_shingles", "shingles", "rarest")


def find_items(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """Documents that contain a benchmark item.

    ``items`` has item_id and text. Returns doc_id, item_id, n_shingles (distinct shingles of
    the item), n_found (those in the document) and containment, their ratio, one row per
    document and item from ``containment`` on.

    Letter case and punctuation don't matter. In scripts without spaces each character counts as a word. An item of fewer words
    than a shingle must be in the document word for word. Null and empty texts
    contain and match nothing. Rows without a doc_id are not reported. Repeated rows
    count once; where an id has several texts, the best match counts. Other columns are ignored.
    """
    return _find_items(docs, items, size, containment, 1)


def _find_items(docs: DataFrame, items: DataFrame, size: int, containment: float, least_words: int) -> DataFrame:
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sized = write_step(
        items.select("item_id", "text", F.least(F.size(plain_words(F.col("text"))), F.lit(size)).alias("words")), "benchmark-sizes")
    # At most ``size`` lengths; usually all items are as long as a shingle.
    lengths = sorted(r.words for r in sized.where(F.col("words") >= least_words).select("words").distinct().collect())
    found = [_items_of_length(docs, sized.where(F.col("words") == n), n, containment) for n in lengths or [size]]
    best = F.max(F.struct("containment", "n_found", "n_shingles")).alias("best")
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.n_shingles", "best.n_found", "best.containment")


def _items_of_length(docs: DataFrame, items: DataFrame, size: int, containment: float) -> DataFrame:
    known = write_step(item_shingles(items, size, containment), "benchmark-items")
    wanted = write_step(known.select("item", F.explode("rarest").alias("hash")), "benchmark-hashes")
    hashes = docs.select("doc_id", F.explode(_shingles(F.col("text"), size, F.xxhash64)).alias("hash"))
    met = write_step(hashes.join(wanted, "hash").select("doc_id", "item").distinct(), "benchmark-candidates")
    return (
        docs.join(met, "doc_id")
        .join(known.drop("rarest"), "item")
        .withColumn("shared", F.array_intersect("shingles", _shingles(F.col("text"), size, _joined)))
        .select("doc_id", "item_id", "n_shingles", F.size("shared").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= containment - 1e-9)
    )


def without_items(
    docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, containment: float = CONTAINMENT, least_words: int = 3
) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without a doc_id stay.

    Items of fewer than ``least_words`` words remove nothing: ordinary texts have such words too. ``find_items`` reports them.
    """
    found = _find_items(docs, items, size, containment, least_words)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` inside texts of ``documents``."""
    return find_items(T.read(spark, root, "documents"), T.read(spark, root, "benchmark"))
