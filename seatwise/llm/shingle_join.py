"""Groups of documents whose sets of word shingles are similar (Jaccard), found exactly.

All shingles stand in one global order, that of their 64-bit hashes. The order is cut into
fragments, and each fragment is counted by itself:

1. Equal sets are one set from here on, so copies cost nothing further.
2. Per fragment, one task sees which shingles there belong to several sets, and how many
   sets. Summed over the fragments, this tells how much of a set any other set has. Less than the
   threshold: the set has no partner and is done. In most corpora few sets are left.
3. The sets that are left form clusters: if two are similar, they share one of their rarest
   shingles (prefix filter, rarest first by the counts of step 2), so nothing links two clusters.
4. Within a cluster the overlaps of pairs are counted fragment by fragment and summed per pair.
   One set is compared with all that are not yet reached; those it reaches leave the rest and come
   next. So a group of near copies costs little more than its size, and only a
   spanning tree is written, never all pairs.

A cluster too large for one task is cut into blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import text as T
from seatwise.llm.components import component_roots
from seatwise.sources.workspace import write_step

SHINGLE_WORDS = 5
PERCENT = 80
FRAGMENT = 1 << 22  # shingles that one task counts at once
LEAST_FRAGMENTS = 64  # several for each task of a small corpus, so that tasks are alike in size
BLOCK = 1 << 22  # shingles of one cluster that a task holds once (two blocks: twice)
_TEXTS = 2000  # texts cut into shingles at once
_MULTIPLIER, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def _mixed(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each run of word hashes; the order of the words counts."""
    total = np.zeros(len(words[0]), np.uint64)
    for word in words:
        total = (total ^ word) * _MULTIPLIER
        total ^= total >> _SHIFT
    return total


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as ascending 64-bit hashes.

    A-Z count as a-z. A text of fewer words than a shingle has is one shingle; a null or blank text has none.
    """
    # A copy first: a slice that is cast to large strings reads wrong bytes when it is lower-cased.
    texts = texts.take(pa.array(np.arange(len(texts)))).cast(pa.large_string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, edges = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    edges = np.concatenate([[0], np.cumsum(real)])[edges]
    coded = words.filter(pa.array(real)).dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64)
    hashes = hashes[coded.indices.to_numpy()] if len(hashes) else hashes
    runs = _mixed([hashes[i:len(hashes) - size + 1 + i] for i in range(size)]) if len(hashes) >= size else hashes[:0]

    sets = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        else:
            sets.append(_mixed([hashes[i:i + 1] for i in range(start, end)]) if end > start else hashes[:0])
    return sets


def _set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def with_set_key(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, the number of distinct shingles and a key that equal sets share (null for an empty set)."""

    @F.arrow_udf("n bigint, key bigint")
    def described(texts: pa.Array) -> pa.Array:
        sets = [s for i in range(0, len(texts), _TEXTS) for s in shingle_sets(texts[i:i + _TEXTS], size)]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        keys = np.fromiter(map(_set_key, sets), np.uint64, len(sets)).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(keys, mask=sizes == 0)], ["n", "key"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), described("text").alias("s")).select(
        "doc_id", "s.n", "s.key")


_PARTS = "fragment int, keys binary, sizes binary, counts binary, hashes binary"


def _cut(batches: Iterator[pa.RecordBatch], size: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """For each fragment, the shingles that the texts have in it: one row for many texts, packed."""
    for batch in batches:
        for i in range(0, batch.num_rows, _TEXTS):
            sets = [s for s in shingle_sets(batch.column(0)[i:i + _TEXTS], size) if len(s)]
            if not sets:
                continue
            keys = np.fromiter(map(_set_key, sets), np.uint64, len(sets))
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            fragment = (hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
            order = np.argsort(fragment, kind="stable")
            edges = np.searchsorted(fragment[order], np.arange(fragments + 1))
            rows = []
            for f in np.flatnonzero(np.diff(edges)):
                at = order[edges[f]:edges[f + 1]]
                counts = np.bincount(owner[at], minlength=len(sets))
                here = counts > 0
                rows.append((int(f), *(x.tobytes() for x in (keys[here], sizes[here], counts[here], hashes[at]))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 4, strict=True)],
                ["fragment", "keys", "sizes", "counts", "hashes"],
            )


_SHARED = "key bigint, n bigint, shingles array<bigint>, holders array<int>"


def _shared_in_fragment(parts: pa.Table) -> pa.Table:
    """Per set, its shingles in this fragment that other sets have too, and how many sets have each."""
    keys, sizes, counts, hashes = (
        np.frombuffer(b"".join(parts[name].to_pylist()), kind)
        for name, kind in (("keys", np.int64), ("sizes", np.int64), ("counts", np.int64), ("hashes", np.uint64))
    )
    _, first = np.unique(keys, return_index=True)
    once = np.zeros(len(keys), bool)
    once[first] = True
    hashes, owner = hashes[np.repeat(once, counts)], np.repeat(np.flatnonzero(once), counts[once])
    order = np.argsort(hashes)
    edges = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0, [True]]))
    holders = np.empty(len(hashes), np.int32)
    holders[order] = np.repeat(np.diff(edges), np.diff(edges))
    shared = holders > 1
    has = np.bincount(owner[shared], minlength=len(keys))
    sets = np.flatnonzero(has)
    offsets = pa.array(np.concatenate([[0], np.cumsum(has[sets])]), pa.int32())
    return pa.table({
        "key": keys[sets],
        "n": sizes[sets],
        "shingles": pa.ListArray.from_arrays(offsets, pa.array(hashes[shared].view(np.int64))),
        "holders": pa.ListArray.from_arrays(offsets, pa.array(holders[shared])),
    })


def sets_with_partners(docs: DataFrame, total: int, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The distinct sets that could be similar to another: key, n, their shared shingles (rarest first) and ``prefix``.

    ``total`` is the number of shingles in all texts; it decides how many fragments there are.
    Two similar sets have one of the first ``prefix`` shingles in common.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fragments = max(LEAST_FRAGMENTS, partitions, math.ceil(total / FRAGMENT))
    least = F.ceil(F.col("n") * percent / 100)  # of its shingles, a partner has at least so many
    return (
        docs.select("text")
        .mapInArrow(lambda batches: _cut(batches, size, fragments), _PARTS)
        .groupBy("fragment")
        .applyInArrow(_shared_in_fragment, _SHARED)
        .groupBy("key", "n")
        .agg(F.sort_array(F.flatten(F.collect_list(F.arrays_zip("holders", "shingles")))).alias("shared"))
        .where(F.size("shared") >= least)
        # Shingles that no other set has come first in the order; they use up part of the prefix.
        .select("key", "n", F.col("shared.shingles").alias("shingles"),
                (F.size("shared") - least + 1).cast("int").alias("prefix"))
    )


def _links(sets: pa.Table, percent: int) -> pa.Table:
    """Links that join all sets of the table that are connected by similar pairs."""
    keys, n = sets["key"].to_numpy(), sets["n"].to_numpy()
    lists = sets["shingles"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = pc.list_value_length(lists).to_numpy()
    distinct, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    owner = np.repeat(np.arange(len(keys)), lengths)
    own_edges = np.concatenate([[0], np.cumsum(lengths)])
    width = max(1, len(distinct) // max(1, len(codes) // (1 << 20)))
    fragments = [(owner[at], codes[at]) for low in range(0, len(distinct), width)
                 for at in [np.flatnonzero((codes >= low) & (codes < low + width))]]

    left, marked = np.ones(len(keys), bool), np.zeros(len(distinct), bool)
    a, b = [], []
    for root in range(len(keys)):
        if not left[root]:
            continue
        left[root], frontier = False, [root]
        while frontier and left.any():
            one = frontier.pop()
            mine = codes[own_edges[one]:own_edges[one + 1]]
            marked[mine] = True
            overlap = sum(np.bincount(who[marked[what]], minlength=len(keys)) for who, what in fragments)
            marked[mine] = False
            found = np.flatnonzero(left & (100 * overlap >= percent * (n[one] + n - overlap)))
            if len(found):
                left[found] = False
                fragments = [(who[keep], what[keep]) for who, what in fragments for keep in [left[who]]]
                frontier.extend(found.tolist())
                a.append(keys[found])
                b.append(np.full(len(found), keys[root]))
    none = np.empty(0, np.int64)
    return pa.table({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})


def similar_set_links(sets: DataFrame, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between keys that connect all similar sets of ``sets_with_partners``."""
    rare = sets.select("key", F.explode(F.slice("shingles", F.lit(1), F.col("prefix"))).alias("shingle"))
    heads = rare.groupBy("shingle").agg(F.min("key").alias("head"), F.count("*").alias("sets")).where("sets > 1")
    clusters = component_roots(rare.join(heads, "shingle").select(F.col("key").alias("a"), F.col("head").alias("b")))
    members = sets.select("key", "n", "shingles").join(clusters, F.col("key") == F.col("node"), "left").withColumn(
        "cluster", F.coalesce("root", "key"))
    sizes = members.groupBy("cluster").agg(
        F.count("*").alias("sets"), F.ceil(F.sum(F.size("shingles")) / block).cast("int").alias("blocks")).where("sets > 1")
    placed = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    # Each block meets every other one; a cluster of one block meets itself.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or other != block")
    return (
        met.select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                   "key", "n", "shingles")
        .groupBy("cluster", "low", "high")
        .applyInArrow(lambda table: _links(table, percent), "a bigint, b bigint")
    )


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of each document: everything reachable over pairs with a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles (its distinct shingles) and component_id, the smallest doc_id that the
    document reaches, itself included; one row per row of ``docs``. A-Z count as a-z.

    A null, empty or blank text has no shingles and is linked with nothing; a text shorter than a shingle is one
    shingle. A row without a doc_id links nothing and has no component. Repeated rows give
    repeated results; rows that share a doc_id but not the text count as different documents. Other columns are ignored.
    """
    known = docs.where("doc_id is not null")
    prints = write_step(with_set_key(docs, size), "set-keys")
    total = prints.agg(F.sum("n")).first()[0] or 0
    sets = write_step(sets_with_partners(known, total, size, percent), "sets-with-partners")
    roots = component_roots(similar_set_links(sets, percent))

    first = prints.where("doc_id is not null and key is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    grouped = write_step(
        first.join(roots, F.col("key") == F.col("node"), "left").select("key", F.coalesce("root", "key").alias("root"), "first"),
        "set-groups")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    component = write_step(grouped.join(smallest, "root").select("key", "component_id"), "set-components")
    linked = prints.where("doc_id is not null and key is not null").join(component, "key").select("doc_id", "n", "component_id")
    alone = prints.where("doc_id is null or key is null").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.unionAll(alone).withColumnRenamed("n", "n_shingles")


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the ``documents`` table: five-word shingles, a similarity of 0.8 or more."""
    return similar_groups(T.read(spark, root, "documents"))
