"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

A fingerprint has one bit per bit of the shingle hashes, set where more than
half of them have it set. Documents are linked when their fingerprints differ
in at most three bits, and a group is everything reachable over such links.

Finding the links without comparing all pairs: cut the 64 bits into a ring of
four segments. If two fingerprints differ in at most 3 bits, the ring has a
segment from which every chain of 1, 2 and 3 segments stays within its share of
the 3 differences: 0, then 1, then 2. So the first segment is equal, the second
differs in at most one bit, and the second and third in at most two together.
Then either both bytes of the second segment are equal, or one of its bytes
and one byte of the third are. Each fingerprint is therefore filed under
4 starts x 5 choices of two bytes, always together with the equal first segment:
20 keys of 32 exact bits. Fingerprints that share a key are candidates; the chain
budgets prune them before the full comparison.

Equal fingerprints are collapsed before any of this. Within a key, links are found
by a search that takes what it reaches out of the remaining candidates, and only a
spanning tree is written, never all pairs. A key with more members than fit in one
block is compared block against block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import text as T
from seatwise.llm.components import component_roots
from seatwise.sources.workspace import write_step

SEED = 42
MAX_BITS = 3
BLOCK = 50_000  # members of one key that a task compares at once
_CHUNK = 1 << 16  # shingle hashes unpacked to bits at once
_BYTE_PAIRS = ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3))
_START_SHIFT, _PAIR_SHIFT = 60, 56


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text as an unsigned integer; 0 without words.

    A-Z count as a-z. A text of fewer words than a shingle has is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.dtype("<u8"))
    ones = sum(
        np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for i in range(0, len(hashes), _CHUNK)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit integer) of every row of ``docs``."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle_words) for t in T.utf8(texts)], np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def _rotated(fingerprints: np.ndarray, start: np.ndarray | int) -> np.ndarray:
    """The ring read from segment ``start``, which comes to the top 16 bits."""
    by = np.asarray(start, np.uint64) * np.uint64(16)
    return (fingerprints << by) | (fingerprints >> ((np.uint64(64) - by) % np.uint64(64)))


def ring_keys(fingerprints: np.ndarray) -> np.ndarray:
    """The 20 keys of each fingerprint, one row each."""
    keys = []
    for start in range(4):
        ring = _rotated(fingerprints, start)
        for pair, chosen in enumerate(_BYTE_PAIRS):
            key = ring >> np.uint64(48)
            for byte in chosen:
                key = key << np.uint64(8) | (ring >> np.uint64(40 - 8 * byte)) & np.uint64(255)
            keys.append(key | np.uint64((start << _START_SHIFT) | (pair << _PAIR_SHIFT)))
    return np.stack(keys, axis=1)


def _close(one: np.uint64, others: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Positions in ``others`` (rings read from ``start``) within ``max_bits`` of ``one``."""
    differing = one ^ others
    chain = np.flatnonzero(np.bitwise_count(differing >> np.uint64(32)) <= 1)
    chain = chain[np.bitwise_count(differing[chain] >> np.uint64(16)) <= 2]
    return chain[np.bitwise_count(differing[chain]) <= max_bits]


def _trees(key: int, fingerprints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is connected among the members of one key."""
    start = int(key) >> _START_SHIFT
    left, left_ids = _rotated(fingerprints, start), ids
    while len(left) > 1:
        frontier, root = [left[0]], left_ids[0]
        left, left_ids = left[1:], left_ids[1:]
        while frontier and len(left):
            found = _close(frontier.pop(), left, start, max_bits)
            if len(found):
                yield left_ids[found], np.full(len(found), root)
                frontier.extend(left[found])
                rest = np.ones(len(left), bool)
                rest[found] = False
                left, left_ids = left[rest], left_ids[rest]


_LINKS = "a bigint, b bigint, key bigint, fingerprint bigint, block int"


def _link_members(batches: Iterator[pa.RecordBatch], max_bits: int, block: int) -> Iterator[pa.RecordBatch]:
    """Links within each key of rows (key, fingerprint, id) that come sorted by key.

    A key is handled when its last row has come. Where it grows over ``block``
    members, each full block is handled by itself and its members are also put out,
    with the block's number, to be compared with the key's other blocks.
    """

    def rows(a=(), b=(), key=(), fingerprint=(), number=0) -> pa.RecordBatch:
        n, link = max(len(a), len(key)), len(a) > 0
        none = lambda kind: pa.nulls(n, kind)
        ids = pa.array(a if link else b, pa.int64())
        return pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(b, pa.int64()) if link else none(pa.int64()),
                none(pa.int64()) if link else pa.array(key, pa.int64()),
                none(pa.int64()) if link else pa.array(fingerprint, pa.int64()),
                none(pa.int32()) if link else pa.array(np.full(n, number), pa.int32()),
            ],
            ["a", "b", "key", "fingerprint", "block"],
        )

    def links(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
        found = [
            tree
            for i, j in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True)
            for tree in _trees(keys[i], prints[i:j], ids[i:j], max_bits)
        ]
        if found:
            yield rows(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))

    held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)]
    number, split = 0, None  # blocks put out so far of the key being split
    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        held = [np.concatenate([h, n.view(h.dtype)]) for h, n in zip(held, new, strict=True)]
        while len(held[0]):
            if split is not None and held[0][0] != split:
                number, split = 0, None
            last = int(np.searchsorted(held[0], held[0][-1]))
            if split is not None or (last == 0 and len(held[0]) > block):
                end = min(block, int(np.searchsorted(held[0], held[0][0], "right")))
                if end == len(held[0]) and end < block:
                    break  # more of this key may come
                part = [h[:end] for h in held]
                yield rows(key=part[0], fingerprint=part[1].view(np.int64), b=part[2], number=number)
                yield from links(*part)
                number, split, held = number + 1, part[0][0], [h[end:] for h in held]
            elif last == 0:
                break
            else:
                yield from links(*(h[:last] for h in held))
                held = [h[last:] for h in held]
    if len(held[0]):
        if split is not None and held[0][0] == split:
            yield rows(key=held[0], fingerprint=held[1].view(np.int64), b=held[2], number=number)
        yield from links(*held)


def _grouped(members: DataFrame, max_bits: int, block: int) -> DataFrame:
    return (
        members.select("key", "fingerprint", "id")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _link_members(batches, max_bits, block), _LINKS)
    )


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all ids whose distinct fingerprints are within ``max_bits``.

    ``prints`` has one row (fingerprint, id) per distinct fingerprint.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the ring of four segments finds differences of up to {MAX_BITS} bits")

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints_, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            keys = ring_keys(prints_.view(np.uint64))
            each = keys.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(prints_, each)), pa.array(np.repeat(ids, each))],
                ["key", "fingerprint", "id"],
            )

    members = prints.select("fingerprint", "id").mapInArrow(filed, "key bigint, fingerprint bigint, id bigint")
    found = write_step(_grouped(members, max_bits, block), "near-links")

    split = found.where("block is not null")
    blocks = split.groupBy("key").agg(F.max("block").alias("last"))
    low = F.lit((1 << _START_SHIFT) - 1)
    across = (
        split.join(blocks, "key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .where("other != block")
        .select(
            # The pair of blocks is a key of its own; it keeps the start of the ring.
            (F.col("key") - F.col("key").bitwiseAND(low)
             + F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).bitwiseAND(low)).alias("key"),
            "fingerprint",
            F.col("a").alias("id"),
        )
    )
    both = _grouped(across, max_bits, 1 << 62)
    return found.where("block is null").select("a", "b").unionAll(both.select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id, the
    smallest doc_id that the document reaches over links of at most ``max_bits``
    differing bits, itself included; one row per row of ``docs``.

    A null, empty or blank text has fingerprint zero and is linked like any other.
    A row without a doc_id keeps its fingerprint, links nothing and has no
    component. Repeated rows give repeated results. Other columns are ignored.
    """
    prints = write_step(with_fingerprint(docs, shingle_words), "fingerprints")
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").cast("bigint").alias("id"))
    distinct = write_step(distinct, "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct, max_bits))
    groups = distinct.join(roots, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one of the smallest doc_id.

    Of repeated rows one stays; rows that share a doc_id but not the text are different documents, and none is
    lost for its id. Rows without a doc_id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    first = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return first.select(docs.columns).unionAll(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, three bits."""
    return near_duplicate_groups(T.read(spark, root, "documents"))
