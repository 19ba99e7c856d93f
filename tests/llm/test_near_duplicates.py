"""Groups of near-duplicate documents against a comparison of all pairs."""

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from seatwise.llm import near_duplicates as N
from tests.llm.support import documents, prose


def plain_fingerprint(text):
    """Bit by bit, straight from the definition."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable id by comparing all pairs until nothing changes."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_the_comparison_of_all_pairs(spark):
    base = prose(1, 400)
    words = base.split()
    texts = [base, base, base.upper(), " ".join([*words[:200], "x", *words[201:]]), prose(2, 50), None, "", " \n ",
             "One", "one two", "one two three", "Straße İ  nbsp", prose(3, 3000), "a b " * 500]
    texts += [" ".join([*words[:k], "y", *words[k + 1:]]) for k in range(0, 390, 13)]
    got = {r.doc_id: r for r in N.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


def test_links_over_many_blocks_and_random_flips(spark):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = set(centres.tolist())
    for centre in centres[:4]:
        for _ in range(60):
            flipped = int(centre)
            for bit in draw.choice(64, draw.integers(1, 6), replace=False):
                flipped ^= 1 << int(bit)
            prints.add(flipped)
    numbered = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in numbered.items()], "fingerprint bigint, id bigint")
    want = plain_groups(numbered)
    for block in (7, 50_000):
        roots = {r.node: r.root for r in N.component_roots(N.fingerprint_links(table, block=block)).collect()}
        assert {i: roots.get(i, i) for i in numbered} == want


def test_every_close_pair_shares_a_key():
    draw = np.random.default_rng(9)
    for _ in range(2000):
        a = int(draw.integers(0, 1 << 63, dtype=np.uint64))
        b = a
        for bit in draw.choice(64, 3, replace=False):
            b ^= 1 << int(bit)
        keys = N.ring_keys(np.array([a, b], np.uint64))
        assert any(
            x == y and len(N._close(N._rotated(np.uint64(a), int(x) >> 60), N._rotated(np.array([b], np.uint64), int(x) >> 60), int(x) >> 60, 3))
            for x, y in zip(*keys, strict=True)
        )


def test_one_document_of_each_group_stays(spark):
    base = prose(1, 300)
    docs = documents(spark, [(5, base), (2, base), (2, base), (9, prose(4, 300)), (None, base), (None, None)])
    docs = docs.withColumn("fingerprint", F.lit("kept")).withColumn("component_id", F.lit(None).cast("int"))
    kept = N.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, -1, 2, 9]


def test_different_texts_with_one_id_stay(spark):
    docs = documents(spark, [(5, prose(1, 300)), (5, prose(2, 300)), (5, prose(3, 300)), (5, prose(3, 300))])
    assert N.without_near_duplicates(docs).count() == 3


def test_empty_table(spark):
    empty = documents(spark, ["x"]).where("false")
    assert N.near_duplicate_groups(empty).count() == 0
    assert N.without_near_duplicates(empty).count() == 0
