"""The mix against targets worked out by hand and by filling sources one by one."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from seatwise.llm import mixing as M
from tests.llm.support import DOCUMENTS, prose


def plain_targets(sizes):
    """Share by weight; stop full sources and share what is over until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, total = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if target[s] > 2 * sizes[s]]
        if not over:
            return full | target
        full |= {s: 2.0 * sizes[s] for s in over}


def table(spark, spec):
    rows = [(i, None if n is None else prose(i, n), "en", source, 0) for i, (source, n) in enumerate(spec)]
    return spark.createDataFrame(rows, DOCUMENTS)


SPEC = [("b", 4000), ("a", 100), ("a", 30), (None, 700), ("B", 900), ("é", 5), ("", 60), ("b", 0), ("b", None), ("z", None)] + [("c", 7)] * 300


def test_targets_and_taken_words(spark):
    docs = table(spark, SPEC).withColumn("size", F.lit("other")).withColumn("block", F.lit(1)).withColumn("number", F.lit(1))
    docs = docs.unionAll(docs.where("doc_id = 7"))
    got = M.taken_words(docs, block_words=16, shard_blocks=50).collect()
    assert len(got) == len(SPEC) + 1
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        source, n = SPEC[r.doc_id]
        assert r.size == (n or 0) and r.taken <= 2 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    want = plain_targets(sizes)
    for source in sizes:
        assert abs(targets[source] - want[source]) < 1e-6
        assert abs(taken[source] - want[source]) <= 16
    assert sorted(map(tuple, got)) == sorted(map(tuple, M.taken_words(docs.repartition(5), block_words=16, shard_blocks=50).collect()))


def test_blocks_hold_the_words_taken(spark):
    docs = table(spark, SPEC)
    blocks = M.mixed_blocks(docs, block_words=16, shard_blocks=50).collect()
    words = defaultdict(Counter)
    for b in blocks:
        assert 0 < len(b.text.split()) <= 16
        words[b.source].update(b.text.split())
    taken = Counter()
    for r in M.taken_words(docs, block_words=16, shard_blocks=50).collect():
        taken[SPEC[r.doc_id][0]] += r.taken
    assert {s: c.total() for s, c in words.items()} == {s: n for s, n in taken.items() if n}
    assert len({b.shard for b in blocks}) > 3


def test_each_pass_is_a_permutation():
    for size in (1, 2, 3, 17, 256, 1000):
        slots = np.arange(2 * size)
        blocks = M.permuted(slots, np.full(2 * size, size), np.full(2 * size, 5))
        assert sorted(blocks[:size]) == sorted(blocks[size:]) == list(range(size))
        assert size < 17 or (blocks[:size] != blocks[size:]).any()


def test_empty_tables(spark):
    docs = table(spark, [("a", 3)])
    assert M.taken_words(docs.where("false")).count() == 0
    assert [tuple(r) for r in M.taken_words(table(spark, [("a", None)])).collect()] == [(0, 0, 0, 0.0, 0)]
    assert M.mixed_blocks(docs.where("false")).count() == 0
