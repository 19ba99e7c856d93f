"""Groups by shingle similarity against a comparison of all pairs."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from seatwise.llm import shingle_join as S
from seatwise.llm.components import component_roots
from tests.llm.support import documents, prose


def plain_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(sets):
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def edited(text, edits, seed):
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"e{pick.randrange(10**6)}"
    return " ".join(words)


def corpus():
    """Made-up texts: near copies around the threshold, chains, shared passages, short and odd texts."""
    base, passage = prose(1, 150), prose(2, 60)
    texts = [base, base, base.upper(), None, "", " \n\x0b ", "One", "one", "one two three", "a b c d e", "a b c d e f",
             "Straße İ nbsp\xa0x", "x " * 400, "x " * 900, prose(3, 4000)]
    texts += [edited(base, k % 5, k) for k in range(40)]
    texts += [f"{prose(100 + i, 50)} {passage}" for i in range(30)]
    words = prose(7, 200).split()
    texts += [" ".join(words[i:i + 100]) for i in range(0, 100, 9)]  # each overlaps the next
    texts += [prose(8, 12), edited(prose(8, 12), 1, 1), prose(9, 30) + " tail", prose(9, 30)]
    return texts


def test_groups_equal_the_comparison_of_all_pairs(spark):
    texts = corpus()
    got = {r.doc_id: r for r in S.similar_groups(documents(spark, texts)).collect()}
    sets = {i: plain_set(t) for i, t in enumerate(texts)}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    want = plain_groups(sets)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(texts) - 20


def test_blocks_give_the_same_groups(spark):
    texts = corpus()
    docs = documents(spark, texts)
    keys = {r.doc_id: r.key for r in S.with_set_key(docs).collect()}
    sets = S.sets_with_partners(docs, 10_000)
    groups = []
    for block in (S.BLOCK, 1500):
        roots = {r.node: r.root for r in component_roots(S.similar_set_links(sets, block=block)).collect()}
        groups.append({i: roots.get(k, k) for i, k in keys.items()})
    assert groups[0] == groups[1]


def test_other_thresholds(spark):
    texts = [edited(prose(1, 80), k, k) for k in range(12)]
    sets = {i: plain_set(t) for i, t in enumerate(texts)}
    got = {r.doc_id: r.component_id for r in S.similar_groups(documents(spark, texts), percent=100).collect()}
    assert got == {i: min(j for j in sets if sets[j] == sets[i]) for i in sets}


def test_odd_rows(spark):
    text = prose(1, 50)
    docs = documents(spark, [(4, text), (4, text), (4, prose(2, 50)), (2, text), (None, text), (None, None), (9, None)])
    docs = docs.withColumn("key", F.lit("x")).withColumn("n", F.lit(None).cast("int")).withColumn("component_id", F.lit(1))
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in S.similar_groups(docs).collect())
    assert got == [(-1, -1), (-1, -1), (2, 2), (4, 2), (4, 2), (4, 4), (9, 9)]
    assert S.similar_groups(docs.where("false")).count() == 0


def test_shingles_do_not_depend_on_the_batch():
    texts = corpus()
    together = S.shingle_sets(pa.array(texts))
    for text, shingles in zip(texts, together, strict=True):
        alone = S.shingle_sets(pa.array([None, text, "x"]))[1]
        assert alone.tolist() == shingles.tolist()
    assert [s.tolist() for s in S.shingle_sets(pa.array(texts)[9:40])] == [s.tolist() for s in together[9:40]]
