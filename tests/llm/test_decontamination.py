"""Benchmark items found in documents against comparing every pair."""

import random
import re

from pyspark.sql import functions as F

from seatwise.llm import decontamination as D
from tests.llm.support import documents, prose


def plain_shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def plain_leaks(texts, items):
    found = {}
    for i, text in enumerate(texts):
        for j, item in items:
            size = min(5, len(re.findall(r"[^\W_]+", item or ""))) or 5
            own = plain_shingles(item, size)
            if own and len(own & plain_shingles(text, size)) >= 0.8 * len(own) - 1e-9:
                found[i, j] = len(own & plain_shingles(text, size)), len(own)
    return found


def edited(text, seed, edits):
    words, pick = text.split(), random.Random(seed)
    for at in pick.sample(range(len(words)), edits):
        words[at] = "changed"
    return " ".join(words)


def test_leaks_equal_comparing_every_pair(spark):
    items = [(j, prose(j, 5 + 7 * j)) for j in range(12)] + [(50, "too short"), (51, None), (52, "same words " * 20)]
    texts = [None, "", "same words " * 9, prose(99, 3000)]
    for j, item in items[:12]:
        texts += [f"{prose(100 + j, 400)} {edited(item, j, e)} {prose(200 + j, 30)}" for e in (0, 1, 2) if e < len(item.split())]
    texts += [items[5][1].upper().replace(" ", ", "), " ".join(t for _, t in items[:12])]
    docs = documents(spark, texts).withColumn("item", F.lit(1)).withColumn("hash", F.lit("other")).withColumn("item_id", F.lit(3))
    table = spark.createDataFrame([*items, items[3]], "item_id bigint, text string").withColumn("doc_id", F.lit(0))
    got = {(r.doc_id, r.item_id): (r.n_found, r.n_shingles) for r in D.find_items(docs.unionAll(docs), table).collect()}
    want = plain_leaks(texts, items)
    assert got == want
    assert len({i for i, _ in want}) > 20

    nameless = documents(spark, [(None, items[4][1])])
    kept = D.without_items(docs.drop("item", "hash", "item_id").unionAll(nameless), table)
    assert kept.columns == nameless.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, *sorted(set(range(len(texts))) - {i for i, _ in want})]


def test_short_items_and_texts_without_spaces(spark):
    texts = ["Q: what is photosynthesis? A", "photosynthesis is what", "他说：水的化学式是什么？然后离开了。", "水是什么", "yes and no"]
    items = [(1, "What is photosynthesis?"), (2, "水的化学式是什么"), (3, "Yes"), (4, "天气怎么样")]
    docs, table = documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in D.find_items(docs, table).collect()} == {(0, 1), (2, 2), (4, 3)}
    assert {r.doc_id for r in D.without_items(docs, table).collect()} == {1, 3, 4}  # one word is no reason to go


def test_a_shared_template_is_not_searched_for(spark):
    template = prose(1, 19)
    items = spark.createDataFrame([(j, f"{template} {prose(j + 10, 12)}") for j in range(60)], "item_id bigint, text string")
    chosen = D.item_shingles(items, 5, 0.8).select(F.explode("rarest").alias("hash"))
    assert chosen.groupBy("hash").count().where("count > 1").count() == 0


def test_empty_tables(spark):
    docs = documents(spark, [prose(1, 50)])
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert D.find_items(docs.where("false"), items).count() == 0
    assert D.find_items(docs, items.where("false")).count() == 0
    assert D.find_items(docs, items).count() == 1


def test_no_python_runs_on_the_executors(spark):
    docs = documents(spark, [prose(1, 50)])
    plan = D.find_items(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
