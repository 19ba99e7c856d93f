"""Scores of texts that training has not seen, and the model against plain densities."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from seatwise.llm import quality_classifier as C
from tests.llm.support import documents
from tests.llm.test_quality_rules import sentence_text


def corpus(n=240):
    """Made-up texts: every third shouts, repeats itself or is full of symbols."""
    texts = []
    for i in range(n):
        text = sentence_text(i, 60 + i % 90)
        bad = [text.upper().replace(" ", "!! "), " ".join(text.split()[:4] * 30), text.replace(" ", "%%% ")][i // 3 % 3]
        texts.append(bad if i % 3 == 0 else text)
    return texts


def test_held_out_accuracy(spark):
    texts = [*corpus(), None, "", "x"]
    docs = documents(spark, texts).withColumn("quality", F.lit(1)).withColumn("features", F.lit("other"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(1, None), (None, 0), (9999, 1)], "doc_id bigint, quality int")
    got = C.score_quality(docs, labels).collect()
    assert len(got) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id < 240]
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in unseen) >= 0.95 * len(unseen) > 20


def test_scores_do_not_follow_held_out_labels(spark):
    docs = documents(spark, corpus(60))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id bigint, quality int")
    turned = labels.withColumn("quality", F.when(C.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    first, second = (sorted(map(tuple, C.score_quality(docs, given).collect())) for given in (labels, turned))
    assert np.allclose([r[2] for r in first], [r[2] for r in second])


def test_missing_classes(spark):
    docs = documents(spark, ["a b", None])
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in C.score_quality(docs, none).collect()} == {0.5}
    assert C.score_quality(docs.where("false"), none).count() == 0
    one = spark.createDataFrame([(i, 1) for i in range(3)], "doc_id bigint, quality int")
    assert {r.score for r in C.score_quality(docs, one).collect()} == {1.0}


def test_score_is_the_share_of_two_normal_densities():
    draw = np.random.default_rng(1)
    rows = [draw.normal(size=(50, 3)), draw.normal(1, 2, size=(80, 3))]
    model = C.Discriminant([50, 80], [r.mean(0) for r in rows], [np.cov(r.T, bias=True) for r in rows], 0, 0)
    density = [
        n * np.exp(-0.5 * (d := rows[1] - r.mean(0)) @ np.linalg.inv(c := np.cov(r.T, bias=True)) * d @ np.ones(3)) / np.sqrt(np.linalg.det(c))
        for n, r in zip((50, 80), rows, strict=True)
    ]
    assert np.allclose(model.score(rows[1]), density[1] / sum(density), atol=1e-4)
