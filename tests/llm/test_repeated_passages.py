"""Cut passages against looking every window up in all earlier documents."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from seatwise.llm import repeated_passages as R
from tests.llm.support import documents, prose


def plain_cut(rows):
    """The kept words of each (doc_id, text), straight from the definition."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        if i is not None:
            for k in range(len(w) - 12):
                first[tuple(w[k:k + 13])] = min(i, first.get(tuple(w[k:k + 13]), i))
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - 12) if i is not None and first[tuple(w[k:k + 13])] < i for j in range(13)}
        out.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def test_cuts_equal_looking_up_every_window(spark):
    pick = random.Random(4)
    passages = [prose(s, n) for s, n in ((1, 12), (2, 13), (3, 14), (4, 60), (5, 200))]
    texts = [None, "", " \n ", "a b", "same " * 40, "same " * 30, prose(50, 3000, 40), prose(51, 3000, 40), prose(52, 900, 3)]
    for i in range(40):
        texts.append("\t\n".join([prose(100 + i, pick.randrange(30)), pick.choice(passages), prose(200 + i, pick.randrange(30), 9), pick.choice(passages)]))
    rows = list(enumerate(texts)) + [(12, texts[12]), (None, passages[4]), (60, passages[4]), (-5, passages[3] + " é\x1c x")]
    pick.shuffle(rows)
    docs = documents(spark, rows).withColumn("hash", F.lit("other")).withColumn("hashes", F.lit(1)).withColumn("first", F.lit(0))
    got = R.cut_repeats(docs)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_cut(rows)
    assert R.cut_repeats(docs.where("false")).count() == 0


def test_each_window_names_one_of_its_runs():
    words = np.random.default_rng(1).integers(0, 9, 300).astype(np.uint64)
    runs, anchors = R.run_hashes(words, 5), R.window_anchors(words, 13, 5)
    assert anchors.tolist() == [min(runs[i:i + 9]) for i in range(288)]
