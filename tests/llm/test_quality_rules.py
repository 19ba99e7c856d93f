"""Quality figures against plain counting, and verdicts on made-up good and bad texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import quality_rules as Q
from tests.llm.support import documents

COMMON = Q.COMMON_WORDS["en"].split()


def sentence_text(seed, words=300):
    """Made-up prose: common words among invented ones, in sentences."""
    pick = random.Random(seed)
    out = [pick.choice(COMMON) if pick.random() < 0.4 else "".join(pick.choice("aeioutnrs") for _ in range(pick.randint(3, 9))) for _ in range(words)]
    for i in range(0, words, 12):
        out[i] = out[i].capitalize()
        out[i - 1] += "."
    return " ".join(out)


def plain_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed


ODD = [None, "", " \n\t", "a\nb\na\n a\n\n\n", "x x x x x", "a b c a b c", "ä# €$ | <b>\x1c z", "one", "é " * 70, "w\r\nw\r\n" * 40]


def test_figures_equal_plain_counting(spark):
    texts = [*ODD, *(sentence_text(i, 120) for i in range(5)), " ".join(random.Random(3).choices("ab", k=400))]
    got = {r.doc_id: r for r in Q.judge(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:7] == plain_figures(text), text
        assert not (got[i].base_failed and got[i].kept)


def test_ordinary_texts_stay_and_litter_goes(spark):
    good = [sentence_text(i) for i in range(40)]
    bad = [
        " ".join(f"{w.upper()}!!" for w in good[0].split()),
        " ".join(w + "%$#*"[i % 4] * 3 for i, w in enumerate(good[1].split())),
        " | ".join(w for w in good[2].split() if w not in COMMON),
    ]
    docs = documents(spark, good + bad).withColumn("measures", F.lit(1)).withColumn("n_words", F.lit(None).cast("int"))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") > 3, F.col("lang")))
    kept = Q.keep_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))


def test_without_any_language_characters_decide(spark):
    docs = documents(spark, [sentence_text(1), "short", " | ".join(f"{w}%$#*" for w in sentence_text(1).split())], lang=None)
    assert [r.kept for r in Q.judge(docs).orderBy("doc_id").collect()] == [True, False, False]
    assert Q.judge(docs.where("false")).count() == 0


def test_a_rare_language_is_measured_by_its_own_texts(spark):
    greek = str.maketrans("aeioutnrs", "αειουτνρσ")
    rare = [sentence_text(100 + i).translate(greek) for i in range(14)]
    litter = " | ".join(f"{w}%$#*" for w in rare[0].split())
    rows = [(i, sentence_text(i % 40), "en") for i in range(2000)]
    rows += [(3000 + i, text, "el") for i, text in enumerate(rare[:12])]
    rows += [(4000, rare[12], "en"), (4001, rare[13], None), (4002, litter, "el"), (4003, litter, None), (4004, litter, "grc")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in Q.judge(docs).where("kept").collect()}
    assert {r[0] for r in rows} - kept == {4002, 4003, 4004}


@pytest.mark.parametrize("junk", [0, 9, 12])
def test_a_label_full_of_litter_clears_nothing(spark, junk):
    litter = [" | ".join(f"{w}%$#*" for w in sentence_text(200 + i).split()) for i in range(20 + junk)]
    rows = [(i, sentence_text(i), "en") for i in range(40)]
    rows += [(100 + i, text, ["en", None, "zxx"][min(i // 10, 2)]) for i, text in enumerate(litter)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in Q.judge(docs).where("kept").collect()) == [0, *range(40)]


def test_good_texts_of_a_rare_language_stay(spark):
    rare = [sentence_text(100 + i).translate(str.maketrans("aeioutnrs", "αειουτνρσ")) for i in range(3)]
    rows = [(i, sentence_text(i), "en") for i in range(40)] + [(100 + i, text, lang) for i, (text, lang) in enumerate(zip(rare, ("el", None, "en")))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert Q.judge(docs).where("kept").count() == 43


def test_verdicts_equal_measuring_one_text_at_a_time(spark):
    """Two languages by plain medians of shares; no text is labelled wrongly."""
    pick = random.Random(8)
    other = Q.COMMON_WORDS["de"].split()
    rows = []
    for i in range(120):
        words = sentence_text(i, pick.randrange(60, 400)).split()
        lang = "de" if i % 2 else "en"
        if lang == "de":
            words = [other[COMMON.index(w)] if w in COMMON[:len(other)] else w for w in words]
        rows.append((i, " ".join(f"{w}{pick.choice('|#')}" if pick.random() < (0, 0, 0, 0, 0.1, 0.4, 1)[i % 7] else w for w in words), lang))
    measured = {i: Q.measure(text.encode()) for i, text, _ in rows}
    medians = {}
    for lang in ("en", "de"):
        of = [measured[i] for i, _, l in rows if l == lang]
        medians[lang] = [m / m.sum() for m in (np.median([o[k] for o in of], 0) for k in (5, 6))]

    def distances(i):
        for reference in medians.values():
            by_class, by_word = (float(Q.js_distance(measured[i][k + 5].astype(float), reference[k])) for k in (0, 1))
            yield max(by_class / 0.18 if measured[i][1] >= 800 else 0, np.hypot(by_class, by_word) / 0.37)

    nearest = {i: min(distances(i)) for i in measured}
    kept = {r.doc_id: r.kept for r in Q.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    # Medians come in steps of a thousandth, so texts right on the limit may fall on either side.
    clear = {i: d <= 1 for i, d in nearest.items() if abs(d - 1) > 0.03}
    assert len(clear) > 100 and len(set(clear.values())) == 2
    assert {i: kept[i] for i in clear} == clear


def test_distance_runs_from_zero_to_one():
    assert Q.js_distance(np.array([[1.0, 0], [0, 1], [0.5, 0.5]]), np.array([1.0, 0])).round(3).tolist() == [0, 1, 0.558]
