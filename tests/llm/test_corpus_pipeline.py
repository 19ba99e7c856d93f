"""All stages in order over a small corpus made for the test."""

import corpus_pipeline as P
from tests.llm.support import documents
from tests.llm.test_quality_rules import sentence_text


def test_each_stage_s_decisions_take_effect(spark, tmp_path):
    item = sentence_text(900, 40)
    texts = [sentence_text(i, 200) for i in range(20)]
    texts += [texts[0], f"{sentence_text(50)} {item} {sentence_text(51)}", "short", None, texts[1].upper().replace(" ", "!! ")]
    texts[2] += " password=0123456789abcdef01"  # an invented credential
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for _, stage in P.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [list(range(22)), [*range(20), 21], list(range(20)), list(range(20))]
    clean = {r.doc_id: r for r in docs.collect()}
    assert clean[2].text.endswith(" [secret]") and clean[2].n_chars == len(clean[2].text)
    assert clean[3].text == texts[3]
    blocks = P.run(spark, str(tmp_path)).collect()
    words = sum(len(b.text.split()) for b in blocks)
    assert abs(words - 1.5 * sum(len(r.text.split()) for r in clean.values())) < 130
