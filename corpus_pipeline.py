"""Prepare the ``documents`` table for training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the table
folder, and returns a DataFrame. ``run`` writes every stage's result to the shared storage and
reads it back for the next, so a lost executor costs one stage at most. All stages
but the last return the columns of ``documents``.

1. ``quality rules``: documents that fail the rules go.
2. ``near duplicates``: one document of each group of near-duplicates stays.
3. ``benchmark decontamination``: documents that contain a benchmark item go.
4. ``secrets``: passwords, keys and tokens in the texts are replaced.
5. ``mix``: the texts, cut to blocks, in the proportions that their sources should have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import text as T
from seatwise.llm.decontamination import without_items
from seatwise.llm.mixing import mixed_blocks
from seatwise.llm.near_duplicates import without_near_duplicates
from seatwise.llm.quality_rules import keep_quality
from seatwise.llm.secret_scan import redacted
from seatwise.sources.workspace import write_step


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and very short texts don't."""
    return keep_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest doc_id from each near-duplicate group (three-word shingles, three bits)."""
    return without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a text of ``benchmark`` inside them."""
    return without_items(docs, T.read(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced and ``n_chars`` brought in line; null texts stay null."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))
    return clean


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of text with their place in the mix: shard, slot, source and text."""
    return mixed_blocks(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secrets", secrets),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next begins."""
    docs = T.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_step(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
