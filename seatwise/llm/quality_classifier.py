"""Quality classifier: regularised quadratic discriminant over statistics of whole texts.

Each text becomes a dozen figures (length, shares of character classes, repetition, line
shape), transformed so that they spread evenly. Spark takes count, means and covariances of
each class over all labelled rows, so nothing is sampled and only these few
numbers reach the driver. A class covariance is shrunk towards that of both classes and
towards a plain diagonal, which keeps it invertible when figures barely vary. The score is the
share of the good class in the two normal densities, from Mahalanobis distances through the
Cholesky factors that the model keeps.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from seatwise.llm import text as T
from seatwise.sources.workspace import write_step

THRESHOLD = 0.3
FOLDS = 5

FEATURES = (
    "words", "word length", "capitals", "digits", "stops", "bars", "symbols", "shouts", "different words",
    "commonest word", "repeated lines", "line length",
)
_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"|<>=_~", b"#*$%&@^+/\\{}[]`", b"!")
_GROUP = np.zeros(256, np.uint8)
for _i, _group in enumerate(_GROUPS, 1):
    _GROUP[list(_group)] = _i


def features(text: bytes) -> np.ndarray:
    """The transformed figures of one UTF-8 text; an empty text has the least of each."""
    words = text.split()
    n = max(1, len(words))
    times = Counter(words)
    groups = np.bincount(_GROUP[np.frombuffer(text, np.uint8)], minlength=len(_GROUPS) + 1)[1:] / max(1, len(text))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return np.array([
        np.log1p(len(words)),
        np.log1p(len(text) / n),
        *np.log(groups + 0.003),
        len(times) / n,
        np.log(max(times.values(), default=0) / n + 0.01),
        np.log(1 - len(set(lines)) / max(1, len(lines)) + 0.2),
        np.log1p(n / max(1, len(lines))),
    ])


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t) for t in T.utf8(texts)], pa.list_(pa.float64()))


class Discriminant:
    """Class means with the Cholesky factors of the shrunk covariances."""

    def __init__(self, counts, means, covariances, to_pooled: float = 0.1, to_diagonal: float = 0.02):
        """Two entries each, for class 0 and 1; a class without rows has count 0."""
        counts = np.asarray(counts, float)
        self.prior = float(counts[1] / counts.sum()) if counts.sum() else 0.5
        self.classes = []
        if counts.min() < 2:
            return
        pooled = sum(n * c for n, c in zip(counts, covariances, strict=True)) / counts.sum()
        for count, mean, covariance in zip(counts, means, covariances, strict=True):
            shrunk = (1 - to_pooled) * covariance + to_pooled * pooled
            shrunk = (1 - to_diagonal) * shrunk + to_diagonal * np.diag(np.diag(pooled)) + 1e-6 * np.eye(len(mean))
            factor = np.linalg.cholesky(shrunk)
            constant = np.log(count / counts.sum()) - np.log(np.diag(factor)).sum()
            self.classes.append((mean, np.linalg.inv(factor), constant))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row; the share of class 1 if a class was missing."""
        if not self.classes:
            return np.full(len(rows), self.prior)
        bad, good = (k - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(1) for mean, inverse, k in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit(labelled: DataFrame) -> Discriminant:
    """The model of rows (quality 0 or 1, features); other values of quality are left out."""
    d = len(FEATURES)
    f = [F.col("features")[i] for i in range(d)]
    rows = (
        labelled.where("quality in (0, 1)")
        .groupBy("quality")
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, f)).alias("mean"),
            F.array(*(F.covar_pop(f[i], f[j]) for i in range(d) for j in range(i + 1))).alias("covariance"),
        )
        .collect()
    )
    counts, means, covariances = [0, 0], [np.zeros(d)] * 2, [np.eye(d)] * 2
    for row in rows:
        lower = np.zeros((d, d))
        lower[np.tril_indices(d)] = row.covariance
        counts[row.quality], means[row.quality] = row.n, np.array(row.mean)
        covariances[row.quality] = lower + np.tril(lower, -1).T
    return Discriminant(counts, means, covariances)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Train on the labelled documents that are not held out and score all.

    Returns doc_id, held_out, score (0 to 1, higher for better texts) and predicted (1 from
    ``threshold`` on); one row per row of ``docs``. Null and empty texts are scored
    like any other. Without labels of both classes every score is the share of
    class 1, or 0.5 without any. Rows without a doc_id are scored and never train. Only the text
    enters a score.
    """
    measured = write_step(docs.select("doc_id", _features("text").alias("features")), "quality-features")
    training = measured.where(~held_out(F.col("doc_id"))).join(labels.select("doc_id", "quality"), "doc_id")
    model = fit(training)

    @F.arrow_udf(DoubleType())
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))))

    scored = measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores for the ``documents`` table, learnt from ``labels``."""
    return score_quality(T.read(spark, root, "documents"), T.read(spark, root, "labels"))
