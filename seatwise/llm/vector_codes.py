"""Short codes for embedding vectors by product quantization, with Orchard's nearest-entry search.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry
in that part position's codebook: 16 bytes instead of 256 for 64 floats. The codebooks start
as parts of the first vectors and are moved to the means of what they represent, round by round.

Orchard's search finds the nearest entry without comparing them all. Every entry has a list of
all others, nearest first. From some entry, walk its list; when a closer entry turns up, go on with
that one's list. Entries seen before are skipped. An entry more than twice as far from the
current one as the vector is can't be closer (triangle inequality), nor can any after it,
so the search stops there. All numbers are integers, so codes never depend on the order of sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import text as T
from seatwise.sources.workspace import write_step

SCALE = 256  # integer steps per unit
LIMIT = 1 << 16  # components must be smaller in size, so that squared distances fit in 64 bits


@dataclass(frozen=True)
class Codebooks:
    """Entries per part position: integers of shape (parts, entries, components of a part)."""

    entries: np.ndarray

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.reshape(-1).tolist())).encode()).hexdigest()

    def restore(self, code: str) -> list[float]:
        """The vector that a code stands for."""
        return [x / SCALE for part, entry in zip(self.entries, bytes.fromhex(code), strict=True) for x in part[entry].tolist()]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and the squared distance to it; of equally near ones the first."""
    between = _squares(entries[:, None], entries[None])
    neighbours = np.argsort(between, axis=1, kind="stable")
    reach = np.take_along_axis(between, neighbours, 1)

    nearest = np.zeros(len(points), np.int64)
    distance = _squares(points, entries[0])
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    place = np.zeros(len(points), np.int64)  # in the neighbour list of the nearest entry so far
    active = np.arange(len(points))
    while True:
        active = active[place[active] < len(entries)]
        # Distances are squared: twice the distance is four times the square.
        active = active[reach[nearest[active], place[active]] <= 4 * distance[active]]
        if not len(active):
            return nearest, distance
        entry = neighbours[nearest[active], place[active]]
        place[active] += 1
        new = ~visited[active, entry]
        point, entry = active[new], entry[new]
        visited[point, entry] = True
        found = _squares(points[point], entries[entry])
        better = (found < distance[point]) | ((found == distance[point]) & (entry < nearest[point]))
        point = point[better]
        nearest[point], distance[point], place[point] = entry[better], found[better], 0


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as integers of shape (parts, vectors, components of a part)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(flat * SCALE).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1).swapaxes(0, 1) if len(vectors) else np.empty((parts, 0, 1), np.int64)


def usable(vector: Column) -> Column:
    """True for a vector without null and non-finite components; false for a null vector."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def _codable(vector: Column, length: int) -> Column:
    return (F.size(vector) == length) & F.forall(vector, lambda x: F.abs(x) < LIMIT)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks for ``vectors`` (vec_id, embedding), all of them usable.

    They start as the vectors of the ``entries`` smallest ids; fewer vectors give fewer entries. In each round every
    vector is assigned, and an entry moves to the mean of its parts, rounded down; an unused one stays.
    Only sums per entry reach the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    by_id = [F.asc_nulls_last("vec_id"), "embedding"]
    first = vectors.where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0)).orderBy(*by_id).first()
    if first is None:
        return Codebooks(np.empty((parts, 0, 0), np.int64))
    same = vectors.where(_codable(F.col("embedding"), len(first.embedding)))
    start = [r.embedding for r in same.orderBy(*by_id).limit(entries).collect()]
    books = _parts(pa.array(start, pa.list_(pa.float64())), parts).copy()
    if not start:
        return Codebooks(books[:, :, :0])

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals, members = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for part, points in enumerate(_parts(batch.column(0), parts)):
                    entry, _ = nearest_entries(points, books[part])
                    np.add.at(totals[part], entry, points)
                    members[part] += np.bincount(entry, minlength=len(books[part]))
            part, entry = np.nonzero(members)
            yield pa.RecordBatch.from_pydict({
                "part": part.astype(np.int32), "entry": entry.astype(np.int32), "members": members[part, entry],
                "total": pa.array(totals[part, entry].tolist(), pa.list_(pa.int64())),
            })

        totals = same.select("embedding").mapInArrow(sums, "part int, entry int, members bigint, total array<bigint>")
        mean = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(books.shape[2])]
        books = books.copy()
        for part, entry, members, *total in totals.groupBy("part", "entry").agg(F.sum("members"), *mean).collect():
            books[part, entry] = [t // members for t in total]
    return Codebooks(books)


def with_codes(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with ``code`` (two hex digits per part) and ``error`` (squared distance in integer steps).

    Both are null for a vector that the codebooks don't fit: of another length, or with a component of 65,536 or more in size.
    """
    parts, count, width = books.entries.shape

    @F.arrow_udf("code string, error bigint")
    def coded(column: pa.Array) -> pa.Array:
        there = column.is_valid().to_numpy(zero_copy_only=False)
        points = _parts(column.drop_null(), parts)
        found = [nearest_entries(p, e) for p, e in zip(points, books.entries, strict=True)]
        digits = np.stack([entry for entry, _ in found], 1).astype(np.uint8).tobytes().hex()
        codes, errors = np.full(len(column), None, object), np.zeros(len(column), np.int64)
        codes[there] = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
        errors[there] = sum(distance for _, distance in found)
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, mask=~there)], ["code", "error"])

    if not count:
        return vectors.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("bigint")})
    fitting = F.when(_codable(F.col("embedding"), parts * width), F.col("embedding"))
    return vectors.withColumn("_coded", coded(fitting)).withColumns(
        {"code": F.col("_coded.code"), "error": F.col("_coded.error")}).drop("_coded")


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """Code every row of ``vectors`` (vec_id, embedding, label) and return the codes with their codebooks.

    The result has vec_id, label, code and error. Rows whose vector is null or has null or non-finite components are
    dropped. Repeated rows are coded like any other; a null vec_id or label stays null. An
    empty table gives an empty result and codebooks without entries. Other columns are ignored.
    """
    kept = vectors.select("vec_id", "embedding", "label").where(usable(F.col("embedding")))
    books = learn_codebooks(kept, parts, entries, rounds)
    return with_codes(kept, books).select("vec_id", "label", "code", "error"), books


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the ``embeddings`` table, each with the error of all vectors of its label and a digest of the codebooks."""
    codes, books = compress(T.read(spark, root, "embeddings"))
    codes = write_step(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(write_step(by_label, "label-errors"), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
