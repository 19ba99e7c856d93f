"""Vector codes against plain loops over every entry."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from seatwise.llm import vector_codes as V

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    """Straight from the definition, in Python integers."""
    kept = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        out = {}
        for i, pieces in cut.items():
            out[i] = [min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p])) for p, x in enumerate(pieces)]
        return out

    for _ in range(rounds):
        members = defaultdict(list)
        for i, found in assign().items():
            for p, (_, k) in enumerate(found):
                members[p, k].append(cut[i][p])
        for (p, k), pieces in members.items():
            books[p][k] = tuple(sum(c) // len(pieces) for c in zip(*pieces))
    final = assign()
    flat = ",".join(str(x) for book in books for e in book for x in e)
    return ({i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in final.items()},
            hashlib.sha256(flat.encode()).hexdigest())


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, equal ones, ties and unusable ones."""
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 0.3, (5, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % 5] + draw.normal(0, 0.05, 8))], i % 3 or None) for i in range(300)]
    rows += [(1000 + i, [0.5, -0.5] * 4, 1) for i in range(20)]
    rows += [(2000 + i, [round(x * 4) / 4 for x in rows[i][1]], 2) for i in range(100)]
    return rows + [(-5, None, 1), (-4, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 2), (-2, [float("inf")] * 8, None)]


def test_codes_equal_plain_loops(spark, rows):
    codes, books = V.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=16, rounds=2)
    got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    want, digest = plain_codes(rows, 4, 16, 2)
    assert got == want
    assert books.sha256() == digest


def test_restored_vectors_have_the_stated_error(spark, rows):
    codes, books = V.compress(spark.createDataFrame(rows, SCHEMA), parts=4, entries=16)
    vectors = {i: v for i, v, _ in rows}
    for r in codes.collect():
        steps = [math.floor(256 * x) - 256 * y for x, y in zip(vectors[r.vec_id], books.restore(r.code), strict=True)]
        assert sum(s * s for s in steps) == r.error


def test_search_finds_the_first_of_the_nearest():
    draw = np.random.default_rng(1)
    for spread in (2, 5, 400):  # few distinct values give many ties and equal entries
        points, entries = draw.integers(-spread, spread, (500, 4)), draw.integers(-spread, spread, (64, 4))
        every = ((points[:, None] - entries[None]) ** 2).sum(-1)
        nearest, distance = V.nearest_entries(points, entries)
        assert (nearest == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_odd_tables(spark):
    few = [(1, [0.1] * 4, None), (1, [0.1] * 4, None), (None, [0.2] * 4, 1), (7, [0.1] * 8, 1), (8, [], 1), (9, [1e30] * 4, 1)]
    codes, books = V.compress(spark.createDataFrame(few, SCHEMA), parts=4)
    assert sorted(((r.vec_id or 0), r.code) for r in codes.collect() if r.code) == [(0, "02" * 4), (1, "00" * 4), (1, "00" * 4)]
    assert codes.count() == 6 and codes.where("code is null").count() == 3
    empty, books = V.compress(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and books.sha256() == hashlib.sha256(b"").hexdigest()


def test_errors_add_up_per_label(spark, rows, tmp_path):
    wide = [(i, v * 8 if v else v, label) for i, v, label in rows]
    spark.createDataFrame(wide, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = V.vector_codes(spark, str(tmp_path)).collect()
    label = {i: label for i, _, label in rows}
    for r in got:
        assert r.label_error == sum(o.error for o in got if label[o.vec_id] == label[r.vec_id])
    assert len(got) == len(rows) - 4 and len(got[0].code) == 32
