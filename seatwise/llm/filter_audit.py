"""How document filters interact: what each one removes, in any order, and what only it removes.

For every part of the corpus and every filter there is a posting list, the sorted list of the documents
that fail it. What a filter removes after others is its list without the union of theirs. Lists are cut
into ranges of ids, each range is worked out by one task, and the sizes are summed: so no
list is ever whole in one place, and one large part is spread like many small ones.

Unions and differences gallop: the next wanted id is looked for in steps of doubled length, so a short list meets a
long one in few steps.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm import text as T
from seatwise.sources.workspace import write_step


def gallop(ids: list[int], wanted: int, start: int) -> int:
    """Position of the first entry from ``start`` on that is not below ``wanted``."""
    end, step = start, 1
    while end < len(ids) and ids[end] < wanted:
        start, end, step = end + 1, end + step, 2 * step
    return bisect_left(ids, wanted, start, min(end, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """All entries of sorted lists, each once. The list that is behind is copied up to where the next one stands."""
    places = [0] * len(lists)
    heads = [(ids[0], k) for k, ids in enumerate(lists) if ids]
    heapify(heads)
    merged: list[int] = []
    while heads:
        head, k = heappop(heads)
        ids, start = lists[k], places[k]
        if merged and merged[-1] == head:
            places[k] += 1
        else:
            places[k] = max(start + 1, gallop(ids, heads[0][0], start)) if heads else len(ids)
            merged.extend(ids[start:places[k]])
        if places[k] < len(ids):
            heappush(heads, (ids[places[k]], k))
    return merged


def difference(ids: list[int], others: list[int]) -> list[int]:
    """The entries of one sorted list that are not in another."""
    left: list[int] = []
    i = j = 0
    while i < len(ids) and j < len(others):
        end = gallop(ids, others[j], i)
        left.extend(ids[i:end])
        i = end
        if i < len(ids):
            j = gallop(others, ids[i], j)
            if j < len(others) and others[j] == ids[i]:
                i, j = i + 1, j + 1
    return left + ids[i:]


_COUNTED = ("documents", "gone", "removed", "good_lost", "toxic_lost")


def _range_sizes(lists: dict[str, list[int]], good: list[int], toxic: list[int], documents: int) -> Iterator[tuple]:
    """For each filter and each set of filters before it: the sizes within one range of ids."""
    for size in range(len(lists)):
        for before in combinations(lists, size):
            gone = union([lists[f] for f in before])
            for name in lists:
                if name not in before:
                    removed = difference(lists[name], gone)
                    lost = (len(removed) - len(difference(removed, marked)) for marked in (good, toxic))
                    yield name, before, np.array([documents, len(gone), len(removed), *lost])


def interaction_sizes(failing: DataFrame, filters: tuple[str, ...]) -> DataFrame:
    """For each part, filter and set of filters applied before it, how many documents the filter then removes.

    ``failing`` has part, doc_id, a boolean column for each filter (true: the document fails it), good and toxic. Returns
    part, filter, before (sorted names as a list), documents (of the part), gone (removed before), removed,
    good_lost and toxic_lost (of the removed ones).
    """
    filters = tuple(sorted(filters))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(part: str, totals: dict) -> pa.RecordBatch:
            counts = np.array(list(totals.values())).T
            return pa.RecordBatch.from_pydict({
                "part": [part] * len(totals), "filter": [f for f, _ in totals], "before": [list(b) for _, b in totals],
                **dict(zip(_COUNTED, counts, strict=True)),
            }, pa.schema([("part", pa.string()), ("filter", pa.string()), ("before", pa.list_(pa.string())),
                          *((c, pa.int64()) for c in _COUNTED)]))

        current, totals = None, {}
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            codes = parts.indices.to_numpy()
            for start, end in zip(edges := [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist()], [*edges[1:], len(codes)], strict=True):
                if start == end:
                    continue
                part = parts.dictionary[int(codes[start])].as_py()
                if part != current and totals:
                    yield rows(current, totals)
                if part != current:
                    current, totals = part, defaultdict(lambda: np.zeros(len(_COUNTED), np.int64))
                # Documents are numbered within the range, so repeated and missing ids stay apart.
                listed = {c: np.flatnonzero(batch.column(c)[start:end].to_numpy(zero_copy_only=False)).tolist()
                          for c in (*filters, "good", "toxic")}
                for name, before, counts in _range_sizes({f: listed[f] for f in filters}, listed["good"], listed["toxic"], end - start):
                    totals[name, before] += counts
        if totals:
            yield rows(current, totals)

    partitions = int(failing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        failing.select("part", "doc_id", *filters, "good", "toxic")
        .repartitionByRange(partitions, "part", "doc_id")
        .sortWithinPartitions("part", "doc_id")
        .mapInArrow(sizes, "part string, filter string, before array<string>, " + ", ".join(f"{c} bigint" for c in _COUNTED))
        .groupBy("part", "filter", "before")
        .agg(*(F.sum(c).alias(c) for c in _COUNTED))
    )


def audit(failing: DataFrame, filters: tuple[str, ...]) -> DataFrame:
    """One row for each part, order of the filters and step in that order, zeros included.

    Returns part, filter_order (the names in a row), step (from 1; its filter is the one named there) and counts within the part: kept
    (after this step), removed (here), redundant (fail this filter but were removed before), unique_fails (fail no other
    filter), good_lost, toxic_lost (removed here) and shapley (removed by this filter, summed over all orders).
    An empty table gives no rows.
    """
    sizes = interaction_sizes(failing, filters)
    steps = [("".join(order), i + 1, name, sorted(order[:i])) for order in permutations(sorted(filters)) for i, name in enumerate(order)]
    orders = failing.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before array<string>")
    of_filter = Window.partitionBy("part", "filter")
    alone = F.max(F.when(F.size("before") == 0, F.col("removed"))).over(of_filter)
    last = F.max(F.when(F.size("before") == len(filters) - 1, F.col("removed"))).over(of_filter)
    return sizes.join(orders, ["filter", "before"]).select(
        "part", "filter_order", "step",
        (F.col("documents") - F.col("gone") - F.col("removed")).alias("kept"),
        "removed",
        (alone - F.col("removed")).alias("redundant"),
        last.alias("unique_fails"),
        "good_lost", "toxic_lost",
        F.sum("removed").over(of_filter).alias("shapley"),
    )


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five simple filters each document fails, as ``audit`` takes it; parts are languages.

    A: under 200 words. B: fewer than half of the words are distinct. C: more than 3% capitals A-Z. D: has one of
    ``#$%&*|``. E: a document of smaller doc_id has the same text. A null text is empty, a null language the part ''.
    Without a doc_id a document is no copy and has no label. Of repeated labels, any 1 counts. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(T.WORD), F.lit(0))
    judged = write_step(docs.select(
        F.coalesce("lang", F.lit("")).alias("part"),
        F.col("doc_id"),
        (F.size(words) < 200).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ), "filter-failures")
    copies = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    return judged.join(write_step(copies, "copied-texts"), "digest", "left").join(marks, "doc_id", "left").select(
        "part", "doc_id", "A", "B", "C", "D", F.coalesce(F.col("first") < F.col("doc_id"), no).alias("E"),
        F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the five filters over ``documents``, in all their 120 orders."""
    failing = document_failures(T.read(spark, root, "documents"), T.read(spark, root, "labels"))
    return audit(write_step(failing, "audited-failures"), ("A", "B", "C", "D", "E"))


# Reference SQL (DuckDB): apply the filters of every order one after the other.
DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH d AS (SELECT coalesce(lang, '') AS part, doc_id, coalesce(text, '') AS t,
                  regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
f AS (SELECT d.part, d.doc_id, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
             map {'A': len(w) < 200, 'B': 100 * len(list_distinct(w)) < 50 * len(w),
                  'C': 100 * len(regexp_extract_all(t, '[A-Z]')) > 3 * length(t), 'D': regexp_matches(t, '[#$%&*|]'),
                  'E': d.doc_id > min(d.doc_id) OVER (PARTITION BY t)} AS fails
      FROM d LEFT JOIN labels l ON d.doc_id = l.doc_id),
x AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
o AS (SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM x a, x b, x c, x d, x e
      WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
s AS (SELECT filter_order, CAST(i AS INTEGER) AS step, filter_order[i] AS name, string_split(filter_order[:i - 1], '') AS before
      FROM o, range(1, 6) r(i)),
g AS (SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM f GROUP BY ALL),
m AS (SELECT g.*, s.filter_order, s.step, s.name, fails[s.name] AS here,
             len(list_filter(s.before, lambda b: b <> '' AND fails[b])) > 0 AS earlier,
             len(list_filter(['A', 'B', 'C', 'D', 'E'], lambda b: fails[b])) AS failed FROM g, s),
r AS (SELECT part, filter_order, step, name,
             sum(CASE WHEN NOT here AND NOT earlier THEN n ELSE 0 END) AS kept,
             sum(CASE WHEN here AND NOT earlier THEN n ELSE 0 END) AS removed,
             sum(CASE WHEN here AND earlier THEN n ELSE 0 END) AS redundant,
             sum(CASE WHEN here AND failed = 1 THEN n ELSE 0 END) AS unique_fails,
             sum(CASE WHEN here AND NOT earlier THEN good ELSE 0 END) AS good_lost,
             sum(CASE WHEN here AND NOT earlier THEN toxic ELSE 0 END) AS toxic_lost
      FROM m GROUP BY ALL)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
       CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, name) AS BIGINT) AS shapley
FROM r
"""
