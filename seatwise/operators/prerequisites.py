"""Prerequisite graph: reachability with shortest chains, cycles, longest chains.

Edges run from a course row to each distinct entry of its prerequisite list.
The closure advances one breadth-first level per step; the longest chain
doubles path lengths over the reachable pairs. Every step is a distributed
job of joins and aggregates; the driver only loops over steps, never over
rows. Each step is written to the workspace and read back, which keeps
lineage one step deep and lets a lost executor recompute only that step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prerequisite_edges(course: DataFrame) -> DataFrame:
    """Distinct (course_id, prerequisite_course_id) edges, null entries dropped."""
    return (
        course.select("course_id", F.explode("prerequisite_ids").alias("prerequisite_course_id"))
        .where(F.col("course_id").isNotNull() & F.col("prerequisite_course_id").isNotNull())
        .distinct()
    )


Materialize = Callable[[DataFrame, str], DataFrame]


def closure(edges: DataFrame, materialize: Materialize, max_levels: int | None = None) -> DataFrame:
    """Every (course_id, prerequisite_course_id, min_depth) reachable in 1+ edges.

    Breadth-first: the pairs first reached at level d+1 are the level-d
    frontier joined with the edges, minus every pair already reached. A
    cycle stops growing once its pairs are all reached, so the loop ends.
    """
    step = edges.select(F.col("course_id").alias("_via"), F.col("prerequisite_course_id").alias("_to"))
    levels = [materialize(edges.withColumn("min_depth", F.lit(1)), "level_1")]
    frontier = levels[0]
    while max_levels is None or len(levels) < max_levels:
        reached = _union(levels)
        nxt = (
            frontier.select("course_id", F.col("prerequisite_course_id").alias("_via"))
            .join(step, "_via")
            .select("course_id", F.col("_to").alias("prerequisite_course_id"))
            .distinct()
            .join(reached.select("course_id", "prerequisite_course_id"),
                  ["course_id", "prerequisite_course_id"], "left_anti")
            .withColumn("min_depth", F.lit(len(levels) + 1))
        )
        nxt = materialize(nxt, f"level_{len(levels) + 1}")
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    return _union(levels)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cycles(reached: DataFrame) -> DataFrame:
    """Courses that reach themselves, with the shortest cycle length."""
    return reached.where(F.col("course_id") == F.col("prerequisite_course_id")).select(
        "course_id", F.col("min_depth").alias("cycle_length")
    )


def longest_chain(course_ids: DataFrame, edges: DataFrame, reached: DataFrame,
                  materialize: Materialize) -> DataFrame:
    """depth per course: 0 without edges, else 1 + the deepest prerequisite.

    A course from which a cycle can be reached gets null. Below the others
    the graph is acyclic, and the longest chain is found by doubling over
    the reachable pairs: after round i, ``_len`` holds for each pair the
    longest path of at most 2^i edges, via
    len(c, p) = max(len(c, p), len(c, x) + len(x, p)). The loop stops when
    no length grows, after about log2(longest chain) + 1 rounds. A
    prerequisite that is no course row is a leaf.
    """
    on_cycle = cycles(reached).select(F.col("course_id").alias("_node"))
    reaches_cycle = (
        reached.join(on_cycle, reached["prerequisite_course_id"] == on_cycle["_node"], "left_semi")
        .select("course_id")
        .unionByName(on_cycle.select(F.col("_node").alias("course_id")))
        .distinct()
    )
    pairs = reached.join(reaches_cycle, "course_id", "left_anti").select(
        "course_id", "prerequisite_course_id"
    )
    longest = materialize(
        pairs.join(edges.withColumn("_len", F.lit(1)), ["course_id", "prerequisite_course_id"], "left")
        .select("course_id", "prerequisite_course_id", F.coalesce("_len", F.lit(0)).alias("_len")),
        "length_0",
    )
    rounds = 0
    while True:
        rounds += 1
        head = longest.where(F.col("_len") > 0).select(
            "course_id", F.col("prerequisite_course_id").alias("_via"), F.col("_len").alias("_a"))
        tail = longest.where(F.col("_len") > 0).select(
            F.col("course_id").alias("_via"), "prerequisite_course_id", F.col("_len").alias("_b"))
        through = head.join(tail, "_via").groupBy("course_id", "prerequisite_course_id").agg(
            F.max(F.col("_a") + F.col("_b")).alias("_through"))
        updated = longest.join(through, ["course_id", "prerequisite_course_id"], "left").select(
            "course_id", "prerequisite_course_id",
            F.greatest("_len", F.coalesce("_through", F.lit(0))).alias("_len"),
            (F.coalesce("_through", F.lit(0)) > F.col("_len")).alias("_grew"),
        )
        updated = materialize(updated, f"length_{rounds}")
        longest = updated.select("course_id", "prerequisite_course_id", "_len")
        if updated.where("_grew").isEmpty():
            break
    deepest = longest.groupBy("course_id").agg(F.max("_len").alias("_deepest"))
    courses = course_ids.select("course_id").distinct()
    acyclic = courses.join(reaches_cycle, "course_id", "left_anti").join(deepest, "course_id", "left").select(
        "course_id", F.coalesce("_deepest", F.lit(0)).cast("int").alias("depth"))
    cyclic = reaches_cycle.join(courses, "course_id").withColumn("depth", F.lit(None).cast("int"))
    return acyclic.unionByName(cyclic)
