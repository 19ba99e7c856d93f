"""Curriculum jobs: prerequisite closure, cycles, chain depth, and unmet prerequisites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import prerequisites as P
from seatwise.sources import Tables, write_step


def _closure(spark: SparkSession, root: str) -> tuple[Tables, DataFrame, DataFrame]:
    t = Tables(spark, root)
    edges = write_step(P.prerequisite_edges(t.course), "prerequisite-edges")
    return t, edges, P.closure(edges, write_step)


def prerequisite_closure(spark: SparkSession, root: str) -> DataFrame:
    """All direct and indirect prerequisites of each course with the shortest chain."""
    _, _, reached = _closure(spark, root)
    return reached.select("course_id", "prerequisite_course_id", F.col("min_depth").cast("int"))


def prerequisite_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Courses lying on a prerequisite cycle, with the shortest cycle length."""
    _, _, reached = _closure(spark, root)
    return P.cycles(reached).select("course_id", F.col("cycle_length").cast("int"))


def prerequisite_depth(spark: SparkSession, root: str) -> DataFrame:
    """Longest prerequisite chain below each course; null when a cycle is reachable."""
    t, edges, reached = _closure(spark, root)
    return P.longest_chain(t.course, edges, reached, write_step)


def prerequisite_check_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the direct prerequisites its student has not passed.

    Passed means an enrollment in the prerequisite course with a grade worth
    more than 0.00.
    """
    t = Tables(spark, root)
    needed = (
        t.requests.where(F.col("student_id").isNotNull())
        .select("request_id", "student_id", "course_id")
        .join(t.course.select("course_id", "prerequisite_ids"), "course_id")
        .select(
            "request_id", "student_id", "course_id",
            F.explode(F.array_distinct("prerequisite_ids")).alias("missing_prerequisite_id"),
        )
        .where(F.col("missing_prerequisite_id").isNotNull())
    )
    passed = (
        t.enrollment.select("student_id", F.col("course_id").alias("missing_prerequisite_id"), "grade_id")
        .join(t.grade.where(F.col("grade_point") > 0).select("grade_id"), "grade_id", "left_semi")
        .select("student_id", "missing_prerequisite_id")
    )
    return needed.join(passed, ["student_id", "missing_prerequisite_id"], "left_anti").select(
        "request_id", "student_id", "course_id", "missing_prerequisite_id"
    )


# --- reference SQL (DuckDB dialect, tables as views under their names) ----
# Walks are bounded by the number of edges, which is enough to reach every
# shortest path and every longest path in the acyclic part.

_EDGES = """edges AS (
  SELECT DISTINCT course_id, p FROM (SELECT course_id, unnest(prerequisite_ids) AS p FROM course)
  WHERE course_id IS NOT NULL AND p IS NOT NULL)"""

_WALK = f"""WITH RECURSIVE {_EDGES},
walk(course_id, p, d) AS (
  SELECT course_id, p, 1 FROM edges
  UNION
  SELECT w.course_id, e.p, w.d + 1 FROM walk w JOIN edges e ON w.p = e.course_id
  WHERE w.d < (SELECT count(*) FROM edges)),
closure AS (SELECT course_id, p, min(d) AS d FROM walk GROUP BY course_id, p)"""

PREREQUISITE_CLOSURE_SQL = f"""{_WALK}
SELECT course_id, p AS prerequisite_course_id, CAST(d AS INTEGER) AS min_depth FROM closure
"""

PREREQUISITE_CYCLES_SQL = f"""{_WALK}
SELECT course_id, CAST(d AS INTEGER) AS cycle_length FROM closure WHERE course_id = p
"""

PREREQUISITE_DEPTH_SQL = f"""{_WALK},
on_cycle AS (SELECT course_id FROM closure WHERE course_id = p),
reaches_cycle AS (SELECT course_id FROM closure WHERE p IN (SELECT course_id FROM on_cycle)
                  UNION SELECT course_id FROM on_cycle),
acyclic AS (SELECT * FROM edges WHERE course_id NOT IN (SELECT course_id FROM reaches_cycle)),
chain(course_id, p, d) AS (
  SELECT course_id, p, 1 FROM acyclic
  UNION
  SELECT c.course_id, a.p, c.d + 1 FROM chain c JOIN acyclic a ON c.p = a.course_id)
SELECT c.course_id,
       CAST(CASE WHEN c.course_id IN (SELECT course_id FROM reaches_cycle) THEN NULL
                 ELSE coalesce((SELECT max(d) FROM chain h WHERE h.course_id = c.course_id), 0) END AS INTEGER) AS depth
FROM (SELECT DISTINCT course_id FROM course) c
"""

PREREQUISITE_CHECK_REQUESTS_SQL = """
WITH req AS (SELECT DISTINCT request_id, student_id, course_id FROM registration_request WHERE student_id IS NOT NULL),
needed AS (
  SELECT DISTINCT r.request_id, r.student_id, r.course_id, unnest(c.prerequisite_ids) AS missing_prerequisite_id
  FROM req r JOIN course c ON r.course_id = c.course_id),
passed AS (
  SELECT DISTINCT e.student_id, e.course_id FROM enrollment e JOIN grade g ON e.grade_id = g.grade_id
  WHERE g.grade_point > 0)
SELECT n.* FROM needed n
WHERE n.missing_prerequisite_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM passed p WHERE p.student_id = n.student_id AND p.course_id = n.missing_prerequisite_id)
"""
