"""Figures for planning: missing seats per department, grades over time, students who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.operators.registration import WAITLIST_LIMIT, decide_pairs
from seatwise.sources import Tables


def capacity_shortfall_by_department(spark: SparkSession, root: str, limit: int = WAITLIST_LIMIT) -> DataFrame:
    """Students refused because course and waitlist were full, against the seats offered, per department and term.

    A student who was refused in two courses of a department needs two places, so places are what is
    set against the seats. The ratio is null where no seats are offered.
    """
    t = Tables(spark, root)
    offered = t.course.groupBy("department_id", "semester_id").agg(F.sum("capacity").cast("bigint").alias("seats"))
    refused = (
        decide_pairs(named_pairs(t), t.enrollment, t.waitlist, t.course, t.student, limit=limit)
        .where("_first_outcome = 'rejected_full'")
        .join(t.course.select("course_id", "department_id", "semester_id"), "course_id")
        .groupBy("department_id", "semester_id", "student_id")
        .agg(F.count("*").alias("places"))
        .groupBy(F.col("department_id").alias("_department"), F.col("semester_id").alias("_semester"))
        .agg(F.count("*").alias("students"), F.sum("places").alias("places"))
    )
    same = F.col("department_id").eqNullSafe(F.col("_department")) & F.col("semester_id").eqNullSafe(F.col("_semester"))
    places = F.coalesce("places", F.lit(0))
    return offered.join(refused, same, "left").select(
        "department_id",
        "semester_id",
        "seats",
        F.coalesce("students", F.lit(0)).alias("refused_students"),
        places.alias("refused_places"),
        F.when(F.col("seats") > 0, places / F.col("seats")).alias("shortfall_ratio"),
    )


def named_pairs(t: Tables) -> DataFrame:
    """Requests that name both a student and a course; only these can compete for a place."""
    return t.registration_request.where("student_id is not null and course_id is not null")


def grade_inflation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean grade point per department and term, beside that of the department's term before.

    Terms without grades are skipped. Grades are summed up per department and term first, so the window
    that puts the terms in order sees one row for each.
    """
    t = Tables(spark, root)
    terms = (
        t.enrollment.select("course_id", "grade_id")
        .join(t.grade.select("grade_id", "grade_point"), "grade_id")
        .join(t.course.select("course_id", "department_id", "semester_id"), "course_id")
        .groupBy("department_id", "semester_id")
        .agg(
            F.count("*").alias("graded"),
            (F.sum("grade_point").cast("double") / F.count("grade_point")).alias("average_point"),
        )
        .join(t.semester.select("semester_id", "start_date"), "semester_id")
    )
    in_order = Window.partitionBy("department_id").orderBy("start_date", "semester_id")
    return terms.select(
        "department_id",
        "semester_id",
        F.row_number().over(in_order).alias("term_number"),
        "start_date",
        "graded",
        "average_point",
        F.lag("average_point").over(in_order).alias("previous_average"),
    )


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the students who first enrolled in a term, how many enrol in each later one.

    Every later term has a row, also one in which nobody came back.
    """
    t = Tables(spark, root)
    # The list of terms is short, so one task may number it.
    terms = t.semester.select(
        "semester_id", F.row_number().over(Window.orderBy("start_date", "semester_id")).alias("term"))
    courses = t.course.select("course_id", "semester_id").join(terms, "semester_id").select("course_id", "term")
    present = (
        t.enrollment.where("student_id is not null")
        .select("student_id", "course_id")
        .join(courses, "course_id")
        .select("student_id", "term")
        .distinct()
    )
    active = (
        present.withColumn("cohort", F.min("term").over(Window.partitionBy("student_id")))
        .groupBy("cohort", "term")
        .agg(F.count("*").alias("active_students"))
    )
    # A cohort has at most one row per term here.
    per_cohort = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "active_students"))).alias("active"),
        F.max(F.when(F.col("term") == F.col("cohort"), F.col("active_students"))).alias("cohort_students"),
    )
    last = terms.agg(F.max("term").alias("last")).scalar()
    names = terms.select(F.col("semester_id").alias("cohort_semester_id"), F.col("term").alias("cohort"))
    students = F.coalesce(F.try_element_at("active", F.col("term")), F.lit(0))
    return (
        per_cohort.withColumn("term", F.explode(F.sequence(F.col("cohort"), last)))
        .join(names, "cohort")
        .join(terms, "term")
        .select(
            "cohort_semester_id",
            "semester_id",
            (F.col("term") - F.col("cohort")).alias("terms_later"),
            "cohort_students",
            students.alias("active_students"),
            (students / F.col("cohort_students")).alias("retention"),
        )
    )


# --- reference SQL (DuckDB dialect, tables as views under their names) ----

GRADE_INFLATION_TREND_SQL = """
SELECT department_id, semester_id,
       CAST(row_number() OVER w AS INTEGER) AS term_number, start_date, graded, average_point,
       lag(average_point) OVER w AS previous_average
FROM (SELECT c.department_id, s.semester_id, s.start_date, count(*) AS graded,
             avg(CAST(g.grade_point AS DOUBLE)) AS average_point
      FROM enrollment e, grade g, course c, semester s
      WHERE g.grade_id = e.grade_id AND c.course_id = e.course_id AND s.semester_id = c.semester_id
      GROUP BY ALL)
WINDOW w AS (PARTITION BY department_id ORDER BY start_date, semester_id)
"""

COHORT_RETENTION_SQL = """
WITH terms AS (SELECT *, row_number() OVER (ORDER BY start_date, semester_id) AS n FROM semester),
seen AS (SELECT DISTINCT e.student_id, t.n FROM enrollment e JOIN course c USING (course_id) JOIN terms t USING (semester_id)),
firsts AS (SELECT student_id, min(n) AS first FROM seen GROUP BY student_id),
sizes AS (SELECT first, count(*) AS size FROM firsts GROUP BY first)
SELECT a.semester_id AS cohort_semester_id, b.semester_id, CAST(b.n - a.n AS INTEGER) AS terms_later,
       any_value(size) AS cohort_students, count(s.student_id) AS active_students,
       count(s.student_id) / any_value(size) AS retention
FROM sizes JOIN terms a ON a.n = first JOIN terms b ON b.n >= a.n
LEFT JOIN (SELECT * FROM seen JOIN firsts USING (student_id)) s ON s.first = a.n AND s.n = b.n
GROUP BY a.semester_id, b.semester_id, a.n, b.n
"""
