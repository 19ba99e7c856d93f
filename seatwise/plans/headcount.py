"""Official headcount and the days on which courses filled up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.sources import Tables, write_step


def headcount_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct students and enrollment rows per course, department, semester and overall.

    Enrollments are read once and shrink to (course, student) pairs. For the larger levels the students of a group are bits in bitmaps of
    32,768 students each, which merge before they are shuffled; their set bits are the exact count. Enrollments
    in unknown courses don't count; levels without any are 0.
    """
    t = Tables(spark, root)
    course = t.course.select("course_id", "department_id", "semester_id")
    pairs = t.enrollment.groupBy("course_id", "student_id").agg(F.count("*").alias("rows")).join(course, "course_id")
    pairs = write_step(pairs, "enrolled-pairs")

    per_course = pairs.groupBy(F.col("course_id").alias("id")).agg(F.count("student_id").alias("students"), F.sum("rows").alias("enrollments"))

    def merged(level: str, group: str | None) -> DataFrame:
        """One level from bitmaps; students without an id are in a group of their own that has no bits."""
        group_id = F.lit(None).cast("bigint") if group is None else F.col(group)
        parts = pairs.groupBy(group_id.alias("id"), F.bitmap_bucket_number("student_id").alias("bucket")).agg(
            F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("student_id"))).alias("students"), F.sum("rows").alias("rows"))
        counted = parts.groupBy("id").agg(F.sum("students").alias("students"), F.sum("rows").alias("enrollments"))
        return _level(level, spark.range(1).select(F.lit(None).cast("bigint").alias("id")) if group is None else course.select(F.col(group).alias("id")), counted)

    return reduce(DataFrame.unionAll, [
        _level("course", course.select(F.col("course_id").alias("id")), per_course),
        merged("department", "department_id"), merged("semester", "semester_id"), merged("all", None)])


def _level(level: str, ids: DataFrame, counted: DataFrame) -> DataFrame:
    found = counted.withColumnRenamed("id", "counted_id")
    return ids.distinct().join(found, F.col("id").eqNullSafe(F.col("counted_id")), "left").select(
        F.lit(level).alias("level"), "id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("students", "enrollments")))


def course_fill_dates(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each course filled up, and how many days before its semester began.

    Enrollments are summed per course and day first, so the running total sees at most one row per day. A course
    that never filled up, or has no seats, has no day. Enrollments without a date don't count.
    """
    t = Tables(spark, root)
    daily = t.enrollment.where("enrollment_date is not null").groupBy("course_id", "enrollment_date").agg(F.count("*").alias("rows"))
    so_far = Window.partitionBy("course_id").orderBy("enrollment_date")
    course = t.course.select("course_id", "semester_id", "capacity")
    full = (
        daily.withColumn("enrolled", F.sum("rows").over(so_far))
        .join(course.where("capacity > 0").select("course_id", "capacity"), "course_id")
        .where("enrolled >= capacity")
        .groupBy("course_id").agg(F.min("enrollment_date").alias("full_on"))
    )
    return course.join(full, "course_id", "left").join(t.semester.select("semester_id", "start_date"), "semester_id", "left").select(
        "course_id", "capacity", "full_on", F.datediff("start_date", "full_on").alias("days_before_start"))


# Reference SQL (DuckDB).
HEADCOUNT_REPORT_SQL = """
WITH e AS (SELECT e.student_id, c.* FROM enrollment e JOIN course c ON e.course_id = c.course_id)
SELECT 'course' AS level, c.course_id AS id, count(DISTINCT e.student_id) AS students, count(e.course_id) AS enrollments
FROM course c LEFT JOIN e ON e.course_id = c.course_id GROUP BY c.course_id
UNION ALL SELECT 'department', c.department_id, count(DISTINCT e.student_id), count(e.course_id)
FROM (SELECT DISTINCT department_id FROM course) c LEFT JOIN e ON e.department_id = c.department_id GROUP BY c.department_id
UNION ALL SELECT 'semester', c.semester_id, count(DISTINCT e.student_id), count(e.course_id)
FROM (SELECT DISTINCT semester_id FROM course) c LEFT JOIN e ON e.semester_id = c.semester_id GROUP BY c.semester_id
UNION ALL SELECT 'all', NULL, count(DISTINCT student_id), count(*) FROM e
"""

COURSE_FILL_DATES_SQL = """
WITH r AS (SELECT course_id, enrollment_date, row_number() OVER (PARTITION BY course_id ORDER BY enrollment_date) AS k
           FROM enrollment WHERE enrollment_date IS NOT NULL)
SELECT c.course_id, c.capacity, r.enrollment_date AS full_on, CAST(s.start_date - r.enrollment_date AS INTEGER) AS days_before_start
FROM course c LEFT JOIN r ON r.course_id = c.course_id AND r.k = c.capacity LEFT JOIN semester s ON s.semester_id = c.semester_id
"""
