"""Column-level jobs: surrogate ids, date defaults, time text, encryption, derived columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import course_level, encrypt, encryption_key_column, full_name, time_to_seconds
from seatwise.functions.columns import time_seconds_sql
from seatwise.operators.identity import consecutive_ids
from seatwise.plans.loading import fill_default_date
from seatwise.plans.reports import REFERENCE_AS_OF
from seatwise.sources import Tables


def assign_identity(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Consecutive ids from ``start`` for the distinct requests, in (request_ts, request_id) order."""
    reqs = Tables(spark, root).requests.select("request_id", "request_ts")
    return consecutive_ids(reqs, ["request_ts", "request_id"], start, "seq").select("request_id", "seq")


def fill_defaults(
    spark: SparkSession, root: str, as_of: str | dt.datetime | None = None, omit: bool = True
) -> DataFrame:
    """Row dates of enrollment and waitlist, defaulting an omitted date column to ``as_of``."""
    t = Tables(spark, root)
    frames = []
    for table, id_col, date_col in (
        ("enrollment", "enrollment_id", "enrollment_date"),
        ("waitlist", "waitlist_id", "request_date"),
    ):
        df = getattr(t, table)
        if omit:
            df = df.drop(date_col)
        df = fill_default_date(df, table, as_of)
        frames.append(df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                                F.col(date_col).alias("row_date")))
    return frames[0].unionByName(frames[1])


def conform_schedule_times(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since midnight of each slot's start and end text."""
    s = Tables(spark, root).schedule
    return s.select(
        "schedule_id",
        time_to_seconds("start_time").alias("start_seconds"),
        time_to_seconds("end_time").alias("end_seconds"),
    )


def encrypt_passwords(spark: SparkSession, root: str, key: bytes) -> DataFrame:
    """AES-GCM ciphertext of every student and instructor password.

    The key reaches the plan as a scalar subquery over a one-row frame, so
    it never appears in plan text or logs.
    """
    t = Tables(spark, root)
    key_col = encryption_key_column(spark.createDataFrame([(key,)], "key binary"))
    people = t.students.select(
        F.lit("student").alias("person_type"), F.col("student_id").alias("person_id"), "password"
    ).unionByName(
        t.instructor.select(
            F.lit("instructor").alias("person_type"), F.col("instructor_id").alias("person_id"), "password"
        )
    )
    return people.select("person_type", "person_id", encrypt("password", key_col).alias("ciphertext"))


def derive_computed_columns(spark: SparkSession, root: str) -> DataFrame:
    """The stored derived values: people's full names and each course's level."""
    t = Tables(spark, root)
    students = t.students.select(
        F.lit("student").alias("entity"), F.col("student_id").alias("entity_id"),
        F.lit("full_name").alias("column_name"), full_name("first_name", "last_name").alias("value"),
    )
    instructors = t.instructor.select(
        F.lit("instructor").alias("entity"), F.col("instructor_id").alias("entity_id"),
        F.lit("full_name").alias("column_name"), full_name("first_name", "last_name").alias("value"),
    )
    courses = t.course.select(
        F.lit("course").alias("entity"), F.col("course_id").alias("entity_id"),
        F.lit("course_level").alias("column_name"), course_level("credits").alias("value"),
    )
    return students.unionByName(instructors).unionByName(courses)


# --- reference SQL (DuckDB dialect, tables as views under their names) ----

ASSIGN_IDENTITY_SQL = """
SELECT request_id, CAST(row_number() OVER (ORDER BY request_ts, request_id) AS BIGINT) AS seq
FROM (SELECT DISTINCT request_id, request_ts FROM registration_request)
"""

FILL_DEFAULTS_SQL = f"""
SELECT 'enrollment' AS table_name, enrollment_id AS row_id, CAST(TIMESTAMP '{REFERENCE_AS_OF}' AS DATE) AS row_date
FROM enrollment
UNION ALL
SELECT 'waitlist', waitlist_id, CAST(TIMESTAMP '{REFERENCE_AS_OF}' AS DATE) FROM waitlist
"""

CONFORM_SCHEDULE_TIMES_SQL = f"""
SELECT schedule_id, CAST({time_seconds_sql('start_time')} AS INTEGER) AS start_seconds,
       CAST({time_seconds_sql('end_time')} AS INTEGER) AS end_seconds
FROM schedule
"""

DERIVE_COMPUTED_COLUMNS_SQL = """
SELECT DISTINCT 'student' AS entity, student_id AS entity_id, 'full_name' AS column_name,
       first_name || ' ' || last_name AS value FROM student
UNION ALL
SELECT 'instructor', instructor_id, 'full_name', first_name || ' ' || last_name FROM instructor
UNION ALL
SELECT 'course', course_id, 'course_level',
       CASE WHEN credits >= 4 THEN 'Advanced' WHEN credits = 3 THEN 'Intermediate' ELSE 'Basic' END FROM course
"""
