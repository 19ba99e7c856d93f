"""Timetable clash reports for students and instructors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.functions.columns import time_seconds_sql
from seatwise.operators.timetable import clashes, valid_meetings
from seatwise.sources import Tables


def student_timetable_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Students enrolled in two courses of one term whose meetings overlap."""
    t = Tables(spark, root)
    taken = (
        t.enrollment.select("student_id", "course_id").distinct()
        .join(t.course.select("course_id", "semester_id"), "course_id")
    )
    owned = taken.join(valid_meetings(t.course_schedule, t.schedule), "course_id")
    return clashes(owned, "student_id")


def instructor_timetable_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Instructors teaching two courses of one term whose meetings overlap."""
    t = Tables(spark, root)
    taught = t.course.select("instructor_id", "course_id", "semester_id")
    owned = taught.join(valid_meetings(t.course_schedule, t.schedule), "course_id")
    return clashes(owned, "instructor_id")


# --- reference SQL (DuckDB dialect, tables as views under their names) ----
# The plain self-join of every owner's meetings, for checking the bucketed form.

_MEETINGS = f"""slots AS (
  SELECT schedule_id, lower(rtrim(day_of_week)) AS day, {time_seconds_sql('start_time')} AS s,
         {time_seconds_sql('end_time')} AS e
  FROM schedule
  WHERE lower(rtrim(day_of_week)) IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')),
meetings AS (
  SELECT DISTINCT cs.course_id, cs.schedule_id, day, s, e FROM course_schedule cs JOIN slots USING (schedule_id)
  WHERE s IS NOT NULL AND e IS NOT NULL AND s < e)"""


def _clash_sql(owner: str, owned: str) -> str:
    return f"""WITH {_MEETINGS},
owned AS ({owned}),
om AS (SELECT o.{owner}, o.semester_id, m.* FROM owned o JOIN meetings m ON o.course_id = m.course_id)
SELECT a.{owner}, a.course_id AS course_id_a, b.course_id AS course_id_b, a.semester_id, count(*) AS clashes
FROM om a JOIN om b ON a.{owner} = b.{owner} AND a.semester_id = b.semester_id AND a.day = b.day
  AND a.course_id < b.course_id AND a.s < b.e AND b.s < a.e
GROUP BY a.{owner}, a.course_id, b.course_id, a.semester_id
"""


STUDENT_TIMETABLE_CLASHES_SQL = _clash_sql(
    "student_id",
    "SELECT DISTINCT e.student_id, e.course_id, c.semester_id FROM enrollment e JOIN course c ON e.course_id = c.course_id",
)

INSTRUCTOR_TIMETABLE_CLASHES_SQL = _clash_sql(
    "instructor_id", "SELECT instructor_id, course_id, semester_id FROM course"
)
