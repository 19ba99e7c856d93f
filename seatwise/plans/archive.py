"""Clear the live tables after a term: rows of ended semesters move to an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import ended_before
from seatwise.sources import RAW_SCHEMAS, Change, Tables, run_folder

ARCHIVED = ("enrollment", "waitlist")


def archived(t: Tables, table: str) -> DataFrame:
    """The archive of ``table``: its rows of ended semesters, as they were."""
    found = t.changes.added(f"{table}_archive", RAW_SCHEMAS[table])
    return t.spark.createDataFrame([], RAW_SCHEMAS[table]) if found is None else found


def archive_ended_terms(
    spark: SparkSession, root: str, as_of: str | dt.datetime | None = None, store: str | None = None
) -> DataFrame:
    """Move enrollments and waiting places of semesters that have ended by ``as_of`` into the archive.

    Both tables and both archives change in one change, kept in ``store`` (default: a new folder). Rows of unknown courses
    and semesters stay. A second run moves nothing. Returns, per ended semester, the rows that the archive now holds for it.
    """
    store = store or run_folder(spark, "archive")
    t = Tables(spark, root, store)
    ended = t.semester.where(ended_before("end_date", as_of)).select("semester_id", "semester_name")
    courses = t.course.join(ended, "semester_id", "left_semi").select("course_id", "semester_id").distinct()

    change = Change(spark, store)
    for table in ARCHIVED:
        live = getattr(t, table)
        moved = change.add(f"{table}_archive", live.join(courses, "course_id", "left_semi").select(live.columns))
        change.remove(table, moved.select(RAW_SCHEMAS[table].names[0]))
    change.commit()

    now = Tables(spark, root, store)
    report = ended
    for table in ARCHIVED:
        held = archived(now, table).groupBy("course_id").agg(F.count("*").alias("n"))
        per_term = held.join(courses, "course_id").groupBy("semester_id").agg(F.sum("n").alias(table))
        report = report.join(per_term, "semester_id", "left")
    return report.select("semester_id", "semester_name", F.coalesce("enrollment", F.lit(0)).alias("enrollments_archived"),
                         F.coalesce("waitlist", F.lit(0)).alias("waitlist_archived"))


# Reference SQL: rows per semester that ended before the moment of the reports' reference statements.
ARCHIVE_ENDED_TERMS_SQL = """
SELECT s.semester_id, s.semester_name,
       (SELECT count(*) FROM enrollment e WHERE e.course_id IN (SELECT course_id FROM course c WHERE c.semester_id = s.semester_id))
         AS enrollments_archived,
       (SELECT count(*) FROM waitlist w WHERE w.course_id IN (SELECT course_id FROM course c WHERE c.semester_id = s.semester_id))
         AS waitlist_archived
FROM semester s WHERE CAST(s.end_date AS TIMESTAMP) < TIMESTAMP '2026-08-20 12:00:00'
"""
