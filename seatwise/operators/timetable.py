"""Timetable clashes as a bucketed range join.

Two meetings clash when they fall on the same weekday and their half-open
intervals [start, end) overlap. Overlap is not an equality, so meetings are
cut into hour buckets: a meeting appears once per hour it touches, and the
equi-join on (owner, term, day, hour) only pairs meetings that share an
hour, almost all of which truly overlap. A clashing pair is counted in one
bucket only, the one holding the later of the two start times, which both
intervals cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions import stored_seconds, weekday_ok

BUCKET_SECONDS = 3600


def valid_meetings(course_schedule: DataFrame, schedule: DataFrame) -> DataFrame:
    """(course_id, day, start, end) for each distinct link to a usable slot.

    A slot is usable when its weekday is a day name (trailing spaces and
    case ignored) and both times read as times with start before end.
    """
    slots = schedule.select(
        "schedule_id",
        F.lower(F.rtrim("day_of_week")).alias("day"),
        stored_seconds(schedule, "start_time").alias("start"),
        stored_seconds(schedule, "end_time").alias("end"),
        weekday_ok("day_of_week").alias("_ok"),
    ).where(F.col("_ok") & F.col("start").isNotNull() & F.col("end").isNotNull()
            & (F.col("start") < F.col("end")))
    links = course_schedule.select("course_id", "schedule_id").distinct()
    return links.join(slots.drop("_ok"), "schedule_id").select(
        "course_id", "schedule_id", "day", "start", "end"
    )


def clashes(owned: DataFrame, owner: str) -> DataFrame:
    """Clashing course pairs per owner and term.

    ``owned`` holds (owner, semester_id, course_id, schedule_id, day, start,
    end), one row per meeting of a course the owner has. Result: one row per
    (owner, course_id_a < course_id_b, semester_id) with the number of
    clashing meeting pairs.
    """
    hours = owned.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col("start") / BUCKET_SECONDS),
                             F.floor((F.col("end") - 1) / BUCKET_SECONDS))),
    )
    keys = [owner, "semester_id", "day", "_bucket"]
    a = hours.select(*keys, *[F.col(c).alias(f"{c}_a") for c in ("course_id", "schedule_id", "start", "end")])
    b = hours.select(*keys, *[F.col(c).alias(f"{c}_b") for c in ("course_id", "schedule_id", "start", "end")])
    pairs = a.join(b, keys).where(
        (F.col("course_id_a") < F.col("course_id_b"))
        & (F.col("start_a") < F.col("end_b"))
        & (F.col("start_b") < F.col("end_a"))
        & (F.col("_bucket") == F.floor(F.greatest("start_a", "start_b") / BUCKET_SECONDS))
    )
    return pairs.groupBy(owner, "course_id_a", "course_id_b", "semester_id").agg(
        F.count(F.lit(1)).alias("clashes")
    ).select(owner, "course_id_a", "course_id_b", "semester_id", "clashes")
