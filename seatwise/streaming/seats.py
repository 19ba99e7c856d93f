"""Live seat availability: counts that run on with the stream of registration outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators.registration import WAITLIST_LIMIT
from seatwise.sources import Tables
from seatwise.streaming.feed import REQUEST_FILES, FeedJob
from seatwise.streaming.registration import REGISTER_STREAM_SQL, register_stream, registration_job


def places_given(outcomes: DataFrame) -> DataFrame:
    """Enrolled and waitlisted outcomes per course."""
    return outcomes.where(F.col("outcome").isin("enrolled", "waitlisted")).groupBy("course_id", "outcome").agg(
        F.count("*").alias("places"))


def availability(t: Tables, places: DataFrame) -> DataFrame:
    """Seats and waitlist length per course: starting rows plus ``places_given``."""
    of = lambda outcome: F.sum(F.when(F.col("outcome") == outcome, F.col("places"))).alias(f"{outcome}_added")
    changes = places.groupBy("course_id").agg(of("enrolled"), of("waitlisted"))
    enrolled = t.enrollment.groupBy("course_id").agg(F.count(F.lit(1)).alias("_e"))
    waiting = t.waitlist.groupBy("course_id").agg(F.count(F.lit(1)).alias("_w"))
    out = (
        t.course.select("course_id", "capacity")
        .join(enrolled, "course_id", "left")
        .join(waiting, "course_id", "left")
        .join(changes, "course_id", "left")
        .select(
            "course_id", "capacity",
            (F.coalesce("_e", F.lit(0)) + F.coalesce("enrolled_added", F.lit(0))).cast("bigint").alias("enrolled"),
            (F.coalesce("_w", F.lit(0)) + F.coalesce("waitlisted_added", F.lit(0))).cast("bigint").alias("waitlisted"),
        )
    )
    return out.withColumn("remaining_seats", (F.col("capacity") - F.col("enrolled")).cast("bigint"))


def seat_availability_stream(
    spark: SparkSession,
    root: str,
    feed: str | None = None,
    limit: int = WAITLIST_LIMIT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    pattern: str = REQUEST_FILES,
) -> DataFrame:
    """Decide the feed and count seats and waiting students as of the last outcomes.

    The outcomes are those of ``register_stream``. New ones are added to the running counts, which have a
    checkpoint of their own, so a restart gives the same counts.
    """
    feed = feed or root
    outcomes = register_stream(spark, root, feed, limit, available_now, max_files_per_trigger, pattern)
    places = places_given(registration_job(spark, root, feed, limit, pattern).stream(outcomes.schema))
    counted = FeedJob(spark, "seat-availability", root, feed, limit, pattern).count(places, available_now)
    return availability(Tables(spark, root), counted)


# Reference SQL: starting rows plus the outcomes decided in arrival order.
SEAT_AVAILABILITY_STREAM_SQL = f"""
WITH o AS ({REGISTER_STREAM_SQL}),
added AS (SELECT course_id, count(CASE WHEN outcome = 'enrolled' THEN 1 END) AS e,
                 count(CASE WHEN outcome = 'waitlisted' THEN 1 END) AS w FROM o GROUP BY course_id)
SELECT c.course_id, c.capacity,
       CAST(coalesce(en.n, 0) + coalesce(a.e, 0) AS BIGINT) AS enrolled,
       CAST(coalesce(wl.n, 0) + coalesce(a.w, 0) AS BIGINT) AS waitlisted,
       CAST(c.capacity - coalesce(en.n, 0) - coalesce(a.e, 0) AS BIGINT) AS remaining_seats
FROM course c
LEFT JOIN (SELECT course_id, count(*) AS n FROM enrollment GROUP BY course_id) en ON c.course_id = en.course_id
LEFT JOIN (SELECT course_id, count(*) AS n FROM waitlist GROUP BY course_id) wl ON c.course_id = wl.course_id
LEFT JOIN added a ON c.course_id = a.course_id
"""
