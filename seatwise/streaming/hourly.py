"""Hourly request counts per course from the live feed, with a lateness cut-off.

A request counts when it names a course and arrived at most 48 hours after its request
time. The counts run on in the state store, fed by the request table of the intake. A window is final once
requests have arrived that were received 48 hours after its end, or when the feed has ended; only final windows
are returned. Files may come in any order: one that comes late still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.streaming.feed import REQUEST_FILES, FeedJob
from seatwise.streaming.intake import intake_job, request_intake

MAX_LATENESS_HOURS = 48


def hourly_counts(requests: DataFrame, max_lateness_hours: int = MAX_LATENESS_HOURS) -> DataFrame:
    """Requests per (course_id, window_start), without late ones and those for no course."""
    lateness = F.expr("timestampdiff(MICROSECOND, request_ts, received_at)")
    counted = requests.where(F.col("course_id").isNotNull() & (lateness <= max_lateness_hours * 3600 * 1_000_000))
    hour = F.date_trunc("hour", "request_ts").cast("timestamp_ntz")
    return counted.groupBy("course_id", hour.alias("window_start")).agg(F.count("*").alias("requests"))


def hourly_course_requests_stream(
    spark: SparkSession,
    root: str,
    feed: str | None = None,
    max_lateness_hours: int = MAX_LATENESS_HOURS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    pattern: str = REQUEST_FILES,
) -> DataFrame:
    """Count the feed (default: the request table of ``root``) per course and hour of request time.

    With ``available_now`` the feed counts as ended and every window is returned; otherwise only
    those that are final by what has arrived so far.
    """
    feed = feed or root
    requests = request_intake(spark, root, feed, available_now, max_files_per_trigger, pattern)
    counts = hourly_counts(intake_job(spark, feed, pattern).stream(requests.schema), max_lateness_hours)
    windows = FeedJob(spark, "hourly-requests", feed, pattern, max_lateness_hours).count(counts, available_now)
    if available_now:
        return windows
    newest = requests.agg(F.max("received_at").alias("newest"))
    final = F.expr(f"window_start + INTERVAL {max_lateness_hours + 1} HOURS <= newest")
    return windows.join(newest, final).drop("newest")


# Reference SQL: every distinct request with a course, at most 48 hours late.
HOURLY_COURSE_REQUESTS_STREAM_SQL = """
SELECT course_id, date_trunc('hour', request_ts) AS window_start, count(*) AS requests
FROM (SELECT DISTINCT * FROM registration_request)
WHERE course_id IS NOT NULL AND received_at - request_ts <= INTERVAL 48 HOURS
GROUP BY ALL
"""
