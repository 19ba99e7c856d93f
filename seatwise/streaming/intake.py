"""Request intake: append each distinct request once to a request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.streaming.feed import REQUEST_FILES, FeedJob, request_stream


def intake_job(spark: SparkSession, feed: str, pattern: str = REQUEST_FILES) -> FeedJob:
    return FeedJob(spark, "requests", feed, pattern)


def request_intake(
    spark: SparkSession,
    root: str,
    feed: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    pattern: str = REQUEST_FILES,
) -> DataFrame:
    """Stream the feed (default: the request table of ``root``) into a request table.

    Replays of a request_id seen before are dropped, in whatever order the files come; values
    are stored as they arrive. The checkpoint beside the table makes a restart
    neither lose nor repeat a request. Returns the table as written so far.
    """
    feed = feed or root
    stream = request_stream(spark, feed, pattern=pattern, max_files_per_trigger=max_files_per_trigger)
    return intake_job(spark, feed, pattern).append(stream, available_now)


# Reference SQL: every request once, as stored.
REQUEST_INTAKE_SQL = "SELECT DISTINCT * FROM registration_request"
