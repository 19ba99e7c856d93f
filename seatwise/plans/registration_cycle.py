"""A whole registration run: load, decide, add the new rows, report from the changed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators.registration import WAITLIST_LIMIT
from seatwise.plans.loading import rebuild_dataset
from seatwise.plans.registration import apply_outcomes
from seatwise.plans.reports import course_registration_status
from seatwise.sources import Tables, run_folder


def registration_cycle(
    spark: SparkSession,
    root: str,
    key: bytes,
    as_of: str | dt.datetime | None = None,
    limit: int = WAITLIST_LIMIT,
    target: str | None = None,
) -> DataFrame:
    """Load the raw tables of ``root`` into a new folder, register all requests there, and report every course.

    Requests for courses or from students that the load has quarantined are refused as unknown. Returns
    the registration status of each loaded course with the rows that this run added to it
    and its waitlist as it is now. ``target`` names the new folder, which later runs can go on from.
    """
    target = target or run_folder(spark, "registration_cycle")
    rebuild_dataset(spark, root, key=key, as_of=as_of, target=target)
    requests = Tables(spark, root).registration_request
    added = apply_outcomes(spark, target, limit, requests, store=target)

    new = added.groupBy("course_id").agg(
        F.count_if(F.col("target_table") == "enrollment").alias("newly_enrolled"),
        F.count_if(F.col("target_table") == "waitlist").alias("newly_waitlisted"),
    )
    waiting = Tables(spark, target).waitlist.groupBy("course_id").agg(F.count("*").alias("waitlisted"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (
        course_registration_status(spark, target, as_of)
        .join(new, "course_id", "left")
        .join(waiting, "course_id", "left")
        .select(
            "course_id", "course_name", "semester_name", "capacity", count("newly_enrolled"), count("newly_waitlisted"),
            "enrolled_count", count("waitlisted"), "remaining_seats", "registration_status",
        )
    )
