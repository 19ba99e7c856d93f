"""Lists for the registrar's desk: places in line, complaints about late requests, stuck clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.operators.identity import positions_within
from seatwise.operators.ranking import default_buckets
from seatwise.operators.registration import WAITLIST_LIMIT, course_state, order_key, time_of_key
from seatwise.plans.audit import waitlist_order
from seatwise.plans.planning import named_pairs
from seatwise.sources import Tables, write_step


def waitlist_position_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each waiting student's place in line per course, with the address and course name for a message.

    Places count from 1 without gaps, whatever the stored priorities say. A student with several rows in
    one line has the best of their places. Unknown students have no address, unknown courses no name.
    """
    t = Tables(spark, root)
    rows = t.waitlist.select("waitlist_id", "student_id", "course_id", "priority", "request_date")
    placed = positions_within(rows, ["course_id"], waitlist_order())
    lengths = t.waitlist.groupBy("course_id").agg(F.count("*").alias("waiting"))
    emails = t.student.select("student_id", "email").dropDuplicates(["student_id"])
    return (
        placed.groupBy("student_id", "course_id")
        .agg(F.min("position").alias("position"))
        .join(lengths, "course_id")
        .join(emails, "student_id", "left")
        .join(t.course.select("course_id", "course_name"), "course_id", "left")
        .select("student_id", "course_id", "position", "waiting", "email", "course_name")
    )


_PAIR = ["student_id", "course_id"]


def late_request_reconciliation(spark: SparkSession, root: str, limit: int = WAITLIST_LIMIT) -> DataFrame:
    """Students who won or lost a place only because requests arrived late.

    The requests are decided in the order in which they arrived and in that in which they were
    sent, from the same tables. A pair of student and course is listed if it is enrolled, waiting or refused
    for want of places in one order and something else in the other. Only pairs that compete for a place are ranked, by
    both orders at once: first in parts of a course, where those far behind in both drop out, then per course.
    """
    t = Tables(spark, root)
    orders = {"by_arrival": "received_at", "by_request_time": "request_ts"}
    pairs = named_pairs(t).groupBy(_PAIR).agg(*(F.min(order_key(time)).alias(time) for time in orders.values()))
    competing = (
        pairs.join(t.enrollment.select(_PAIR), _PAIR, "left_anti")
        .join(t.waitlist.select(_PAIR), _PAIR, "left_anti")
        .join(t.student.select("student_id"), "student_id", "left_semi")
    )
    state = course_state(t.course, t.enrollment, t.waitlist, limit).select("course_id", "_seats", "_top")
    places = state.agg(F.max("_top")).scalar()
    rank = lambda time, *group: F.row_number().over(Window.partitionBy(*group).orderBy(time))
    leading = (
        competing.withColumn("_part", F.pmod(F.xxhash64("student_id"), F.lit(default_buckets(pairs))))
        .withColumns({f"_{time}": rank(time, "course_id", "_part") for time in orders.values()})
        .where(F.least(*(f"_{time}" for time in orders.values())) <= places)
        .select(*_PAIR, *orders.values())
    )
    standing = lambda k: F.when(k <= F.col("_seats"), "enrolled").when(k <= F.col("_top"), "waitlisted").otherwise("rejected_full")
    return write_step(
        leading.join(state, "course_id")
        .withColumns({f"_{time}": rank(time, "course_id") for time in orders.values()})
        .select(*_PAIR, *(standing(F.col(f"_{time}")).alias(name) for name, time in orders.items()),
                time_of_key(F.col("request_ts")).alias("first_request_ts"), time_of_key(F.col("received_at")).alias("first_received_at"))
        .where("by_arrival != by_request_time"),
        "changed-standings",
    )


def repeat_request_bursts(spark: SparkSession, root: str, gap_seconds: int = 300, min_attempts: int = 5) -> DataFrame:
    """Runs of attempts for one course from one student's client, each less than ``gap_seconds`` after the one before."""
    return attempt_bursts(Tables(spark, root).request_attempt, gap_seconds, min_attempts)


def attempt_bursts(attempts: DataFrame, gap_seconds: int, min_attempts: int) -> DataFrame:
    """Bursts of ``attempts`` per student, course and channel, spelled in lower case without outer spaces.

    Attempts inside one stretch of ``gap_seconds`` always belong together, so they are counted up per
    stretch before the shuffle. Only stretches are then put in order, and a client that sends without end has no
    more of them than there is time. Exact copies of an attempt count once.
    """
    client = ["student_id", "course_id", "channel"]
    since = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', attempted_at)")
    stretches = (
        attempts.where("student_id is not null and course_id is not null")
        .dropDuplicates(["attempt_id"])
        .withColumn("channel", F.lower(F.trim("channel")))
        .groupBy(*client, F.floor(since / F.lit(gap_seconds * 1_000_000)).alias("stretch"))
        .agg(F.min("attempted_at").alias("first"), F.max("attempted_at").alias("last"), F.count("*").alias("n"))
    )
    in_order = Window.partitionBy(client).orderBy("stretch")
    apart = F.expr(f"first >= lag(last) OVER (PARTITION BY {', '.join(client)} ORDER BY stretch) + INTERVAL {gap_seconds} SECONDS")
    return (
        stretches.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("burst", F.sum("apart").over(in_order))
        .groupBy(*client, "burst")
        .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("attempts"))
        .where(F.col("attempts") >= min_attempts)
        .drop("burst")
    )


# --- reference SQL (DuckDB dialect, tables as views under their names) ----

WAITLIST_POSITION_LOOKUP_SQL = """
SELECT student_id, course_id, CAST(min(k) AS INTEGER) AS position, any_value(n) AS waiting,
       any_value(email) AS email, any_value(course_name) AS course_name
FROM (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY priority, request_date, waitlist_id) AS k,
             count(*) OVER (PARTITION BY course_id) AS n FROM waitlist)
LEFT JOIN (SELECT DISTINCT student_id, email FROM student) USING (student_id)
LEFT JOIN (SELECT course_id, course_name FROM course) USING (course_id)
GROUP BY student_id, course_id
"""

REPEAT_REQUEST_BURSTS_SQL = """
WITH a AS (SELECT student_id, course_id, lower(trim(channel, ' ')) AS channel, attempted_at, attempt_id
           FROM (SELECT DISTINCT * FROM request_attempt) WHERE student_id IS NOT NULL AND course_id IS NOT NULL),
marked AS (SELECT *, CASE WHEN attempted_at - lag(attempted_at) OVER w < INTERVAL 5 MINUTES THEN 0 ELSE 1 END AS fresh
           FROM a WINDOW w AS (PARTITION BY student_id, course_id, channel ORDER BY attempted_at, attempt_id)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY student_id, course_id, channel ORDER BY attempted_at, attempt_id) AS b FROM marked)
SELECT student_id, course_id, channel, min(attempted_at) AS burst_start, max(attempted_at) AS burst_end, count(*) AS attempts
FROM numbered GROUP BY student_id, course_id, channel, b HAVING count(*) >= 5
"""
