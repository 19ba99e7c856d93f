"""Seat allocation: decide registration requests as if handled one at a time.

A request for (student, course) is decided, in order, as:

1. already_enrolled   - the pair is enrolled (in the table or earlier in the run);
2. already_waitlisted - the pair is waiting, likewise;
3. course_not_found   - the course id is null or unknown;
4. student_not_found  - the student id is null or unknown;
5. otherwise the course's k-th first attempt is enrolled while k <= seats,
   then waitlisted with priority w + k - seats while that is <= the limit,
   else rejected_full; repeats of a pair follow its first attempt.

Courses are independent and counts only grow, so a rank per course replaces
the sequential loop. The whole batch is one plan:

* requests collapse to (course, student) pairs with their first attempt,
  the minimum of (time, request_id), partly before the shuffle, so a student
  hammering one course costs one row per map task;
* the pair is checked against existing state with joins on the pair key;
* first attempts are ranked per course only up to top = seats + free
  waitlist places (at most capacity + limit) with ``bounded_rank``. A course
  that draws very many requests is spread over salt buckets rather than sent to
  one task; every other course is ranked in one go;
* first attempts beyond ``top`` are rejected and go no further: where seats
  are scarce, they are most of all attempts;
* replays are dropped, hashed on request_id, and every request takes its
  pair's decision back through one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.operators.ranking import MAX_BUCKETS, bounded_rank

WAITLIST_LIMIT = 15

# Outcome names and the wording of each outcome's message.
MESSAGES = {
    "already_enrolled": "Already enrolled in the course.",
    "already_waitlisted": "Already on the waitlist for this course.",
    "course_not_found": "Course not found",
    "student_not_found": "Student not found",
    "enrolled": "Successfully enrolled in the course.",
    "waitlisted": "Course is full; you have been added to the waitlist.",
    "rejected_full": "Course and waitlist are both full. Registration failed.",
}
OUTCOMES = tuple(MESSAGES)

OUTCOME_COLUMNS = ["request_id", "student_id", "course_id", "request_ts", "outcome", "priority", "message"]


def outcome_message(outcome: Column) -> Column:
    expr = None
    for name, text in MESSAGES.items():
        expr = (F.when(outcome == name, F.lit(text)) if expr is None
                else expr.when(outcome == name, F.lit(text)))
    return expr


def course_state(course: DataFrame, enrollment: DataFrame, waitlist: DataFrame, limit: int) -> DataFrame:
    """Per course: capacity, free seats, waiting rows and ``top``.

    seats = max(capacity - enrollment rows, 0); waiting = waitlist rows;
    top = seats + max(limit - waiting, 0), the number of first attempts that
    can still get a seat or a waitlist place.
    """
    enrolled = enrollment.groupBy("course_id").agg(F.count(F.lit(1)).alias("_enrolled_rows"))
    waiting = waitlist.groupBy("course_id").agg(F.count(F.lit(1)).alias("_waiting_rows"))
    seats = F.greatest(F.col("capacity") - F.coalesce("_enrolled_rows", F.lit(0)), F.lit(0))
    wait_rows = F.coalesce("_waiting_rows", F.lit(0))
    return (
        course.select("course_id", "capacity")
        .join(enrolled, "course_id", "left")
        .join(waiting, "course_id", "left")
        .select(
            "course_id",
            seats.cast("bigint").alias("_seats"),
            wait_rows.cast("bigint").alias("_waiting"),
            (seats + F.greatest(F.lit(limit) - wait_rows, F.lit(0))).cast("bigint").alias("_top"),
            F.lit(True).alias("_course_found"),
        )
    )


# (time, request_id) packed into one decimal(38,0):
# microseconds since 1970 * 10^20 + (request_id + 2^63). Every timestamp
# Spark holds is below 2.6 * 10^17 microseconds from 1970, and the shifted id
# lies in [0, 2^64) < 10^20, so the packing is exact and keeps the order of
# (time, request_id). A decimal minimum runs as a hash aggregate, which a
# minimum over a struct cannot.
_ID_SHIFT = str(2**63)
_ID_SPAN = str(10**20)


def order_key(time_col: str) -> Column:
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time_col})")
    dec = "decimal(38,0)"
    return (micros.cast(dec) * F.lit(_ID_SPAN).cast(dec)
            + (F.col("request_id").cast(dec) + F.lit(_ID_SHIFT).cast(dec))).cast(dec)


def request_of_key(key: Column) -> Column:
    dec = "decimal(38,0)"
    return (F.pmod(key, F.lit(_ID_SPAN).cast(dec)) - F.lit(_ID_SHIFT).cast(dec)).cast("bigint")


def time_of_key(key: Column) -> Column:
    span = F.lit(_ID_SPAN).cast("decimal(38,0)")
    micros = F.call_function("div", key - F.pmod(key, span), span)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _pairs(df: DataFrame, flag: str) -> DataFrame:
    return (
        df.select("course_id", "student_id")
        .where(F.col("course_id").isNotNull() & F.col("student_id").isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )


# First attempts of one course that a task ranks at most, about; larger courses are spread over several.
ATTEMPTS_PER_BUCKET = 100_000


def decide_pairs(
    requests: DataFrame,
    enrollment: DataFrame,
    waitlist: DataFrame,
    course: DataFrame,
    student: DataFrame,
    *,
    limit: int = WAITLIST_LIMIT,
    order_col: str = "request_ts",
    salt_buckets: int | None = None,
    keep_full: bool = True,
) -> DataFrame:
    """One row per (course_id, student_id) pair of ``requests`` (both ids
    non-null) with the decision of its first attempt: _first_id,
    _first_outcome and _first_priority.

    Replayed requests change nothing here. With ``keep_full=False``, pairs that are rejected because the
    course is full, most of them where seats are scarce, are left out.
    """
    pairs = requests.groupBy("course_id", "student_id").agg(F.min(F.struct(order_col, "request_id")).alias("_first"))
    asked = requests.groupBy("course_id").agg(F.count("*").alias("_asked"))

    known_students = student.select("student_id").distinct().withColumn("_student_found", F.lit(True))
    state = course_state(course, enrollment, waitlist, limit).join(asked, "course_id", "left")
    flagged = (
        pairs.select("course_id", "student_id", F.col(f"_first.{order_col}").alias("_first_time"),
                     F.col("_first.request_id").alias("_first_id"))
        .join(_pairs(enrollment, "_enrolled"), ["course_id", "student_id"], "left")
        .join(_pairs(waitlist, "_waiting_pair"), ["course_id", "student_id"], "left")
        .join(state, "course_id", "left")
        .join(known_students, "student_id", "left")
    )
    static = (
        F.when(F.col("_enrolled"), F.lit("already_enrolled"))
        .when(F.col("_waiting_pair"), F.lit("already_waitlisted"))
        .when(F.col("_course_found").isNull(), F.lit("course_not_found"))
        .when(F.col("_student_found").isNull(), F.lit("student_not_found"))
    )
    flagged = flagged.select(
        "course_id", "student_id", "_first_time", "_first_id", "_seats", "_waiting", "_top", "_asked", static.alias("_static"),
    )
    # Unknown courses have no size; nothing of theirs is ranked, so it is only spread.
    by_size = F.least(F.floor(F.col("_asked") / ATTEMPTS_PER_BUCKET) + 1, F.lit(MAX_BUCKETS))
    ranked = bounded_rank(
        flagged, "course_id", ["_first_time", "_first_id"], "_top", "student_id",
        eligible=F.col("_static").isNull(), buckets=salt_buckets or F.coalesce(by_size, F.lit(MAX_BUCKETS)),
        keep_beyond=keep_full,
    )
    k = F.col("_k")
    outcome = (
        F.when(F.col("_static").isNotNull(), F.col("_static"))
        .when(k <= F.col("_seats"), F.lit("enrolled"))
        .when(k.isNotNull(), F.lit("waitlisted"))
        .otherwise(F.lit("rejected_full"))
    )
    return ranked.select(
        "course_id", "student_id", "_first_id",
        outcome.alias("_first_outcome"),
        F.when(outcome == "waitlisted", F.col("_waiting") + k - F.col("_seats")).cast("int").alias(
            "_first_priority"),
    )


def decide_requests(
    requests: DataFrame,
    enrollment: DataFrame,
    waitlist: DataFrame,
    course: DataFrame,
    student: DataFrame,
    *,
    limit: int = WAITLIST_LIMIT,
    order_col: str = "request_ts",
    salt_buckets: int | None = None,
) -> DataFrame:
    """Decide every request once; replayed rows of a request_id are exact copies.

    The order is (``order_col``, request_id): request time for batches,
    arrival time for the live feed. Requests with a null id can only be
    refused for an unknown course or student, so they skip the pair logic;
    the others go through ``decide_pairs`` and take their pair's decision
    back by an equi-join on (course_id, student_id), in which a pair without a decision met a full
    course. Nothing after that join needs its partitioning, so adaptive execution may split a pair that
    holds a large share of all requests. Replays are dropped hashed on request_id, which spreads evenly.
    """
    cols = ["request_id", "student_id", "course_id", "request_ts"]
    reqs = requests.select(*cols, *([order_col] if order_col not in cols else []))
    named = F.col("course_id").isNotNull() & F.col("student_id").isNotNull()
    keyed, loose = reqs.where(named), reqs.where(~named).dropDuplicates(["request_id"])

    pairs = decide_pairs(
        keyed, enrollment, waitlist, course, student,
        limit=limit, order_col=order_col, salt_buckets=salt_buckets, keep_full=False,
    )
    is_first = F.col("request_id") == F.col("_first_id")
    first_outcome = F.coalesce("_first_outcome", F.lit("rejected_full"))
    outcome = (
        F.when(is_first, first_outcome)
        .when(first_outcome == "enrolled", F.lit("already_enrolled"))
        .when(first_outcome == "waitlisted", F.lit("already_waitlisted"))
        .otherwise(first_outcome)
    )
    decided = (
        keyed.select(*cols).dropDuplicates(["request_id"]).join(pairs, ["course_id", "student_id"], "left")
        .select(*cols, outcome.alias("outcome"),
                F.when(is_first, F.col("_first_priority")).cast("int").alias("priority"))
    )

    courses = course.select("course_id").distinct().withColumn("_course_found", F.lit(True))
    refused = (
        loose.join(courses, "course_id", "left")
        .select(
            *cols,
            F.when(F.col("_course_found").isNull(), F.lit("course_not_found"))
            .otherwise(F.lit("student_not_found")).alias("outcome"),
            F.lit(None).cast("int").alias("priority"),
        )
    )
    return decided.unionByName(refused).withColumn("message", outcome_message(F.col("outcome")))
