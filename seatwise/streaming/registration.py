"""Live registration: decide requests as they arrive, surviving restarts.

Courses don't depend on each other, so each has a state of its own: its seats, the rows enrolled and
waiting, and who they are. It starts from the stored tables, read once, and is carried from micro-batch to micro-batch.
It stays small, since a course takes few students, and what was refused needs no memory: a full course stays full.
Reaching the state store from Python costs far more than deciding a request, so courses are dealt into a fixed
number of groups, and the states of a group are read and written together.

Requests of a course are decided in arrival order (received_at, request_id) within a micro-batch.
A late request is decided when it arrives and no decision is revised.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from seatwise.operators.registration import OUTCOME_COLUMNS, WAITLIST_LIMIT, outcome_message
from seatwise.plans.registration import register_sql
from seatwise.sources import Tables
from seatwise.streaming.feed import REQUEST_FILES, FeedJob, request_stream

# Groups that courses are dealt into. A job's state is laid out by this number, so another one starts a new job.
COURSE_GROUPS = 1024

# Decisions handed back at a time, so that a much wanted course never has all of its requests as Python objects.
_ROWS_AT_ONCE = 100_000

_DECIDED = ("request_id bigint, student bigint, has_student boolean, course bigint, has_course boolean, request_ts timestamp_ntz, "
            "outcome string, priority int")


class CourseRegistration(StatefulProcessor):
    """Decides the requests for a group of courses, one after the other.

    A missing id comes as 0 with a flag beside it: pandas turns whole numbers with nulls among them into inexact ones.
    """

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.courses = handle.getValueState("courses", (
            "courses array<struct<course: bigint, capacity: int, enrolled_rows: bigint, waiting_rows: bigint, "
            "enrolled: array<bigint>, waiting: array<bigint>>>"))

    def _stored(self) -> dict[int, list]:
        found = self.courses.get()
        return {course: state for course, *state in found[0]} if found else {}

    def _store(self, courses: dict[int, list]) -> None:
        self.courses.update(([(course, *state) for course, state in courses.items()],))

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        # A large group may come in several parts.
        courses = self._stored()
        for row in initialState.itertuples(index=False):
            courses[int(row.course)] = [int(row.capacity) if pd.notna(row.capacity) else None, int(row.enrolled_rows),
                                        int(row.waiting_rows), row.enrolled.tolist(), row.waiting.tolist()]
        self._store(courses)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        requests = pd.concat(rows, ignore_index=True).sort_values(["received_at", "request_id"], ignore_index=True)
        stored = self._stored()
        courses = {}
        for course in requests.loc[requests["has_course"], "course"].unique().tolist():
            if course in stored:
                capacity, enrolled_rows, waiting_rows, enrolled, waiting = stored[course]
                courses[course] = [capacity, enrolled_rows, waiting_rows, set(enrolled), set(waiting)]
        for start in range(0, len(requests), _ROWS_AT_ONCE):
            yield self._decide(requests.iloc[start:start + _ROWS_AT_ONCE], courses)
        changed = {c: [*counts, list(enrolled), list(waiting)] for c, (*counts, enrolled, waiting) in courses.items()
                   if counts[1:] != stored[c][1:3]}
        if changed:
            self._store(stored | changed)

    def _decide(self, requests: pd.DataFrame, courses: dict[int, list]) -> pd.DataFrame:
        """The outcomes of requests in their order; ``courses`` takes up the places they get."""
        unknown = [None, 0, 0, frozenset(), frozenset()]
        outcomes, priorities = [], []
        columns = ("course", "has_course", "student", "has_student", "known_student")
        for course, has_course, student, has_student, known in zip(*(requests[c].tolist() for c in columns), strict=True):
            state = courses.get(course, unknown) if has_course else unknown
            capacity, enrolled_rows, waiting_rows, enrolled, waiting = state
            priority = None
            if has_student and student in enrolled:
                outcome = "already_enrolled"
            elif has_student and student in waiting:
                outcome = "already_waitlisted"
            elif capacity is None:
                outcome = "course_not_found"
            elif not known:
                outcome = "student_not_found"
            elif enrolled_rows < capacity:
                outcome, state[1] = "enrolled", enrolled_rows + 1
                enrolled.add(student)
            elif waiting_rows < self.limit:
                outcome, priority = "waitlisted", waiting_rows + 1
                state[2] = priority
                waiting.add(student)
            else:
                outcome = "rejected_full"
            outcomes.append(outcome)
            priorities.append(priority)
        kept = requests[["request_id", "student", "has_student", "course", "has_course", "request_ts"]]
        return kept.assign(outcome=outcomes, priority=pd.array(priorities, "Int32"))

    def close(self) -> None:
        pass


def _course_group(spread: Column) -> Column:
    return F.pmod(F.xxhash64(spread), F.lit(COURSE_GROUPS)).alias("course_group")


def starting_state(t: Tables) -> DataFrame:
    """Per course: its capacity, how many are enrolled and waiting, and who."""
    members = lambda table, name: table.where("course_id is not null").groupBy("course_id").agg(
        F.count("*").alias(f"{name}_rows"), F.collect_set("student_id").alias(name))
    none = F.array().cast("array<bigint>")
    return (
        t.course.select("course_id", "capacity")
        .where("course_id is not null")
        .join(members(t.enrollment, "enrolled"), "course_id", "full")
        .join(members(t.waitlist, "waiting"), "course_id", "full")
        .select(_course_group(F.col("course_id")), F.col("course_id").alias("course"), "capacity",
                *(F.coalesce(f"{n}_rows", F.lit(0)).alias(f"{n}_rows") for n in ("enrolled", "waiting")),
                *(F.coalesce(n, none).alias(n) for n in ("enrolled", "waiting")))
    )


def registration_job(spark: SparkSession, root: str, feed: str, limit: int, pattern: str) -> FeedJob:
    return FeedJob(spark, "live-registration", root, feed, limit, pattern, COURSE_GROUPS)


def register_stream(
    spark: SparkSession,
    root: str,
    feed: str | None = None,
    limit: int = WAITLIST_LIMIT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    pattern: str = REQUEST_FILES,
) -> DataFrame:
    """Decide the request feed (default: the request table of ``root``) continuously.

    Outcomes are appended to a table under the job's workspace with a checkpoint
    beside it; a restart resumes from the checkpoint. Returns the outcomes as
    written so far.
    """
    t, feed = Tables(spark, root), feed or root
    students = t.student.select("student_id").distinct().withColumn("known_student", F.lit(True))
    requests = (
        request_stream(spark, feed, pattern=pattern, max_files_per_trigger=max_files_per_trigger)
        .join(students, "student_id", "left")
        .select(
            # Requests without a course are spread; they need no state.
            _course_group(F.coalesce("course_id", "request_id")),
            *(F.coalesce(f"{n}_id", F.lit(0)).alias(n) for n in ("course", "student")),
            *(F.col(f"{n}_id").isNotNull().alias(f"has_{n}") for n in ("course", "student")),
            "request_id", "request_ts", "received_at", F.coalesce("known_student", F.lit(False)).alias("known_student"))
    )
    decided = requests.groupBy("course_group").transformWithStateInPandas(
        CourseRegistration(limit), _DECIDED, "Append", "None", initialState=starting_state(t).groupBy("course_group"))
    outcomes = decided.select(
        "*", *(F.when(F.col(f"has_{n}"), F.col(n)).alias(f"{n}_id") for n in ("course", "student")),
        outcome_message(F.col("outcome")).alias("message"),
    ).select(*OUTCOME_COLUMNS)
    return registration_job(spark, root, feed, limit, pattern).append(outcomes, available_now)


# Reference SQL: the batch decision, in arrival order instead of request time.
REGISTER_STREAM_SQL = register_sql("received_at")
