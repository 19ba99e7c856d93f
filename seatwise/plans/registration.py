"""Registration jobs: decide a batch, apply its outcomes, resume after a stop, promote from the waitlist.

A job that changes tables keeps the change in a store (see ``seatwise.sources.changes``): the outcome of every
request, the new enrollment and waitlist rows and the removed ones, all of them or none. The store
of a loaded folder is the folder itself, so reports show the change; raw input is never changed, so there the store is
another folder, by default a new one. A request that has an outcome in the store is not decided again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import as_of_literal
from seatwise.operators.identity import consecutive_ids
from seatwise.operators.ranking import bounded_rank
from seatwise.operators.registration import MESSAGES, OUTCOME_COLUMNS, WAITLIST_LIMIT, decide_requests
from seatwise.plans.audit import waitlist_order
from seatwise.sources import Change, Tables, run_folder, write_step

DEFAULT_CUTOFF = "2026-06-01 00:00:00"

ADDITION_COLUMNS = ["target_table", "new_id", "request_id", "student_id", "course_id", "row_date", "priority"]


def register_requests(t: Tables, requests: DataFrame | None = None, limit: int = WAITLIST_LIMIT) -> DataFrame:
    """Decide ``requests`` (default: every request) against the tables of ``t``."""
    requests = t.registration_request if requests is None else requests
    return decide_requests(requests, t.enrollment, t.waitlist, t.course, t.student, limit=limit)


def register_batch(spark: SparkSession, root: str, limit: int = WAITLIST_LIMIT) -> DataFrame:
    """Decide every distinct request of the folder and write the outcomes table."""
    return write_step(register_requests(Tables(spark, root), limit=limit).select(*OUTCOME_COLUMNS), "outcomes")


OUTCOME_SCHEMA = ("request_id bigint, student_id bigint, course_id bigint, request_ts timestamp_ntz, outcome string, "
                  "priority int, message string")


def stored_outcomes(t: Tables) -> DataFrame:
    """The outcome and message of every request that was decided into the store of ``t``."""
    found = t.changes.added("request_outcome", OUTCOME_SCHEMA)
    return t.spark.createDataFrame([], OUTCOME_SCHEMA) if found is None else found


def outcome_additions(outcomes: DataFrame, t: Tables) -> DataFrame:
    """Rows that accepted outcomes add: one per enrolled or waitlisted request.

    New ids continue each table's largest id, consecutive in
    (request_ts, request_id) order.
    """
    order = ["request_ts", "request_id"]
    base = outcomes.select("request_id", "student_id", "course_id", "request_ts", "outcome", "priority")
    enrolled = consecutive_ids(base.where(F.col("outcome") == "enrolled"), order, t.next_id("enrollment"), "new_id").select(
        F.lit("enrollment").alias("target_table"), "new_id", "request_id", "student_id", "course_id",
        F.to_date("request_ts").alias("row_date"), F.lit(None).cast("int").alias("priority"),
    )
    waiting = consecutive_ids(base.where(F.col("outcome") == "waitlisted"), order, t.next_id("waitlist"), "new_id").select(
        F.lit("waitlist").alias("target_table"), "new_id", "request_id", "student_id", "course_id",
        F.to_date("request_ts").alias("row_date"), F.col("priority").cast("int"),
    )
    return enrolled.unionByName(waiting)


def apply_outcomes(
    spark: SparkSession, root: str, limit: int = WAITLIST_LIMIT, requests: DataFrame | None = None, store: str | None = None
) -> DataFrame:
    """Decide ``requests`` (default: every request of the folder), add the rows of accepted ones and return these rows.

    The change goes to ``store`` (default: a new folder), on top of what is there. The same requests again add nothing.
    """
    store = store or run_folder(spark, "registration")
    t = Tables(spark, root, store)
    requests = t.registration_request if requests is None else requests
    decided = t.changes.added("request_outcome", OUTCOME_SCHEMA)
    new = requests if decided is None else requests.join(decided.select("request_id"), "request_id", "left_anti")
    change = Change(spark, store)
    outcomes = change.add("request_outcome", register_requests(t, new, limit=limit).select(*OUTCOME_COLUMNS))
    additions = write_step(outcome_additions(outcomes, t).select(*ADDITION_COLUMNS), "additions")
    of = lambda table: additions.where(F.col("target_table") == table)
    change.add("enrollment", of("enrollment").select(
        F.col("new_id").alias("enrollment_id"), "student_id", "course_id",
        F.lit(None).cast("bigint").alias("grade_id"), F.col("row_date").alias("enrollment_date")))
    change.add("waitlist", of("waitlist").select(
        F.col("new_id").alias("waitlist_id"), "student_id", "course_id", F.col("row_date").alias("request_date"), "priority"))
    change.commit()
    return additions


def register_increment(
    spark: SparkSession, root: str, cutoff: str | dt.datetime = DEFAULT_CUTOFF, limit: int = WAITLIST_LIMIT,
    store: str | None = None,
) -> DataFrame:
    """Decide requests received since ``cutoff`` on top of the earlier run's state, and return their outcomes.

    Requests received before the cutoff that have no outcome in ``store`` yet (default: a new folder) are decided first, in a
    change of their own. A repeated run adds nothing and returns the stored outcomes.
    """
    store = store or run_folder(spark, "registration")
    requests = Tables(spark, root).registration_request
    cut = as_of_literal(cutoff)
    earlier, later = requests.where(F.col("received_at") < cut), requests.where(F.col("received_at") >= cut)
    apply_outcomes(spark, root, limit, earlier, store)
    # A replay of an earlier request has an outcome by now.
    apply_outcomes(spark, root, limit, later, store)
    remaining = later.select("request_id").join(earlier.select("request_id"), "request_id", "left_anti").distinct()
    return stored_outcomes(Tables(spark, root, store)).join(remaining, "request_id", "left_semi").select(*OUTCOME_COLUMNS)


def registration_outcome_summary_report(outcomes: DataFrame) -> DataFrame:
    """Outcomes hold one row per request, so a row count is a request count."""
    return outcomes.groupBy("course_id", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def registration_outcome_summary(spark: SparkSession, root: str, limit: int = WAITLIST_LIMIT) -> DataFrame:
    """Outcome counts per course; requests with a null course form their own group."""
    return registration_outcome_summary_report(register_requests(Tables(spark, root), limit=limit))


def promotions(enrollment: DataFrame, waitlist: DataFrame, course: DataFrame) -> DataFrame:
    """Waitlist rows that move into free seats, in waitlist order per course.

    Order is (priority, request_date, waitlist_id). Only a student's first
    waitlist row for a course can be promoted, and only when the student is
    not enrolled in it already; the first ``seats`` such rows per course are
    promoted. Ranking uses ``bounded_rank``, so a course with a long waitlist
    is spread over several tasks.
    """
    # As in ``waitlist_order``, rows without a priority or date come last; a minimum would put them first.
    first = F.min(F.struct(F.isnull("priority"), "priority", F.isnull("request_date"), "request_date", "waitlist_id"))
    firsts = waitlist.groupBy("course_id", "student_id").agg(first.alias("_f")).select(
        "course_id", "student_id",
        F.col("_f.priority").alias("priority"),
        F.col("_f.request_date").alias("request_date"),
        F.col("_f.waitlist_id").alias("waitlist_id"),
    )
    enrolled_pairs = enrollment.select("course_id", "student_id").where(
        F.col("course_id").isNotNull() & F.col("student_id").isNotNull())
    enrolled = enrollment.groupBy("course_id").agg(F.count(F.lit(1)).alias("_rows"))
    seats = course.select("course_id", "capacity").join(enrolled, "course_id", "left").select(
        "course_id",
        F.greatest(F.col("capacity") - F.coalesce("_rows", F.lit(0)), F.lit(0)).cast("bigint").alias("_seats"),
    )
    eligible = firsts.join(enrolled_pairs, ["course_id", "student_id"], "left_anti").join(seats, "course_id")
    ranked = bounded_rank(
        eligible, "course_id", waitlist_order(), "_seats", "student_id",
        rank_col="promotion_rank",
    ).where(F.col("promotion_rank").isNotNull())
    return ranked.select(
        "waitlist_id", "course_id", "student_id", "priority", F.col("promotion_rank").cast("int")
    )


def waitlist_promotion(
    spark: SparkSession, root: str, as_of: str | dt.datetime | None = None, store: str | None = None
) -> DataFrame:
    """Promote waiting students into free seats and return the promoted waitlist rows.

    In one change, each promoted student joins ``enrollment`` (ungraded, dated ``as_of``, ids continuing the largest one) and
    leaves ``waitlist``. It goes to ``store`` (default: a new folder); a second run there promotes nobody twice.
    """
    store = store or run_folder(spark, "promotion")
    t = Tables(spark, root, store)
    promoted = write_step(promotions(t.enrollment, t.waitlist, t.course), "promotions")
    change = Change(spark, store)
    change.add("enrollment", consecutive_ids(
        promoted, ["course_id", "promotion_rank"], t.next_id("enrollment"), "enrollment_id"
    ).select(
        "enrollment_id", "student_id", "course_id", F.lit(None).cast("bigint").alias("grade_id"),
        F.to_date(as_of_literal(as_of)).alias("enrollment_date"),
    ))
    change.remove("waitlist", promoted.select("waitlist_id"))
    change.commit()
    return promoted


# --- reference SQL (DuckDB dialect, tables as views under their names) ----
# The set-based form of deciding requests one at a time: existing state
# settles a request first; the rest are ranked per course by first attempt.


def register_sql(
    order_col: str,
    requests: str = "registration_request",
    enrollment: str = "enrollment",
    waitlist: str = "waitlist",
) -> str:
    """Reference SQL of deciding requests one at a time in (order_col, request_id) order.

    ``requests``, ``enrollment`` and ``waitlist`` name the tables (or
    parenthesised subqueries) to decide and to start from.
    """
    messages = " ".join(f"WHEN '{o}' THEN '{m}'" for o, m in MESSAGES.items())
    return f"""
WITH req AS (SELECT DISTINCT request_id, student_id, course_id, request_ts, {order_col} AS _t
             FROM {requests} q),
ep AS (SELECT DISTINCT student_id, course_id FROM {enrollment} x),
wp AS (SELECT DISTINCT student_id, course_id FROM {waitlist} x),
cs AS (SELECT c.course_id, greatest(c.capacity - coalesce(e.n, 0), 0) AS seats, coalesce(w.n, 0) AS waiting
       FROM course c
       LEFT JOIN (SELECT course_id, count(*) AS n FROM {enrollment} x GROUP BY course_id) e
         ON c.course_id = e.course_id
       LEFT JOIN (SELECT course_id, count(*) AS n FROM {waitlist} x GROUP BY course_id) w
         ON c.course_id = w.course_id),
st AS (SELECT DISTINCT student_id FROM student),
flag AS (
  SELECT r.*, cs.seats, cs.waiting,
         CASE WHEN ep.student_id IS NOT NULL THEN 'already_enrolled'
              WHEN wp.student_id IS NOT NULL THEN 'already_waitlisted'
              WHEN cs.course_id IS NULL THEN 'course_not_found'
              WHEN st.student_id IS NULL THEN 'student_not_found' END AS static
  FROM req r
  LEFT JOIN ep ON r.student_id = ep.student_id AND r.course_id = ep.course_id
  LEFT JOIN wp ON r.student_id = wp.student_id AND r.course_id = wp.course_id
  LEFT JOIN cs ON r.course_id = cs.course_id
  LEFT JOIN st ON r.student_id = st.student_id),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY course_id, student_id ORDER BY _t, request_id) AS rn
                 FROM flag WHERE static IS NULL) WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY _t, request_id) AS k FROM firsts),
pairs AS (
  SELECT course_id, student_id, request_id AS first_id,
         CASE WHEN k <= seats THEN 'enrolled' WHEN waiting + k - seats <= {WAITLIST_LIMIT} THEN 'waitlisted'
              ELSE 'rejected_full' END AS o,
         CASE WHEN k > seats AND waiting + k - seats <= {WAITLIST_LIMIT} THEN waiting + k - seats END AS p
  FROM ranked),
decided AS (
  SELECT f.request_id, f.student_id, f.course_id, f.request_ts,
         coalesce(f.static, CASE WHEN f.request_id = p.first_id THEN p.o
                                 WHEN p.o = 'enrolled' THEN 'already_enrolled'
                                 WHEN p.o = 'waitlisted' THEN 'already_waitlisted' ELSE p.o END) AS outcome,
         CAST(CASE WHEN f.static IS NULL AND f.request_id = p.first_id THEN p.p END AS INTEGER) AS priority
  FROM flag f LEFT JOIN pairs p ON f.course_id = p.course_id AND f.student_id = p.student_id)
SELECT *, CASE outcome {messages} END AS message FROM decided
"""


REGISTER_BATCH_SQL = register_sql("request_ts")

REGISTRATION_OUTCOME_SUMMARY_SQL = (
    f"SELECT course_id, outcome, count(*) AS requests FROM ({REGISTER_BATCH_SQL}) GROUP BY course_id, outcome"
)

APPLY_OUTCOMES_SQL = f"""
WITH o AS ({REGISTER_BATCH_SQL})
SELECT 'enrollment' AS target_table,
       CAST((SELECT coalesce(max(enrollment_id), 0) FROM enrollment)
            + row_number() OVER (ORDER BY request_ts, request_id) AS BIGINT) AS new_id,
       request_id, student_id, course_id, CAST(request_ts AS DATE) AS row_date, CAST(NULL AS INTEGER) AS priority
FROM o WHERE outcome = 'enrolled'
UNION ALL
SELECT 'waitlist', CAST((SELECT coalesce(max(waitlist_id), 0) FROM waitlist)
                        + row_number() OVER (ORDER BY request_ts, request_id) AS BIGINT),
       request_id, student_id, course_id, CAST(request_ts AS DATE), priority
FROM o WHERE outcome = 'waitlisted'
"""

WAITLIST_PROMOTION_SQL = """
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY course_id, student_id
                                              ORDER BY priority, request_date, waitlist_id) AS rn FROM waitlist)
  WHERE rn = 1),
eligible AS (
  SELECT f.* FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM enrollment e WHERE e.course_id = f.course_id AND e.student_id = f.student_id)),
seats AS (
  SELECT c.course_id, greatest(c.capacity - coalesce(e.n, 0), 0) AS seats FROM course c
  LEFT JOIN (SELECT course_id, count(*) AS n FROM enrollment GROUP BY course_id) e ON c.course_id = e.course_id),
ranked AS (
  SELECT e.*, s.seats, row_number() OVER (PARTITION BY e.course_id ORDER BY priority, request_date, waitlist_id) AS k
  FROM eligible e JOIN seats s ON e.course_id = s.course_id)
SELECT waitlist_id, course_id, student_id, priority, CAST(k AS INTEGER) AS promotion_rank FROM ranked WHERE k <= seats
"""


def _increment_sql(cutoff: str) -> str:
    early = register_sql("request_ts", f"(SELECT * FROM registration_request WHERE received_at < TIMESTAMP '{cutoff}')")
    state = "(SELECT student_id, course_id FROM {table} UNION ALL SELECT student_id, course_id FROM early WHERE outcome = '{outcome}')"
    return (
        f"WITH early AS ({early})\n"
        + "SELECT * FROM ("
        + register_sql(
            "request_ts",
            f"(SELECT * FROM registration_request WHERE received_at >= TIMESTAMP '{cutoff}')",
            state.format(table="enrollment", outcome="enrolled"),
            state.format(table="waitlist", outcome="waitlisted"),
        )
        + ")"
    )


REGISTER_INCREMENT_SQL = _increment_sql(DEFAULT_CUTOFF)
