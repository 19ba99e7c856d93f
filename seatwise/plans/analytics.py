"""Analytics over students, courses, grades and the request feed.

Every job aggregates before it joins where it can: per-course or
per-student counts are computed with partial (map-side) aggregation, and
only those small results meet the lookup tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions import as_of_literal, full_name
from seatwise.plans.reports import REFERENCE_AS_OF, enrollment_counts, registration_status
from seatwise.sources import Tables

WAITLIST_LIMIT = 15


def _rows(alias: str):
    return F.count(F.lit(1)).alias(alias)


# --- grades ----------------------------------------------------------------

def student_gpa(spark: SparkSession, root: str) -> DataFrame:
    """Credit-weighted GPA per student over enrollments with a known grade and course."""
    t = Tables(spark, root)
    used = (
        t.enrollment.select("student_id", "course_id", "grade_id")
        .join(t.grade.select("grade_id", "grade_point"), "grade_id")
        .join(t.course.select("course_id", "credits"), "course_id")
    )
    per_student = used.groupBy("student_id").agg(
        _rows("graded_courses"),
        F.sum("credits").cast("bigint").alias("graded_credits"),
        F.sum(F.col("grade_point") * F.col("credits")).cast("decimal(20,2)").alias("quality_points"),
    )
    return per_student.withColumn(
        "gpa",
        F.when(F.col("graded_credits") != 0,
               F.col("quality_points").cast("double") / F.col("graded_credits")),
    )


def course_grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment rows per (course, grade), ungraded rows under a null grade."""
    t = Tables(spark, root)
    counts = t.enrollment.groupBy("course_id", "grade_id").agg(_rows("enrollments"))
    return counts.join(t.grade.select("grade_id", "grade_letter"), "grade_id", "left").select(
        "course_id", "grade_id", "grade_letter", "enrollments"
    )


def student_transcript(spark: SparkSession, root: str) -> DataFrame:
    """Per student and term: courses, credits, graded rows and the course names."""
    t = Tables(spark, root)
    known_grades = t.grade.select("grade_id", F.lit(1).alias("_known_grade"))
    used = (
        t.enrollment.select("enrollment_id", "student_id", "course_id", "grade_id")
        .join(t.course.select("course_id", "semester_id", "credits", "course_name"), "course_id")
        .join(known_grades, "grade_id", "left")
    )
    per_term = used.groupBy("student_id", "semester_id").agg(
        _rows("courses"),
        F.sum("credits").cast("bigint").alias("credits"),
        F.count("_known_grade").alias("graded"),
        F.expr("listagg(course_name, ', ') WITHIN GROUP (ORDER BY course_id, enrollment_id)").alias(
            "course_list"
        ),
    )
    return per_term.join(t.semester.select("semester_id", "semester_name"), "semester_id", "left").select(
        "student_id", "semester_id", "semester_name", "courses", "credits", "graded", "course_list"
    )


def department_grade_average(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean grade point of graded enrollments per department and term."""
    t = Tables(spark, root)
    used = (
        t.enrollment.select("course_id", "grade_id")
        .join(t.grade.select("grade_id", "grade_point"), "grade_id")
        .join(t.course.select("course_id", "department_id", "semester_id"), "course_id")
    )
    return used.groupBy("department_id", "semester_id").agg(
        _rows("graded"), F.avg(F.col("grade_point").cast("double")).alias("average_point")
    )


# --- coverage --------------------------------------------------------------

def students_without_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Students with neither an enrollment row nor a waitlist row."""
    t = Tables(spark, root)
    return (
        t.students.select("student_id", "major_id", "email")
        .join(t.enrollment.select("student_id"), "student_id", "left_anti")
        .join(t.waitlist.select("student_id"), "student_id", "left_anti")
    )


def courses_without_meeting(spark: SparkSession, root: str) -> DataFrame:
    """Courses with no link to an existing time slot."""
    t = Tables(spark, root)
    meetings = t.course_schedule.join(t.schedule.select("schedule_id"), "schedule_id", "left_semi")
    return t.course.select("course_id", "semester_id", "course_name").join(
        meetings.select("course_id"), "course_id", "left_anti"
    )


def major_student_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct students per major, majors without students included."""
    t = Tables(spark, root)
    per_major = t.student.groupBy("major_id").agg(F.count_distinct("student_id").alias("students"))
    return t.major.select("major_id", "department_id", "major_name").join(
        per_major, "major_id", "left"
    ).select(
        "major_id", "department_id", "major_name",
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
    )


# --- seats and load --------------------------------------------------------

def registration_status_counts(
    spark: SparkSession, root: str, as_of: str | dt.datetime | None = None
) -> DataFrame:
    """Courses per (term, registration status) at ``as_of``."""
    t = Tables(spark, root)
    enrolled = F.coalesce(F.col("enrolled_count"), F.lit(0))
    status = (
        t.course.select("course_id", "semester_id", "capacity")
        .join(t.semester.select("semester_id", "semester_name", "end_date"), "semester_id")
        .join(enrollment_counts(t.enrollment), "course_id", "left")
        .select(
            "semester_id", "semester_name",
            registration_status(F.col("end_date"), enrolled, F.col("capacity"), as_of).alias(
                "registration_status"),
        )
    )
    return status.groupBy("semester_id", "semester_name", "registration_status").agg(_rows("courses"))


def _course_loads(t: Tables) -> DataFrame:
    """Per course: enrollment rows and waitlist rows (0 when none)."""
    enrolled = enrollment_counts(t.enrollment)
    waiting = t.waitlist.groupBy("course_id").agg(_rows("waitlisted"))
    return (
        t.course.select("course_id", "semester_id", "department_id", "instructor_id", "credits", "capacity")
        .join(enrolled, "course_id", "left")
        .join(waiting, "course_id", "left")
        .fillna(0, ["enrolled_count", "waitlisted"])
    )


def course_demand_vs_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Per course: requests and distinct requesters against capacity and enrollment."""
    t = Tables(spark, root)
    demand = t.requests.groupBy("course_id").agg(
        _rows("requests"), F.count_distinct("student_id").alias("requesters")
    )
    return (
        t.course.select("course_id", "capacity")
        .join(enrollment_counts(t.enrollment), "course_id", "left")
        .join(demand, "course_id", "left")
        .select(
            "course_id", "capacity",
            F.coalesce("enrolled_count", F.lit(0)).cast("bigint").alias("enrolled_count"),
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            F.coalesce("requesters", F.lit(0)).cast("bigint").alias("requesters"),
        )
        .withColumn(
            "demand_ratio",
            F.when(F.col("capacity") > 0, F.col("requesters").cast("double") / F.col("capacity")),
        )
    )


def semester_capacity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per term: offerings, seats, enrollments, waiting rows and full courses."""
    t = Tables(spark, root)
    per_term = _course_loads(t).groupBy("semester_id").agg(
        _rows("courses"),
        F.sum("capacity").cast("bigint").alias("total_capacity"),
        F.sum("enrolled_count").cast("bigint").alias("enrolled"),
        F.sum("waitlisted").cast("bigint").alias("waitlisted"),
        F.count(F.when(F.col("enrolled_count") >= F.col("capacity"), 1)).alias("full_courses"),
    )
    cols = ["courses", "total_capacity", "enrolled", "waitlisted", "full_courses"]
    return (
        t.semester.select("semester_id", "semester_name")
        .join(per_term, "semester_id", "left")
        .select("semester_id", "semester_name",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    )


def instructor_teaching_load(spark: SparkSession, root: str) -> DataFrame:
    """Per instructor and term: courses, credits and enrollment rows."""
    t = Tables(spark, root)
    per_pair = _course_loads(t).groupBy("instructor_id", "semester_id").agg(
        _rows("courses"),
        F.sum("credits").cast("bigint").alias("credits"),
        F.sum("enrolled_count").cast("bigint").alias("enrolled"),
    )
    names = t.instructor.select(
        "instructor_id", full_name("first_name", "last_name").alias("instructor_name")
    )
    return per_pair.join(names, "instructor_id", "left").select(
        "instructor_id", "semester_id", "instructor_name", "courses", "credits", "enrolled"
    )


def department_enrollment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per department and term: offerings, enrollments, distinct students, graded rows."""
    t = Tables(spark, root)
    course = t.course.select("course_id", "department_id", "semester_id")
    offerings = course.groupBy("department_id", "semester_id").agg(_rows("courses"))
    taken = (
        t.enrollment.select("course_id", "student_id", "grade_id")
        .join(course, "course_id")
        .groupBy("department_id", "semester_id")
        .agg(
            _rows("enrollments"),
            F.count_distinct("student_id").alias("students"),
            F.count("grade_id").alias("graded"),
        )
    )
    return (
        offerings.join(taken, ["department_id", "semester_id"], "left")
        .join(t.department.select("department_id", "department_name"), "department_id", "left")
        .select(
            "department_id", "semester_id", "department_name", "courses",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("enrollments", "students", "graded")],
        )
    )


# --- request feed ----------------------------------------------------------

def lateness_seconds():
    """received_at - request_ts in seconds, as a double."""
    return F.expr("timestampdiff(MICROSECOND, request_ts, received_at)").cast("double") / 1e6


def daily_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests, students and courses per day of request time."""
    reqs = Tables(spark, root).requests
    return reqs.groupBy(F.to_date("request_ts").alias("request_date")).agg(
        _rows("requests"),
        F.count_distinct("student_id").alias("students"),
        F.count_distinct("course_id").alias("courses"),
    )


def request_lateness_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests and the largest lateness per lateness band."""
    reqs = Tables(spark, root).requests.select(lateness_seconds().alias("lateness"))
    late = F.col("lateness")
    band = (
        F.when(late < 60, F.lit("under_1m"))
        .when(late < 3600, F.lit("under_1h"))
        .when(late < 86400, F.lit("under_1d"))
        .otherwise(F.lit("over_1d"))
    )
    return reqs.groupBy(band.alias("band")).agg(
        _rows("requests"), F.max("lateness").alias("max_lateness_seconds")
    )


def course_demand_ranking(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` courses of each term by distinct requesting students."""
    t = Tables(spark, root)
    requesters = (
        t.requests.where(F.col("student_id").isNotNull())
        .groupBy("course_id")
        .agg(F.count_distinct("student_id").alias("requesters"))
        .join(t.course.select("course_id", "semester_id"), "course_id")
    )
    order = Window.partitionBy("semester_id").orderBy(F.col("requesters").desc(), "course_id")
    return (
        requesters.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("semester_id", F.col("rank").cast("int"), "course_id", "requesters")
    )


def heavy_requesters(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` students by distinct requests sent.

    ``orderBy().limit()`` keeps a top-k per partition and merges only those,
    so no task ever holds more than ``top`` rows per partition.
    """
    per_student = (
        Tables(spark, root).requests.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(_rows("requests"), F.count_distinct("course_id").alias("courses"))
    )
    leaders = per_student.orderBy(F.col("requests").desc(), "student_id").limit(top)
    order = Window.orderBy(F.col("requests").desc(), "student_id")
    return leaders.select(
        F.row_number().over(order).cast("int").alias("rank"), "student_id", "requests", "courses"
    )


def course_demand_forecast(
    spark: SparkSession, root: str, as_of: str | dt.datetime | None = None, history: int = 3
) -> DataFrame:
    """Forecast demand for offerings of terms that start after ``as_of``.

    Demand of an offering is the larger of its enrollment rows and its
    distinct requesting students. An offering is matched to earlier
    offerings of the same title in the same department that ended before
    ``as_of``; the forecast is the mean demand of the latest ``history`` of
    them, or, without any, the mean demand of the department's past
    offerings (0 without those either). past_offerings is the number of
    same-title offerings used, at most ``history``; forecast_ratio compares
    the forecast with capacity.
    """
    t = Tables(spark, root)
    now = as_of_literal(as_of)
    terms = t.semester.select("semester_id", "start_date", "end_date")
    requesters = t.requests.groupBy("course_id").agg(F.count_distinct("student_id").alias("_req"))
    offerings = (
        t.course.select("course_id", "semester_id", "department_id", "course_name", "capacity")
        .join(terms, "semester_id")
        .join(enrollment_counts(t.enrollment), "course_id", "left")
        .join(requesters, "course_id", "left")
        .withColumn("demand", F.greatest(F.coalesce("enrolled_count", F.lit(0)),
                                         F.coalesce("_req", F.lit(0))).cast("double"))
    )
    past = offerings.where(F.col("end_date").cast("timestamp_ntz") < now)
    coming = offerings.where(F.col("start_date").cast("timestamp_ntz") > now)

    latest = Window.partitionBy("department_id", "course_name").orderBy(F.col("start_date").desc(), F.col("course_id").desc())
    by_title = (
        past.withColumn("_n", F.row_number().over(latest))
        .where(F.col("_n") <= history)
        .groupBy("department_id", "course_name")
        .agg(F.avg("demand").alias("_title_mean"), _rows("past_offerings"))
    )
    by_dept = past.groupBy("department_id").agg(F.avg("demand").alias("_dept_mean"))
    forecast = F.coalesce("_title_mean", "_dept_mean", F.lit(0.0))
    return (
        coming.join(by_title, ["department_id", "course_name"], "left")
        .join(by_dept, "department_id", "left")
        .select(
            "course_id", "semester_id", "department_id", "course_name", "capacity",
            F.coalesce("past_offerings", F.lit(0)).cast("bigint").alias("past_offerings"),
            forecast.alias("forecast_requests"),
            F.when(F.col("capacity") > 0, forecast / F.col("capacity")).alias("forecast_ratio"),
        )
    )


# --- approximate answers ---------------------------------------------------

def approx_distinct_requesters(spark: SparkSession, root: str, lg_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct requesting students per course.

    The sketch starts as a short list and counts small courses exactly, so a course with few
    requests costs few bytes. ``lg_size`` 14 has a standard error of about 0.8%, a sixth of the
    allowed 5%.
    """
    reqs = Tables(spark, root).registration_request.where(F.col("course_id").isNotNull())
    return approx_students(reqs, lg_size)


def approx_students(requests: DataFrame, lg_size: int) -> DataFrame:
    """Estimated distinct non-null students per course_id; 0 where all are null."""
    sketch = F.hll_sketch_agg("student_id", F.lit(lg_size))
    return requests.groupBy("course_id").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_students")
    )


def approx_request_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of lateness per channel (rank error 1/accuracy)."""
    reqs = Tables(spark, root).requests.select("channel", lateness_seconds().alias("lateness"))
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], accuracy)
    return reqs.groupBy("channel").agg(_rows("requests"), q.alias("_q")).select(
        "channel", "requests",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_requested_courses(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Courses drawing at least ``share`` of all distinct requests.

    Per-course counts are exact: a grouped count is already one partial
    aggregate per course, far cheaper than any sketch merge at this
    cardinality, and its error is zero.
    """
    reqs = Tables(spark, root).requests
    total = reqs.select(F.count(F.lit(1)).alias("n")).scalar()
    counts = reqs.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(_rows("requests"))
    return counts.where(F.col("requests") >= total * F.lit(share)).select(
        "course_id", F.col("requests").cast("double").alias("approx_requests")
    )


# --- reference SQL (DuckDB dialect, tables as views under their names) ----

_REQUESTS = "(SELECT DISTINCT * FROM registration_request)"
_LATENESS = "CAST(date_diff('microsecond', request_ts, received_at) AS DOUBLE) / 1e6"

STUDENT_GPA_SQL = """
SELECT e.student_id, count(*) AS graded_courses, CAST(sum(c.credits) AS BIGINT) AS graded_credits,
       CAST(sum(g.grade_point * c.credits) AS DECIMAL(20,2)) AS quality_points,
       CASE WHEN sum(c.credits) <> 0
            THEN CAST(sum(g.grade_point * c.credits) AS DOUBLE) / sum(c.credits) END AS gpa
FROM enrollment e JOIN grade g ON e.grade_id = g.grade_id JOIN course c ON e.course_id = c.course_id
GROUP BY e.student_id
"""

COURSE_GRADE_DISTRIBUTION_SQL = """
SELECT e.course_id, e.grade_id, g.grade_letter, count(*) AS enrollments
FROM enrollment e LEFT JOIN grade g ON e.grade_id = g.grade_id
GROUP BY e.course_id, e.grade_id, g.grade_letter
"""

STUDENT_TRANSCRIPT_SQL = """
SELECT e.student_id, c.semester_id, s.semester_name, count(*) AS courses,
       CAST(sum(c.credits) AS BIGINT) AS credits, count(g.grade_id) AS graded,
       string_agg(c.course_name, ', ' ORDER BY c.course_id, e.enrollment_id) AS course_list
FROM enrollment e JOIN course c ON e.course_id = c.course_id
LEFT JOIN grade g ON e.grade_id = g.grade_id
LEFT JOIN semester s ON c.semester_id = s.semester_id
GROUP BY e.student_id, c.semester_id, s.semester_name
"""

DEPARTMENT_GRADE_AVERAGE_SQL = """
SELECT c.department_id, c.semester_id, count(*) AS graded, CAST(avg(g.grade_point) AS DOUBLE) AS average_point
FROM enrollment e JOIN grade g ON e.grade_id = g.grade_id JOIN course c ON e.course_id = c.course_id
GROUP BY c.department_id, c.semester_id
"""

STUDENTS_WITHOUT_ENROLLMENT_SQL = """
SELECT DISTINCT student_id, major_id, email FROM student s
WHERE NOT EXISTS (SELECT 1 FROM enrollment e WHERE e.student_id = s.student_id)
  AND NOT EXISTS (SELECT 1 FROM waitlist w WHERE w.student_id = s.student_id)
"""

COURSES_WITHOUT_MEETING_SQL = """
SELECT course_id, semester_id, course_name FROM course c
WHERE NOT EXISTS (SELECT 1 FROM course_schedule cs JOIN schedule s ON cs.schedule_id = s.schedule_id
                  WHERE cs.course_id = c.course_id)
"""

MAJOR_STUDENT_COUNTS_SQL = """
SELECT m.major_id, m.department_id, m.major_name, CAST(count(DISTINCT s.student_id) AS BIGINT) AS students
FROM major m LEFT JOIN student s ON s.major_id = m.major_id
GROUP BY m.major_id, m.department_id, m.major_name
"""

COURSE_DEMAND_VS_CAPACITY_SQL = f"""
SELECT c.course_id, c.capacity, CAST(coalesce(e.n, 0) AS BIGINT) AS enrolled_count,
       CAST(coalesce(r.requests, 0) AS BIGINT) AS requests, CAST(coalesce(r.requesters, 0) AS BIGINT) AS requesters,
       CASE WHEN c.capacity > 0 THEN CAST(coalesce(r.requesters, 0) AS DOUBLE) / c.capacity END AS demand_ratio
FROM course c
LEFT JOIN (SELECT course_id, count(*) AS n FROM enrollment GROUP BY course_id) e ON c.course_id = e.course_id
LEFT JOIN (SELECT course_id, count(*) AS requests, count(DISTINCT student_id) AS requesters
           FROM {_REQUESTS} GROUP BY course_id) r ON c.course_id = r.course_id
"""

_COURSE_LOADS = """
(SELECT c.*, coalesce(e.n, 0) AS enrolled_count, coalesce(w.n, 0) AS waitlisted FROM course c
 LEFT JOIN (SELECT course_id, count(*) AS n FROM enrollment GROUP BY course_id) e ON c.course_id = e.course_id
 LEFT JOIN (SELECT course_id, count(*) AS n FROM waitlist GROUP BY course_id) w ON c.course_id = w.course_id)
"""

SEMESTER_CAPACITY_SUMMARY_SQL = f"""
SELECT s.semester_id, s.semester_name, CAST(count(l.course_id) AS BIGINT) AS courses,
       CAST(coalesce(sum(l.capacity), 0) AS BIGINT) AS total_capacity,
       CAST(coalesce(sum(l.enrolled_count), 0) AS BIGINT) AS enrolled,
       CAST(coalesce(sum(l.waitlisted), 0) AS BIGINT) AS waitlisted,
       CAST(count(CASE WHEN l.enrolled_count >= l.capacity THEN 1 END) AS BIGINT) AS full_courses
FROM semester s LEFT JOIN {_COURSE_LOADS} l ON l.semester_id = s.semester_id
GROUP BY s.semester_id, s.semester_name
"""

INSTRUCTOR_TEACHING_LOAD_SQL = f"""
SELECT l.instructor_id, l.semester_id, i.first_name || ' ' || i.last_name AS instructor_name,
       count(*) AS courses, CAST(sum(l.credits) AS BIGINT) AS credits, CAST(sum(l.enrolled_count) AS BIGINT) AS enrolled
FROM {_COURSE_LOADS} l LEFT JOIN instructor i ON l.instructor_id = i.instructor_id
GROUP BY l.instructor_id, l.semester_id, i.first_name, i.last_name
"""

DEPARTMENT_ENROLLMENT_SUMMARY_SQL = """
SELECT o.department_id, o.semester_id, d.department_name, o.courses,
       CAST(coalesce(t.enrollments, 0) AS BIGINT) AS enrollments, CAST(coalesce(t.students, 0) AS BIGINT) AS students,
       CAST(coalesce(t.graded, 0) AS BIGINT) AS graded
FROM (SELECT department_id, semester_id, count(*) AS courses FROM course GROUP BY ALL) o
LEFT JOIN (SELECT c.department_id, c.semester_id, count(*) AS enrollments, count(DISTINCT e.student_id) AS students,
                  count(e.grade_id) AS graded
           FROM enrollment e JOIN course c ON e.course_id = c.course_id GROUP BY ALL) t
  ON o.department_id = t.department_id AND o.semester_id = t.semester_id
LEFT JOIN department d ON o.department_id = d.department_id
"""

DAILY_REQUEST_VOLUME_SQL = f"""
SELECT CAST(request_ts AS DATE) AS request_date, count(*) AS requests, count(DISTINCT student_id) AS students,
       count(DISTINCT course_id) AS courses
FROM {_REQUESTS} GROUP BY ALL
"""

REQUEST_LATENESS_SUMMARY_SQL = f"""
SELECT band, count(*) AS requests, max(lateness) AS max_lateness_seconds FROM (
  SELECT {_LATENESS} AS lateness,
         CASE WHEN {_LATENESS} < 60 THEN 'under_1m' WHEN {_LATENESS} < 3600 THEN 'under_1h'
              WHEN {_LATENESS} < 86400 THEN 'under_1d' ELSE 'over_1d' END AS band
  FROM {_REQUESTS}) GROUP BY band
"""

COURSE_DEMAND_RANKING_SQL = f"""
SELECT semester_id, CAST(rank AS INTEGER) AS rank, course_id, requesters FROM (
  SELECT c.semester_id, r.course_id, r.requesters,
         row_number() OVER (PARTITION BY c.semester_id ORDER BY r.requesters DESC, r.course_id) AS rank
  FROM (SELECT course_id, count(DISTINCT student_id) AS requesters FROM {_REQUESTS}
        WHERE student_id IS NOT NULL GROUP BY course_id) r
  JOIN course c ON r.course_id = c.course_id)
WHERE rank <= 10
"""

HEAVY_REQUESTERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, student_id) AS INTEGER) AS rank, student_id, requests, courses
FROM (SELECT student_id, count(*) AS requests, count(DISTINCT course_id) AS courses FROM {_REQUESTS}
      WHERE student_id IS NOT NULL GROUP BY student_id)
QUALIFY rank <= 100
"""

APPROX_TOP_REQUESTED_COURSES_SQL = f"""
SELECT course_id, CAST(count(*) AS DOUBLE) AS approx_requests FROM {_REQUESTS}
WHERE course_id IS NOT NULL GROUP BY course_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {_REQUESTS})
"""

COURSE_DEMAND_FORECAST_SQL = f"""
WITH offerings AS (
  SELECT c.course_id, c.semester_id, c.department_id, c.course_name, c.capacity, s.start_date, s.end_date,
         CAST(greatest(coalesce(e.n, 0), coalesce(r.n, 0)) AS DOUBLE) AS demand
  FROM course c JOIN semester s ON c.semester_id = s.semester_id
  LEFT JOIN (SELECT course_id, count(*) AS n FROM enrollment GROUP BY course_id) e ON c.course_id = e.course_id
  LEFT JOIN (SELECT course_id, count(DISTINCT student_id) AS n FROM {_REQUESTS} GROUP BY course_id) r
    ON c.course_id = r.course_id),
past AS (SELECT * FROM offerings WHERE CAST(end_date AS TIMESTAMP) < TIMESTAMP '{REFERENCE_AS_OF}'),
by_title AS (
  SELECT department_id, course_name, avg(demand) AS title_mean, count(*) AS used FROM (
    SELECT *, row_number() OVER (PARTITION BY department_id, course_name
                                 ORDER BY start_date DESC, course_id DESC) AS n FROM past)
  WHERE n <= 3 GROUP BY department_id, course_name),
by_dept AS (SELECT department_id, avg(demand) AS dept_mean FROM past GROUP BY department_id)
SELECT o.course_id, o.semester_id, o.department_id, o.course_name, o.capacity,
       CAST(coalesce(t.used, 0) AS BIGINT) AS past_offerings,
       coalesce(t.title_mean, d.dept_mean, 0.0) AS forecast_requests,
       CASE WHEN o.capacity > 0 THEN coalesce(t.title_mean, d.dept_mean, 0.0) / o.capacity END AS forecast_ratio
FROM offerings o
LEFT JOIN by_title t ON o.department_id = t.department_id AND o.course_name = t.course_name
LEFT JOIN by_dept d ON o.department_id = d.department_id
WHERE CAST(o.start_date AS TIMESTAMP) > TIMESTAMP '{REFERENCE_AS_OF}'
"""
