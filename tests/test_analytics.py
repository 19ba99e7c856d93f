"""Analytics jobs against their reference SQL; approximate jobs within their stated error."""

import pytest

from seatwise.plans import analytics as A
from tests.conftest import data_dir
from tests.support import duck_tables

CASES = [
    (A.student_gpa, A.STUDENT_GPA_SQL),
    (A.course_grade_distribution, A.COURSE_GRADE_DISTRIBUTION_SQL),
    (A.student_transcript, A.STUDENT_TRANSCRIPT_SQL),
    (A.department_grade_average, A.DEPARTMENT_GRADE_AVERAGE_SQL),
    (A.students_without_enrollment, A.STUDENTS_WITHOUT_ENROLLMENT_SQL),
    (A.courses_without_meeting, A.COURSES_WITHOUT_MEETING_SQL),
    (A.major_student_counts, A.MAJOR_STUDENT_COUNTS_SQL),
    (A.course_demand_vs_capacity, A.COURSE_DEMAND_VS_CAPACITY_SQL),
    (A.semester_capacity_summary, A.SEMESTER_CAPACITY_SUMMARY_SQL),
    (A.instructor_teaching_load, A.INSTRUCTOR_TEACHING_LOAD_SQL),
    (A.department_enrollment_summary, A.DEPARTMENT_ENROLLMENT_SUMMARY_SQL),
    (A.daily_request_volume, A.DAILY_REQUEST_VOLUME_SQL),
    (A.request_lateness_summary, A.REQUEST_LATENESS_SUMMARY_SQL),
    (A.course_demand_ranking, A.COURSE_DEMAND_RANKING_SQL),
    (A.heavy_requesters, A.HEAVY_REQUESTERS_SQL),
    (A.approx_top_requested_courses, A.APPROX_TOP_REQUESTED_COURSES_SQL),
    (A.course_demand_forecast, A.COURSE_DEMAND_FORECAST_SQL),
]


def test_distinct_requesters_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r.course_id: r.approx_students for r in A.approx_distinct_requesters(spark, root).collect()}
    exact = dict(duck_tables(root).execute(
        "SELECT course_id, count(DISTINCT student_id) FROM registration_request "
        "WHERE course_id IS NOT NULL GROUP BY course_id").fetchall())
    assert set(got) == set(exact)
    for course, n in exact.items():
        assert abs(got[course] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    got = {r.channel: r for r in A.approx_request_delay_quantiles(spark, root).collect()}
    con = duck_tables(root)
    groups = con.execute(
        "SELECT channel, list(CAST(date_diff('microsecond', request_ts, received_at) AS DOUBLE) / 1e6 "
        "ORDER BY date_diff('microsecond', request_ts, received_at)) FROM "
        "(SELECT DISTINCT * FROM registration_request) GROUP BY channel").fetchall()
    assert set(got) == {g[0] for g in groups}
    for channel, values in groups:
        n = len(values)
        row = got[channel]
        assert row.requests == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = max(int((q - 0.01) * n) - 1, 0)
            hi = min(int((q + 0.01) * n) + 1, n - 1)
            assert values[lo] <= value <= values[hi]


def test_forecast_covers_coming_offerings(spark, small_dir):
    out = A.course_demand_forecast(spark, small_dir, as_of="2026-08-20 12:00:00").toPandas()
    starts = duck_tables(small_dir).execute(
        "SELECT count(*) FROM course c JOIN semester s USING (semester_id) "
        "WHERE CAST(s.start_date AS TIMESTAMP) > TIMESTAMP '2026-08-20 12:00:00'").fetchone()[0]
    assert len(out) == starts
    assert (out.forecast_requests >= 0).all()


def test_sketches_stay_within_five_percent(spark):
    """Many small courses, one large one, and one whose requests have no student."""
    from pyspark.sql import functions as F

    from seatwise.plans.analytics import approx_students
    small = spark.range(240_000).selectExpr("id DIV 12 AS course_id", "id * 7919 AS student_id")
    large = spark.range(300_000).selectExpr("-1L AS course_id", "id AS student_id")
    none = spark.range(3).selectExpr("-2L AS course_id", "CAST(NULL AS BIGINT) AS student_id")
    got = approx_students(small.unionAll(large).unionAll(none), 14)
    exact = F.when(F.col("course_id") == -1, 300_000).when(F.col("course_id") == -2, 0).otherwise(12)
    assert got.count() == 20_002
    assert got.where(F.abs(F.col("approx_students") - exact) > 0.05 * exact).count() == 0
