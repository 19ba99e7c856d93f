"""Analytics, planning figures and desk lists: hand-worked rows, and reference SQL on the given tables. All people are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seatwise.operators.registration import order_key, time_of_key
from seatwise.plans import analytics, curriculum, planning, student_service
from seatwise.plans.loading import load_text_dataset, rebuild_dataset
from seatwise.plans.registration import apply_outcomes
from seatwise.plans.registration_cycle import registration_cycle
from seatwise.sources import RAW_SCHEMAS
from tests.conftest import data_dir
from tests.support import assert_same_rows

KEY = bytes(range(16))  # a made-up key for the test
DAY = dt.date(2026, 5, 1)
NOW = "2026-08-20 12:00:00"
T0 = dt.datetime(2026, 8, 3, 9)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


TABLES = {
    "department": [(1, "Arts"), (2, "Physics")],
    "major": [(10, 1, "Drama")],
    "semester": [
        (3, "Fall", dt.date(2026, 9, 1), dt.date(2026, 12, 20)), (5, "Spring", dt.date(2026, 1, 1), DAY),
        (9, "Summer", dt.date(2026, 6, 1), dt.date(2026, 8, 30))],
    "grade": [(1, "A", Decimal("4.00")), (2, "B", Decimal("3.00"))],
    "schedule": [(1, "Monday", "9:05", "10:00:30")],
    "student": [(i, 10, f"S{i}", "Ray", f"s{i}@x.org", "p") for i in (1, 2, 3, 4)] + [(1, 10, "S1", "Ray", "s1@x.org", "p")],
    "instructor": [(7, 1, "Eve", "Poe", "e@x.org", "p")],
    "course": [(100, 5, 1, 7, "Stage, \"I\"", 3, 5, None), (101, 3, 1, 7, " Light\n", 4, 5, [100]), (102, 3, 2, 7, "Sound", 4, 6, [])],
    "course_schedule": [(101, 1)],
    "enrollment": [
        (1, 1, 100, 1, DAY), (2, 2, 100, 2, DAY), (3, 1, 101, 2, DAY), (4, 3, 101, None, DAY), (5, 1, 101, 2, DAY), (6, 2, 101, None, DAY)],
    "waitlist": [(1, 4, 102, DAY, 7), (2, 3, 102, DAY, 2), (3, 4, 102, DAY, 1), (4, 77, 55, DAY, 3)],
    "registration_request": [
        (1, 3, 102, at(5), at(5), "web"), (2, 4, 101, at(1), at(9), "web"), (3, 4, 101, at(1), at(9), "web"), (4, 88, 101, at(0), at(0), "web")],
}


@pytest.fixture(scope="module")
def office(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("planning"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (planning.grade_inflation_trend, planning.GRADE_INFLATION_TREND_SQL),
    (planning.cohort_retention, planning.COHORT_RETENTION_SQL),
    (student_service.waitlist_position_lookup, student_service.WAITLIST_POSITION_LOOKUP_SQL),
    (student_service.repeat_request_bursts, student_service.REPEAT_REQUEST_BURSTS_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder))


STAGE, LIGHT = "Stage, \"I\"", " Light\n"
WORKED = {
    analytics.student_gpa: [(1, 3, 11, Decimal("36.00"), 36 / 11), (2, 1, 3, Decimal("9.00"), 3.0)],
    analytics.course_grade_distribution: [(100, 1, "A", 1), (100, 2, "B", 1), (101, 2, "B", 2), (101, None, None, 2)],
    analytics.student_transcript: [
        (1, 5, "Spring", 1, 3, 1, STAGE), (1, 3, "Fall", 2, 8, 2, f"{LIGHT}, {LIGHT}"), (2, 5, "Spring", 1, 3, 1, STAGE),
        (2, 3, "Fall", 1, 4, 0, LIGHT), (3, 3, "Fall", 1, 4, 0, LIGHT)],
    analytics.department_grade_average: [(1, 5, 2, 3.5), (1, 3, 2, 3.0)],
    analytics.students_without_enrollment: [],
    analytics.courses_without_meeting: [(100, 5, STAGE), (102, 3, "Sound")],
    analytics.major_student_counts: [(10, 1, "Drama", 4)],
    analytics.course_demand_vs_capacity: [(100, 5, 2, 0, 0, 0.0), (101, 5, 4, 3, 2, 0.4), (102, 6, 0, 1, 1, 1 / 6)],
    analytics.semester_capacity_summary: [(3, "Fall", 2, 11, 4, 3, 0), (5, "Spring", 1, 5, 2, 0, 0), (9, "Summer", 0, 0, 0, 0, 0)],
    analytics.instructor_teaching_load: [(7, 3, "Eve Poe", 2, 8, 4), (7, 5, "Eve Poe", 1, 3, 2)],
    analytics.department_enrollment_summary: [(1, 5, "Arts", 1, 2, 2, 2), (1, 3, "Arts", 1, 4, 3, 2), (2, 3, "Physics", 1, 0, 0, 0)],
    analytics.daily_request_volume: [(T0.date(), 4, 3, 2)],
    analytics.request_lateness_summary: [("under_1m", 2, 0.0), ("under_1h", 2, 480.0)],
    analytics.course_demand_ranking: [(3, 1, 101, 2), (3, 2, 102, 1)],
    curriculum.prerequisite_closure: [(101, 100, 1)],
    curriculum.prerequisite_cycles: [],
    curriculum.prerequisite_check_requests: [(2, 4, 101, 100), (3, 4, 101, 100), (4, 88, 101, 100)],
}


@pytest.mark.parametrize("job", WORKED, ids=lambda job: job.__name__)
def test_worked_by_hand(spark, office, job):
    assert rows(job(spark, office)) == sorted(WORKED[job], key=str)


def test_grades_follow_the_terms(spark, office):
    assert rows(planning.grade_inflation_trend(spark, office)) == [
        (1, 3, 2, dt.date(2026, 9, 1), 2, 3.0, 3.5), (1, 5, 1, dt.date(2026, 1, 1), 2, 3.5, None)]


def test_cohorts_keep_terms_without_anyone(spark, office):
    assert rows(planning.cohort_retention(spark, office)) == [
        (3, 3, 0, 1, 1, 1.0), (5, 3, 2, 2, 2, 1.0), (5, 5, 0, 2, 2, 1.0), (5, 9, 1, 2, 0, 0.0)]


def test_places_in_line(spark, office):
    assert rows(student_service.waitlist_position_lookup(spark, office)) == [
        (3, 102, 2, 3, "s3@x.org", "Sound"), (4, 102, 1, 3, "s4@x.org", "Sound"), (77, 55, 1, 1, None, None)]


def _course_of_one_seat(spark, folder, requests, waiting=14):
    """One seat and one place in line are left; students 1 to 4 ask."""
    full = {**TABLES, "registration_request": requests,
            "course": [(100, 5, 1, 7, "Stage", 3, 1, None)], "enrollment": [], "student": TABLES["student"],
            "waitlist": [(i, 100 + i, 100, DAY, i) for i in range(1, waiting + 1)]}
    for name, content in full.items():
        spark.createDataFrame(content, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_late_requests_and_missing_seats(spark, tmp_path):
    # Student 1 asked first, yet the request came last; number 4 is refused either way.
    requests = [(11, 1, 100, at(0), at(90), "web"), (12, 2, 100, at(1), at(1), "web"), (13, 3, 100, at(2), at(2), "web"),
                (14, 4, 100, at(3), at(3), "web"), (15, 4, 100, at(4), at(4), "web"), (11, 1, 100, at(0), at(90), "web")]
    root = _course_of_one_seat(spark, tmp_path, requests)
    assert rows(student_service.late_request_reconciliation(spark, root)) == [
        (1, 100, "rejected_full", "enrolled", at(0), at(90)), (2, 100, "enrolled", "waitlisted", at(1), at(1)),
        (3, 100, "waitlisted", "rejected_full", at(2), at(2))]
    assert rows(planning.capacity_shortfall_by_department(spark, root)) == [(1, 5, 1, 2, 2, 2.0)]


def test_bursts_join_over_any_border(spark):
    minutes = [0, 4, 8, 12.5, 17.49, 22.49, 40, 41, 42, 43]  # the fifth gap is five minutes to the second
    attempts = [(i, 1, 5, at(m), " Web " if i % 2 else "web") for i, m in enumerate(minutes)]
    attempts += [attempts[0], (90, None, 5, at(0), "web"), (91, 1, 5, at(1), None)]
    df = spark.createDataFrame(attempts, RAW_SCHEMAS["request_attempt"])
    assert rows(student_service.attempt_bursts(df, 300, 4)) == [
        (1, 5, "web", at(0), at(17.49), 5), (1, 5, "web", at(40), at(43), 4)]


def test_whole_cycle(spark, office):
    for _ in range(2):
        assert rows(registration_cycle(spark, office, KEY, NOW)) == [
            (100, "Stage, \"I\"", "Spring", 5, 0, 0, 2, 0, 3, "Closed"), (101, " Light\n", "Fall", 5, 1, 0, 5, 0, 0, "Full"),
            (102, "Sound", "Fall", 6, 0, 0, 0, 3, 6, "Open")]


def test_text_files_load_like_tables(spark, office, tmp_path):
    import json

    from seatwise.plans.loading import LOAD_ORDER
    folder, target, typed = tmp_path / "text", str(tmp_path / "loaded"), str(tmp_path / "typed")
    folder.mkdir()
    for name, content in TABLES.items():
        names = RAW_SCHEMAS[name].names
        lines = [{n: str(v) for n, v in zip(names, row, strict=True) if v is not None} for row in content]
        if name == "grade":
            lines += [{"grade_id": "3", "grade_letter": "C", "grade_point": "2.005"}, {"grade_id": "four", "grade_letter": "", "grade_point": "1"}]
        (folder / f"{name}.json").write_text("".join(json.dumps(line) + "\n" for line in lines))
    report = {r.table_name: tuple(r)[1:] for r in load_text_dataset(spark, str(folder), key=KEY, target=target).collect()}
    assert report["grade"] == (4, 2, None, None, Decimal("7.00"))
    assert report["semester"] == (3, 3, dt.date(2026, 1, 1), dt.date(2026, 12, 20), None)
    assert report["student"][:2] == (5, 4) and report["course"][-1] == Decimal("27.00")
    wrong = {(r.rule, r.value) for r in spark.read.parquet(f"{target}/quarantine/grade").collect()}
    assert {("type:grade_point", "2.005"), ("type:grade_id", "four")} <= wrong
    rebuild_dataset(spark, office, key=KEY, target=typed)
    for name in LOAD_ORDER:
        one, other = (spark.read.parquet(f"{f}/{name}.parquet").drop("password") for f in (target, typed))
        assert rows(one) == rows(other)


def test_both_orders_of_late_requests_share_their_shuffles(spark, small_dir):
    """Requests are gathered by student and course once, not once for each order."""
    plans = []
    write = student_service.write_step
    try:
        student_service.write_step = lambda df, job: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, job)
        student_service.late_request_reconciliation(spark, small_dir)
    finally:
        student_service.write_step = write
    assert sum("Aggregate [student_id" in line and "min(" in line for line in plans[0].splitlines()) == 1


def test_times_come_back_from_the_order_key(spark):
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1), dt.datetime(2026, 8, 20, 12, 0, 0, 1)]
    df = spark.createDataFrame([(i, t) for i in (-5, 0, 2**62) for t in times], "request_id bigint, request_ts timestamp_ntz")
    assert df.where(time_of_key(order_key("request_ts")) == F.col("request_ts")).count() == 9
