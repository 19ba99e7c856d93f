"""Seat allocation: equal to deciding requests one at a time."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from seatwise.operators.ranking import bounded_rank
from seatwise.operators.registration import MESSAGES, decide_pairs, decide_requests
from seatwise.plans import registration as R
from seatwise.sources import RAW_SCHEMAS, Tables
from tests.conftest import data_dir
from tests.model import decide_one_by_one

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)

SQL_CASES = [
    (R.register_batch, R.REGISTER_BATCH_SQL),
    (R.registration_outcome_summary, R.REGISTRATION_OUTCOME_SUMMARY_SQL),
    (R.apply_outcomes, R.APPLY_OUTCOMES_SQL),
    (R.waitlist_promotion, R.WAITLIST_PROMOTION_SQL),
    (R.register_increment, R.REGISTER_INCREMENT_SQL),
]


def _frames(spark, requests, enrollment=(), waitlist=(), courses=None, students=()):
    """Small hand-built tables; ids and dates are made up for the test."""
    courses = courses or {}
    req = spark.createDataFrame(
        [(r["request_id"], r["student_id"], r["course_id"], r["request_ts"], r["request_ts"], "web")
         for r in requests], RAW_SCHEMAS["registration_request"])
    enr = spark.createDataFrame(
        [(i + 1, s, c, None, dt.date(2026, 1, 1)) for i, (s, c) in enumerate(enrollment)], RAW_SCHEMAS["enrollment"])
    wl = spark.createDataFrame(
        [(i + 1, s, c, dt.date(2026, 1, 1), p) for i, (s, c, p) in enumerate(waitlist)], RAW_SCHEMAS["waitlist"])
    crs = spark.createDataFrame(
        [(c, 1, 1, 1, f"Course {c}", 3, cap, None) for c, cap in courses.items()], RAW_SCHEMAS["course"])
    stu = spark.createDataFrame(
        [(s, 1, "A", "B", f"s{s}@example.org", "pw") for s in students], RAW_SCHEMAS["student"])
    return req, enr, wl, crs, stu


def _decide(spark, requests, enrollment=(), waitlist=(), courses=None, students=(), **kw):
    frames = _frames(spark, requests, enrollment, waitlist, courses, students)
    rows = decide_requests(*frames, **kw).collect()
    return {r.request_id: (r.outcome, r.priority, r.message) for r in rows}


def _req(i, student, course, seconds=None):
    return {"request_id": i, "student_id": student, "course_id": course,
            "request_ts": T0 + dt.timedelta(seconds=i if seconds is None else seconds)}


def test_capacity_five_with_twenty_two_students(spark):
    requests = [_req(i, i, 1) for i in range(1, 23)]
    got = _decide(spark, requests, courses={1: 5}, students=range(1, 23))
    outcomes = [got[i][0] for i in range(1, 23)]
    assert outcomes == ["enrolled"] * 5 + ["waitlisted"] * 15 + ["rejected_full"] * 2
    assert [got[i][1] for i in range(6, 21)] == list(range(1, 16))
    assert got[1][2] == MESSAGES["enrolled"]


def test_repeats_follow_their_first_attempt(spark):
    requests = [_req(i, i, 1) for i in range(1, 23)]
    requests += [_req(100, 1, 1), _req(101, 6, 1), _req(102, 22, 1)]
    got = _decide(spark, requests, courses={1: 5}, students=range(1, 23))
    assert [got[i][0] for i in (100, 101, 102)] == ["already_enrolled", "already_waitlisted", "rejected_full"]
    assert all(got[i][1] is None for i in (100, 101, 102))


def test_priority_is_count_plus_one(spark):
    # A full course whose waitlist holds priorities 1 and 7: the newcomer gets 3.
    got = _decide(spark, [_req(1, 50, 1)], enrollment=[(10, 1), (11, 1)],
                  waitlist=[(20, 1, 1), (21, 1, 7)], courses={1: 2}, students=[10, 11, 20, 21, 50])
    assert got[1][:2] == ("waitlisted", 3)


def test_enrolled_and_waiting_pair_reads_enrolled(spark):
    got = _decide(spark, [_req(1, 5, 1)], enrollment=[(5, 1)], waitlist=[(5, 1, 1)],
                  courses={1: 30}, students=[5])
    assert got[1][0] == "already_enrolled"


def test_free_seat_goes_to_newcomer_while_others_wait(spark):
    got = _decide(spark, [_req(1, 9, 1)], enrollment=[(1, 1)], waitlist=[(2, 1, 1), (3, 1, 2)],
                  courses={1: 2}, students=[1, 2, 3, 9])
    assert got[1][0] == "enrolled"


def test_unknown_student_does_not_take_the_last_seat(spark):
    got = _decide(spark, [_req(1, 999, 1), _req(2, 7, 1)], enrollment=[(1, 1)],
                  courses={1: 2}, students=[1, 7])
    assert got[1][0] == "student_not_found" and got[2][0] == "enrolled"


def test_null_and_unknown_ids(spark):
    requests = [_req(1, None, 1), _req(2, 3, None), _req(3, None, None), _req(4, 3, 42)]
    got = _decide(spark, requests, courses={1: 5}, students=[3])
    assert [got[i][0] for i in (1, 2, 3, 4)] == [
        "student_not_found", "course_not_found", "course_not_found", "course_not_found"]


def test_replayed_request_is_decided_once(spark):
    requests = [_req(1, 1, 1), _req(1, 1, 1), _req(2, 2, 1)]
    frames = _frames(spark, requests, courses={1: 1}, students=[1, 2])
    rows = decide_requests(*frames).collect()
    assert sorted(r.request_id for r in rows) == [1, 2]


def test_hot_course_spread_over_salt_buckets(spark):
    # Many students for one course, ties in time: the salted ranking must agree with the model.
    requests = [_req(i, i % 400, 1, seconds=i // 7) for i in range(1, 1500)]
    courses, students = {1: 60}, set(range(0, 400))
    got = _decide(spark, requests, courses=courses, students=students, salt_buckets=7)
    want, _, _ = decide_one_by_one(requests, [], [], courses, students)
    assert {k: v[:2] for k, v in got.items()} == want


def test_only_attempts_that_can_win_are_carried_on(spark):
    """Attempts beyond the free places leave before courses are ranked as a whole, and aren't joined back."""
    requests = [_req(i, i, 1) for i in range(1, 23)] + [_req(30, 1, 2), _req(31, 99, 1)]
    frames = _frames(spark, requests, courses={1: 5}, students=range(1, 23))
    plan = decide_requests(*frames)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    last, first = [i for i, line in enumerate(plan) if "Window [row_number()" in line]
    assert any("Filter" in line and "_r#" in line for line in plan[last:first])
    pairs = decide_pairs(*frames, keep_full=False).groupBy("_first_outcome").count()
    assert {tuple(r) for r in pairs.collect()} == {
        ("enrolled", 5), ("waitlisted", 15), ("course_not_found", 1), ("student_not_found", 1)}


def test_groups_may_have_their_own_number_of_buckets(spark):
    df = spark.range(300).selectExpr("id % 3 AS g", "id", "10 AS top")
    ranked = bounded_rank(df, "g", ["id"], "top", "id", buckets=F.col("g") * 4 + 1, keep_beyond=False)
    assert sorted((r.g, r.id, r._k) for r in ranked.collect()) == [(g, g + 3 * k, k + 1) for g in range(3) for k in range(10)]


request_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.one_of(st.none(), st.integers(1, 4)),
              st.integers(0, 20)),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=request_rows,
       capacities=st.dictionaries(st.integers(1, 3), st.integers(0, 6), min_size=1, max_size=3),
       enrolled=st.lists(st.tuples(st.integers(1, 8), st.integers(1, 4)), max_size=10),
       waiting=st.lists(st.tuples(st.integers(1, 8), st.integers(1, 4), st.integers(1, 20)), max_size=20))
def test_equals_one_at_a_time(spark, rows, capacities, enrolled, waiting):
    requests = [_req(i + 1, s, c, seconds=t) for i, (s, c, t) in enumerate(rows)]
    students = set(range(1, 7))
    got = _decide(spark, requests, enrolled, waiting, capacities, students, limit=3, salt_buckets=3)
    want, _, _ = decide_one_by_one(requests, enrolled, [(s, c) for s, c, _ in waiting], capacities,
                                   students, limit=3)
    assert {k: v[:2] for k, v in got.items()} == want


def test_increment_continues_from_the_earlier_state(spark):
    root = data_dir("sf0.001")
    cutoff = "2026-06-01 00:00:00"
    got = {r.request_id: (r.outcome, r.priority) for r in R.register_increment(spark, root, cutoff).collect()}
    t = Tables(spark, root)
    reqs = [r.asDict() for r in t.requests.collect()]
    cut = dt.datetime(2026, 6, 1)
    earlier = [r for r in reqs if r["received_at"] < cut]
    later = [r for r in reqs if r["received_at"] >= cut]
    enrollment = [(r.student_id, r.course_id) for r in t.enrollment.collect()]
    waitlist = [(r.student_id, r.course_id) for r in t.waitlist.collect()]
    courses = {r.course_id: r.capacity for r in t.course.collect()}
    students = {r.student_id for r in t.student.collect()}
    _, added_e, added_w = decide_one_by_one(earlier, enrollment, waitlist, courses, students)
    enrollment += [(r["student_id"], r["course_id"]) for r in added_e]
    waitlist += [(r["student_id"], r["course_id"]) for r in added_w]
    want, _, _ = decide_one_by_one(later, enrollment, waitlist, courses, students)
    assert got == want
    again = R.register_increment(spark, root, cutoff).count()
    assert again == len(want)


def test_hot_pair_with_many_repeats_and_replays(spark):
    # Made-up feed: one student repeats one request 1,500 times (with replays) among others.
    requests = [_req(i, 7, 1, seconds=i // 3) for i in range(1, 1501)]
    requests += [_req(i, 7, 1, seconds=i // 3) for i in range(1, 300)]      # exact replays
    requests += [_req(2000 + i, i, 1, seconds=i) for i in range(1, 40)]
    courses, students = {1: 20}, set(range(0, 50))
    got = _decide(spark, requests, courses=courses, students=students)
    want, _, _ = decide_one_by_one(requests, [], [], courses, students)
    assert {k: v[:2] for k, v in got.items()} == want
    assert len(got) == 1500 + 39


def test_order_key_keeps_time_then_id_order(spark):
    from seatwise.operators.registration import order_key, request_of_key
    # Made-up rows at the edges of the timestamp range, with ties and negative ids.
    rows = [(5, dt.datetime(1, 1, 1)), (-9, dt.datetime(9999, 12, 31, 23, 59, 59, 999999)),
            (3, dt.datetime(1969, 12, 31, 23, 59, 59)), (-2**63, dt.datetime(2026, 3, 2)),
            (2**63 - 1, dt.datetime(2026, 3, 2)), (0, dt.datetime(2026, 3, 2))]
    df = spark.createDataFrame(rows, "request_id long, t timestamp_ntz")
    got = df.select("request_id", order_key("t").alias("k")).select(
        "request_id", request_of_key(F.col("k")).alias("back"), "k").orderBy("k").collect()
    assert [r.request_id for r in got] == [r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]))]
    assert all(r.request_id == r.back for r in got)
