"""Headcounts, fill dates, profiles, the attempt log and the research extract."""

import datetime as dt
from collections import defaultdict

import pytest

from seatwise.plans import headcount, profile
from seatwise.plans.attempts import read_attempt_log
from seatwise.plans.research import research_extract
from seatwise.sources import RAW_SCHEMAS, Tables
from tests.conftest import data_dir
from tests.support import assert_same_rows

SECRET = b"made up for tests"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (headcount.headcount_report, headcount.HEADCOUNT_REPORT_SQL), (headcount.course_fill_dates, headcount.COURSE_FILL_DATES_SQL),
    (profile.profile_raw_tables, profile.PROFILE_RAW_TABLES_SQL)], ids=["headcount", "fill_dates", "profile"])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder))


def _write(spark, folder, **tables):
    for name in RAW_SCHEMAS:
        spark.createDataFrame(tables.get(name, []), RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_counts_by_hand(spark, tmp_path):
    day = lambda n: dt.date(2026, 8, n)
    # Made-up rows: student 1 takes two courses, one of them twice; one enrollment names no known course.
    pairs = [(1, 100, 1), (1, 100, 3), (2, 100, 2), (1, 101, 5), (-4, 101, None), (None, 101, 9), (5, 999, 1), (40_000, 101, 9)]
    root = _write(
        spark, tmp_path / "t", semester=[(1, "Fall", day(10), day(20))],
        course=[(100, 1, 7, 1, "A", 3, 2, None), (101, 1, 7, 1, "B", 3, 3, None), (102, 2, 8, 1, "C", 3, 0, None)],
        enrollment=[(i, s, c, None, day(d) if d else None) for i, (s, c, d) in enumerate(pairs)])
    got = {(r.level, r.id): (r.students, r.enrollments) for r in headcount.headcount_report(spark, root).collect()}
    assert got == {("course", 100): (2, 3), ("course", 101): (3, 4), ("course", 102): (0, 0), ("department", 7): (4, 7), ("department", 8): (0, 0),
                   ("semester", 1): (4, 7), ("semester", 2): (0, 0), ("all", None): (4, 7)}
    filled = {r.course_id: (r.full_on, r.days_before_start) for r in headcount.course_fill_dates(spark, root).collect()}
    assert filled == {100: (day(2), 8), 101: (day(9), 1), 102: (None, None)}


def test_damaged_log_lines_are_kept(spark, tmp_path):
    # Deliberately damaged lines among readable ones.
    good = ['{"attempt_id":1,"student_id":5,"attempted_at":"2026-03-02T09:00:00.000","channel":" a\\nb\\t"}', '{"attempt_id":2,"channel":""}']
    bad = ['{"attempt_id":150', '{"attempt_id":150', '{"attempt_id":"x175"}', "{}", "", '{"attempt_id":3,"course_id":"many"}', "null"]
    (tmp_path / "log.txt").write_text("\n".join([good[0], *bad, good[0], good[1]]) + "\n")
    rows = read_attempt_log(spark, str(tmp_path / "log.txt")).collect()
    assert sorted(r.damaged_line for r in rows if r.damaged_line is not None) == sorted(bad)
    assert all(r[:5] == (None,) * 5 for r in map(tuple, rows) if r[5] is not None)
    assert sorted(tuple(r)[:5] for r in rows if r.damaged_line is None) == [
        (1, 5, None, dt.datetime(2026, 3, 2, 9), " a\nb\t"), (2, None, None, None, "")]


def test_extract_hides_ids_and_rare_groups(spark, small_dir, capfd):
    t = Tables(spark, small_dir)
    grades = {r.grade_id: r.grade_letter for r in t.grade.collect()}
    majors = {r.student_id: r.major_id for r in t.student.collect()}
    courses = {r.course_id for r in t.course.collect()}
    known = [r for r in t.enrollment.collect() if r.student_id in majors and r.course_id in courses and r.grade_id in grades]
    members = defaultdict(set)
    for r in known:
        members["major", majors[r.student_id]].add(r.student_id)
        members["course", r.course_id].add(r.student_id)
    shown = lambda kind, i: i if len(members[kind, i]) >= 6 else None
    want = sorted((shown("major", majors[r.student_id]) or 0, shown("course", r.course_id) or 0, grades[r.grade_id]) for r in known)

    extract = research_extract(spark, small_dir, SECRET, k=6)
    extract.explain(True)
    rows = extract.collect()
    assert sorted((r.major_id or 0, r.course_id or 0, r.grade_letter) for r in rows) == want
    assert SECRET.hex() not in capfd.readouterr().out
    names = {r.pseudonym for r in rows}
    assert len(names) == len({r.student_id for r in known})
    assert names == {r.pseudonym for r in research_extract(spark, small_dir, SECRET).collect()}
    assert not names & {r.pseudonym for r in research_extract(spark, small_dir, SECRET[::-1]).collect()}


def test_telling_values_apart_keeps_no_other_figures(spark, small_dir):
    """The step that holds every different value of a column must not hold ranges and lengths beside each."""
    plan = profile.profile_raw_tables(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    by_value = [line for line in plan.splitlines() if "HashAggregate(keys=[" in line and "keys=[]" not in line]
    assert by_value and not any("min(" in line or "max(" in line for line in by_value)
