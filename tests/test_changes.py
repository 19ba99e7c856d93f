"""Jobs that change tables: both tables or none, and nothing twice."""

import datetime as dt

import pytest

from seatwise.plans import registration as R
from seatwise.plans.archive import ARCHIVE_ENDED_TERMS_SQL, archive_ended_terms, archived
from seatwise.sources import RAW_SCHEMAS, Change, Tables
from tests.conftest import data_dir
from tests.support import assert_same_rows

NOW = "2026-08-20 12:00:00"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def store(tmp_path):
    return str(tmp_path / "store")


def test_a_change_counts_only_when_it_is_done(spark, small_dir, store):
    before = Tables(spark, small_dir, store)
    held = rows(before.waitlist)
    change = Change(spark, store)
    change.remove("waitlist", before.waitlist.select("waitlist_id").limit(3))
    change.add("enrollment", spark.createDataFrame([(10**9, 1, 1, None, None)], RAW_SCHEMAS["enrollment"]))
    assert rows(Tables(spark, small_dir, store).waitlist) == held
    change.commit()
    now = Tables(spark, small_dir, store)
    assert now.waitlist.count() == len(held) - 3
    assert now.enrollment.where(f"enrollment_id = {10**9}").count() == 1
    assert rows(before.waitlist) == held  # an accessor keeps the state it started with
    assert rows(Tables(spark, small_dir).waitlist) == held  # and the folder itself is as it was


def test_ids_of_removed_rows_are_not_given_again(spark, small_dir, store):
    t = Tables(spark, small_dir, store)
    last = t.waitlist.agg({"waitlist_id": "max"}).first()[0]
    change = Change(spark, store)
    change.remove("waitlist", t.waitlist.where(f"waitlist_id = {last}").select("waitlist_id"))
    change.commit()
    t = Tables(spark, small_dir, store)
    assert spark.range(1).select(t.next_id("waitlist")).first()[0] == last + 1


def test_promoted_students_change_tables_once(spark, small_dir, store):
    start = Tables(spark, small_dir)
    promoted = R.waitlist_promotion(spark, small_dir, NOW, store).collect()
    assert promoted
    now = Tables(spark, small_dir, store)
    assert now.waitlist.count() == start.waitlist.count() - len(promoted)
    new = {(r.student_id, r.course_id) for r in now.enrollment.join(start.enrollment, "enrollment_id", "left_anti").collect()}
    assert new == {(r.student_id, r.course_id) for r in promoted}
    left = {r.waitlist_id for r in now.waitlist.collect()}
    assert not left & {r.waitlist_id for r in promoted}
    again = {(r.student_id, r.course_id) for r in R.waitlist_promotion(spark, small_dir, NOW, store).collect()}
    assert not again & new


def test_students_without_a_priority_are_promoted_last(spark):
    day = dt.date(2026, 8, 1)
    course = spark.createDataFrame([(1, 1, 1, 1, "C", 3, 2, None)], RAW_SCHEMAS["course"])
    waitlist = spark.createDataFrame([(1, 10, 1, day, None), (2, 11, 1, day, 5), (3, 12, 1, None, 5), (4, 10, 1, day, 9)], RAW_SCHEMAS["waitlist"])
    enrollment = spark.createDataFrame([], RAW_SCHEMAS["enrollment"])
    assert rows(R.promotions(enrollment, waitlist, course)) == [(2, 1, 11, 5, 1), (3, 1, 12, 5, 2)]


def test_outcomes_are_applied_once_and_can_be_read(spark, small_dir, store):
    added = R.apply_outcomes(spark, small_dir, store=store)
    start, now = Tables(spark, small_dir), Tables(spark, small_dir, store)
    for table in ("enrollment", "waitlist"):
        assert getattr(now, table).count() == getattr(start, table).count() + added.where(f"target_table = '{table}'").count()
    assert rows(R.stored_outcomes(now)) == rows(R.register_batch(spark, small_dir))
    assert R.apply_outcomes(spark, small_dir, store=store).count() == 0
    assert Tables(spark, small_dir, store).enrollment.count() == now.enrollment.count()


def test_an_increment_adds_nothing_twice(spark, small_dir, store):
    first = rows(R.register_increment(spark, small_dir, store=store))
    held = rows(Tables(spark, small_dir, store).waitlist)
    assert rows(R.register_increment(spark, small_dir, store=store)) == first
    assert rows(Tables(spark, small_dir, store).waitlist) == held


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_matches_sql(spark, folder):
    assert_same_rows(archive_ended_terms(spark, data_dir(folder), NOW), ARCHIVE_ENDED_TERMS_SQL, data_dir(folder))


def test_every_row_is_live_or_archived(spark, small_dir, store):
    first = rows(archive_ended_terms(spark, small_dir, NOW, store))
    assert rows(archive_ended_terms(spark, small_dir, NOW, store)) == first
    start, now = Tables(spark, small_dir), Tables(spark, small_dir, store)
    for table in ("enrollment", "waitlist"):
        live, old = getattr(now, table), archived(now, table)
        assert 0 < old.count() < getattr(start, table).count()
        assert rows(live.unionByName(old)) == rows(getattr(start, table))
