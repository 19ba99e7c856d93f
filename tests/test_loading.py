"""Validated loads: reference SQL on the given tables, hand-built faults, fail mode, encryption."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seatwise.functions import decrypt, encryption_key_column
from seatwise.plans import loading as L
from seatwise.sources import RAW_SCHEMAS
from tests.conftest import data_dir
from tests.support import assert_same_rows

CASES = [
    (L.load_department, L.LOAD_DEPARTMENT_SQL),
    (L.load_major, L.LOAD_MAJOR_SQL),
    (L.load_semester, L.LOAD_SEMESTER_SQL),
    (L.load_grade, L.LOAD_GRADE_SQL),
    (L.load_schedule, L.LOAD_SCHEDULE_SQL),
    (L.load_course, L.LOAD_COURSE_SQL),
    (L.load_course_schedule, L.LOAD_COURSE_SCHEDULE_SQL),
    (L.load_course_prerequisite, L.LOAD_COURSE_PREREQUISITE_SQL),
    (L.load_enrollment, L.LOAD_ENROLLMENT_SQL),
    (L.load_waitlist, L.LOAD_WAITLIST_SQL),
    (L.rebuild_dataset, L.REBUILD_DATASET_SQL),
]

KEY = bytes(range(16))  # a made-up key for the test


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root, key=KEY), sql, root)


def _write(spark, folder, table, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{table}.parquet"))


@pytest.fixture()
def tiny(spark, tmp_path):
    """A tiny folder of raw tables with one fault of each kind (made-up rows)."""
    root = str(tmp_path / "raw")
    _write(spark, root, "department", [(1, "Physics"), (2, "Maths & Stats"), (2, "Maths & Stats"),
                                       (3, "Art"), (3, "Arts")])
    _write(spark, root, "major", [(10, 1, "Optics"), (11, 9, "Ghost")])
    _write(spark, root, "semester", [(1, "Fall 2026", dt.date(2026, 9, 1), dt.date(2026, 12, 20))])
    _write(spark, root, "grade", [(1, "A", Decimal("4.00")), (2, "A+", Decimal("4.30")), (3, "B+", Decimal("3.30"))])
    _write(spark, root, "schedule", [(1, "Sunday", "9:00", "10:15"), (2, "monday ", "13:00", "14:00:30"),
                                     (3, "Mon", "9:00", "10:00"), (4, "Friday", "12:75", "13:00")])
    _write(spark, root, "student", [(100, 10, "Ada", "Lee", "ada@example.org", "pw-one"),
                                    (101, 10, "Bo", None, "bo@example.org", "pw-two"),
                                    (102, 10, "Cy", "Dee", "x" * 51, "pw-three")])
    _write(spark, root, "instructor", [(7, 1, "Ed", "Fay", "y" * 51 + "@example.org", "pw-one")])
    _write(spark, root, "course", [(1000, 1, 1, 7, "Waves", 4, 30, [1001, 1000]),
                                   (1001, 1, 1, 7, "Optics", 3, 4, None),
                                   (1002, 1, 1, 8, "Ghost course", 2, 30, [1000, 1000])])
    _write(spark, root, "course_schedule", [(1000, 1), (1000, 1), (1000, 3), (1001, 2)])
    _write(spark, root, "enrollment", [(1, 100, 1000, None, dt.date(2026, 8, 1)), (2, 100, 1000, 99, dt.date(2026, 8, 1)),
                                       (3, 102, 1000, 1, None)])
    _write(spark, root, "waitlist", [(1, 100, 1000, dt.date(2026, 8, 2), 1)])
    return root


def test_each_fault_is_quarantined(spark, tiny, tmp_path):
    folder = str(tmp_path / "loaded")
    report = {r.table_name: (r.rows_written, r.rows_quarantined)
              for r in L.rebuild_dataset(spark, tiny, key=KEY, target=folder).collect()}
    assert report["department"] == (2, 2)      # the exact repeat loads once, the key clash drops both
    assert report["major"] == (1, 1)           # unknown department
    assert report["grade"] == (2, 1)           # 4.30 is out of range
    assert report["schedule"] == (2, 2)        # 'Mon' and '12:75'
    assert report["student"] == (1, 2)         # null last name, 51-character email
    assert report["instructor"] == (1, 0)      # 100 characters is the instructor limit
    assert report["course"] == (1, 2)          # capacity 4, unknown instructor
    assert report["course_schedule"] == (1, 2)  # repeat loads once; slot 3 and course 1001 were not kept
    assert report["course_prerequisite"] == (1, 2)
    assert report["enrollment"] == (1, 2)      # unknown grade; student not kept and null date
    assert report["waitlist"] == (1, 0)
    rules = {(r.table_name, r.rule) for r in spark.read.parquet(folder + "/quarantine/*").collect()}
    assert ("department", "primary_key") in rules
    assert ("schedule", "weekday") in rules and ("schedule", "time:start_time") in rules
    assert ("enrollment", "not_null:enrollment_date") in rules
    assert ("course_prerequisite", "composite_key") in rules


def test_fail_mode_writes_nothing_of_the_failing_table(spark, tiny):
    with pytest.raises(L.LoadRejected) as err:
        L.rebuild_dataset(spark, tiny, key=KEY, on_error="fail")
    assert err.value.table == "department"
    assert err.value.report == []


def test_passwords_are_encrypted_and_decrypt(spark, tiny):
    students = L.load_student(spark, tiny, key=KEY)
    key = encryption_key_column(spark.createDataFrame([(KEY,)], "key binary"))
    row = students.select("student_id", "full_name", decrypt("password", key).alias("plain"),
                          F.length("password").alias("n")).first()
    assert row.plain == "pw-one" and row.full_name == "Ada Lee" and row.n == len("pw-one") + 28


def test_same_plain_text_gives_different_ciphertext(spark, tiny):
    from seatwise.plans.derived import encrypt_passwords
    rows = {(r.person_type, r.person_id): r.ciphertext for r in encrypt_passwords(spark, tiny, key=KEY).collect()}
    assert rows[("student", 100)] != rows[("instructor", 7)]  # both are 'pw-one'


def test_omitted_date_takes_the_run_date(spark, tiny):
    rows = L.load_enrollment(spark, tiny, key=KEY, omit_dates=True, as_of="2026-08-20 12:00:00").collect()
    assert {r.enrollment_date for r in rows} <= {dt.date(2026, 8, 20)}


def test_insert_rows_with_a_column_list(spark):
    existing = spark.createDataFrame([(7, 1, 1, None, dt.date(2026, 1, 1))], RAW_SCHEMAS["enrollment"])
    # Made-up rows listed without ids, grades or dates.
    rows = L.insert_rows(spark, "enrollment", ["student_id", "course_id"], [(3, 10), (1, 10), (2, 11)],
                         existing=existing, as_of="2026-08-20 12:00:00")
    got = [tuple(r) for r in rows.orderBy("enrollment_id").collect()]
    assert got == [(8, 3, 10, None, dt.date(2026, 8, 20)), (9, 1, 10, None, dt.date(2026, 8, 20)),
                   (10, 2, 11, None, dt.date(2026, 8, 20))]
    assert rows.columns == RAW_SCHEMAS["enrollment"].fieldNames()


def test_insert_rows_keeps_explicit_null_dates(spark):
    rows = L.insert_rows(spark, "waitlist", ["waitlist_id", "student_id", "course_id", "request_date", "priority"],
                         [(1, 5, 9, None, 1)])
    assert rows.first().request_date is None
