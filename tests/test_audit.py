"""Integrity checks and data-quality finds against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from seatwise.operators import validation as V
from seatwise.plans import audit
from tests.conftest import data_dir
from tests.support import assert_same_rows

CASES = [
    (audit.check_not_null, audit.CHECK_NOT_NULL_SQL),
    (audit.check_primary_key, audit.CHECK_PRIMARY_KEY_SQL),
    (audit.check_composite_key, audit.CHECK_COMPOSITE_KEY_SQL),
    (audit.check_foreign_key, audit.CHECK_FOREIGN_KEY_SQL),
    (audit.check_weekday_domain, audit.CHECK_WEEKDAY_DOMAIN_SQL),
    (audit.check_capacity_range, audit.CHECK_CAPACITY_RANGE_SQL),
    (audit.check_grade_point_range, audit.CHECK_GRADE_POINT_RANGE_SQL),
    (audit.check_type_bounds, audit.CHECK_TYPE_BOUNDS_SQL),
    (audit.integrity_report, audit.INTEGRITY_REPORT_SQL),
    (audit.duplicate_enrollments, audit.DUPLICATE_ENROLLMENTS_SQL),
    (audit.duplicate_student_emails, audit.DUPLICATE_STUDENT_EMAILS_SQL),
    (audit.enrolled_and_waitlisted, audit.ENROLLED_AND_WAITLISTED_SQL),
    (audit.waitlist_priority_audit, audit.WAITLIST_PRIORITY_AUDIT_SQL),
    (audit.waitlist_renumbering, audit.WAITLIST_RENUMBERING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), sql, root)


def test_integrity_report_finds_the_planted_faults(spark, small_dir):
    found = {(r.table_name, r.rule) for r in audit.integrity_report(spark, small_dir).collect()}
    assert ("schedule", "weekday") in found
    assert ("course", "capacity") in found
    assert ("grade", "grade_point") in found
    assert ("student", "primary_key") in found


def test_rows_are_not_gathered_by_a_few_grades(spark):
    """Most enrollments share a handful of grades, so a task per grade would hold them all."""
    ids = lambda name, n: spark.range(n).select(F.col("id").alias(name))
    enrollment = spark.range(1000).select(
        F.col("id").alias("enrollment_id"), F.col("id").alias("student_id"), F.col("id").alias("course_id"), (F.col("id") % 3).alias("grade_id"))
    # Only the students and courses are too many to send to every task.
    parents = {"student": ids("student_id", 10**8), "course": ids("course_id", 10**8), "grade": ids("grade_id", 2)}
    orphans = V.check_foreign_key(enrollment, V.RULES["enrollment"], parents)
    plan = orphans._jdf.queryExecution().sparkPlan().toString()
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (2, 1)
    grades = V.check_foreign_key(enrollment, V.RULES["enrollment"], parents | {"student": ids("student_id", 1000), "course": ids("course_id", 1000)})
    assert {(r.rule, r.value) for r in grades.collect()} == {("foreign_key:grade_id", "2")}
