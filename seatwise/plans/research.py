"""Release graded enrollments for outside study without names or ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.sources import Tables, write_step


def research_extract(spark: SparkSession, root: str, secret: bytes, k: int = 10) -> DataFrame:
    """One row per graded enrollment: pseudonym, major_id, course_id and grade_letter.

    A pseudonym is a keyed hash of the student's id: the same in every run with the same ``secret``, and not to be worked out
    without it. Majors and courses with fewer than ``k`` distinct students in the extract are null, each judged before
    anything is hidden. The secret reaches the tasks as a subquery over a one-row table, so no plan or log shows it.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs 16 bytes or more, or it could be guessed")
    t = Tables(spark, root)
    rows = (
        t.enrollment.select("student_id", "course_id", "grade_id")
        .join(t.students.select("student_id", "major_id"), "student_id")
        .join(t.course.select("course_id"), "course_id", "left_semi")
        .join(t.grade.select("grade_id", "grade_letter"), "grade_id")
    )
    # The hash is taken twice, the secret in front each time, so that nothing can be appended to what was hashed.
    key = lambda: spark.createDataFrame([(secret.hex(),)], "secret string").scalar()
    inner = F.sha2(F.concat(key(), F.lit(":inner:"), F.col("student_id").cast("string")), 256)
    rows = write_step(rows.select(
        F.sha2(F.concat(key(), F.lit(":outer:"), inner), 256).alias("pseudonym"), "major_id", "course_id", "grade_letter"), "research-rows")

    def common(column: str) -> DataFrame:
        return rows.groupBy(column).agg(F.count_distinct("pseudonym").alias("n")).where(F.col("n") >= k).select(
            column, F.col(column).alias(f"shown_{column}"))

    return rows.join(common("major_id"), "major_id", "left").join(common("course_id"), "course_id", "left").select(
        "pseudonym", F.col("shown_major_id").alias("major_id"), F.col("shown_course_id").alias("course_id"), "grade_letter")
