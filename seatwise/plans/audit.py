"""Audits of the tables as given: every integrity rule, and data-quality finds.

Each ``check_*`` job applies one rule to every table it concerns and returns
violations as (table_name, rule, row_key, value). ``integrity_report`` runs
them all, writes the full list, and returns counts per table and rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import validation as V
from seatwise.operators.identity import positions_within
from seatwise.sources import Tables, write_step

WAITLIST_LIMIT = 15


def stored_tables(t: Tables) -> dict[str, DataFrame]:
    """Raw tables by name, with course_prerequisite exploded from course."""
    frames = {name: getattr(t, name) for name in V.STORED_TABLES}
    frames["course_prerequisite"] = V.prerequisite_pairs(frames["course"])
    return frames


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    frames = stored_tables(Tables(spark, root))
    return V.union_all([V.check_not_null(frames[n], V.RULES[n]) for n in V.RULES])


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    frames = stored_tables(Tables(spark, root))
    return V.union_all(
        [V.check_primary_key(frames[n], r) for n, r in V.RULES.items() if not r.is_link]
    )


def check_composite_key(spark: SparkSession, root: str) -> DataFrame:
    frames = stored_tables(Tables(spark, root))
    return V.union_all(
        [V.check_composite_key(frames[n], r) for n, r in V.RULES.items() if r.is_link]
    )


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    frames = stored_tables(Tables(spark, root))
    return V.union_all(
        [V.check_foreign_key(frames[n], r, frames) for n, r in V.RULES.items() if r.references]
    )


def check_weekday_domain(spark: SparkSession, root: str) -> DataFrame:
    return V.check_weekday(Tables(spark, root).schedule)


def check_capacity_range(spark: SparkSession, root: str) -> DataFrame:
    return V.check_capacity(Tables(spark, root).course)


def check_grade_point_range(spark: SparkSession, root: str) -> DataFrame:
    return V.check_grade_point(Tables(spark, root).grade)


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    frames = stored_tables(Tables(spark, root))
    return V.union_all(
        [V.check_type_bounds(frames[n], r) for n, r in V.RULES.items() if r.lengths or r.times]
    )


def all_violations(t: Tables) -> DataFrame:
    """Every violation of every rule: one pass per table for the row rules,
    one aggregate per table for its key, one anti join per reference."""
    frames = stored_tables(t)
    parts = []
    for name, rules in V.RULES.items():
        df = frames[name]
        parts.append(V.check_row_rules(df, name))
        parts.append(V.check_composite_key(df, rules) if rules.is_link else V.check_primary_key(df, rules))
        if rules.references:
            parts.append(V.check_foreign_key(df, rules, frames))
    return V.union_all(parts)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every violation, then count them per (table_name, rule)."""
    return (
        write_step(all_violations(Tables(spark, root)), "violations")
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


# --- data-quality finds ----------------------------------------------------

def duplicate_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """(student, course) pairs held by two or more enrollment rows."""
    e = Tables(spark, root).enrollment
    return (
        e.groupBy("student_id", "course_id")
        .agg(
            F.count(F.lit(1)).alias("enrollment_rows"),
            F.sort_array(F.collect_list("enrollment_id")).alias("enrollment_ids"),
        )
        .where(F.col("enrollment_rows") > 1)
    )


def duplicate_student_emails(spark: SparkSession, root: str) -> DataFrame:
    """Email keys (trimmed of spaces and tabs, lower-cased) used by several students.

    Distinct (key, student) pairs are formed first, so the per-key lists
    hold each student once and a repeated student row never counts twice.
    """
    s = Tables(spark, root).student
    email_key = F.lower(F.regexp_replace("email", r"^[ \t]+|[ \t]+$", ""))
    pairs = s.where(F.col("email").isNotNull()).select(
        email_key.alias("email_key"), "student_id"
    ).distinct()
    return (
        pairs.groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.sort_array(F.collect_list("student_id")).alias("student_ids"),
        )
        .where(F.col("students") > 1)
    )


def enrolled_and_waitlisted(spark: SparkSession, root: str) -> DataFrame:
    """Pairs present in both enrollment and waitlist, with their row counts."""
    t = Tables(spark, root)
    e = t.enrollment.groupBy("student_id", "course_id").agg(F.count(F.lit(1)).alias("enrollment_rows"))
    w = t.waitlist.groupBy("student_id", "course_id").agg(F.count(F.lit(1)).alias("waitlist_rows"))
    return e.join(w, ["student_id", "course_id"])


def waitlist_priority_audit(spark: SparkSession, root: str, limit: int = WAITLIST_LIMIT) -> DataFrame:
    """Courses whose priorities are not exactly 1..n, or whose waitlist is over the limit.

    Priorities form the multiset {1..n} exactly when they are distinct, the
    smallest is 1 and the largest is n, so three aggregates decide it.
    """
    w = Tables(spark, root).waitlist
    per_course = w.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("waiting"),
        F.min("priority").alias("min_priority"),
        F.max("priority").alias("max_priority"),
        F.count_distinct("priority").alias("distinct_priorities"),
        F.count("priority").alias("_non_null"),
    )
    exact = (
        (F.col("min_priority") == 1)
        & (F.col("max_priority") == F.col("waiting"))
        & (F.col("distinct_priorities") == F.col("waiting"))
        & (F.col("_non_null") == F.col("waiting"))
    )
    over = F.col("waiting") > limit
    return per_course.where(~F.coalesce(exact, F.lit(False)) | over).select(
        "course_id", "waiting", "min_priority", "max_priority", "distinct_priorities",
        over.alias("over_limit"),
    )


def waitlist_order() -> list:
    return [F.col("priority").asc_nulls_last(), F.col("request_date").asc_nulls_last(), "waitlist_id"]


def waitlist_renumbering(spark: SparkSession, root: str) -> DataFrame:
    """New priorities 1..n per course, following (priority, request_date, waitlist_id).

    Positions come from ``positions_within``, so a course with a very long
    waitlist is numbered by several tasks rather than one.
    """
    w = Tables(spark, root).waitlist.select("waitlist_id", "course_id", "student_id", "priority", "request_date")
    return positions_within(w, ["course_id"], waitlist_order(), "new_priority").select(
        "waitlist_id", "course_id", "student_id",
        F.col("priority").alias("old_priority"), "new_priority",
    )


# --- reference SQL (DuckDB dialect, tables as views under their names) ----
# Built from the same declared rules; course_prerequisite is unnested from course.

_SOURCES = {name: name for name in V.STORED_TABLES}
_SOURCES["course_prerequisite"] = (
    "(SELECT course_id, unnest(prerequisite_ids) AS prerequisite_course_id FROM course)"
)
_TIME_RE = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$"


def _key_sql(rules: V.TableRules) -> str:
    if rules.is_link:
        a, b = rules.key
        return f"coalesce(CAST({a} AS VARCHAR), '') || ',' || coalesce(CAST({b} AS VARCHAR), '')"
    return f"CAST({rules.key[0]} AS VARCHAR)"


def _select_sql(table: str, rule: str, value: str, where: str) -> str:
    rules = V.RULES[table]
    return (
        f"SELECT '{table}' AS table_name, {rule} AS rule, {_key_sql(rules)} AS row_key, "
        f"CAST({value} AS VARCHAR) AS value FROM {_SOURCES[table]} t WHERE {where}"
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _select_sql(n, f"'not_null:{c}'", "NULL", f"{c} IS NULL") for n, r in V.RULES.items() for c in r.mandatory
)

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, 'primary_key' AS rule, CAST({r.key[0]} AS VARCHAR) AS row_key, "
    f"CAST(count(*) AS VARCHAR) AS value FROM {n} WHERE {r.key[0]} IS NOT NULL "
    f"GROUP BY {r.key[0]} HAVING count(*) > 1"
    for n, r in V.RULES.items() if not r.is_link
)

CHECK_COMPOSITE_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, 'composite_key' AS rule, "
    f"CAST({r.key[0]} AS VARCHAR) || ',' || CAST({r.key[1]} AS VARCHAR) AS row_key, "
    f"CAST(count(*) AS VARCHAR) AS value FROM {_SOURCES[n]} t "
    f"WHERE {r.key[0]} IS NOT NULL AND {r.key[1]} IS NOT NULL GROUP BY {r.key[0]}, {r.key[1]} HAVING count(*) > 1"
    for n, r in V.RULES.items() if r.is_link
)

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    _select_sql(n, f"'foreign_key:{c}'", c,
                f"{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{k} = t.{c})")
    for n, r in V.RULES.items() for c, p, k in r.references
)

CHECK_WEEKDAY_DOMAIN_SQL = _select_sql(
    "schedule", "'weekday'", "day_of_week",
    "day_of_week IS NOT NULL AND lower(rtrim(day_of_week)) NOT IN "
    "('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')",
)

CHECK_CAPACITY_RANGE_SQL = _select_sql(
    "course", "'capacity'", "capacity", "coalesce(capacity BETWEEN 5 AND 100, false) = false"
)

CHECK_GRADE_POINT_RANGE_SQL = _select_sql(
    "grade", "'grade_point'", "grade_point", "coalesce(grade_point BETWEEN 0.00 AND 4.00, false) = false"
)

CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    [_select_sql(n, f"'length:{c}'", c, f"length({c}) > {limit}")
     for n, r in V.RULES.items() for c, limit in r.lengths.items()]
    + [_select_sql(n, f"'time:{c}'", c, f"{c} IS NOT NULL AND NOT regexp_matches({c}, '{_TIME_RE}')")
       for n, r in V.RULES.items() for c in r.times]
)

INTEGRITY_REPORT_SQL = "SELECT table_name, rule, count(*) AS violations FROM (\n" + "\nUNION ALL\n".join([
    CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEY_SQL, CHECK_COMPOSITE_KEY_SQL, CHECK_FOREIGN_KEY_SQL,
    CHECK_WEEKDAY_DOMAIN_SQL, CHECK_CAPACITY_RANGE_SQL, CHECK_GRADE_POINT_RANGE_SQL, CHECK_TYPE_BOUNDS_SQL,
]) + "\n) GROUP BY table_name, rule"

DUPLICATE_ENROLLMENTS_SQL = """
SELECT student_id, course_id, count(*) AS enrollment_rows, list(enrollment_id ORDER BY enrollment_id) AS enrollment_ids
FROM enrollment GROUP BY student_id, course_id HAVING count(*) > 1
"""

DUPLICATE_STUDENT_EMAILS_SQL = r"""
SELECT email_key, count(*) AS students, list(student_id ORDER BY student_id) AS student_ids FROM (
  SELECT DISTINCT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email_key, student_id
  FROM student WHERE email IS NOT NULL)
GROUP BY email_key HAVING count(*) > 1
"""

ENROLLED_AND_WAITLISTED_SQL = """
SELECT e.student_id, e.course_id, e.n AS enrollment_rows, w.n AS waitlist_rows
FROM (SELECT student_id, course_id, count(*) AS n FROM enrollment GROUP BY ALL) e
JOIN (SELECT student_id, course_id, count(*) AS n FROM waitlist GROUP BY ALL) w
  ON e.student_id = w.student_id AND e.course_id = w.course_id
"""

WAITLIST_PRIORITY_AUDIT_SQL = """
SELECT course_id, waiting, min_priority, max_priority, distinct_priorities, waiting > 15 AS over_limit FROM (
  SELECT course_id, count(*) AS waiting, min(priority) AS min_priority, max(priority) AS max_priority,
         count(DISTINCT priority) AS distinct_priorities,
         list_sort(list(priority)) = range(1, CAST(count(*) AS BIGINT) + 1) AS exact
  FROM waitlist GROUP BY course_id)
WHERE NOT coalesce(exact, false) OR waiting > 15
"""

WAITLIST_RENUMBERING_SQL = """
SELECT waitlist_id, course_id, student_id, priority AS old_priority,
       CAST(row_number() OVER (PARTITION BY course_id ORDER BY priority NULLS LAST, request_date NULLS LAST,
                                                         waitlist_id) AS INTEGER) AS new_priority
FROM waitlist
"""
