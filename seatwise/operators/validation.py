"""Integrity rules as jobs that return violations.

Parquet tables enforce no key, reference or check, so each rule is a query
returning one row per violation as (table_name, rule, row_key, value), all
text. row_key is the row's first column in decimal, or 'a,b' for the two
link tables.

Rule names: 'not_null:<column>', 'primary_key', 'composite_key',
'foreign_key:<column>', 'weekday', 'capacity', 'grade_point',
'length:<column>' and 'time:<column>'.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions import (
    as_text,
    capacity_ok,
    grade_point_ok,
    pair_key,
    time_readable,
    weekday_ok,
)

VIOLATION_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("table_name", "rule", "row_key", "value")]
)


@dataclass(frozen=True)
class TableRules:
    """Declared constraints of one stored table."""

    name: str
    key: tuple[str, ...]
    mandatory: tuple[str, ...]
    lengths: dict[str, int] = field(default_factory=dict)
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent key)
    times: tuple[str, ...] = ()

    @property
    def is_link(self) -> bool:
        return len(self.key) == 2


# The twelve stored tables, parents before children.
RULES: dict[str, TableRules] = {
    r.name: r
    for r in (
        TableRules("department", ("department_id",), ("department_id", "department_name"),
                   {"department_name": 100}),
        TableRules("major", ("major_id",), ("major_id", "department_id", "major_name"),
                   {"major_name": 100}, (("department_id", "department", "department_id"),)),
        TableRules("semester", ("semester_id",),
                   ("semester_id", "semester_name", "start_date", "end_date"), {"semester_name": 50}),
        TableRules("grade", ("grade_id",), ("grade_id", "grade_letter", "grade_point"),
                   {"grade_letter": 2}),
        TableRules("schedule", ("schedule_id",),
                   ("schedule_id", "day_of_week", "start_time", "end_time"), {"day_of_week": 10},
                   times=("start_time", "end_time")),
        TableRules("student", ("student_id",),
                   ("student_id", "major_id", "first_name", "last_name", "email", "password"),
                   {"first_name": 50, "last_name": 50, "email": 50},
                   (("major_id", "major", "major_id"),)),
        TableRules("instructor", ("instructor_id",),
                   ("instructor_id", "department_id", "first_name", "last_name", "email", "password"),
                   {"first_name": 50, "last_name": 50, "email": 100},
                   (("department_id", "department", "department_id"),)),
        TableRules("course", ("course_id",),
                   ("course_id", "semester_id", "department_id", "instructor_id", "course_name",
                    "credits", "capacity"),
                   {"course_name": 100},
                   (("semester_id", "semester", "semester_id"),
                    ("department_id", "department", "department_id"),
                    ("instructor_id", "instructor", "instructor_id"))),
        TableRules("course_schedule", ("course_id", "schedule_id"), ("course_id", "schedule_id"),
                   references=(("course_id", "course", "course_id"),
                               ("schedule_id", "schedule", "schedule_id"))),
        TableRules("course_prerequisite", ("course_id", "prerequisite_course_id"),
                   ("course_id", "prerequisite_course_id"),
                   references=(("course_id", "course", "course_id"),
                               ("prerequisite_course_id", "course", "course_id"))),
        TableRules("enrollment", ("enrollment_id",),
                   ("enrollment_id", "student_id", "course_id", "enrollment_date"),
                   references=(("student_id", "student", "student_id"),
                               ("course_id", "course", "course_id"),
                               ("grade_id", "grade", "grade_id"))),
        TableRules("waitlist", ("waitlist_id",),
                   ("waitlist_id", "student_id", "course_id", "request_date", "priority"),
                   references=(("student_id", "student", "student_id"),
                               ("course_id", "course", "course_id"))),
    )
}

# The tables held in files; course_prerequisite is derived from course.
STORED_TABLES = tuple(n for n in RULES if n != "course_prerequisite")


def prerequisite_pairs(course: DataFrame) -> DataFrame:
    """(course_id, prerequisite_course_id) for every entry of every list.

    A null or empty list gives no pair; a null entry gives a pair with a
    null prerequisite; repeated entries give repeated pairs.
    """
    return course.select(
        "course_id", F.explode("prerequisite_ids").alias("prerequisite_course_id")
    )


def row_key(rules: TableRules) -> Column:
    if rules.is_link:
        return pair_key(*rules.key)
    return as_text(rules.key[0])


def violations(df: DataFrame, table: str, rule: Column | str, key: Column, value: Column) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"),
        rule_col.alias("rule"),
        key.cast("string").alias("row_key"),
        value.cast("string").alias("value"),
    )


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], VIOLATION_SCHEMA)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_rules(table: str) -> list[tuple[str, Column, Column]]:
    """(rule, fails, value) for every rule of ``table`` that looks at one row only."""
    rules = RULES[table]
    out: list[tuple[str, Column, Column]] = []
    for c in rules.mandatory:
        out.append((f"not_null:{c}", F.col(c).isNull(), F.lit(None).cast("string")))
    for c, limit in rules.lengths.items():
        out.append((f"length:{c}", F.coalesce(F.length(c) > limit, F.lit(False)), F.col(c)))
    for c in rules.times:
        out.append((f"time:{c}", F.col(c).isNotNull() & ~time_readable(c), F.col(c)))
    if table == "schedule":
        out.append(("weekday", F.col("day_of_week").isNotNull() & ~weekday_ok("day_of_week"),
                    F.col("day_of_week")))
    if table == "course":
        out.append(("capacity", ~capacity_ok("capacity"), F.col("capacity").cast("string")))
    if table == "grade":
        out.append(("grade_point", ~grade_point_ok("grade_point"), F.col("grade_point").cast("string")))
    return out


def check_row_rules(df: DataFrame, table: str) -> DataFrame:
    """Every row-level violation of ``table`` in one pass over its rows."""
    rules = RULES[table]
    found = F.filter(
        F.array(*[
            F.when(fails, F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value")))
            for rule, fails, value in row_rules(table)
        ]),
        lambda p: p.isNotNull(),
    )
    hits = df.select(row_key(rules).alias("_key"), F.explode(found).alias("_p"))
    return violations(hits, table, F.col("_p.rule"), F.col("_key"), F.col("_p.value"))


# --- single rules ----------------------------------------------------------

def check_not_null(df: DataFrame, rules: TableRules) -> DataFrame:
    """One row per null in a mandatory column.

    Rows without any null are filtered first; the IsNull filters reach the
    Parquet scan, so clean row groups are skipped.
    """
    cols = [c for c in rules.mandatory if c in df.columns]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    failed = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols]),
        lambda x: x.isNotNull(),
    )
    hits = df.where(any_null).select(row_key(rules).alias("_key"), F.explode(failed).alias("_rule"))
    return violations(hits, rules.name, F.col("_rule"), F.col("_key"), F.lit(None))


def check_primary_key(df: DataFrame, rules: TableRules) -> DataFrame:
    """Key values held by two or more rows (exact repeats included)."""
    k = rules.key[0]
    held = df.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("_rows"))
    return violations(held.where(F.col("_rows") > 1), rules.name, "primary_key", as_text(k), F.col("_rows"))


def check_composite_key(df: DataFrame, rules: TableRules) -> DataFrame:
    """Pairs occurring two or more times; pairs with a null are ignored."""
    a, b = rules.key
    held = (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(a, b)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return violations(held.where(F.col("_rows") > 1), rules.name, "composite_key", pair_key(a, b), F.col("_rows"))


def check_foreign_key(df: DataFrame, rules: TableRules, parents: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent row.

    Each reference has an anti join of its own. It never multiplies rows, so parents need no de-duplication, and
    Spark broadcasts the keys of a small parent: rows that share one of a few grades or departments
    are then never gathered by it.
    """
    if not rules.references:
        return empty_violations(df.sparkSession)
    frames = []
    for column, parent, key in rules.references:
        used = df.select(*dict.fromkeys((*rules.key, column))).where(F.col(column).isNotNull())
        orphans = used.join(parents[parent].select(F.col(key).alias("_parent_key")), F.col(column) == F.col("_parent_key"), "left_anti")
        frames.append(violations(orphans, rules.name, f"foreign_key:{column}", row_key(rules), F.col(column)))
    return union_all(frames)


def check_weekday(schedule: DataFrame) -> DataFrame:
    """Time slots whose non-null weekday is not one of the seven day names."""
    bad = schedule.where(F.col("day_of_week").isNotNull() & ~weekday_ok("day_of_week"))
    return violations(bad, "schedule", "weekday", as_text("schedule_id"), F.col("day_of_week"))


def check_capacity(course: DataFrame) -> DataFrame:
    """Courses whose capacity is outside 5..100, or null."""
    bad = course.where(~capacity_ok("capacity"))
    return violations(bad, "course", "capacity", as_text("course_id"), F.col("capacity"))


def check_grade_point(grade: DataFrame) -> DataFrame:
    """Grades whose point is outside 0.00..4.00, or null."""
    bad = grade.where(~grade_point_ok("grade_point"))
    return violations(bad, "grade", "grade_point", as_text("grade_id"), F.col("grade_point"))


def check_type_bounds(df: DataFrame, rules: TableRules) -> DataFrame:
    """Text longer than its declared size; time text that is not a time of day."""
    frames = []
    for column, limit in rules.lengths.items():
        bad = df.where(F.length(column) > limit)
        frames.append(violations(bad, rules.name, f"length:{column}", row_key(rules), F.col(column)))
    for column in rules.times:
        bad = df.where(F.col(column).isNotNull() & ~time_readable(column))
        frames.append(violations(bad, rules.name, f"time:{column}", row_key(rules), F.col(column)))
    return union_all(frames) if frames else empty_violations(df.sparkSession)
