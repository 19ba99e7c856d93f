"""Validated loads of the twelve tables, and the full rebuild.

A load keeps the rows that pass every rule of their table and sends the rest
to a quarantine of (table_name, rule, row_key, value). Rules per table are
declared in ``seatwise.operators.validation.RULES``; references are checked
against the rows the parent's own load kept.

Key handling: exact repeats of a row collapse to one row (reported as a key
violation and loaded once); a key shared by differing rows quarantines all
of them.

``on_error='quarantine'`` (default) writes the good rows and the quarantine;
``on_error='fail'`` writes nothing and raises when any row violates.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions import (
    as_of_literal,
    course_level,
    encrypt,
    encryption_key_column,
    full_name,
    pad_letter,
    time_to_seconds,
)
from seatwise.operators import validation as V
from seatwise.operators.identity import consecutive_ids
from seatwise.sources import RAW_SCHEMAS, UNREADABLE, Tables, TextTables, run_folder, table_path

# Order of a full rebuild: every parent before its children.
LOAD_ORDER = (
    "department", "major", "semester", "grade", "schedule", "student", "instructor",
    "course", "course_schedule", "course_prerequisite", "enrollment", "waitlist",
)

# Columns of each loaded table.
OUTPUT_COLUMNS = {
    "department": ["department_id", "department_name"],
    "major": ["major_id", "department_id", "major_name"],
    "semester": ["semester_id", "semester_name", "start_date", "end_date"],
    "grade": ["grade_id", "grade_letter", "grade_point"],
    "schedule": ["schedule_id", "day_of_week", "start_time", "end_time"],
    "student": ["student_id", "major_id", "first_name", "last_name", "email", "password", "full_name"],
    "instructor": ["instructor_id", "department_id", "first_name", "last_name", "email", "password",
                   "full_name"],
    "course": ["course_id", "semester_id", "department_id", "instructor_id", "course_name", "credits",
               "capacity", "course_level"],
    "course_schedule": ["course_id", "schedule_id"],
    "course_prerequisite": ["course_id", "prerequisite_course_id"],
    "enrollment": ["enrollment_id", "student_id", "course_id", "grade_id", "enrollment_date"],
    "waitlist": ["waitlist_id", "student_id", "course_id", "request_date", "priority"],
}

WITH_PASSWORDS = ("student", "instructor")

# Date columns that take the run date when the input omits them.
DEFAULT_DATES = {"enrollment": "enrollment_date", "waitlist": "request_date"}


class LoadRejected(RuntimeError):
    """Raised in fail mode when a table has violations; nothing of it is written."""

    def __init__(self, table: str, violations: int, report: list[tuple[str, int, int]]):
        super().__init__(f"{table}: {violations} violation(s); nothing written")
        self.table = table
        self.violations = violations
        self.report = report


def fill_default_date(df: DataFrame, table: str, as_of: str | dt.datetime) -> DataFrame:
    """Add the table's date column as the date of ``as_of`` when it is absent.

    A present column is left alone, so an explicit null stays null.
    """
    column = DEFAULT_DATES.get(table)
    if column is None or column in df.columns:
        return df
    return df.withColumn(column, F.to_date(as_of_literal(as_of)))


@dataclass
class TableLoad:
    """A validated table: rows annotated with their problems."""

    table: str
    annotated: DataFrame  # input columns + _copies, _problems, _quarantined

    @property
    def loaded(self) -> DataFrame:
        return self.annotated.where(~F.col("_quarantined"))

    @property
    def violations(self) -> DataFrame:
        return self.annotated.select(
            F.lit(self.table).alias("table_name"),
            F.explode("_problems").alias("_p"),
        ).select("table_name", "_p.rule", "_p.row_key", "_p.value")

    @property
    def quarantined_rows(self) -> DataFrame:
        return self.annotated.where(F.col("_quarantined"))


def validate(table: str, raw: DataFrame, parents: dict[str, DataFrame]) -> TableLoad:
    """Annotate every distinct input row with the rules it breaks."""
    rules = V.RULES[table]
    data_cols = list(raw.columns)
    rows = raw.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_copies"))

    key_cols = list(rules.key)
    key_present = F.lit(True)
    for k in key_cols:
        key_present = key_present & F.col(k).isNotNull()
    if rules.is_link:
        # The pair is the whole row: a repeat is always an exact repeat.
        rows = rows.withColumn("_variants", F.lit(1)).withColumn("_holders", F.col("_copies"))
        key_rule = "composite_key"
    else:
        # Rows without a key break not_null and never need the key counts,
        # so they are spread by content instead of sharing one partition.
        spread = F.when(~key_present, F.xxhash64(*data_cols)).otherwise(F.lit(0))
        by_key = Window.partitionBy(*key_cols, spread)
        rows = rows.withColumn("_variants", F.count(F.lit(1)).over(by_key)).withColumn(
            "_holders", F.sum("_copies").over(by_key)
        )
        key_rule = "primary_key"

    for column, parent, parent_key in rules.references:
        keys = parents[parent].select(F.col(parent_key).alias(column)).withColumn(
            f"_has_{column}", F.lit(True)
        )
        rows = rows.join(keys, column, "left")

    checks: list[tuple[str, Column, Column, bool]] = [
        (rule, fails, value, True) for rule, fails, value in V.row_rules(table)
    ]
    for column, _, _ in rules.references:
        checks.append((f"foreign_key:{column}",
                       F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(),
                       F.col(column).cast("string"), True))
    checks.append((key_rule, key_present & (F.col("_variants") > 1),
                   F.col("_holders").cast("string"), True))
    # An exact repeat is reported, yet its single copy is loaded.
    checks.append((key_rule, key_present & (F.col("_variants") == 1) & (F.col("_copies") > 1),
                   F.col("_copies").cast("string"), False))

    key_text = V.row_key(rules)
    problems = F.filter(
        F.array(*[
            F.when(fails, F.struct(
                F.lit(rule).alias("rule"), key_text.alias("row_key"), value.alias("value"),
                F.lit(quarantines).alias("quarantines"),
            ))
            for rule, fails, value, quarantines in checks
        ]),
        lambda p: p.isNotNull(),
    )
    if UNREADABLE in data_cols:
        unreadable = F.transform(UNREADABLE, lambda u: F.struct(
            F.concat(F.lit("type:"), u["column"]).alias("rule"), key_text.alias("row_key"), u["value"].alias("value"),
            F.lit(True).alias("quarantines"),
        ))
        # Once per copy: two broken lines may be equal, yet each is a row that was lost.
        problems = F.concat(problems, F.flatten(F.array_repeat(unreadable, F.col("_copies").cast("int"))))
    annotated = rows.withColumn("_problems", problems).withColumn(
        "_quarantined", F.exists("_problems", lambda p: p["quarantines"])
    ).select(*data_cols, "_copies", "_problems", "_quarantined")
    return TableLoad(table, annotated)


def conform(table: str, df: DataFrame) -> DataFrame:
    """The values of raw rows as the table stores them, passwords still as plain text; other columns stay."""
    if table == "grade":
        return df.withColumn("grade_letter", pad_letter("grade_letter"))
    if table == "schedule":
        return df.withColumns({c: time_to_seconds(c) for c in ("start_time", "end_time")})
    if table in WITH_PASSWORDS:
        return df.withColumn("full_name", full_name("first_name", "last_name"))
    if table == "course":
        return df.withColumn("course_level", course_level("credits"))
    return df


def protect(table: str, df: DataFrame, key: Column | None) -> DataFrame:
    """Conformed rows as they are stored: only the table's columns, passwords encrypted."""
    if table in WITH_PASSWORDS:
        df = df.withColumn("password", F.lit(None).cast("binary") if key is None else encrypt("password", key))
    return df.select(*OUTPUT_COLUMNS[table])


def finish(table: str, loaded: DataFrame, key: Column | None) -> DataFrame:
    """Shape the kept rows into the stored table."""
    return protect(table, conform(table, loaded), key)


class Loader:
    """Loads tables from ``root`` into ``target``, each parent before use.

    With ``write=False`` loaded parents stay lazy DataFrames; with
    ``write=True`` every table is written and read back, so children read
    their parents from storage and each plan stays short.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str,
        *,
        key: bytes | None = None,
        as_of: str | dt.datetime | None = None,
        on_error: str = "quarantine",
        omit_dates: bool = False,
        tables: Tables | None = None,
    ):
        if on_error not in ("quarantine", "fail"):
            raise ValueError("on_error must be 'quarantine' or 'fail'")
        self.spark = spark
        self.t = tables or Tables(spark, root)
        self.target = target
        self.as_of = as_of
        self.on_error = on_error
        self.omit_dates = omit_dates
        self._key_frame = spark.createDataFrame([(key,)], "key binary") if key else None
        self._loaded: dict[str, DataFrame] = {}
        self.report: list[tuple[str, int, int]] = []
        self._lock = threading.Lock()

    def raw(self, table: str) -> DataFrame:
        if table == "course_prerequisite":
            return V.prerequisite_pairs(self.t.course)
        df = getattr(self.t, table)
        if self.omit_dates and table in DEFAULT_DATES:
            df = df.drop(DEFAULT_DATES[table])
        return fill_default_date(df, table, self.as_of)

    def parents_of(self, table: str) -> dict[str, DataFrame]:
        return {p: self.loaded(p) for _, p, _ in V.RULES[table].references}

    def loaded(self, table: str) -> DataFrame:
        """The loaded rows of ``table``, validating it (and its parents) if needed."""
        if table not in self._loaded:
            result = validate(table, self.raw(table), self.parents_of(table))
            self._loaded[table] = finish(table, result.loaded, self._key())
        return self._loaded[table]

    def _key(self) -> Column | None:
        """The caller's key, or None; parents that are only looked up need none."""
        return encryption_key_column(self._key_frame) if self._key_frame else None

    def load(self, table: str) -> DataFrame:
        """Validate, write the table and its quarantine, and return the written rows.

        The annotated rows are cached for the three passes over them (the
        quarantine, the table and the counts); children then read the
        written table, so each table's plan starts from storage. Tables with
        passwords can't be written without a key.
        """
        if table in WITH_PASSWORDS and self._key_frame is None:
            raise ValueError(f"{table} holds passwords: pass a 16-byte encryption key")
        result = validate(table, self.raw(table), self.parents_of(table))
        annotated = result.annotated.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            result = TableLoad(table, annotated)
            path = table_path(self.target, table)
            if self.on_error == "fail":
                bad = result.violations.count()
                if bad:
                    raise LoadRejected(table, bad, list(self.report))
            result.violations.write.parquet(f"{self.target}/quarantine/{table}")
            finish(table, result.loaded, self._key()).write.parquet(path)
            counts = annotated.agg(
                F.count(F.when(~F.col("_quarantined"), 1)).alias("written"),
                F.count(F.when(F.col("_quarantined"), 1)).alias("quarantined"),
            ).first()
        finally:
            annotated.unpersist()
        written = self.spark.read.parquet(path)
        # Queries by table name see the newest load, whatever folder it went to.
        written.createOrReplaceTempView(table)
        with self._lock:
            self._loaded[table] = written
            self.report.append((table, int(counts["written"]), int(counts["quarantined"])))
        return written

    def load_all(self) -> None:
        """Load every table, parents first."""
        if self.on_error == "fail":
            for table in LOAD_ORDER:
                self.load(table)
            return
        # Tables of one level have no reference between them, so their jobs
        # run side by side; each level starts once its parents are written.
        with ThreadPoolExecutor(max_workers=4) as pool:
            for level in load_levels():
                list(pool.map(self.load, level))


def _load_job(table: str):
    def job(
        spark: SparkSession,
        root: str,
        key: bytes | None = None,
        as_of: str | dt.datetime | None = None,
        on_error: str = "quarantine",
        omit_dates: bool = False,
    ) -> DataFrame:
        target = run_folder(spark, f"load_{table}")
        loader = Loader(spark, root, target, key=key, as_of=as_of, on_error=on_error,
                        omit_dates=omit_dates)
        return loader.load(table)

    job.__name__ = f"load_{table}"
    job.__doc__ = (
        f"Validated load of {table}: parents are validated on the fly, the table and its "
        "quarantine are written to a new folder."
    )
    return job


load_department = _load_job("department")
load_major = _load_job("major")
load_semester = _load_job("semester")
load_grade = _load_job("grade")
load_schedule = _load_job("schedule")
load_student = _load_job("student")
load_instructor = _load_job("instructor")
load_course = _load_job("course")
load_course_schedule = _load_job("course_schedule")
load_course_prerequisite = _load_job("course_prerequisite")
load_enrollment = _load_job("enrollment")
load_waitlist = _load_job("waitlist")


def insert_rows(
    spark: SparkSession,
    table: str,
    columns: list[str],
    rows: list[tuple],
    existing: DataFrame | None = None,
    as_of: str | dt.datetime | None = None,
) -> DataFrame:
    """Rows given with a column list, shaped as the raw table.

    Like an insert with a column list: an omitted key column gets
    consecutive ids in the order the rows are listed, continuing after the
    largest id of ``existing``; an omitted date column with a default gets
    the date of ``as_of``; any other omitted column is null. The result goes
    through the same validated load as any other input.
    """
    schema = RAW_SCHEMAS[table]
    given = T.StructType([schema[c] for c in columns] + [T.StructField("_ordinal", T.LongType())])
    df = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], given)
    key = V.RULES[table].key[0]
    if key not in columns and not V.RULES[table].is_link:
        start = 1 if existing is None else existing.select(
            (F.coalesce(F.max(key), F.lit(0)) + 1).alias("next")).scalar()
        df = consecutive_ids(df, ["_ordinal"], start, key)
    df = fill_default_date(df, table, as_of)
    return df.select(*[
        F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def rebuild_dataset(
    spark: SparkSession,
    root: str,
    key: bytes | None = None,
    as_of: str | dt.datetime | None = None,
    on_error: str = "quarantine",
    target: str | None = None,
) -> DataFrame:
    """Load all twelve tables parents first; one report row per table.

    The tables go to ``target``, a new folder (default: one under the shared storage), in the layout
    of a raw folder, so every report and registration job also runs on it. In SQL they replace those of an earlier load:
    each is a view under its table's name.
    In fail mode the first table with a violation stops the run; it and the
    tables after it are not written, and ``LoadRejected.report`` lists the
    tables written before it.
    """
    target = target or run_folder(spark, "rebuild_dataset")
    loader = Loader(spark, root, target, key=key, as_of=as_of, on_error=on_error)
    loader.load_all()
    rows = sorted(loader.report, key=lambda r: LOAD_ORDER.index(r[0]))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_quarantined bigint")


# Columns whose sum tells whether the numbers of a text load arrived.
_SUMMED = {"grade": ["grade_point"], "course": ["credits", "capacity"], "waitlist": ["priority"]}


def load_text_dataset(
    spark: SparkSession,
    root: str,
    key: bytes | None = None,
    as_of: str | dt.datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load all twelve tables from text files, in which every value is text, as ``rebuild_dataset`` does.

    ``root`` holds one ``<table>.json`` per table, see ``TextTables``. A value that does not read as its
    column's type is a violation ``type:<column>`` and quarantines its row. Returns per table the
    rows read and written and, as a check of the conversion, the span of its dates and the sum of its numbers.
    """
    loader = Loader(spark, root, target or run_folder(spark, "load_text_dataset"), key=key, as_of=as_of,
                    tables=TextTables(spark, root))
    loader.load_all()

    def summary(table: str) -> DataFrame:
        written = loader.loaded(table)
        dates = [f.name for f in written.schema if f.dataType == T.DateType()]
        none = F.lit(None)
        numbers = [F.sum(c).cast("decimal(20,2)") for c in _SUMMED.get(table, [])]
        return written.agg(
            F.lit(table).alias("table_name"),
            F.lit(loader.raw(table).count()).cast("bigint").alias("rows_read"),
            F.count("*").alias("rows_written"),
            F.array_min(F.array(*map(F.min, dates), none.cast("date"))).alias("first_date"),
            F.array_max(F.array(*map(F.max, dates), none.cast("date"))).alias("last_date"),
            (sum(numbers[1:], numbers[0]) if numbers else none).cast("decimal(20,2)").alias("number_total"),
        )

    return reduce(DataFrame.unionAll, map(summary, LOAD_ORDER))


def load_levels() -> list[list[str]]:
    """LOAD_ORDER cut into levels: a table's parents all sit in earlier levels."""
    level: dict[str, int] = {}
    for table in LOAD_ORDER:
        parents = [p for _, p, _ in V.RULES[table].references if p != table]
        level[table] = 1 + max((level[p] for p in parents), default=-1)
    return [[t for t in LOAD_ORDER if level[t] == n] for n in range(max(level.values()) + 1)]


# --- reference SQL (DuckDB dialect, tables as views under their names) ----
# One CTE per table in load order holds its kept rows; each child checks its
# references against its parents' CTEs. Student and instructor output carry
# random ciphertext, so only their kept keys are compared, through children.

_TIME_RE = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$"
_DAYS = "('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')"


def _kept_sql(table: str) -> str:
    rules = V.RULES[table]
    source = (
        "(SELECT DISTINCT course_id, unnest(prerequisite_ids) AS prerequisite_course_id FROM course)"
        if table == "course_prerequisite" else f"(SELECT DISTINCT * FROM {table})"
    )
    checks = [f"{c} IS NOT NULL" for c in rules.mandatory]
    checks += [f"coalesce(length({c}) <= {n}, true)" for c, n in rules.lengths.items()]
    checks += [f"({c} IS NULL OR regexp_matches({c}, '{_TIME_RE}'))" for c in rules.times]
    checks += [f"({c} IS NULL OR {c} IN (SELECT {k} FROM kept_{p}))" for c, p, k in rules.references]
    if table == "schedule":
        checks.append(f"(day_of_week IS NULL OR lower(rtrim(day_of_week)) IN {_DAYS})")
    if table == "course":
        checks.append("coalesce(capacity BETWEEN 5 AND 100, false)")
    if table == "grade":
        checks.append("coalesce(grade_point BETWEEN 0.00 AND 4.00, false)")
    if not rules.is_link:
        k = rules.key[0]
        checks.append(f"{k} NOT IN (SELECT {k} FROM {source} GROUP BY {k} HAVING count(*) > 1)")
    return f"kept_{table} AS (SELECT * FROM {source} WHERE {' AND '.join(checks)})"


def _seconds_sql(column: str) -> str:
    return (
        f"CAST(CAST(regexp_extract({column}, '{_TIME_RE}', 1) AS INTEGER) * 3600 + "
        f"CAST(regexp_extract({column}, '{_TIME_RE}', 2) AS INTEGER) * 60 + "
        f"coalesce(CAST(nullif(regexp_extract({column}, '{_TIME_RE}', 4), '') AS INTEGER), 0) AS INTEGER)"
    )


_KEPT = "WITH " + ",\n".join(_kept_sql(t) for t in LOAD_ORDER)

_OUTPUT_SQL = {
    "grade": "grade_id, CASE WHEN length(grade_letter) < 2 THEN rpad(grade_letter, 2, ' ') ELSE grade_letter END "
             "AS grade_letter, grade_point",
    "schedule": f"schedule_id, day_of_week, {_seconds_sql('start_time')} AS start_time, "
                f"{_seconds_sql('end_time')} AS end_time",
    "course": "course_id, semester_id, department_id, instructor_id, course_name, credits, capacity, "
              "CASE WHEN credits >= 4 THEN 'Advanced' WHEN credits = 3 THEN 'Intermediate' ELSE 'Basic' END "
              "AS course_level",
}


def _load_sql(table: str) -> str:
    columns = _OUTPUT_SQL.get(table, ", ".join(OUTPUT_COLUMNS[table]))
    return f"{_KEPT}\nSELECT {columns} FROM kept_{table}"


LOAD_DEPARTMENT_SQL = _load_sql("department")
LOAD_MAJOR_SQL = _load_sql("major")
LOAD_SEMESTER_SQL = _load_sql("semester")
LOAD_GRADE_SQL = _load_sql("grade")
LOAD_SCHEDULE_SQL = _load_sql("schedule")
LOAD_COURSE_SQL = _load_sql("course")
LOAD_COURSE_SCHEDULE_SQL = _load_sql("course_schedule")
LOAD_COURSE_PREREQUISITE_SQL = _load_sql("course_prerequisite")
LOAD_ENROLLMENT_SQL = _load_sql("enrollment")
LOAD_WAITLIST_SQL = _load_sql("waitlist")


def _distinct_source(table: str) -> str:
    if table == "course_prerequisite":
        return "(SELECT DISTINCT course_id, unnest(prerequisite_ids) AS p FROM course)"
    return f"(SELECT DISTINCT * FROM {table})"


REBUILD_DATASET_SQL = _KEPT + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM kept_{t}) AS rows_written, "
    f"(SELECT count(*) FROM {_distinct_source(t)}) - (SELECT count(*) FROM kept_{t}) AS rows_quarantined"
    for t in LOAD_ORDER
)
