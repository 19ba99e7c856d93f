"""Declared schemas of the raw registration tables and their readers.

Every table is read with an explicit schema, so a file whose columns drift
fails loudly instead of being re-inferred, and Catalyst can prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.sources.changes import Changes

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw input layout, one entry per table, as a loader receives it.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "department": _schema(("department_id", _L), ("department_name", _S)),
    "major": _schema(("major_id", _L), ("department_id", _L), ("major_name", _S)),
    "semester": _schema(
        ("semester_id", _L), ("semester_name", _S), ("start_date", _D), ("end_date", _D)
    ),
    "grade": _schema(
        ("grade_id", _L), ("grade_letter", _S), ("grade_point", T.DecimalType(3, 2))
    ),
    "schedule": _schema(
        ("schedule_id", _L), ("day_of_week", _S), ("start_time", _S), ("end_time", _S)
    ),
    "student": _schema(
        ("student_id", _L), ("major_id", _L), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("password", _S),
    ),
    "instructor": _schema(
        ("instructor_id", _L), ("department_id", _L), ("first_name", _S),
        ("last_name", _S), ("email", _S), ("password", _S),
    ),
    "course": _schema(
        ("course_id", _L), ("semester_id", _L), ("department_id", _L),
        ("instructor_id", _L), ("course_name", _S), ("credits", _I), ("capacity", _I),
        ("prerequisite_ids", T.ArrayType(_L, True)),
    ),
    "enrollment": _schema(
        ("enrollment_id", _L), ("student_id", _L), ("course_id", _L), ("grade_id", _L),
        ("enrollment_date", _D),
    ),
    "waitlist": _schema(
        ("waitlist_id", _L), ("student_id", _L), ("course_id", _L),
        ("request_date", _D), ("priority", _I),
    ),
    "course_schedule": _schema(("course_id", _L), ("schedule_id", _L)),
    "registration_request": _schema(
        ("request_id", _L), ("student_id", _L), ("course_id", _L), ("request_ts", _TS),
        ("received_at", _TS), ("channel", _S),
    ),
    "request_attempt": _schema(
        ("attempt_id", _L), ("student_id", _L), ("course_id", _L), ("attempted_at", _TS),
        ("channel", _S),
    ),
}

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the file of one table of a raw or a loaded folder with its declared schema."""
    if name == "schedule":
        # Raw time slots hold text, loaded ones seconds since midnight.
        return spark.read.parquet(table_path(root, name)).select(*RAW_SCHEMAS[name].names)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one folder.

    ``t.course`` reads ``course.parquet`` with its declared schema and applies the changes that ``store`` (default:
    the folder itself) holds, as they were when the accessor was made. The
    ``students`` and ``requests`` properties give the de-duplicated forms
    the reports and jobs work on: a student row repeated exactly counts once,
    and rows sharing a request_id are one request.
    """

    def __init__(self, spark: SparkSession, root: str, store: str | None = None):
        self.spark = spark
        self.root = root
        self.changes = Changes(spark, store or root)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.changes.apply(name, read_table(self.spark, self.root, name))
        raise AttributeError(name)

    def next_id(self, name: str) -> Column:
        """The id after the largest that the table has or had, as a scalar subquery; 1 for an empty table."""
        rows = self.changes.ever(name, read_table(self.spark, self.root, name))
        return rows.select((F.coalesce(F.max(RAW_SCHEMAS[name].names[0]), F.lit(0)) + 1).alias("next")).scalar()

    @property
    def students(self) -> DataFrame:
        return unique_students(self.student)

    @property
    def requests(self) -> DataFrame:
        return unique_requests(self.registration_request)


# Column that lists the values of a text row that don't read as their column's type.
UNREADABLE = "_unreadable"
_BROKEN = "_broken_line"


class TextTables(Tables):
    """Tables kept as text files: ``<table>.json`` with one JSON object of strings per line.

    A line is a row, so large files are split among tasks. A missing name is null, which an empty string is
    not, and any character survives. Dates read ``2026-08-20``, lists ``[1, 2]``. Values come in their declared
    types; those that can't be converted are null and listed in ``UNREADABLE``. A line that is no JSON object is
    listed there whole, as the value of ``line``, and its columns are null.
    """

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        fields = RAW_SCHEMAS[name].fields
        schema = _schema(*((f.name, _S) for f in fields), (_BROKEN, _S))
        text = self.spark.read.schema(schema).option("columnNameOfCorruptRecord", _BROKEN).json(f"{self.root.rstrip('/')}/{name}.json")
        # What could be read of a broken line is left out: it may be cut off.
        text = text.select(_BROKEN, *(F.when(F.col(_BROKEN).isNull(), F.col(f.name)).alias(f.name) for f in fields))
        failed = [
            F.when(F.col(f.name).isNotNull() & _typed(f).isNull(), F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("value")))
            for f in fields
        ]
        failed.append(F.when(F.col(_BROKEN).isNotNull(), F.struct(F.lit("line").alias("column"), F.col(_BROKEN).alias("value"))))
        return text.select(*(_typed(f).alias(f.name) for f in fields), F.array_compact(F.array(*failed)).alias(UNREADABLE))


def _typed(field: T.StructField) -> Column:
    """A text column in the type of ``field``; null where it can't be converted without loss."""
    text, kind = F.col(field.name), field.dataType
    if isinstance(kind, T.ArrayType):
        return F.from_json(text, kind)
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast(kind))
    if isinstance(kind, T.DecimalType):
        return F.when(text.try_cast("decimal(38,18)") == text.try_cast(kind), text.try_cast(kind))
    return text.try_cast(kind)


def unique_students(student: DataFrame) -> DataFrame:
    """One row per student_id; repeated student rows are exact copies."""
    return student.dropDuplicates(["student_id"])


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; rows sharing a request_id are replays."""
    return requests.dropDuplicates(["request_id"])
