"""Column expressions shared by loads, checks and reports.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The seven English day names a time slot may carry.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Allowed ranges of the two range rules, inclusive at both ends.
CAPACITY_MIN, CAPACITY_MAX = 5, 100
GRADE_POINT_MIN, GRADE_POINT_MAX = "0.00", "4.00"

# H:mm, HH:mm, H:mm:ss or HH:mm:ss; hour 0-23, minutes and seconds 00-59.
# \z is the very end; $ would also match before a final line break.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name, untrimmed; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def course_level(credits: str | Column) -> Column:
    """'Advanced' from 4 credits, 'Intermediate' at 3, else (null too) 'Basic'."""
    c = _col(credits)
    return (
        F.when(c >= 4, F.lit("Advanced"))
        .when(c == 3, F.lit("Intermediate"))
        .otherwise(F.lit("Basic"))
    )


def capacity_ok(capacity: str | Column) -> Column:
    """True for a capacity from 5 to 100; false for anything else, null included."""
    return F.coalesce(_col(capacity).between(CAPACITY_MIN, CAPACITY_MAX), F.lit(False))


def grade_point_ok(point: str | Column) -> Column:
    """True for a grade point from 0.00 to 4.00; false otherwise, null included."""
    lo = F.lit(GRADE_POINT_MIN).cast("decimal(3,2)")
    hi = F.lit(GRADE_POINT_MAX).cast("decimal(3,2)")
    return F.coalesce(_col(point).between(lo, hi), F.lit(False))


def weekday_ok(day: str | Column) -> Column:
    """A day passes if, trailing spaces removed and case ignored, it is a day name.

    Leading white space, tabs and abbreviations fail. Null gives null.
    """
    return F.lower(F.rtrim(_col(day))).isin([d.lower() for d in WEEKDAYS])


def time_readable(text: str | Column) -> Column:
    """True when the text reads as a time of day (see TIME_PATTERN); null for null."""
    return _col(text).rlike(TIME_PATTERN)


def time_to_seconds(text: str | Column) -> Column:
    """Seconds since midnight of a time text; null when null or unreadable."""
    t = _col(text)
    h = F.regexp_extract(t, TIME_PATTERN, 1).cast("int")
    m = F.regexp_extract(t, TIME_PATTERN, 2).cast("int")
    s = F.regexp_extract(t, TIME_PATTERN, 4)
    secs = F.when(s == "", F.lit(0)).otherwise(s.cast("int"))
    return F.when(time_readable(t), h * 3600 + m * 60 + secs).cast("int")


def stored_seconds(table: DataFrame, column: str) -> Column:
    """Seconds since midnight of a time column that holds either time text or seconds."""
    return time_to_seconds(column) if table.schema[column].dataType == StringType() else F.col(column)


def format_hhmm(seconds: str | Column) -> Column:
    """24-hour 'HH:mm' of seconds since midnight, seconds cut off; null stays null."""
    s = _col(seconds)
    return F.when(
        s.isNotNull(),
        F.format_string("%02d:%02d", F.floor(s / 3600).cast("int"), F.floor((s % 3600) / 60).cast("int")),
    )


def pad_letter(letter: str | Column, width: int = 2) -> Column:
    """Right-pad with spaces to ``width`` characters; longer text is kept whole."""
    c = _col(letter)
    return F.when(F.length(c) < width, F.rpad(c, width, " ")).otherwise(c)


def as_of_literal(as_of: str | dt.datetime | None) -> Column:
    """A moment in time as a timestamp without time zone; the current time for None."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp_ntz")


def ended_before(end_date: str | Column, as_of: str | dt.datetime) -> Column:
    """True when the end date, taken at midnight, lies before ``as_of``.

    A term therefore closes just after midnight on its last day.
    """
    return _col(end_date).cast("timestamp_ntz") < as_of_literal(as_of)


def as_text(c: str | Column) -> Column:
    return _col(c).cast("string")


def pair_key(a: str | Column, b: str | Column) -> Column:
    """'a,b' in decimal; a null part prints as empty text."""
    return F.concat(F.coalesce(as_text(a), F.lit("")), F.lit(","), F.coalesce(as_text(b), F.lit("")))


def encryption_key_column(key_frame: DataFrame) -> Column:
    """The AES key as a scalar subquery over a one-row frame.

    The key bytes stay out of the query plan text and the logs: the plan only
    shows the subquery, never a literal.
    """
    return key_frame.select("key").scalar()


def encrypt(text: str | Column, key: Column) -> Column:
    """AES-GCM ciphertext of the UTF-8 bytes of ``text``; null stays null.

    GCM draws a fresh IV per value, so equal plain texts give different
    ciphertexts. The output is 28 bytes longer than the input.
    """
    return F.aes_encrypt(F.encode(_col(text), "UTF-8"), key, F.lit("GCM"))


def decrypt(cipher: str | Column, key: Column) -> Column:
    """Plain text of an ``encrypt`` ciphertext."""
    return F.decode(F.aes_decrypt(_col(cipher), key, F.lit("GCM")), "UTF-8")


def time_seconds_sql(column: str) -> str:
    """DuckDB text of ``time_to_seconds`` for reference statements."""
    return (
        f"CASE WHEN regexp_matches({column}, '{TIME_PATTERN}') THEN "
        f"CAST(regexp_extract({column}, '{TIME_PATTERN}', 1) AS INTEGER) * 3600 + "
        f"CAST(regexp_extract({column}, '{TIME_PATTERN}', 2) AS INTEGER) * 60 + "
        f"coalesce(CAST(nullif(regexp_extract({column}, '{TIME_PATTERN}', 4), '') AS INTEGER), 0) END"
    )
