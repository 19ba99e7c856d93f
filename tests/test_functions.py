"""Column expressions at their boundaries and with nulls."""

from decimal import Decimal

from pyspark.sql import functions as F

from seatwise.functions import (
    capacity_ok,
    course_level,
    decrypt,
    encrypt,
    encryption_key_column,
    format_hhmm,
    full_name,
    grade_point_ok,
    pad_letter,
    time_to_seconds,
    weekday_ok,
)


def _values(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_capacity_bounds(spark):
    assert _values(spark, [4, 5, 100, 101, None], "int", capacity_ok) == [False, True, True, False, False]


def test_grade_point_bounds(spark):
    values = [Decimal("-0.01"), Decimal("0.00"), Decimal("4.00"), Decimal("4.01"), None]
    assert _values(spark, values, "decimal(3,2)", grade_point_ok) == [False, True, True, False, False]


def test_course_level(spark):
    assert _values(spark, [5, 4, 3, 2, -1, None], "int", course_level) == [
        "Advanced", "Advanced", "Intermediate", "Basic", "Basic", "Basic"]


def test_full_name_keeps_spaces_and_nulls(spark):
    df = spark.createDataFrame([(" Ada", "Lee "), ("Bo", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == [" Ada Lee ", None]


def test_time_text(spark):
    texts = ["9:05", "13:30:45", "09:05:59", "12:75", "9.30", " 9:00", "24:00", None, "0:00"]
    seconds = _values(spark, texts, "string", time_to_seconds)
    assert seconds == [32700, 48645, 32759, None, None, None, None, None, 0]
    assert _values(spark, [0, 34259, None], "int", format_hhmm) == ["00:00", "09:30", None]


def test_weekday(spark):
    days = ["Sunday", "monday ", "Mon", " Monday", "Tuesday\t", "FRIDAY"]
    assert _values(spark, days, "string", weekday_ok) == [True, True, False, False, False, True]


def test_pad_letter(spark):
    assert _values(spark, ["A", "B+", "ABC"], "string", pad_letter) == ["A ", "B+", "ABC"]


def test_encryption_round_trip_and_fresh_iv(spark):
    key = encryption_key_column(spark.createDataFrame([(bytes(16),)], "key binary"))
    df = spark.createDataFrame([("same",), ("same",), ("ünïcode ✓",)], "p string")
    rows = df.select("p", encrypt("p", key).alias("c")).select(
        "p", "c", decrypt("c", key).alias("back")).collect()
    assert all(r.p == r.back for r in rows)
    assert rows[0].c != rows[1].c
    assert len(rows[0].c) == len(b"same") + 28


def test_key_stays_out_of_the_plan(spark):
    key = bytes(range(100, 116))
    key_col = encryption_key_column(spark.createDataFrame([(key,)], "key binary"))
    df = spark.createDataFrame([("pw",)], "p string").select(encrypt("p", key_col))
    plan = df._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower()
