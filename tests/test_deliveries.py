"""Later deliveries and broken text lines: nothing twice, nothing overwritten, nothing lost."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seatwise.plans.deliveries import delivery_violations, load_delivery
from seatwise.plans.loading import LOAD_ORDER, load_text_dataset, rebuild_dataset
from seatwise.sources import RAW_SCHEMAS, Changes, Tables, table_path
from tests.conftest import data_dir

KEY = bytes(range(16))  # a made-up key for the test
DAY = dt.date(2026, 8, 1)
# Made-up rows; the tables not named are empty.
FIRST = {
    "department": [(1, "Physics")], "major": [(10, 1, "Optics")], "semester": [(1, "Fall", DAY, DAY)],
    "grade": [(1, "A", Decimal("4.00"))], "schedule": [(1, "Monday", "9:00", "10:00")],
    "student": [(1, 10, "Ada", "Lee", "a@x.org", "pw-one"), (2, 10, "Bo", "Day", "b@x.org", "pw-two")],
    "instructor": [(7, 1, "Ed", "Fay", "e@x.org", "pw")], "course": [(100, 1, 1, 7, "Waves", 4, 30, None)],
    "course_schedule": [(100, 1)], "enrollment": [(1, 1, 100, None, DAY)], "waitlist": [(1, 2, 100, DAY, 1)],
}
SECOND = {
    **FIRST, "schedule": [(1, "Monday", "09:00:00", "10:00")],  # the same time, written otherwise
    "student": [(1, 10, "Ada", "Lee", "a@x.org", "pw-one"), (2, 10, "Bo", "Day", "b@x.org", "changed"), (3, 10, "Cy", "Im", "c@x.org", "pw")],
    "course": [(100, 1, 1, 7, "Waves", 4, 30, [101]), (101, 1, 1, 7, "Light", 3, 30, None), (102, 1, 1, 7, "Tiny", 3, 1, None)],
    "enrollment": [(1, 1, 100, None, DAY), (2, 3, 101, 1, DAY), (3, 3, 102, 1, DAY)], "waitlist": [(1, 2, 100, DAY, 5)],
}


def _write(spark, folder, tables):
    for name in FIRST:
        spark.createDataFrame(tables.get(name, []), RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def stored(spark, folder):
    changes = Changes(spark, folder)
    return {t: changes.apply(t, spark.read.parquet(table_path(folder, t))) for t in LOAD_ORDER}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_new_rows_join(spark, tmp_path):
    first, second, target = _write(spark, tmp_path / "a", FIRST), _write(spark, tmp_path / "b", SECOND), str(tmp_path / "loaded")
    rebuild_dataset(spark, first, key=KEY, target=target)
    assert delivery_violations(spark, target) is None
    report = {r[0]: tuple(r)[1:] for r in load_delivery(spark, second, target, KEY).collect()}
    assert report["schedule"] == (1, 0, 0) and report["grade"] == (1, 0, 0)
    assert report["student"] == (2, 1, 1)  # one new, one with another password
    assert report["course"] == (1, 1, 1)  # the last has too few seats
    assert report["course_prerequisite"] == (0, 1, 0)  # both courses are there by now
    assert report["enrollment"] == (1, 1, 1) and report["waitlist"] == (1, 0, 1)
    refused = {tuple(r) for r in delivery_violations(spark, target).collect()}
    assert {("student", "stored_key", "2", "password"), ("waitlist", "stored_key", "1", "priority"), ("course", "capacity", "102", "1"),
            ("enrollment", "foreign_key:course_id", "3", "102")} == refused
    assert rows(Tables(spark, target).waitlist) == [(1, 2, 100, DAY, 1)]
    again = {r[0]: tuple(r)[1:] for r in load_delivery(spark, second, target, KEY).collect()}
    assert all(added == 0 for _, added, _ in again.values())
    assert {t: r[2] for t, r in again.items()} == {t: r[2] for t, r in report.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_deliveries_end_up_as_one_load(spark, folder, tmp_path):
    part, parts, whole = tmp_path / "part", str(tmp_path / "parts"), str(tmp_path / "whole")
    t = Tables(spark, data_dir(folder))
    for name in FIRST:
        df = getattr(t, name)
        growing = name in ("student", "instructor", "course", "course_schedule", "enrollment", "waitlist")
        (df.where(F.col(df.columns[0]) % 2 != 0) if growing else df).write.parquet(f"{part}/{name}.parquet")
    rebuild_dataset(spark, str(part), key=KEY, target=parts)
    report = load_delivery(spark, data_dir(folder), parts, KEY).collect()
    rebuilt = {r.table_name: r for r in rebuild_dataset(spark, data_dir(folder), key=KEY, target=whole).collect()}
    for table, now in stored(spark, parts).items():
        assert rows(now.drop("password")) == rows(spark.read.parquet(table_path(whole, table)).drop("password"))
    for r in report:
        assert r.rows_before + r.rows_added == rebuilt[r.table_name].rows_written
        assert r.rows_rejected == rebuilt[r.table_name].rows_quarantined


def test_queries_by_name_see_the_newest_load(spark, tmp_path):
    for i, names in enumerate((["Physics", "Art"], ["Maths"])):
        source = _write(spark, tmp_path / f"s{i}", {**FIRST, "department": [(k + 1, n) for k, n in enumerate(names)]})
        rebuild_dataset(spark, source, key=KEY)
    assert rows(spark.sql("SELECT department_name FROM department")) == [("Maths",)]


def test_every_broken_line_is_kept_with_its_text(spark, tmp_path):
    source, target = tmp_path / "text", str(tmp_path / "loaded")
    source.mkdir()
    for name in FIRST:
        (source / f"{name}.json").write_text("")
    # Deliberately damaged lines, two of them equal.
    lines = ['{"department_id":"1","department_name":"Physics"}', '{"department_id":"2","depart', '{"department_id":"2","depart', "garbage"]
    (source / "department.json").write_text("\n".join(lines) + "\n")
    report = {r[0]: tuple(r) for r in load_text_dataset(spark, str(source), key=KEY, target=target).collect()}
    assert report["department"][1:3] == (4, 1)
    broken = spark.read.parquet(f"{target}/quarantine/department").where("rule = 'type:line'")
    assert sorted(r.value for r in broken.collect()) == sorted(lines[1:])
