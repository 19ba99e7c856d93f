"""Streaming jobs: same results as the batch forms, across micro-batches and restarts."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from seatwise.streaming.hourly import HOURLY_COURSE_REQUESTS_STREAM_SQL, hourly_course_requests_stream
from seatwise.streaming.intake import REQUEST_INTAKE_SQL, request_intake
from seatwise.streaming.registration import REGISTER_STREAM_SQL, CourseRegistration, register_stream
from seatwise.streaming.seats import SEAT_AVAILABILITY_STREAM_SQL, seat_availability_stream
from tests.support import assert_same_rows


def _feed_parts(root: str, parts: int = 3) -> list[pa.Table]:
    """The request table cut into ``parts`` files by arrival; replays go to the last file."""
    table = pq.read_table(os.path.join(root, "registration_request.parquet"))
    df = table.to_pandas()
    first = df.drop_duplicates("request_id").sort_values(["received_at", "request_id"])
    replays = df[df.duplicated("request_id", keep="first")]
    chunks = [first.iloc[i * len(first) // parts:(i + 1) * len(first) // parts] for i in range(parts)]
    chunks[-1] = pd.concat([chunks[-1], replays])
    return [pa.Table.from_pandas(c, schema=table.schema, preserve_index=False) for c in chunks]


def _drop(folder: str, index: int, part: pa.Table) -> None:
    pq.write_table(part, os.path.join(folder, f"registration_request-{index:04d}.parquet"))


def test_register_stream_survives_a_restart(spark, small_dir, tmp_path):
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    parts = _feed_parts(small_dir)
    for i, part in enumerate(parts[:2]):
        _drop(feed, i, part)
    register_stream(spark, small_dir, feed=feed, max_files_per_trigger=1)
    _drop(feed, 2, parts[2])
    out = register_stream(spark, small_dir, feed=feed, max_files_per_trigger=1)
    assert_same_rows(out, REGISTER_STREAM_SQL, small_dir)


def test_seat_availability_follows_the_stream(spark, small_dir, tmp_path):
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    for i, part in enumerate(_feed_parts(small_dir)):
        _drop(feed, i, part)
    out = seat_availability_stream(spark, small_dir, feed=feed, max_files_per_trigger=1)
    assert_same_rows(out, SEAT_AVAILABILITY_STREAM_SQL, small_dir)


def test_intake_keeps_each_request_once(spark, small_dir, tmp_path):
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    parts = _feed_parts(small_dir)
    _drop(feed, 0, parts[0])
    request_intake(spark, small_dir, feed=feed, max_files_per_trigger=1)
    for i, part in enumerate(parts[1:], start=1):
        _drop(feed, i, part)
    # The first file again, under a new name: every row in it is a replay.
    _drop(feed, 9, parts[0])
    out = request_intake(spark, small_dir, feed=feed, max_files_per_trigger=1)
    assert_same_rows(out, REQUEST_INTAKE_SQL, small_dir)


def test_hourly_counts_drop_late_requests(spark, tmp_path):
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    t0 = dt.datetime(2026, 3, 2, 9, 15)
    # Made-up requests: on time, a replay, 47 and 49 hours late, and one for no course.
    rows = [
        (1, 10, 5, t0, t0 + dt.timedelta(seconds=3)),
        (1, 10, 5, t0, t0 + dt.timedelta(seconds=3)),
        (2, 11, 5, t0 + dt.timedelta(minutes=50), t0 + dt.timedelta(minutes=51)),
        (3, 12, 5, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=48)),
        (4, 13, 6, t0, t0 + dt.timedelta(hours=49)),
        (5, 14, None, t0, t0),
    ]
    schema = pa.schema([("request_id", pa.int64()), ("student_id", pa.int64()), ("course_id", pa.int64()),
                        ("request_ts", pa.timestamp("us")), ("received_at", pa.timestamp("us")),
                        ("channel", pa.string())])

    def table(rs):
        return pa.Table.from_pylist(
            [dict(zip(schema.names, (*r, "web"))) for r in rs], schema=schema)

    _drop(feed, 0, table(rows[:3]))
    _drop(feed, 1, table(rows[3:]))
    got = {(r.course_id, r.window_start): r.requests
           for r in hourly_course_requests_stream(spark, feed, max_files_per_trigger=1).collect()}
    assert got == {(5, dt.datetime(2026, 3, 2, 9)): 1, (5, dt.datetime(2026, 3, 2, 10)): 2}


def test_files_split_by_id_lose_nothing(spark, small_dir, tmp_path):
    """Files far out of arrival order, one of them a folder, each in a micro-batch of its own."""
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    table = pq.read_table(os.path.join(small_dir, "registration_request.parquet"))
    ids = table["request_id"].to_numpy()
    for i in range(3):
        _drop(feed, i, table.filter(pa.array(ids % 4 == 3 - i)))
    os.makedirs(f"{feed}/registration_request-last.parquet")
    pq.write_table(table.filter(pa.array(ids % 4 == 0)), f"{feed}/registration_request-last.parquet/part-0.parquet")
    assert_same_rows(request_intake(spark, small_dir, feed=feed, max_files_per_trigger=1), REQUEST_INTAKE_SQL, small_dir)
    hourly = hourly_course_requests_stream(spark, small_dir, feed=feed, max_files_per_trigger=1)
    assert_same_rows(hourly, HOURLY_COURSE_REQUESTS_STREAM_SQL, small_dir)


def test_continuous_mode_can_be_read_before_anything_arrives(spark, small_dir, tmp_path):
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    try:
        assert register_stream(spark, small_dir, feed=feed, available_now=False).count() == 0
    finally:
        for query in spark.streams.active:
            query.stop()


def test_other_parameters_and_tables_start_anew(spark, small_dir, tmp_path):
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    _drop(feed, 0, _feed_parts(small_dir)[0])
    waiting = register_stream(spark, small_dir, feed=feed).where("outcome = 'waitlisted'").count()
    assert waiting > 0
    assert register_stream(spark, small_dir, feed=feed, limit=0).where("outcome = 'waitlisted'").count() == 0


def test_windows_come_once_they_are_final(spark, tmp_path):
    """A live feed gives a window when requests received 48 hours after its end have arrived."""
    import time

    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    t0 = dt.datetime(2026, 3, 2, 9, 15)
    schema = pa.schema([("request_id", pa.int64()), ("student_id", pa.int64()), ("course_id", pa.int64()),
                        ("request_ts", pa.timestamp("us")), ("received_at", pa.timestamp("us")), ("channel", pa.string())])
    # Made-up requests: the last one arrives days later.
    late = t0 + dt.timedelta(days=3)
    for i, row in enumerate([(1, 10, 5, t0, t0, "web"), (2, 11, 5, t0, t0, "web"), (3, 12, 5, late, late, "web")]):
        _drop(feed, i, pa.Table.from_pylist([dict(zip(schema.names, row, strict=True))], schema=schema))

    def final():
        try:
            return {(r.course_id, r.window_start): r.requests for r in hourly_course_requests_stream(spark, feed, available_now=False).collect()}
        finally:
            time.sleep(4)
            for query in spark.streams.active:
                query.stop()

    for _ in range(15):
        got = final()
        if got:
            break
    assert got == {(5, dt.datetime(2026, 3, 2, 9)): 2}


def test_courses_of_a_group_share_one_state():
    """Many courses cost one read and one write of the state store, not one each."""
    class Store:
        value, reads, writes = None, 0, 0

        def getValueState(self, name, schema):
            return self

        def get(self):
            self.reads += 1
            return self.value

        def update(self, value):
            self.value, self.writes = value, self.writes + 1

    store = Store()
    job = CourseRegistration(limit=1)
    job.init(store)
    store.value = ([(c, 1, 0, 0, [], []) for c in range(100)],)
    t0 = pd.Timestamp("2026-03-02 09:15")
    # Made-up requests: three students ask for every course, the last of them first.
    asked = pd.DataFrame([(c * 3 + s, s, c, t0, t0 - pd.Timedelta(seconds=s)) for c in range(100) for s in range(3)],
                         columns=["request_id", "student", "course", "request_ts", "received_at"])
    out = pd.concat(job.handleInputRows((0,), iter([asked.assign(has_student=True, has_course=True, known_student=True)]), None))
    assert (store.reads, store.writes) == (1, 1)
    by_student = out.groupby("student")["outcome"].agg(["nunique", "first"])
    assert by_student["nunique"].tolist() == [1, 1, 1]
    assert by_student["first"].tolist() == ["rejected_full", "waitlisted", "enrolled"]
