"""Consecutive ids: no gaps or repeats, in order, whatever the partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.operators.identity import consecutive_ids


def test_ids_follow_the_order_across_partitions(spark):
    t0 = dt.datetime(2026, 3, 2)
    # Made-up rows: many ties in time, ids shuffled, an empty stretch of keys.
    rows = [(i * 7919 % 5003, t0 + dt.timedelta(seconds=(i * 13) % 40)) for i in range(1, 5003)]
    df = spark.createDataFrame(rows, "request_id long, request_ts timestamp_ntz").repartition(11)
    out = consecutive_ids(df, ["request_ts", "request_id"], start=101, id_col="seq", partitions=9)
    got = [r.seq for r in out.orderBy("request_ts", "request_id").collect()]
    assert got == list(range(101, 101 + len(rows)))


def test_start_may_be_a_column(spark):
    existing = spark.createDataFrame([(5,), (42,)], "id long")
    start = existing.select((F.max("id") + 1).alias("next")).scalar()
    df = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    got = {r.k: r.seq for r in consecutive_ids(df, ["k"], start, "seq", partitions=2).collect()}
    assert got == {1: 43, 2: 44, 3: 45}


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert consecutive_ids(df, ["k"], 1, "seq", partitions=3).count() == 0


def test_positions_within_groups_match_row_number(spark):
    from pyspark.sql import Window

    from seatwise.operators.identity import positions_within
    # Made-up rows: one group holds most rows, others are tiny, priorities repeat.
    rows = [(i, 1 if i % 10 else i % 7, (i * 31) % 50) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id long, grp long, prio int")
    got = positions_within(df, ["grp"], ["prio", "id"], "pos", partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("grp").orderBy("prio", "id")))
    assert sorted(map(tuple, got.select("id", "pos").collect())) == sorted(
        map(tuple, want.select("id", "pos").collect()))
