"""Rank within a group when only the first few ranks matter.

Seat allocation and waitlist promotion need, per course, the rank of a row
only up to a small bound (free seats plus free waitlist places). A plain
``row_number()`` over ``partitionBy(course)`` sends a whole course to one
task, and one course may hold a large share of all rows.

Instead rows are first ranked inside (group, salt) buckets. A row beyond the
bound in its bucket is beyond it in its group as well, so only rows within
the bound of their bucket remain candidates, at most ``buckets * bound`` per
group. The second window ranks candidates per group; every other row stays
spread over its salt bucket. Both steps are windows over one frame, so the
input is computed once.

Salting costs small groups a second shuffle that drops nothing: their few rows are all within the bound of some
bucket. A caller that knows the sizes of its groups gives each its own number of buckets, one for most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MIN_BUCKETS, MAX_BUCKETS = 32, 512


def default_buckets(df: DataFrame) -> int:
    """Salt buckets: the shuffle partition count, kept within [32, 512].

    More buckets spread a hot group over more tasks; the cap keeps the
    per-group candidate set (buckets x bound rows) small.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(MIN_BUCKETS, min(MAX_BUCKETS, partitions))


def bounded_rank(
    df: DataFrame,
    group: str,
    order: list[str | Column],
    bound: str,
    spread: str,
    *,
    rank_col: str = "_k",
    eligible: Column | None = None,
    buckets: int | Column | None = None,
    keep_beyond: bool = True,
) -> DataFrame:
    """Add ``rank_col``: the rank within ``group`` by ``order`` (a total order)
    for rows ranked at most ``bound``, null for every other row.

    Only rows where ``eligible`` holds (default: all) are ranked. ``spread``
    names a column hashed into salt buckets, one that varies inside a group;
    ``buckets`` defaults to ``default_buckets`` and may differ between groups.
    With ``keep_beyond=False``, eligible rows beyond the bound are left out, most of them before the second shuffle.
    """
    if buckets is None:
        buckets = default_buckets(df)
    ok = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread), buckets if isinstance(buckets, Column) else F.lit(buckets))).withColumn("_ok", ok)
    in_bucket = Window.partitionBy(group, "_salt", "_ok").orderBy(*order)
    bucketed = salted.withColumn("_r", F.row_number().over(in_bucket))
    candidate = F.col("_ok") & (F.col("_r") <= F.col(bound))
    if not keep_beyond:
        bucketed = bucketed.where(~F.col("_ok") | candidate)
    # Candidates of a group share one partition (-1); the rest keep their bucket.
    lane = F.when(candidate, F.lit(-1)).otherwise(F.col("_salt"))
    ranked = bucketed.withColumn("_cand", candidate).withColumn("_lane", lane).withColumn(
        "_k", F.row_number().over(Window.partitionBy(group, "_lane").orderBy(*order))
    )
    keep = F.col("_cand") & (F.col("_k") <= F.col(bound))
    if not keep_beyond:
        ranked = ranked.where(~F.col("_ok") | keep)
    return ranked.withColumn(rank_col, F.when(keep, F.col("_k"))).drop(
        "_salt", "_ok", "_r", "_cand", "_lane", *([] if rank_col == "_k" else ["_k"])
    )
