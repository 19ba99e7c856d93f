"""Consecutive surrogate ids without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window runs in a single task,
and ``monotonically_increasing_id()`` alone leaves gaps. Here rows are range
partitioned on the ordering key, numbered inside each partition, and each
partition is shifted by the number of rows in the partitions before it. The
per-partition counts are one row per partition, a bounded table, so only
that table is broadcast.

Range bounds come from sampling the input, and shuffle output arrives in no
fixed order, so two evaluations of the same range partitioning may cut the
rows differently. The numbered partitions are therefore checkpointed (to
the shared checkpoint folder) before they are counted and joined, so both
passes read the same partitions, also after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.sources.workspace import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _numbered_partitions(df: DataFrame, order_by: list, n: int) -> DataFrame:
    """Range partitions sorted by ``order_by``, each row tagged (_part, _pos), checkpointed."""
    return (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )


def consecutive_ids(
    df: DataFrame,
    order_by: list[str],
    start: int | Column = 1,
    id_col: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_by``.

    ``order_by`` must be unique per row (a total order); then the ids do not
    depend on the data size, the partitioning or on recomputation after a
    lost executor. ``start`` may be a Column, such as a scalar subquery for
    "largest existing id + 1".
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _numbered_partitions(df, order_by, n)
    # One row per non-empty partition: at most ``n`` rows.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (first + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def positions_within(
    df: DataFrame,
    group: list[str],
    order_by: list,
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position_col`` = 1, 2, ... within each ``group``, following ``order_by``.

    The same result as ``row_number()`` over ``partitionBy(group)``, but a
    group is never sent whole to one task: range partitioning on
    (group, order) splits a large group over several partitions, and each
    piece is shifted by the rows of its group in earlier partitions. The
    per-(partition, group) counts have at most partitions + groups rows.
    ``group + order_by`` must be unique per row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _numbered_partitions(df, [*group, *order_by], n)
    pieces = ranged.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "_part", *group, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranged.join(offsets, ["_part", *group])
        .withColumn(position_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
        .drop("_mid", "_part", "_pos", "_offset", "_first")
    )
