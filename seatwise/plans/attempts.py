"""Take in the clients' attempt log from text lines, damaged ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.sources import RAW_SCHEMAS


def read_attempt_log(spark: SparkSession, path: str) -> DataFrame:
    """The attempts in text files of one JSON object per line, and every line that can't be read.

    Lines with the same attempt_id are one attempt. A line that is no JSON object, holds a value of another type or has no
    attempt_id is damaged: it is a row of its own, with its exact text in ``damaged_line`` and nothing else.
    """
    attempt = RAW_SCHEMAS["request_attempt"]
    schema = T.StructType([*attempt.fields, T.StructField("_damaged", T.StringType())])
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.from_json("value", schema, {"columnNameOfCorruptRecord": "_damaged"}).alias("a"))
    readable = F.col("a._damaged").isNull() & F.col("a.attempt_id").isNotNull()
    good = lines.where(readable).select("a.*").select(*attempt.names).dropDuplicates(["attempt_id"])
    damaged = lines.where(~readable).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in attempt), F.col("value").alias("damaged_line"))
    return good.withColumn("damaged_line", F.lit(None).cast("string")).unionAll(damaged)
