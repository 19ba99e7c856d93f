"""Words of a text, as the operators on whole texts count them.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). ``bytes.split()`` splits at
exactly these six, and none of them occurs inside a multi-byte UTF-8
character, so texts are handled as their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
