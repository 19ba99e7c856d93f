"""Profile of the raw tables before a load: missing values, distinct values and ranges of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.sources import RAW_SCHEMAS, Tables

_RANGED = (T.NumericType, T.DateType, T.TimestampNTZType)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column, from one pass over the table; ``distinct_counts`` has the number of different values.

    Ranges are given for numbers, dates and timestamps (fractions of a second cut off), lengths for text. No
    text is shown, so passwords stay hidden.
    """
    none = F.lit(None)

    def column(field: T.StructField):
        c, ranged, text = F.col(field.name), isinstance(field.dataType, _RANGED), isinstance(field.dataType, T.StringType)
        shown = (lambda v: F.date_format(v, "yyyy-MM-dd HH:mm:ss")) if isinstance(field.dataType, T.TimestampNTZType) else (lambda v: v.cast("string"))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(c.isNull()).alias("null_count"),
            *((shown(f(c)) if ranged else none.cast("string")).alias(n) for f, n in ((F.min, "min_value"), (F.max, "max_value"))),
            *((f(F.length(c)) if text else none.cast("int")).alias(n) for f, n in ((F.min, "min_length"), (F.max, "max_length"))),
        )

    return df.agg(F.array(*map(column, df.schema)).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def distinct_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """How many different values each column of each table has; one without any has no row.

    Columns of one type are stacked, so a task that tells values apart keeps just the value and its column.
    """
    stacks: dict[str, list[DataFrame]] = {}
    for name, df in tables.items():
        for kind in dict.fromkeys(kind for _, kind in df.dtypes):
            columns = [column for column, own in df.dtypes if own == kind]
            stacks.setdefault(kind, []).append(
                df.unpivot([], columns, "column_name", "value").select(F.lit(name).alias("table_name"), "column_name", "value"))
    column = ["table_name", "column_name"]
    return reduce(DataFrame.unionAll, (
        reduce(DataFrame.unionAll, stack).where("value is not null").distinct().groupBy(column).agg(F.count("*").alias("distinct_count"))
        for stack in stacks.values()))


def profile_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """The profile of all thirteen tables of the folder."""
    t = Tables(spark, root)
    tables = {name: getattr(t, name) for name in RAW_SCHEMAS}
    profiles = reduce(DataFrame.unionAll, (profile_table(name, df) for name, df in tables.items()))
    return profiles.join(distinct_counts(tables), ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "row_count", "null_count", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        "min_value", "max_value", "min_length", "max_length")


def _column_sql(table: str, field: T.StructField) -> str:
    c = field.name
    text, ranged = isinstance(field.dataType, T.StringType), isinstance(field.dataType, _RANGED)
    shown = (lambda f: f"strftime({f}({c}), '%Y-%m-%d %H:%M:%S')") if isinstance(field.dataType, T.TimestampNTZType) else (lambda f: f"CAST({f}({c}) AS VARCHAR)")
    values = [shown(f) if ranged else "CAST(NULL AS VARCHAR)" for f in ("min", "max")]
    lengths = [f"CAST({f}(length({c})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)" for f in ("min", "max")]
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
            f"count(DISTINCT {c}) AS distinct_count, {values[0]} AS min_value, {values[1]} AS max_value, "
            f"{lengths[0]} AS min_length, {lengths[1]} AS max_length FROM {table}")


# Reference SQL (DuckDB): one statement per column.
PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(_column_sql(t, f) for t, schema in RAW_SCHEMAS.items() for f in schema)
