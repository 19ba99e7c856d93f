"""Later deliveries into a loaded folder: only what is new joins, what contradicts is refused."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import decrypt
from seatwise.operators.validation import RULES, row_key
from seatwise.plans.loading import LOAD_ORDER, OUTPUT_COLUMNS, Loader, conform, load_levels, protect, validate
from seatwise.sources import Change, Changes, table_path


def compared(table: str, delivered: DataFrame, stored: DataFrame, key: Column) -> DataFrame:
    """Conformed rows with ``_stored`` (their key is in the table) and ``_differing`` (the columns that say otherwise there).

    Passwords are compared as plain text, since equal ones have different ciphertexts.
    """
    keys = RULES[table].key
    values = [c for c in OUTPUT_COLUMNS[table] if c not in keys]
    there = stored.select(*keys, F.lit(True).alias("_stored"), *(
        (decrypt(c, key) if c == "password" else F.col(c)).alias(f"_stored_{c}") for c in values))
    differing = F.array_compact(F.array(
        F.lit(None).cast("string"), *(F.when(~F.col(c).eqNullSafe(F.col(f"_stored_{c}")), F.lit(c)) for c in values)))
    return delivered.join(there, list(keys), "left").withColumns({
        "_stored": F.coalesce("_stored", F.lit(False)), "_differing": F.when(F.col("_stored"), differing),
    }).drop(*(f"_stored_{c}" for c in values))


def load_delivery(
    spark: SparkSession, root: str, target: str, key: bytes, as_of: str | dt.datetime | None = None
) -> DataFrame:
    """Add the delivery in folder ``root`` to the tables that were loaded to ``target`` with the same ``key``.

    The rules of a first load hold; a reference may name a stored or a newly delivered row. A row that is stored
    already changes nothing. One whose key is stored with other values is refused as ``stored_key``, with the differing
    columns as value, and the stored row stays. All tables change in one change, so the same delivery again adds nothing.
    Violations are kept with the change. Returns per table the rows stored before, added and rejected.
    """
    loader = Loader(spark, root, target, key=key, as_of=as_of)
    secret = loader._key()
    changes, change = Changes(spark, target), Change(spark, target)
    current: dict[str, DataFrame] = {}

    def add(table: str) -> tuple[str, int, int, int]:
        stored = changes.apply(table, spark.read.parquet(table_path(target, table)))
        parents = {parent: current[parent] for _, parent, _ in RULES[table].references}
        checked = conform(table, validate(table, loader.raw(table), parents).annotated)
        rows = compared(table, checked, stored, secret).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            known = F.col("_stored") & (F.size("_differing") == 0)
            new = ~F.col("_stored") & ~F.col("_quarantined")
            added = change.add(table, protect(table, rows.where(new), secret))
            clash = F.when(F.col("_stored") & ~known, F.array(F.struct(
                F.lit("stored_key").alias("rule"), row_key(RULES[table]).alias("row_key"),
                F.array_join("_differing", ",").alias("value"), F.lit(True).alias("quarantines"))))
            found = rows.where(~known).select(F.explode(F.concat("_problems", F.coalesce(clash, F.array().cast(rows.schema["_problems"].dataType)))).alias("p"))
            change.note("quarantine", table, found.select(F.lit(table).alias("table_name"), "p.rule", "p.row_key", "p.value"))
            counts = rows.agg(F.count_if(new).alias("added"), F.count_if(~new & ~known).alias("rejected")).first()
        finally:
            rows.unpersist()
        current[table] = stored.unionByName(added)
        return table, stored.count(), counts.added, counts.rejected

    report = []
    with ThreadPoolExecutor(max_workers=4) as pool:
        for level in load_levels():
            report += pool.map(add, level)
    change.commit()
    report.sort(key=lambda row: LOAD_ORDER.index(row[0]))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_added bigint, rows_rejected bigint")


def delivery_violations(spark: SparkSession, target: str) -> DataFrame | None:
    """What deliveries into ``target`` were refused for: table_name, rule, row_key and value; None before the first one."""
    changes = Changes(spark, target)
    found = [changes.noted("quarantine", table) for table in LOAD_ORDER]
    found = [df for df in found if df is not None]
    return reduce(DataFrame.unionByName, found) if found else None
