"""Changes to the tables of a folder: rows that joined them and rows that left.

Parquet tables can't be changed in place, and a change often concerns several of them. So a change is a
folder of its own under ``changes`` in the store: added rows per table, and the keys of removed ones. Spark
writes each part; a last, empty write marks the change as done. Readers take only changes
that are done, so they see all of a change or nothing of it, also if its writer died half way.

The store may be the table folder itself or, for tables that must not be touched, another one. A store takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.workspace import paths_like


class Change:
    """One change in the making; nothing of it is seen before ``commit``."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.path = f"{store.rstrip('/')}/changes/{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame, part: str) -> DataFrame:
        rows.write.parquet(f"{self.path}/{part}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{part}")

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which join ``table``, and return them as written."""
        return self._write(rows, f"added/{table}")

    def remove(self, table: str, keys: DataFrame) -> None:
        """Rows of ``table`` with one of ``keys`` (one column, named like the table's key) leave it."""
        self._write(keys, f"removed/{table}")

    def note(self, kind: str, table: str, rows: DataFrame) -> None:
        """Keep ``rows`` about ``table`` with the change, such as what was refused; they are no part of the table."""
        self._write(rows, f"{kind}/{table}")

    def commit(self) -> None:
        self.spark.createDataFrame([], "done int").write.parquet(f"{self.path}/done")


class Changes:
    """The changes of a store that were done when this was created: one consistent state of all tables."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        top = f"{store.rstrip('/')}/changes/*"
        done = {p.removesuffix("/done/_SUCCESS") for p in paths_like(spark, f"{top}/done/_SUCCESS")}
        self._parts: dict[tuple[str, str], list[str]] = {}
        for path in paths_like(spark, f"{top}/*/*") if done else ():
            change, kind, table = path.rsplit("/", 2)
            if change in done and kind != "done":
                self._parts.setdefault((kind, table), []).append(path)

    def added(self, table: str, schema) -> DataFrame | None:
        """All rows that changes have added to ``table``, or None."""
        paths = self._parts.get(("added", table))
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def noted(self, kind: str, table: str) -> DataFrame | None:
        """What changes have noted about ``table``, or None."""
        paths = self._parts.get((kind, table))
        return self.spark.read.parquet(*paths) if paths else None

    def ever(self, table: str, base: DataFrame) -> DataFrame:
        """Every row that ``table`` has or had: ``base`` is what lies in its file."""
        added = self.added(table, base.schema)
        return base if added is None else base.unionByName(added)

    def apply(self, table: str, base: DataFrame) -> DataFrame:
        """``table`` as it is now."""
        rows = self.ever(table, base)
        paths = self._parts.get(("removed", table))
        if not paths:
            return rows
        gone = self.spark.read.parquet(*paths)
        return rows.join(gone, gone.columns, "left_anti").select(base.columns)
