"""The registration request feed as a stream, and where its jobs keep their results.

Spark does the bookkeeping: a job's rows go to a Parquet table through the file sink, running counts live in the state store
and are read from there, and both continue from the checkpoint after a restart. A micro-batch
costs what it holds, not what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwise.session import JOB_SETTINGS
from seatwise.sources import RAW_SCHEMAS, feed_folder, make_folder, paths_like

REQUEST_FILES = "registration_request*.parquet"

# Files per micro-batch when the caller names no bound: a backlog is worked off in steps.
DEFAULT_FILES_PER_TRIGGER = 1000

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_SETTINGS = {
    # The state is kept on disk, whatever the session prefers.
    _STATE_STORE: JOB_SETTINGS[_STATE_STORE],
    # Counting the keys costs another look-up for every request; nothing reads that count.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def request_stream(
    spark: SparkSession,
    folder: str,
    *,
    pattern: str = REQUEST_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Request files under ``folder`` as a stream with the declared schema, each request once.

    ``pattern`` may match files or folders of files, as Spark writes a table. The ids seen so far are kept in the
    state store, on disk, so a replay is known however late it comes.
    """
    return (
        spark.readStream.schema(RAW_SCHEMAS["registration_request"])
        .option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
        .dropDuplicates(["request_id"])
    )


class FeedJob:
    """A streaming job's folder: named by what it reads and all its parameters, so that only the same job continues there."""

    def __init__(self, spark: SparkSession, name: str, *parameters: object):
        self.spark = spark
        self.path = feed_folder(spark, name, "\n".join(map(str, parameters)))

    def _run(self, writer, available_now: bool) -> None:
        # A query keeps the settings it started with.
        before = {name: self.spark.conf.get(name, None) for name in _STATE_SETTINGS}
        for name, value in _STATE_SETTINGS.items():
            self.spark.conf.set(name, value)
        try:
            writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
            query = (writer.trigger(availableNow=True) if available_now else writer).start()
            if available_now:
                query.awaitTermination()
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)

    def append(self, rows: DataFrame, available_now: bool) -> DataFrame:
        """Append a stream to the job's table and return the table as written so far."""
        self._run(rows.writeStream.format("parquet").option("path", f"{self.path}/table"), available_now)
        return self.table(rows.schema)

    def table(self, schema: StructType) -> DataFrame:
        if not paths_like(self.spark, f"{self.path}/table/_spark_metadata/*"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/table")

    def stream(self, schema: StructType) -> DataFrame:
        """The job's table as the source of another stream; it may still be empty."""
        make_folder(self.spark, f"{self.path}/table")
        return self.spark.readStream.schema(schema).parquet(f"{self.path}/table")

    def count(self, counts: DataFrame, available_now: bool) -> DataFrame:
        """Keep the running counts of a grouped stream and return them as of the last micro-batch."""
        self._run(counts.writeStream.format("noop").outputMode("update"), available_now)
        if not paths_like(self.spark, f"{self.path}/checkpoint/commits/*"):
            return self.spark.createDataFrame([], counts.schema)
        state = self.spark.read.format("statestore").load(f"{self.path}/checkpoint").select("key.*", "value.*")
        return state.toDF(*counts.columns)
