"""Helpers for reading tables as streams and running streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadtally.sources import filesystem
from roadtally.sources.tables import TableFolder
from roadtally.sources.workspace import is_local, resolve_output_folder

STATE_PARTITIONS_SETTING = "spark.roadtally.statePartitions"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State is never evicted, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, a job processes the available files and returns. With
    one, it runs until its query is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def get_state_partitions(spark: SparkSession) -> str:
    """Return the number of state partitions for a new stream. Spark fixes this for the lifetime of the stream.

    Defaults to the number of shuffle partitions, so it never depends on how many executors a cluster has at
    startup. Only a local session with neither setting falls back to its core count.
    """
    default = (
        str(spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    return (
        spark.conf.get(STATE_PARTITIONS_SETTING, None)
        or spark.conf.get(SHUFFLE_PARTITIONS, None)
        or default
    )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults for a query to copy at startup. Session settings take precedence."""
    previous_conf = {
        name: spark.conf.get(name, None)
        for name in (*STATE_SETTINGS, SHUFFLE_PARTITIONS)
    }
    spark.conf.set(SHUFFLE_PARTITIONS, get_state_partitions(spark))
    for name, default in STATE_SETTINGS.items():
        spark.conf.set(name, previous_conf[name] or default)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamRun:
    """A single run of a streaming job, with its input tables, output folder and trigger configuration."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, trigger: Pace
    ):
        self.spark = spark
        self.tables = TableFolder(spark, data_dir)
        self.folder = resolve_output_folder(spark, output_dir)
        self.pace = trigger

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the job's output folder."""
        return filesystem.join(self.folder, name)

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream. Overrides ``maxFileAge``, whose default skips files over a week old."""
        options = {"maxFileAge": "36500d"}
        if self.pace.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.pace.files_per_batch)
        return self.tables.stream(table, **options)

    def for_each_batch(
        self,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call ``batch_fn`` with each micro-batch and its batch id. The function must be idempotent."""
        self._run(df.writeStream.outputMode(mode).foreachBatch(batch_fn))

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append each row exactly once to a Parquet table, and return that table."""
        self._run(df.writeStream.format("parquet").option("path", self.path(name)))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def _run(self, writer: DataStreamWriter) -> None:
        trigger_options = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        with _state_settings(self.spark):
            query = (
                writer.option("checkpointLocation", self.path("progress"))
                .trigger(**trigger_options)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
