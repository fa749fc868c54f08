"""Read and write the Parquet tables used as job inputs and outputs."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadtally.errors import InputError
from roadtally.schemas import TABLE_SCHEMAS
from roadtally.sources import filesystem
from roadtally.sources.workspace import resolve_output_path

Tables = Mapping[str, DataFrame]

# When these fact tables are available, analyses read them instead of deriving their columns from the raw tables.
ACCIDENT_FACTS = "stored_accidents"
PERSON_FACTS = "stored_persons"
FACTS_SETTING = "spark.roadtally.factsDir"


class TableFolder(Tables):
    """A mapping of input tables by name. Each is a Parquet file or directory called ``<name>.parquet``.

    Tables are read with fixed schemas, so columns missing from a file are null. The stored fact tables are
    available only if ``FACTS_SETTING`` is set in the session config.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return filesystem.join(self.data_dir, f"{name}.parquet")

    def _schema(self, name: str) -> StructType:
        schema = TABLE_SCHEMAS[name]
        if not filesystem.exists(self.spark, self.path(name)):
            raise InputError(f"The table {self.path(name)} does not exist.")
        return schema

    def __getitem__(self, name: str) -> DataFrame:
        if name in (ACCIDENT_FACTS, PERSON_FACTS) and (
            facts_dir := self.spark.conf.get(FACTS_SETTING, None)
        ):
            return self.spark.read.parquet(
                filesystem.escape_glob(filesystem.join(facts_dir, f"{name}.parquet"))
            )
        return self.spark.read.schema(self._schema(name)).parquet(
            filesystem.escape_glob(self.path(name))
        )

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a table as a streaming DataFrame. ``options`` are passed to Spark's file source."""
        # The file source treats a plain path as a directory. A glob pattern can also match a single file.
        pattern = filesystem.join(
            filesystem.escape_glob(self.data_dir), f"{{{name}}}.parquet"
        )
        return (
            self.spark.readStream.schema(self._schema(name))
            .options(**options)
            .parquet(pattern)
        )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and read the result back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(filesystem.escape_glob(path))
        .select(df.columns)
    )


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a staging table in the shared working directory.

    Unlike a checkpoint, the table gives the planner accurate size statistics, so it is broadcast only if small.
    """
    return write_table(df, resolve_output_path(df.sparkSession, "staged"))
