"""Append the four raw tables to a catalog or a database.

Loads are not idempotent: loading the same rows twice creates duplicates. Tables are appended sequentially,
and those completed before an interruption or error are not rolled back.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.operators.copies import deduplicate_rows
from roadtally.operators.reshape import summarize, union_all
from roadtally.operators.sizing import estimate_rows
from roadtally.operators.skew import find_heavy_keys
from roadtally.plans.quality.profile import value_counts
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources import filesystem
from roadtally.sources.raw_files import (
    scan_staging_csv,
    scan_too_long_records,
    to_staging,
)
from roadtally.sources.tables import TableFolder
from roadtally.sources.targets import CatalogTarget, DatabaseTarget, Target
from roadtally.sources.workspace import is_local

log = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.roadtally.jdbc.url"


def _append_tables(
    read_source: Callable[[str], DataFrame],
    target: Target,
    tables: Collection[str] = RAW_COLUMNS,
) -> None:
    for table in RAW_COLUMNS:
        if table in tables:
            target.append_table(read_source(table), table)
            log.info("Table %s loaded", table)


def load_raw_files(
    spark: SparkSession,
    input_dir: str,
    target: Target,
    tables: Collection[str] = RAW_COLUMNS,
    multiline: bool = False,
    quarantine_dir: str | None = None,
) -> None:
    """Append the vehicle, person, location and accident files in ``input_dir``, creating the tables if needed.

    ``multiline`` allows line breaks in quoted values but limits parallelism to one task per file. A record with
    more fields than its header fails the load, and nothing is appended to its table. If ``quarantine_dir`` is set,
    the full record is instead appended to a Parquet table of the same name in that directory.

    Each completed table is logged. To resume an interrupted load, pass the remaining ones as ``tables``.
    """
    if unknown_tables := sorted(set(tables) - RAW_COLUMNS.keys()):
        raise InputError(f"There is no raw table {', '.join(unknown_tables)}.")

    def read_with_quarantine(table: str) -> DataFrame:
        if quarantine_dir is not None:
            rejected_records = scan_too_long_records(spark, input_dir, table, multiline)
            rejected_records.write.parquet(
                filesystem.join(quarantine_dir, f"{table}.parquet"), mode="append"
            )
        return scan_staging_csv(
            spark, input_dir, table, multiline, skip_too_long=quarantine_dir is not None
        )

    try:
        _append_tables(read_with_quarantine, target, tables)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InputError(error.getMessageParameters()["errorMessage"]) from error


def compact_tables(target: CatalogTarget) -> DataFrame:
    """Rewrite each stored table without exact duplicates, such as those left by running a load twice.

    Returns the ``profile_stored_tables`` output with row counts before and after. Rows that share a key but
    differ in other columns are all kept.
    """
    counts_before = []
    for table in RAW_COLUMNS:
        target.create_raw_table(table)
        df = target.read_table(table)
        heavy_keys = find_heavy_keys(df, df.columns, count_rows=True)
        counts_before += [F.lit(table), F.lit(heavy_keys.n_rows).cast("long")]
        target.replace_table(deduplicate_rows(df, heavy_keys.n_rows, heavy_keys), table)
        log.info("Table %s compacted", table)
    profile = profile_stored_tables(target).withColumnRenamed("n_rows", "n_after")
    return profile.select(
        "table_name",
        F.create_map(counts_before)[F.col("table_name")].alias("n_before"),
        *profile.columns[1:],
    )


def profile_stored_columns(target: Target) -> DataFrame:
    """Count rows, nulls, distinct values and characters per stored column, to reconcile a load with its source."""
    tables = {table: target.read_table(table) for table in RAW_COLUMNS}
    return summarize(
        value_counts(
            tables, {table: estimate_rows(df) for table, df in tables.items()}
        ),
        ["table_name", "column_name"],
        n_rows="sum(n)",
        n_null="sum(if(value IS NULL, n, 0))",
        n_distinct="count(value)",
        n_chars="sum(n * coalesce(length(value), 0))",
    )


def profile_stored_tables(target: Target) -> DataFrame:
    """Count rows, distinct accidents, null fields and characters per stored table."""

    def profile_table(table: str) -> DataFrame:
        columns_sql = ", ".join(f"`{name}`" for name in RAW_COLUMNS[table])
        null_count_sql = " + ".join(
            f"int(`{name}` IS NULL)" for name in RAW_COLUMNS[table]
        )
        return summarize(
            target.read_table(table),
            [],
            n_rows="count(*)",
            n_accidents="count(DISTINCT num_acc)",
            n_null_fields=f"coalesce(sum({null_count_sql}), 0)",
            n_chars=f"coalesce(sum(length(concat_ws('', {columns_sql}))), 0)",
        ).select(F.lit(table).alias("table_name"), "*")

    return union_all(map(profile_table, RAW_COLUMNS))


def _create_embedded_database(spark: SparkSession) -> DatabaseTarget:
    """Create an in-memory database for local runs. It is discarded on exit, so partial loads never persist."""
    if not is_local(spark):
        raise InputError(
            f"Name a database that all executors can reach, as an argument or in {DATABASE_URL_SETTING}."
        )
    return DatabaseTarget(
        spark,
        f"jdbc:derby:memory:roadtally{uuid.uuid4().hex};create=true",
        atomic=False,
    )


def load_database_tables(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the four raw tables to a relational database and return a profile of the stored tables.

    ``url`` is a JDBC URL, and ``properties`` holds the credentials as ``user`` and ``password``.
    """
    tables = TableFolder(spark, data_dir)
    url = url or spark.conf.get(DATABASE_URL_SETTING, None)
    target = (
        DatabaseTarget(spark, url, properties or {})
        if url
        else _create_embedded_database(spark)
    )
    _append_tables(lambda table: to_staging(tables[table], table), target)
    return profile_stored_tables(target)
