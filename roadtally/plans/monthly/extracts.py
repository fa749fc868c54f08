"""Self-contained monthly extracts of the four raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.reshape import summarize, union_all
from roadtally.operators.skew import salted_join
from roadtally.plans.monthly.stats import drop_null_commune, filter_months
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources import filesystem
from roadtally.sources.tables import TableFolder, Tables, stage_table, write_table
from roadtally.sources.workspace import run_concurrently, resolve_output_folder

# Partition column of the extracts. It is separate from ``mois`` to preserve the raw month value.
EXTRACT_MONTH = "extract_month"


def get_accidents_by_month(caract: DataFrame) -> DataFrame:
    """Return the raw accident rows counted in the monthly statistics, with the partition column added."""
    return filter_months(drop_null_commune(caract), label=EXTRACT_MONTH)


def get_monthly_accident_ids(caract: DataFrame) -> DataFrame:
    """Return the distinct (accident ID, extract month) pairs."""
    return (
        get_accidents_by_month(caract)
        .filter("num_acc IS NOT NULL")
        .select("num_acc", EXTRACT_MONTH)
        .distinct()
    )


def get_children_by_month(children: DataFrame, accident_ids: DataFrame) -> DataFrame:
    """Return each vehicle, person or location row once per month of its accident, dropping orphan rows."""
    return salted_join(children, accident_ids, ["num_acc"])


def write_extracts(tables: Tables, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite and return the extracts: one Parquet table per raw table, partitioned by month."""
    caract = tables["caract"]
    accident_ids = stage_table(get_monthly_accident_ids(caract))

    def write_extract(table: str) -> DataFrame:
        df = (
            get_accidents_by_month(caract)
            if table == "caract"
            else get_children_by_month(tables[table], accident_ids)
        )
        return write_table(df, filesystem.join(output_dir, table), [EXTRACT_MONTH])

    return dict(
        zip(
            RAW_COLUMNS,
            run_concurrently(caract.sparkSession, write_extract, RAW_COLUMNS),
        )
    )


def monthly_raw_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw tables partitioned by accident month, and return row and accident counts per month and table."""
    extracts = write_extracts(
        TableFolder(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    keys = union_all(
        df.select(
            F.col(EXTRACT_MONTH).alias("mois"),
            F.lit(table).alias("table_name"),
            "num_acc",
        )
        for table, df in extracts.items()
    )
    return summarize(
        keys,
        ["mois", "table_name"],
        n_rows="count(*)",
        n_accidents="count(DISTINCT num_acc)",
    )
