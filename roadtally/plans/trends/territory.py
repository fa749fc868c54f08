"""Accident totals and time series at commune, department and country level.

Accidents are pre-aggregated by commune and period. Subsequent windows range over months, years or the
communes of a department, so their size does not grow with the number of accidents.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.operators.reshape import (
    summarize,
    sum_aggregates,
    with_global_aggregates,
)
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder
from roadtally.sources.workspace import materialize

ROLLUP_MEASURES = ("n_vehicles", "n_persons", "n_killed", "n_hospitalised")
TOP_COMMUNE_RANKS = 3


def build_territory_rollup(accidents: DataFrame) -> DataFrame:
    """Aggregate commune, department and country totals by month, by year and overall.

    Periods are rolled up first, leaving one row per commune and period, so a row count gives the commune count.
    """
    commune_keys = ["com_insee", "departement"]
    sum_exprs = sum_aggregates("n_accidents", *ROLLUP_MEASURES)
    month = F.expr("left(string(acc_date), 7) AS month")
    monthly = summarize(
        accidents,
        [*commune_keys, month],
        n_accidents="count(*)",
        **sum_aggregates(*ROLLUP_MEASURES),
    )
    periods = monthly.selectExpr(
        "*", "explode(array(month, left(month, 4), 'all')) AS period"
    )
    areas = summarize(periods, [*commune_keys, "period"], **sum_exprs).selectExpr(
        "*",
        "stack(3, 'commune', com_insee, 'department', departement, 'country', 'all') AS (level, area)",
    )
    return summarize(
        areas, ["level", "area", "period"], **sum_exprs, n_communes="count(*)"
    )


def build_monthly_series(accidents: DataFrame) -> DataFrame:
    """Build a zero-filled monthly series per commune, with period-over-period changes and running totals.

    Every series spans the months from the first to the last accident in the whole dataset.
    """
    month = F.expr("trunc(acc_date, 'month') AS month_start")
    counts = summarize(accidents, ["com_insee", month], n="count(*)")
    communes = materialize(
        summarize(
            counts,
            ["com_insee"],
            months="map_from_entries(collect_list(struct(month_start, n)))",
        )
    )
    first_month = "min(array_min(map_keys(months)))"
    last_month = "max(array_max(map_keys(months)))"
    series = (
        with_global_aggregates(
            communes,
            first=first_month,
            span=f"int(months_between({last_month}, {first_month}))",
        )
        .selectExpr("*", "explode(sequence(0, span)) AS elapsed")
        .withColumn("month_start", F.add_months("first", "elapsed"))
        .selectExpr(
            "com_insee",
            "month_start",
            "coalesce(months[month_start], 0) AS n_accidents",
        )
    )
    count = F.col("n_accidents")
    commune_window = Window.partitionBy("com_insee").orderBy("month_start")
    ytd_window = Window.partitionBy("com_insee", F.year("month_start")).orderBy(
        "month_start"
    )
    has_12_months = F.row_number().over(commune_window) >= 12
    return series.withColumns(
        {
            "month_change": count - F.lag(count, 1).over(commune_window),
            "year_change": count - F.lag(count, 12).over(commune_window),
            "last_12_months": F.when(
                has_12_months, F.sum(count).over(commune_window.rowsBetween(-11, 0))
            ),
            "year_to_date": F.sum(count).over(ytd_window),
        }
    )


def get_top_communes(accidents: DataFrame, ranks: int = TOP_COMMUNE_RANKS) -> DataFrame:
    """Return the communes in the top ``ranks`` by accident count per department and year. Ties share a rank."""
    yearly = summarize(
        accidents,
        [F.expr("year(acc_date) AS year"), "com_insee", "departement"],
        n_accidents="count(*)",
    )
    department_window = Window.partitionBy("year", "departement")
    previous_year_window = (
        Window.partitionBy("com_insee").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        yearly.withColumn(
            "rank", F.rank().over(department_window.orderBy(F.desc("n_accidents")))
        )
        .withColumn(
            "share", F.col("n_accidents") / F.sum("n_accidents").over(department_window)
        )
        .withColumn("previous_rank", F.max("rank").over(previous_year_window))
        .filter(F.col("rank") <= ranks)
    )


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total accidents and casualties for communes, departments and the country, without pooling years."""
    tables = TableFolder(spark, data_dir)
    return build_territory_rollup(
        accidents_with(
            tables,
            ["departement", *ROLLUP_MEASURES],
            required=["com_insee", "acc_date"],
        )
    )


def commune_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free monthly series per commune, with month-over-month and year-over-year changes."""
    return build_monthly_series(
        accidents_with(TableFolder(spark, data_dir), required=["com_insee", "acc_date"])
    )


def department_leaders(
    spark: SparkSession, data_dir: str, ranks: int = TOP_COMMUNE_RANKS
) -> DataFrame:
    """List the top communes per department and year, with their share of accidents and previous-year rank."""
    tables = TableFolder(spark, data_dir)
    return get_top_communes(
        accidents_with(tables, ["departement"], required=["com_insee", "acc_date"]),
        ranks,
    )
