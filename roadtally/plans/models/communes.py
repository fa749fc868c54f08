"""Commune-level models: accident count forecasts, profile clustering and serious accident share estimates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.ordering import OrderedGroups
from roadtally.operators.reshape import summarize, with_global_aggregates
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder
from roadtally.sources.workspace import materialize, materialize_with_metric

FORECAST_YEAR = 2023

# Exponential decay factor: the weight of each historical year relative to the following year.
YEARLY_DECAY = 0.8

# Pseudocount added to every month, so a short history yields flat seasonality.
SEASON_PRIOR = 100

# The four features of a commune profile. Each is the share of accidents matching its predicate.
PROFILE_FEATURES = {
    "night_share": "lum IN (3, 4, 5)",
    "built_up_share": "agg = 2",
    "junction_share": "inter BETWEEN 2 AND 9",
    "serious_share": "serious",
}
PROFILE_MIN_ACCIDENTS = 3
COMMUNE_TYPES = 5
KMEANS_ATTEMPTS = 20


def forecast_counts(accidents: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return each known commune's monthly forecast for ``year``, with the actual and prior-year counts.

    Monthly counts per commune are mostly noise, so the forecast is the product of three more stable terms: the
    prior-year national total, the commune's share of the weighted history, and the month's share of that history.
    """
    months = range(1, 13)
    counts = summarize(
        accidents,
        ["com_insee", F.expr("year(acc_date) y"), F.expr("month(acc_date) m")],
        n="count(*)",
    )
    weighted_counts = counts.selectExpr(
        "*", f"if(y < {year}, n * pow({YEARLY_DECAY}D, {year - 1} - y), 0) AS past"
    )

    def build_monthly_sums_sql(column: str, condition: str) -> str:
        return f"array({', '.join(f'sum(if(m = {month} AND {condition}, {column}, 0))' for month in months)})"

    communes = summarize(
        weighted_counts,
        ["com_insee"],
        level="sum(past)",
        history=build_monthly_sums_sql("past", "true"),
        actual=build_monthly_sums_sql("n", f"y = {year}"),
        last_year=build_monthly_sums_sql("n", f"y = {year - 1}"),
        last_total=f"sum(if(y = {year - 1}, n, 0))",
    )
    with_national_totals = with_global_aggregates(
        materialize(communes.filter("level > 0")),
        all_levels="sum(level)",
        season=f"array({', '.join(f'sum(history[{month - 1}])' for month in months)})",
        expected="sum(last_total)",
    )
    month_share = f"(in_month + {SEASON_PRIOR}) / (all_levels + {12 * SEASON_PRIOR})"
    return with_national_totals.selectExpr(
        "*", "posexplode(season) AS (i, in_month)"
    ).selectExpr(
        "com_insee",
        f"make_date({year}, i + 1, 1) AS month_start",
        "actual[i] AS actual",
        "last_year[i] AS last_year",
        f"expected * level / all_levels * {month_share} AS forecast",
    )


def build_commune_profiles(accidents: DataFrame) -> DataFrame:
    """Compute the ``PROFILE_FEATURES`` of each commune with at least ``PROFILE_MIN_ACCIDENTS`` accidents."""
    share_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in PROFILE_FEATURES.items()
    }
    profiles = summarize(
        accidents, ["com_insee"], n_accidents="count(*)", **share_exprs
    )
    return profiles.filter(f"n_accidents >= {PROFILE_MIN_ACCIDENTS}")


def cluster_profiles(
    communes: DataFrame, clusters: int = COMMUNE_TYPES, seed: int = 0
) -> DataFrame:
    """Add each commune's k-means ``cluster``.

    Identical profiles are fitted as a single weighted point. A fit that leaves a cluster empty is retried with
    a different seed.
    """
    communes = materialize(communes)
    distinct_profiles = summarize(
        communes, list(PROFILE_FEATURES), weight="count(*)"
    ).sortWithinPartitions(*PROFILE_FEATURES)
    distinct_profiles, n_profiles = materialize_with_metric(
        distinct_profiles, F.count("*")
    )
    if n_profiles <= clusters:
        numbered_profiles = (
            OrderedGroups.of(distinct_profiles, [], list(PROFILE_FEATURES))
            .with_position("nth")
            .result()
        )
        assignments = numbered_profiles.selectExpr(
            *PROFILE_FEATURES, "int(nth - 1) AS cluster"
        )
        return communes.join(assignments, list(PROFILE_FEATURES)).select(
            *communes.columns, "cluster"
        )

    features = array_to_vector(F.array(*PROFILE_FEATURES))
    for attempt in range(KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=clusters,
            weightCol="weight",
            predictionCol="cluster",
            maxIter=200,
            seed=seed + attempt,
        )
        model = kmeans.fit(distinct_profiles.withColumn("features", features))
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model.transform(communes.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"Each of {KMEANS_ATTEMPTS} fits left one of the {clusters} clusters empty. Ask for fewer."
    )


def estimate_shrunk_shares(accidents: DataFrame) -> DataFrame:
    """Estimate empirical Bayes shares of serious accidents, using a method-of-moments between-commune variance."""
    counts = materialize(
        summarize(accidents, ["com_insee"], n="count(*)", hurt="count_if(serious)")
    )
    pooled = with_global_aggregates(
        counts.selectExpr("*", "hurt / n AS r"), p="sum(hurt) / sum(n)"
    )
    return (
        with_global_aggregates(
            pooled, v="greatest(0D, sum(n * (r - p) * (r - p) - p * (1 - p)) / sum(n))"
        )
        .selectExpr("*", "if(v > 0, v / (v + p * (1 - p) / n), 0) AS own_weight")
        .selectExpr(
            "com_insee",
            "n AS n_accidents",
            "r AS raw_share",
            "own_weight",
            "p + own_weight * (r - p) AS shrunk_share",
        )
    )


def commune_count_forecast(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast each commune's monthly accident counts for ``year`` from prior years."""
    return forecast_counts(
        accidents_with(
            TableFolder(spark, data_dir), required=["com_insee", "acc_date"]
        ),
        year,
    )


def commune_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = COMMUNE_TYPES, seed: int = 0
) -> DataFrame:
    """Cluster communes (five clusters by default) by their shares of night, built-up, junction and serious accidents."""
    accidents = accidents_with(
        TableFolder(spark, data_dir),
        ["lum", "agg", "inter", "serious"],
        required=["com_insee"],
    )
    return cluster_profiles(build_commune_profiles(accidents), clusters, seed)


def commune_risk_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stabilize each commune's share of serious accidents by shrinking small samples towards the national share."""
    return estimate_shrunk_shares(
        accidents_with(
            TableFolder(spark, data_dir), ["serious"], required=["com_insee"]
        )
    )
