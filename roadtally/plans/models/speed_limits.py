"""Impute missing speed limits.

The model is a lookup table of median limits at increasingly coarse backoff levels. Each accident gets the median of
its most specific group with enough training examples. The lower median minimises the absolute error and is always
an observed limit.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.operators.reshape import summarize, sum_aggregates
from roadtally.operators.skew import salted_join
from roadtally.plans.facts.accidents import accidents_with
from roadtally.sources.tables import TableFolder, stage_table, write_table
from roadtally.sources.workspace import resolve_output_path

FIRST_HOLDOUT_YEAR = 2023

# The predictors to group by at each backoff level, from most to least specific.
BACKOFF_LEVELS = (
    ("catr", "agg", "com_insee"),
    ("catr", "agg"),
    ("catr",),
    ("agg",),
    (),
)
MIN_EXAMPLES = 3


def _backoff_key_sql(predictors: tuple[str, ...]) -> str:
    """Build a SQL expression that serializes ``predictors`` into a null-safe join key."""
    return f"to_json(struct({', '.join(predictors)}))" if predictors else "'{}'"


def _explode_backoff_levels(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(_backoff_key_sql, BACKOFF_LEVELS))})) AS (breadth, setting)",
    )


def train_speed_model(accidents: DataFrame) -> DataFrame:
    """Compute the lower median (``median_vma``) of each group with enough known limits, plus a global fallback."""
    limit_counts = summarize(
        accidents.filter("vma IS NOT NULL"), [*BACKOFF_LEVELS[0], "vma"], n="count(*)"
    )
    histogram = summarize(
        _explode_backoff_levels(limit_counts),
        ["breadth", "setting", "vma"],
        **sum_aggregates("n"),
    )
    group_window = Window.partitionBy("breadth", "setting")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("n").over(group_window.orderBy("vma")),
            "total": F.sum("n").over(group_window),
        }
    )
    medians = summarize(
        cumulative.filter("2 * reached >= total"),
        ["breadth", "setting"],
        median_vma="min(vma)",
        n_examples="max(total)",
    )
    return medians.filter(
        f"n_examples >= {MIN_EXAMPLES} OR breadth = {len(BACKOFF_LEVELS) - 1}"
    )


def predict_speed_limits(model: DataFrame, accidents: DataFrame) -> DataFrame:
    """Add ``predicted_vma``. Each distinct combination of predictors is looked up once."""
    keyed = accidents.selectExpr(
        "*", f"{_backoff_key_sql(BACKOFF_LEVELS[0])} AS combination"
    )
    combinations = keyed.select("combination", *BACKOFF_LEVELS[0]).distinct()
    predictions = summarize(
        _explode_backoff_levels(combinations).join(model, ["breadth", "setting"]),
        ["combination"],
        predicted_vma="min_by(median_vma, breadth)",
    )
    return salted_join(
        keyed, predictions, ["combination"], "left", may_broadcast=True
    ).drop("combination")


def impute_speed_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_holdout_year: int = FIRST_HOLDOUT_YEAR,
) -> DataFrame:
    """Train on the years before ``first_holdout_year``, save the model and impute missing speed limits."""
    accidents = stage_table(
        accidents_with(
            TableFolder(spark, data_dir), ["acc_date", "vma", *BACKOFF_LEVELS[0]]
        )
    )
    model = train_speed_model(
        accidents.filter(f"year(acc_date) < {first_holdout_year}")
    )
    saved_model = write_table(
        model, resolve_output_path(spark, "speed_limit_model", output_dir)
    )
    return predict_speed_limits(saved_model, accidents).selectExpr(
        "num_acc", "vma", "predicted_vma", "coalesce(vma, predicted_vma) AS filled_vma"
    )
