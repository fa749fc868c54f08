"""Predict the probability that a person involved in an accident is killed or hospitalised."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.ordering import OrderedGroups
from roadtally.operators.reshape import summarize, union_all
from roadtally.plans.facts.children import PEDESTRIAN
from roadtally.plans.facts.persons import persons_with
from roadtally.sources import filesystem
from roadtally.sources.tables import TableFolder, stage_table, write_table
from roadtally.sources.workspace import materialize_with_metric, resolve_output_folder

log = logging.getLogger(__name__)

FIRST_SCORED_YEAR = 2023
PREDICTORS = (
    "catu",
    "sexe",
    "age",
    "secu1",
    "catv",
    "lum",
    "agg",
    "col",
    "vma",
    "n_vehicles",
)

# Categorical model terms. Vehicle and equipment are crossed with a pedestrian flag because their meaning differs
# for pedestrians.
TERMS = {
    "role": "catu",
    "sex": "sexe",
    "age_band": "age div 5",
    "equipment": f"2 * secu1 + int(catu <=> {PEDESTRIAN})",
    "vehicle": f"2 * catv + int(catu <=> {PEDESTRIAN})",
    "light": "lum",
    "setting": "agg",
    "collision": "col",
    "speed": "vma div 10",
    "crowd": "n_vehicles",
}

# Precision of the normal prior on each coefficient (L2 regularization), which shrinks rare categories towards zero.
PRIOR_PRECISION = 4.0


def _encode_terms() -> Column:
    """Encode the terms as an array of ``name=value`` strings, treating null as its own category."""
    return F.array(
        [
            F.expr(f"concat('{name}=', coalesce(string({expr}), ''))")
            for name, expr in TERMS.items()
        ]
    )


def train_injury_model(persons: DataFrame) -> PipelineModel:
    """Fit a logistic regression on all persons whose outcome is known.

    Persons with identical terms and label are aggregated into one weighted row, so the cost of an iteration does not
    scale with the input size. A pseudo-count of 0.5 per class keeps the fit defined when one class is absent.
    """
    labelled = persons.filter("serious IS NOT NULL").withColumns(
        {"terms": _encode_terms(), "label": F.expr("double(serious)")}
    )
    classes = persons.sparkSession.range(0, 2, numPartitions=1)
    prior = classes.selectExpr(
        "array('prior') AS terms", "double(id) AS label", "0.5D AS weight"
    )
    training_data = union_all(
        [summarize(labelled, ["terms", "label"], weight="double(count(*))"), prior]
    )
    training_data, total_weight = materialize_with_metric(
        training_data, F.sum("weight")
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[vectorizer, regression]).fit(training_data)


def score_persons(model: PipelineModel, persons: DataFrame) -> DataFrame:
    """Add each person's predicted ``probability``. Categories unseen in training are ignored."""
    scored = model.transform(persons.withColumn("terms", _encode_terms()))
    return scored.select(
        *persons.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_by_year(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC, Brier score, mean predicted probability and observed positive rate per ``year``."""
    labelled = scores.filter("serious IS NOT NULL").select(
        "year", "probability", "serious"
    )
    score_groups = summarize(
        OrderedGroups.of(labelled, ["year"], ["probability"])
        .with_position("rank")
        .result(),
        ["year", "probability"],
        rank="avg(rank)",
        hurt="count_if(serious)",
        spared="count_if(NOT serious)",
    )
    return summarize(
        score_groups,
        ["year"],
        n_persons="sum(hurt + spared)",
        auc="try_divide(try_divide(sum(hurt * rank), sum(hurt)) - (sum(hurt) + 1) / 2, sum(spared))",
        brier="sum(hurt * pow(1 - probability, 2) + spared * pow(probability, 2)) / sum(hurt + spared)",
        mean_probability="sum((hurt + spared) * probability) / sum(hurt + spared)",
        serious_share="sum(hurt) / sum(hurt + spared)",
    )


def serious_injury_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_scored_year: int = FIRST_SCORED_YEAR,
) -> DataFrame:
    """Train the serious injury model on the years before ``first_scored_year`` and score the remaining years.

    Writes the ``model``, the ``scores`` from the saved model, and yearly evaluation metrics (``quality``).
    """
    folder = resolve_output_folder(spark, output_dir)
    persons = persons_with(
        TableFolder(spark, data_dir), ["acc_date", "serious", *PREDICTORS]
    )
    persons = stage_table(persons.selectExpr("*", "year(acc_date) AS year"))

    model_path = filesystem.join(folder, "model")
    train_injury_model(
        persons.filter(f"year < {first_scored_year}")
    ).write().overwrite().save(model_path)
    scores = score_persons(
        PipelineModel.load(model_path), persons.filter(f"year >= {first_scored_year}")
    )
    scores = scores.select("num_acc", "id_usager", "serious", "probability", "year")
    scores = write_table(scores, filesystem.join(folder, "scores"))

    write_table(evaluate_by_year(scores), filesystem.join(folder, "quality"))
    log.info("Model, scores and quality report written to %s", folder)
    return scores.drop("year")
