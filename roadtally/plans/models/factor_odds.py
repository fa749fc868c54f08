"""Adjusted odds ratios of serious injury by risk factor, estimated with logistic regression."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.reshape import summarize
from roadtally.plans.facts.children import OCCUPANTS, PEDESTRIAN, VEHICLE_KINDS
from roadtally.plans.facts.persons import persons_with
from roadtally.sources.tables import TableFolder

# Each factor is a binary indicator: 1 if its condition is true, 0 if it is false or null.
FACTORS = {
    "intercept": "true",
    "pedestrian": f"catu = {PEDESTRIAN}",
    "two_wheeler": f"catu IN {OCCUPANTS} AND catv IN {VEHICLE_KINDS['two_wheeler']}",
    "unprotected": f"catu IN {OCCUPANTS} AND secu1 = 0",
    "senior": "age >= 65",
    "male": "sexe = 1",
    "open_country": "agg = 1",
    "unlit": "lum IN (3, 4)",
    "head_on": "col = 1",
    "fast_road": "vma >= 80",
}

RESULT_SCHEMA = pa.schema(
    {"factor": pa.string(), "n_persons": pa.int64(), "odds_ratio": pa.float64()}
)
MAX_NEWTON_STEPS = 200


def count_factor_patterns(persons: DataFrame) -> DataFrame:
    """Count persons and serious injuries per factor combination. These are sufficient statistics for the fit."""
    indicators_sql = ", ".join(
        f"if({condition}, 1, 0)" for condition in FACTORS.values()
    )
    labeled_persons = persons.filter("serious IS NOT NULL")
    return summarize(
        labeled_persons,
        [F.expr(f"array({indicators_sql}) AS flags")],
        n="count(*)",
        hurt="count_if(serious)",
    )


def fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression (lambda = 1, intercept unpenalized) using Newton's method."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        # Compute both probabilities directly: when p is close to 1, 1 - p loses the precision needed to converge.
        p_success, p_failure = (
            1 / (1 + np.exp(sign * design @ coefficients)) for sign in (-1, 1)
        )
        gradient = (
            design.T @ ((trials - successes) * p_success - successes * p_failure)
            + penalty @ coefficients
        )
        hessian = (design.T * (trials * p_success * p_failure)) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        # Damp the step so no log-odds changes by more than 1, which guarantees the objective decreases.
        coefficients -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-10:
            return coefficients
    raise RuntimeError(f"The odds did not converge in {MAX_NEWTON_STEPS} steps.")


def estimate_odds_ratios(persons: DataFrame) -> DataFrame:
    """Return the person count and odds ratio for each factor. The result is empty unless both outcomes occur.

    Spark aggregates the persons into at most 2**9 patterns in one pass, and the exact fit runs on the driver.
    """
    patterns = sorted(count_factor_patterns(persons).collect())
    design, trials, successes = (
        np.array([row[name] for row in patterns]) for name in ("flags", "n", "hurt")
    )
    result = RESULT_SCHEMA.empty_table()
    if 0 < successes.sum() < trials.sum():
        odds_ratios = np.exp(fit_ridge_logistic(design, trials, successes))
        result = pa.table(
            [list(FACTORS), trials @ design, odds_ratios], schema=RESULT_SCHEMA
        )
    return persons.sparkSession.createDataFrame(result)


def severity_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's odds ratio for serious injury, controlling for the other factors."""
    columns = [
        "serious",
        "catu",
        "catv",
        "secu1",
        "age",
        "sexe",
        "agg",
        "lum",
        "col",
        "vma",
    ]
    return estimate_odds_ratios(persons_with(TableFolder(spark, data_dir), columns))
