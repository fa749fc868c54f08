"""Statistical helpers for count columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion.

    The lower bound is exactly 0 when no trial succeeds, and the upper bound is exactly 1 when all succeed.
    """
    centre = successes + z * z / 2
    margin = F.sqrt(successes * (1 - successes / trials) + z * z / 4) * z
    denominator = trials + z * z
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator)
    upper = F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator)
    return lower, upper
