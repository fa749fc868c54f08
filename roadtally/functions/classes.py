"""Class breaks and class assignment for choropleth maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this maximum count, each value gets its own class; above it, the range is split into equal intervals.
MAX_UNGROUPED_COUNT = 10
NUM_EQUAL_INTERVALS = 5


def compute_class_breaks(max_count: Column) -> Column:
    """Return ascending class breaks from 1 to ``max_count + 1``. The last class contains only ``max_count``."""
    one = F.lit(1).cast("long")
    interval_breaks = F.transform(
        F.sequence(F.lit(0), F.lit(NUM_EQUAL_INTERVALS)),
        lambda i: one
        + F.call_function("div", i * (max_count - 1), F.lit(NUM_EQUAL_INTERVALS)),
    )
    lower_bounds = F.when(
        max_count <= MAX_UNGROUPED_COUNT, F.sequence(one, max_count)
    ).otherwise(interval_breaks)
    return F.array_append(lower_bounds, one + max_count)


def assign_class(count: Column, breaks: Column) -> Column:
    """Return the zero-based class index of ``count``. Lower bounds are inclusive and upper bounds exclusive."""
    return F.size(F.filter(breaks, lambda lower_bound: lower_bound <= count)) - 1
