"""Track revisions to published monthly accident counts as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.functions.values import utc_date
from roadtally.operators.reshape import summarize, union_all
from roadtally.plans.corrections.feed import CHANGE_ORDER, IS_VALID
from roadtally.plans.monthly.stats import select_counted_accidents
from roadtally.sources.tables import TableFolder, Tables


def build_month_end_states(tables: Tables) -> DataFrame:
    """Return each accident's month-end states, valid from month ``received_in`` until ``replaced_in``.

    ``copies`` is the state's raw row count. ``received_in`` is null for base table rows, ``replaced_in`` is null
    for the latest state, and ``com`` is null for a withdrawn accident.
    """
    corrected_states = summarize(
        tables["rectifications"].filter(IS_VALID),
        ["num_acc", F.trunc(utc_date("received_at"), "month").alias("received_in")],
        last=f"max(struct({', '.join(CHANGE_ORDER)}, mois, if(op = 'D', NULL, com) AS com))",
    ).selectExpr("num_acc", "received_in", "last.mois", "last.com", "1L AS copies")
    base_accidents = select_counted_accidents(
        tables["caract"].filter("num_acc IS NOT NULL"), keep=["com"]
    )
    base_states = summarize(
        base_accidents, ["num_acc", "mois"], com="min(com)", copies="count(*)"
    )
    later_states_window = (
        Window.partitionBy("num_acc")
        .orderBy(F.desc("received_in"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return union_all([corrected_states, base_states]).withColumn(
        "replaced_in", F.min("received_in").over(later_states_window)
    )


def count_revisions(states: DataFrame) -> DataFrame:
    """Count accident rows added and removed per published month and month of receipt, with a running total."""
    deltas = select_counted_accidents(
        states, keep=["received_in", "replaced_in", "copies"]
    ).selectExpr(
        "num_acc",
        "mois",
        "stack(2, received_in, copies, replaced_in, -copies) AS (received_in, moved)",
    )
    effective_deltas = deltas.filter("moved > 0 OR received_in IS NOT NULL")
    totals = summarize(
        summarize(
            effective_deltas, ["num_acc", "mois", "received_in"], moved="sum(moved)"
        ).filter("moved != 0"),
        ["mois", "received_in"],
        n_added="sum(greatest(moved, 0))",
        n_removed="sum(greatest(-moved, 0))",
    )
    month_window = Window.partitionBy("mois")
    net_change = F.expr("n_added - n_removed")
    running_total = F.sum(net_change).over(month_window.orderBy("received_in"))
    return totals.withColumns(
        {
            "n_known": running_total,
            "share_of_latest": F.try_divide(
                running_total, F.sum(net_change).over(month_window)
            ),
        }
    )


def monthly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each month's accident count, to help decide when to republish it."""
    return count_revisions(build_month_end_states(TableFolder(spark, data_dir)))
