"""Streaming jobs over the deduplicated correction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.values import utc_date, utc_midnight
from roadtally.operators.reshape import summarize
from roadtally.plans.corrections.feed import IS_VALID
from roadtally.plans.facts.accidents import select_typed_columns
from roadtally.sources.stored import SnapshotTable
from roadtally.streaming.runner import AVAILABLE_NOW, Pace, StreamRun

DEADLINE_DAYS = 30

# Spark aligns windows to 1970-01-01, a Thursday, so a four-day offset starts them on Mondays.
LATE_REPORT_WINDOW = {
    "windowDuration": "28 days",
    "slideDuration": "7 days",
    "startTime": "4 days",
}


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by ``change_id``, keeping the first occurrence, and add a ``valid`` flag."""
    return changes.dropDuplicates(["change_id"]).selectExpr("*", f"{IS_VALID} AS valid")


def count_late_reports_by_window(changes: DataFrame) -> DataFrame:
    """Count late reports within and past the deadline, per department and sliding window of accident dates."""
    reports = select_typed_columns(
        changes.filter("op = 'I'"),
        ["departement", "acc_date"],
        keep=["change_id", "received_at"],
    )
    is_overdue = F.datediff(utc_date("received_at"), "acc_date") > DEADLINE_DAYS
    counts = summarize(
        reports.dropna().dropDuplicates(["change_id"]),
        ["departement", F.window(utc_midnight("acc_date"), **LATE_REPORT_WINDOW)],
        n_in_time=F.count_if(~is_overdue),
        n_overdue=F.count_if(is_overdue),
    )
    return counts.select(
        "departement",
        utc_date("window.start").alias("window_start"),
        "n_in_time",
        "n_overdue",
    )


def stream_distinct_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each correction to a table exactly once, no matter how late a duplicate arrives."""
    run = StreamRun(spark, data_dir, output_dir, trigger)
    stored_changes = run.append(
        deduplicate_changes(run.read("rectifications")), "changes"
    )
    return stored_changes.select("change_id", "received_at", "op", "num_acc", "valid")


def stream_late_report_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain sliding four-week counts of late reports per department, counting overdue reports separately."""
    run = StreamRun(spark, data_dir, output_dir, trigger)
    window_counts = count_late_reports_by_window(run.read("rectifications"))
    counts_table = SnapshotTable(spark, run.path("windows"), window_counts.schema)
    run.for_each_batch(window_counts, counts_table.write, mode="complete")
    return counts_table.read()
