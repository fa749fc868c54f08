"""Streaming ingestion of delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.values import utc_date
from roadtally.operators.reshape import summarize, sum_aggregates
from roadtally.plans.loading.deliveries import validate_files
from roadtally.plans.loading.ledger import DeliveryStore
from roadtally.sources.workspace import cached
from roadtally.streaming.runner import AVAILABLE_NOW, Pace, StreamRun

RECEIPT_SCHEMA = "file_id bigint, table_name string, received_on date, rejected boolean"


def stream_load_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each delivered file to its raw table as it arrives, and return load totals per table and day.

    A redelivered file has a new id and is appended again. Rejected files and lines are quarantined.
    """
    run = StreamRun(spark, data_dir, output_dir, trigger)
    store = DeliveryStore(spark, run.folder)
    receipts = store.table("receipts", RECEIPT_SCHEMA)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as files:
            received_on = utc_date("received_at").alias("received_on")
            is_rejected = F.isnotnull("fault").alias("rejected")
            receipts.write(
                files.select("file_id", "table_name", received_on, is_rejected),
                batch_id,
            )
            store.append(files, batch_id)

    run.for_each_batch(validate_files(run.read("livraisons")), load_batch)
    return summarize(
        store.with_line_counts(receipts.read()),
        ["table_name", "received_on"],
        n_files="count(*)",
        n_rejected_files="count_if(rejected)",
        **sum_aggregates("n_rows", "n_bad_lines"),
    )
