"""Load deliveries idempotently, so redelivered files and restarts do not create duplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators.reshape import summarize, union_all
from roadtally.operators.skew import salted_join
from roadtally.plans.loading.deliveries import (
    get_accepted_rows,
    validate_files,
    validate_lines,
    get_rejected_lines,
)
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources import filesystem
from roadtally.sources.stored import BatchTable
from roadtally.sources.tables import TableFolder, stage_table
from roadtally.sources.workspace import run_concurrently, resolve_output_folder

LEDGER_SCHEMA = "file_id bigint, table_name string, fingerprint string, status string, duplicate_of bigint"
QUARANTINE_SCHEMA = (
    "file_id bigint, line_no int, table_name string, reason string, line string"
)


class DeliveryStore:
    """The four raw tables and the quarantine table in one folder. Rows record their source file ID and line number."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        self.raw_tables = {
            table: self.table(
                table,
                "file_id bigint, line_no int, "
                + ", ".join(f"`{c}` string" for c in columns),
            )
            for table, columns in RAW_COLUMNS.items()
        }

    def table(self, name: str, schema: str) -> BatchTable:
        """Get or create a table in the store's folder."""
        return BatchTable(
            self.spark,
            filesystem.make_folder(self.spark, filesystem.join(self.path, name)),
            schema,
        )

    def append(self, files: DataFrame, batch_id: int) -> None:
        """Append the accepted lines of validated files to their raw tables and quarantine the rest."""
        lines = validate_lines(files)
        writes = [
            (target, get_accepted_rows(lines, table))
            for table, target in self.raw_tables.items()
        ]
        writes.append((self.quarantine, get_rejected_lines(lines)))
        run_concurrently(
            self.spark, lambda task: task[0].write(task[1], batch_id), writes
        )

    def with_line_counts(self, files: DataFrame) -> DataFrame:
        """Add each file's number of loaded rows (``n_rows``) and quarantined lines (``n_bad_lines``)."""
        loaded_dfs = [
            table.read().selectExpr("file_id", "true AS sound")
            for table in self.raw_tables.values()
        ]
        quarantined_df = (
            self.quarantine.read()
            .filter("line_no > 0")
            .selectExpr("file_id", "false AS sound")
        )
        counts = summarize(
            union_all([*loaded_dfs, quarantined_df]),
            ["file_id"],
            n_rows="count_if(sound)",
            n_bad_lines="count_if(NOT sound)",
        )
        return files.join(counts, "file_id", "left").fillna(
            0, subset=["n_rows", "n_bad_lines"]
        )


def build_ledger_entries(new_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each new file as ``loaded``, ``duplicate`` or ``rejected``.

    Files are grouped by SHA-256 fingerprint rather than by their full contents. Among identical files, the
    original is the one already in the ledger, or else the earliest received.
    """
    fingerprinted = new_files.selectExpr("*", "sha2(contenu, 256) AS fingerprint")
    files = stage_table(
        validate_files(fingerprinted).select(
            "file_id", "received_at", "table_name", "fingerprint", "fault"
        )
    )
    dedup_key = ["table_name", "fingerprint"]
    candidates = union_all(
        [files.filter("fault IS NULL"), ledger.filter("status = 'loaded'")]
    )
    originals = summarize(
        candidates,
        dedup_key,
        original="min(struct(status IS NULL, received_at, file_id)).file_id",
    )
    return salted_join(files, originals, dedup_key, "left").selectExpr(
        "file_id",
        *dedup_key,
        "CASE WHEN fault IS NOT NULL THEN 'rejected' WHEN file_id = original THEN 'loaded' ELSE 'duplicate' END status",
        "nullif(original, file_id) AS duplicate_of",
    )


def load_new_deliveries(deliveries: DataFrame, store: DeliveryStore) -> DataFrame:
    """Load the files not yet recorded in the store's ledger and return the full ledger.

    Each load uses the same batch ID for every table and writes the ledger last. A retry therefore reuses the
    batch ID and overwrites any partial output from the interrupted load.
    """
    ledger = store.table("ledger", LEDGER_SCHEMA)
    processed_files = ledger.read()
    new_files = deliveries.join(processed_files, "file_id", "left_anti")
    if not new_files.isEmpty():
        batch_id = ledger.next_number()
        entries = stage_table(build_ledger_entries(new_files, processed_files))
        non_duplicates = entries.filter("status != 'duplicate'")
        store.append(
            validate_files(deliveries.join(non_duplicates, "file_id", "left_semi")),
            batch_id,
        )
        ledger.write(entries, batch_id)
    return ledger.read()


def load_deliveries_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered files into the raw tables, deduplicated by content, and return the ledger with line counts.

    A second pass picks up files delivered during the first, and is a no-op if there are none.
    """
    tables = TableFolder(spark, data_dir)
    store = DeliveryStore(spark, resolve_output_folder(spark, output_dir))
    load_new_deliveries(tables["livraisons"], store)
    return store.with_line_counts(
        load_new_deliveries(tables["livraisons"], store).drop("fingerprint")
    )
