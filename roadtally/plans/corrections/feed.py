"""Apply the change data capture (CDC) feed to the accident table.

A change is a late report (``I``), an amendment (``U``) or a withdrawal (``D``). Changes to an accident are
ordered by ``received_at`` and then ``change_id``, regardless of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators.ordering import OrderedGroups
from roadtally.operators.reshape import summarize, union_all
from roadtally.operators.skew import SizedTable
from roadtally.schemas import RAW_COLUMNS, build_string_schema
from roadtally.sources.stored import SnapshotTable
from roadtally.sources.tables import TableFolder, stage_table, write_table
from roadtally.sources.workspace import resolve_output_path

IS_VALID = "num_acc IS NOT NULL AND op IN ('I', 'U', 'D')"
CHANGE_ORDER = ["received_at", "change_id"]
STATE_COLUMNS = RAW_COLUMNS["caract"][1:]


def get_latest_changes(
    changes: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Return the latest valid change for each accident, with its ``op`` and the requested ``columns``."""
    fields = ", ".join(f"`{name}`" for name in [*CHANGE_ORDER, "op", *columns])
    latest_changes = summarize(
        changes.filter(IS_VALID), ["num_acc"], latest=f"max(struct({fields}))"
    )
    return latest_changes.select("num_acc", "latest.*")


def apply_changes(accidents: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``latest_changes``, replacing or removing all rows of each changed accident.

    Other rows are preserved, including duplicates and null keys. The accident table is not shuffled if the set of
    changed keys is small enough to broadcast.
    """
    latest_changes = stage_table(latest_changes)
    unchanged = SizedTable.of(latest_changes.select("num_acc")).joined_to(
        accidents, ["num_acc"], "left_anti"
    )
    return union_all(
        [unchanged, latest_changes.filter("op != 'D'").drop("op", "received_at")]
    )


def merge_into_stored_table(
    path: str, caract: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge the full feed into the accident table at ``path``, initialised from ``caract``, and return the result.

    The new snapshot becomes visible only once it is complete. Reapplying the feed is idempotent.
    """
    schema = build_string_schema(RAW_COLUMNS["caract"]).add("change_id", "long")
    target = SnapshotTable(caract.sparkSession, path, schema)
    version = target.next_number()
    return target.write(
        apply_changes(
            target.read() if version else caract, get_latest_changes(changes)
        ),
        version,
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each accident and its validity interval.

    No-op changes do not create a version. No step requires all of an accident's changes to fit in a single
    task.
    """
    fields = ", ".join(f"`{name}`" for name in STATE_COLUMNS)
    states = changes.filter(IS_VALID).selectExpr(
        "num_acc", *CHANGE_ORDER, f"if(op = 'D', NULL, struct({fields})) state"
    )
    states = states.distinct().selectExpr(
        "num_acc", *CHANGE_ORDER, "struct(state IS NULL AS withdrawn, state) known"
    )
    with_previous_state = (
        OrderedGroups.of(states, ["num_acc"], CHANGE_ORDER)
        .with_previous("known_before", "known")
        .result()
    )
    state_changes = with_previous_state.filter(
        "known IS DISTINCT FROM known_before"
    ).select("num_acc", *CHANGE_ORDER, "known.*")
    ordered = OrderedGroups.of(state_changes, ["num_acc"], CHANGE_ORDER)
    return (
        ordered.with_position("version")
        .with_next("valid_to", "received_at")
        .result()
        .selectExpr(
            "num_acc",
            "int(version)",
            "change_id",
            "withdrawn",
            "state.*",
            "received_at AS valid_from",
            "valid_to",
        )
    )


def apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late reports, amendments and withdrawals into the stored accident table."""
    tables = TableFolder(spark, data_dir)
    output_path = resolve_output_path(spark, "corrected_accidents", output_dir)
    return merge_into_stored_table(
        output_path, tables["caract"], tables["rectifications"]
    )


def accident_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full version history of each corrected accident and return its summary columns."""
    history = build_version_history(TableFolder(spark, data_dir)["rectifications"])
    return write_table(
        history, resolve_output_path(spark, "accident_history", output_dir)
    ).select(
        "num_acc",
        "version",
        "change_id",
        "withdrawn",
        "com",
        "mois",
        "valid_from",
        "valid_to",
    )
