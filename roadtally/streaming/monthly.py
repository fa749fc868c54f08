"""Monthly statistics maintained incrementally from the accident and correction streams.

Each micro-batch is aggregated into increments that are added to the stored totals. Using ``foreachBatch`` rather
than a stateful operator lets each batch detect and redistribute its own skewed accident numbers. Per-accident
state is stored by key, so a batch reads and shuffles only the rows of the accidents it references.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.operators.reshape import summarize, sum_aggregates, union_all
from roadtally.plans.corrections.feed import (
    CHANGE_ORDER,
    get_latest_changes,
    apply_changes,
)
from roadtally.plans.monthly.stats import (
    INPUT_COLUMNS,
    combine_child_counts,
    aggregate_commune_totals,
    select_counted_accidents,
    join_child_counts,
    compute_published_metrics,
)
from roadtally.schemas import (
    COUNT_COLUMNS,
    RAW_COLUMNS,
    STATS_KEY,
    STATS_SCHEMA,
    TABLE_SCHEMAS,
)
from roadtally.sources import filesystem
from roadtally.sources.stored import SnapshotTable
from roadtally.sources.workspace import resolve_output_path
from roadtally.streaming.keyed import KeyedTable, upsert_totals
from roadtally.streaming.runner import AVAILABLE_NOW, Pace, StreamRun

# Store the sum and count alongside the mean, so that it is never recomputed from previously rounded means.
MEAN_COMPONENT_COLUMNS = ("severity_sum", "severity_count")
RUNNING_STATS_SCHEMA = (
    StructType([*STATS_SCHEMA])
    .add("severity_sum", "double")
    .add("severity_count", "long")
)

CORRECTED_COUNTS_SCHEMA = (
    "mois string, com_insee string, nbr_accidents bigint, n_corrected bigint"
)


def _compute_weighted_counts(accidents: DataFrame) -> DataFrame:
    """Compute weighted counts per month and commune from raw accident rows with ``weight`` and ``change_id``."""
    return summarize(
        select_counted_accidents(
            accidents.filter("num_acc IS NOT NULL"), keep=["weight", "change_id"]
        ),
        STATS_KEY,
        nbr_accidents="sum(weight)",
        n_corrected="sum(if(change_id IS NULL, 0, weight))",
    )


def _compute_net_counts(counts: DataFrame) -> DataFrame:
    return summarize(
        counts, STATS_KEY, **sum_aggregates("nbr_accidents", "n_corrected")
    ).filter("nbr_accidents > 0")


def _compute_running_stats(totals: DataFrame) -> DataFrame:
    return compute_published_metrics(
        summarize(
            totals, STATS_KEY, **sum_aggregates(*COUNT_COLUMNS, *MEAN_COMPONENT_COLUMNS)
        ),
        keep=MEAN_COMPONENT_COLUMNS,
    )


class CorrectedAccidents:
    """An accident table that supports upserts and deletes and maintains its monthly counts.

    Batch 0 holds the initial snapshot. Later batches hold changes, with deletes retained as tombstones so
    that an older change never restores a deleted accident. Each batch therefore writes only changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rows = KeyedTable(
            spark,
            filesystem.join(path, "accidents"),
            TABLE_SCHEMAS["rectifications"],
            ["num_acc"],
        )
        self.counts = SnapshotTable(
            spark, filesystem.join(path, "counts"), CORRECTED_COUNTS_SCHEMA
        )

    def start_from(self, caract: DataFrame) -> None:
        """Write the initial snapshot, unless a previous run already did."""
        if not self.counts.numbers():
            self.counts.write(
                _compute_weighted_counts(
                    self.rows.write(caract, 0).selectExpr("*", "1L AS weight")
                ),
                0,
            )

    def read(self) -> DataFrame:
        """Return the current accident rows, with the ``change_id`` applied to each corrected row."""
        df = self.rows.read()
        return apply_changes(
            df.filter("op IS NULL").select(*RAW_COLUMNS["caract"]),
            get_latest_changes(df),
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch of changes and apply the resulting deltas to the counts. Batch ids start at 1."""
        incoming = self.rows.write(get_latest_changes(changes), batch_id)
        deltas = _compute_weighted_counts(
            self._moved_rows(self.rows.look_up(incoming, before=batch_id), incoming)
        )
        upsert_totals(self.counts, deltas, STATS_KEY, _compute_net_counts, batch_id)

    @staticmethod
    def _moved_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the rows that ``incoming`` makes current (positive weight) or supersedes (negative weight)."""
        version_cols = ["num_acc", *CHANGE_ORDER, "op", "mois", "com"]
        versions = summarize(
            union_all(
                [
                    existing.selectExpr(*version_cols, "true AS known"),
                    incoming.selectExpr(*version_cols, "false AS known"),
                ]
            ),
            version_cols,
            copies="if(change_id IS NULL, count(*), 1)",
            known="bool_or(known)",
        )
        accident_window = Window.partitionBy("num_acc")
        order_key = F.struct(*CHANGE_ORDER)
        is_current = order_key == F.max(order_key).over(accident_window)
        was_current = F.col("known") & (
            order_key == F.max(F.when(F.col("known"), order_key)).over(accident_window)
        )
        weight = F.col("copies") * (is_current.cast("int") - was_current.cast("int"))
        return versions.withColumn("weight", weight).filter(
            "weight != 0 AND op IS DISTINCT FROM 'D'"
        )


def stream_monthly_commune_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the monthly commune statistics from the accident stream.

    Vehicles and persons are complete static tables, aggregated once per run rather than once per micro-batch.
    """
    run = StreamRun(spark, data_dir, output_dir, trigger)
    child_counts = combine_child_counts(run.tables)
    child_counts_table = KeyedTable(
        spark,
        resolve_output_path(spark, "child_counts"),
        child_counts.schema,
        ["num_acc"],
    )
    child_counts_table.write(child_counts, 0)
    stats = SnapshotTable(spark, run.path("stats"), RUNNING_STATS_SCHEMA)

    def upsert_stats(accidents: DataFrame, batch_id: int) -> None:
        increments = aggregate_commune_totals(
            join_child_counts(accidents, [child_counts_table.look_up(accidents)])
        )
        upsert_totals(stats, increments, STATS_KEY, _compute_running_stats, batch_id)

    run.for_each_batch(
        run.read("caract").select(*INPUT_COLUMNS["caract"]), upsert_stats
    )
    return stats.read().drop(*MEAN_COMPONENT_COLUMNS)


def stream_corrected_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly accident counts as corrections update or delete previously counted accidents."""
    run = StreamRun(spark, data_dir, output_dir, trigger)
    accidents = CorrectedAccidents(spark, run.folder)
    accidents.start_from(run.tables["caract"])
    run.for_each_batch(
        run.read("rectifications"),
        lambda changes, batch_id: accidents.apply(changes, batch_id + 1),
    )
    return accidents.counts.read()
