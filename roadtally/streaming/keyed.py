"""Persistent state that is read and updated by key, so a micro-batch's cost scales with the rows it changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.operators.reshape import union_all
from roadtally.operators.skew import SizedTable
from roadtally.sources.stored import BatchTable, SnapshotTable
from roadtally.sources.tables import stage_table

NUM_BUCKETS = 1 << 14

# If a batch touches more buckets than this, the bucket filter prunes too few row groups to be worthwhile.
MAX_LISTED_BUCKETS = NUM_BUCKETS // 8


class KeyedTable:
    """A ``BatchTable`` whose files are sorted by a hash bucket of the ``keys``.

    Lookups use Parquet statistics and dictionaries to skip row groups that contain none of the requested buckets.
    ``compact_fn`` can reduce the rows of several batches when they are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.bucket = F.pmod(F.hash(*keys), NUM_BUCKETS)
        self.batches = BatchTable(
            spark,
            path,
            StructType([*fields]).add("bucket", "integer"),
            lambda df: self._sorted(compact_fn(df)),
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Partition and sort by bucket. Rebalancing splits a bucket only if it is too large for one task."""
        return (
            df.withColumn("bucket", self.bucket)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` and return the stored rows."""
        return self.batches.write(self._sorted(df), batch_id).drop("bucket")

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.batches.read().drop("bucket")

    def look_up(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows whose keys appear in ``lookup_df``, which should be cheap to recompute."""
        stored_df = self.batches.read(before)
        keys_df = lookup_df.select(self.keys)
        if before == 0:
            return stored_df.drop("bucket")
        buckets = keys_df.agg(F.collect_set(self.bucket)).first()[0]
        if len(buckets) <= MAX_LISTED_BUCKETS:
            stored_df = stored_df.filter(
                f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        return SizedTable.of(keys_df.distinct()).joined_to(
            stored_df.drop("bucket"), self.keys, "left_semi"
        )


def upsert_totals(
    totals: SnapshotTable,
    increments: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Write the next snapshot of ``totals``, using ``merge_fn`` to merge the increments into rows with matching keys.

    Rows with other keys are copied without a shuffle, unless the increments are too large to broadcast.
    """
    if not totals.numbers(before=batch_id):
        totals.write(merge_fn(increments), batch_id)
        return
    previous_totals = totals.read(before=batch_id)
    increments = stage_table(increments)
    affected_keys = SizedTable.of(increments.select(*keys))
    updated_totals = merge_fn(
        union_all(
            [affected_keys.joined_to(previous_totals, keys, "left_semi"), increments]
        )
    )
    totals.write(
        affected_keys.joined_to(previous_totals, keys, "left_anti").unionByName(
            updated_totals
        ),
        batch_id,
    )
