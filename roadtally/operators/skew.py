"""Salted joins for skewed keys, and broadcast joins based on measured table size."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.sources.tables import stage_table

# Row count threshold above which a key is heavy, meaning too large for one task.
HEAVY_ROWS_SETTING = "spark.roadtally.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 100_000

# Maximum measured size of a broadcast table, in bytes.
BROADCAST_BYTES_SETTING = "spark.roadtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

# Expected number of sampled rows for a key at the heavy-key threshold. This sets the sample fraction.
SAMPLED_ROWS_PER_HEAVY_KEY = 100


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join. Use when both sides grow with the input.

    Spark estimates a side's size from its compressed source files, and that estimate can be many times too low.
    """
    return df.hint("merge")


@dataclass(frozen=True)
class SizedTable:
    """A materialized table and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Measure the size of ``df`` serialized as JSON. It should be cheap to scan again."""
        max_bytes = int(
            df.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        size_bytes = df.agg(
            F.sum(
                F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
            )
        ).first()[0]
        return cls(df, (size_bytes or 0) <= max_bytes)

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small, or a sort-merge hint otherwise."""
        return F.broadcast(self.rows) if self.is_small else hint_sort_merge(self.rows)

    def joined_to(
        self, left: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return ``left.join(self.rows, on, how)``, without shuffling or sampling ``left`` if this table is small."""
        return (
            left.join(self.hinted(), list(on), how)
            if self.is_small
            else salted_join(left, self.rows, on, how)
        )


@dataclass(frozen=True)
class HeavyKeys:
    """A lookup table of each heavy key's hash and its number of salt buckets. Falsy if there are no heavy keys.

    ``n_rows`` is the exact input row count, if it was requested.
    """

    table: SizedTable | None
    n_rows: int | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    def _with_salts(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        joined = df.join(
            self.table.hinted(), F.xxhash64(*on) == F.col("_heavy_key"), "left"
        )
        return joined.drop("_heavy_key").fillna(1, ["_salts"])

    def split(self, df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into heavy-key rows and all other rows. Requires at least one heavy key."""
        with_salt_counts = self._with_salts(df, on)
        return with_salt_counts.filter("_salts > 1").drop(
            "_salts"
        ), with_salt_counts.filter("_salts = 1").drop("_salts")

    def drawn(
        self, df: DataFrame, on: Sequence[str], has_copies: bool = True
    ) -> DataFrame:
        """Assign each row one of its key's ``salt`` values.

        The salt comes from a hash of the row, so it is stable across task retries. With ``has_copies``, the hash
        also includes the partition ID to spread duplicate rows.
        """
        if not self:
            return df.withColumn("salt", F.lit(0))
        row_hash = "xxhash64(spark_partition_id(), *)" if has_copies else "xxhash64(*)"
        salt = f"if(_salts > 1, int(pmod({row_hash}, _salts)), 0)"
        return (
            self._with_salts(df, on)
            .selectExpr("*", f"coalesce({salt}, 0) AS salt")
            .drop("_salts")
        )

    def copied(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Replicate each row for every ``salt`` value of its key."""
        if not self:
            return df.withColumn("salt", F.lit(0))
        return (
            self._with_salts(df, on)
            .selectExpr("*", "explode(sequence(0, _salts - 1)) AS salt")
            .drop("_salts")
        )


def _sample_and_count(
    df: DataFrame, on: Sequence[str], threshold: float, fraction: float
) -> HeavyKeys:
    """Find heavy keys and count rows in one pass. Unsampled rows are grouped under hash 0 so the total is exact."""
    hashes = df.select(
        F.when(F.rand(seed=0) < fraction, F.xxhash64(*on))
        .otherwise(0)
        .alias("_heavy_key")
    )
    salt_count = (
        f"if(_heavy_key = 0, 1, int(ceil(count / {threshold * fraction}D))) AS _salts"
    )
    key_counts = hashes.groupBy("_heavy_key").count().selectExpr("*", salt_count)
    n_rows, n_heavy = key_counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(_salts > 1)"
    ).first()
    return HeavyKeys(
        (
            SizedTable.of(stage_table(key_counts.filter("_salts > 1").drop("count")))
            if n_heavy
            else None
        ),
        n_rows,
    )


def find_heavy_keys(
    df: DataFrame, on: Sequence[str], fan_out: int = 1, count_rows: bool = False
) -> HeavyKeys:
    """Detect heavy keys from a sample. The estimate affects how a join is executed but never its result.

    A key gets ``ceil(estimated rows / threshold)`` salt buckets, regardless of cluster size. ``fan_out`` lowers
    the threshold for joins in which each row matches about that many rows.
    With ``count_rows``, the same pass also computes ``n_rows``.
    """
    threshold = max(
        int(df.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))
        / fan_out,
        2,
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_HEAVY_KEY / threshold)
    if count_rows:
        return _sample_and_count(df, on, threshold, fraction)
    key_counts = (
        df.select(*on)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*on).alias("_heavy_key"))
        .count()
    )
    heavy = key_counts.selectExpr(
        "_heavy_key", f"int(ceil(count / {threshold * fraction}D)) AS _salts"
    ).filter("_salts > 1")
    return HeavyKeys(None if heavy.isEmpty() else SizedTable.of(stage_table(heavy)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
    *,
    has_copies: bool = True,
    may_broadcast: bool = False,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, handling skew in the left side's join keys, including null keys.

    Heavy keys are salted to spread their rows across tasks. If there are none, both sides keep their partitioning.

    Args:
        heavy: The keys to salt. Detecting them takes an extra scan of ``left``, so if it is expensive to compute,
            pass the heavy keys of its source table.
        has_copies: False if the left rows are distinct, which lets Catalyst push filters below the salting.
        may_broadcast: True if ``right`` does not grow with the number of accidents. Spark then broadcasts it if it
            is under the session's broadcast threshold.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies of the right side.")
    if heavy is None:
        heavy = find_heavy_keys(left, on)
    if heavy:
        if left.select(*on).dtypes != right.select(*on).dtypes:
            raise TypeError(
                f"The keys {list(on)} must have the same types on both sides."
            )
        left = heavy.drawn(left, on, has_copies)
        right = heavy.copied(right, on)
        on = [*on, "salt"]
    return left.join(
        right if may_broadcast else hint_sort_merge(right), list(on), how
    ).drop("salt")
