"""Shuffle partition sizing by row count, so that per-task memory does not grow with the table.

Spark sizes tasks by compressed bytes, but rows of short codes take many times that space in a hash table or a sort.
"""

import math
from collections.abc import Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame

from roadtally.sources import filesystem
from roadtally.sources.workspace import run_concurrently

# Target number of rows per task.
TASK_ROWS_SETTING = "spark.roadtally.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

# Above this many partitions, Spark by default buffers a task's shuffle output instead of streaming it to files.
# Tasks may therefore exceed the target by up to MAX_OVERFILL_FACTOR before more partitions are used.
STREAMED_PARTITIONS = 200
MAX_OVERFILL_FACTOR = 8

# Maximum number of Parquet footers read to estimate a row count, regardless of table size.
MAX_SAMPLED_FOOTERS = 24


def estimate_rows(table: DataFrame) -> int:
    """Estimate the row count of an entire stored table. The estimate only sizes shuffles and never affects results.

    A ``count`` runs a job that opens every file. This groups files of similar size instead and extrapolates rows
    per byte from one footer per group, which is exact when each group has one file. Non-Parquet tables use ``count``.
    """
    spark = table.sparkSession
    paths = [unquote(url) for url in table.inputFiles()]
    if not paths or not all(path.endswith(".parquet") for path in paths):
        return table.count()
    file_sizes = {}
    for folder in {path.rpartition("/")[0] for path in paths}:
        file_sizes |= filesystem.get_file_sizes(spark, folder, "[!._]*.parquet")
    sorted_paths = sorted(
        (path for path in file_sizes if file_sizes[path]),
        key=file_sizes.get,
        reverse=True,
    )
    groups = batched(sorted_paths, math.ceil(len(paths) / MAX_SAMPLED_FOOTERS))

    def estimate_group_rows(group: Sequence[str]) -> int:
        return (
            filesystem.footer_rows(spark, group[0])
            * sum(map(file_sizes.get, group))
            // file_sizes[group[0]]
        )

    return sum(run_concurrently(spark, estimate_group_rows, groups))


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, sized for ``n_rows`` rows. Grouping by the same keys then needs no further shuffle."""
    spark = df.sparkSession
    target_partitions = n_rows / int(
        spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(target_partitions, STREAMED_PARTITIONS),
        target_partitions / MAX_OVERFILL_FACTOR,
    )
    return df.repartition(math.ceil(n_partitions), *keys)
