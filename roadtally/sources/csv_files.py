"""CSV readers and writers that resolve columns by header name and preserve values verbatim."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadtally.errors import InputError
from roadtally.schemas import build_string_schema
from roadtally.sources import filesystem
from roadtally.sources.workspace import run_concurrently

# By default, Spark escapes quotes with a backslash and trims values on write.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CORRUPT_RECORD_COLUMN = "_misfit"


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Overwrite ``path`` with one CSV file per partition, including headers and preserving row order."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, sep=separator).csv(path)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lowercase the column names. Values are unchanged."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def require_columns(df: DataFrame, required_columns: Sequence[str], path: str) -> None:
    """Raise an ``InputError`` naming the file if any of ``required_columns`` is missing."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise InputError(f"{path} lacks the column {', '.join(missing_columns)}.")


def read_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    conform_schema: Callable[[DataFrame, str], DataFrame],
    keep_corrupt_records: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files whose columns differ in order and number into a single DataFrame.

    Spark applies one header to all files in a scan, so each distinct header gets its own scan. ``conform_schema``
    takes a scan's all-string DataFrame and one of its paths, and returns a DataFrame in the common schema. A path
    may be a directory; the scan fails if its files have different headers. ``keep_corrupt_records`` adds
    ``CORRUPT_RECORD_COLUMN``, which holds the raw text of records whose field count differs from the header's.
    """
    extra_columns = [CORRUPT_RECORD_COLUMN] if keep_corrupt_records else []
    if keep_corrupt_records:
        options |= {
            "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
            "columnPruning": "false",
        }

    def build_reader():
        return spark.read.options(**CSV_OPTIONS, **options, enforceSchema="false")

    headers = run_concurrently(
        spark,
        lambda path: tuple(build_reader().csv(filesystem.escape_glob(path)).columns),
        paths,
    )
    paths_by_header = defaultdict(list)
    for header, path in zip(headers, paths):
        if not header:
            raise InputError(f"{path} has no header.")
        paths_by_header[header].append(path)
    scans = []
    for header, scan_paths in paths_by_header.items():
        df = (
            build_reader()
            .schema(build_string_schema([*header, *extra_columns]))
            .csv([filesystem.escape_glob(path) for path in scan_paths])
        )
        scans.append(conform_schema(normalize_column_names(df), scan_paths[0]))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
    )
