"""Path and directory helpers for any Hadoop-compatible file system. They never read row data or delete files."""

import re
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class Entry:
    """A file or directory."""

    path: str
    name: str
    is_folder: bool


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URL."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str = "*") -> list[Entry]:
    """List entries in ``folder`` that match a glob pattern, sorted by path. A missing directory has no matches."""
    fs, glob_path = _resolve(spark, join(escape_glob(folder), pattern))
    matches = (
        (status.getPath(), status.isDirectory())
        for status in fs.globStatus(glob_path) or []
    )
    return sorted(
        Entry(path.toString(), path.getName(), is_folder) for path, is_folder in matches
    )


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes, keyed by path, of each file in ``folder`` that matches a glob pattern."""
    fs, glob_path = _resolve(spark, join(escape_glob(folder), pattern))
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(glob_path) or []
        if status.isFile()
    }


def footer_rows(spark: SparkSession, path: str) -> int:
    """Return the row count recorded in a Parquet file's footer."""
    parquet, (_, hadoop_path) = spark._jvm.org.apache.parquet.hadoop, _resolve(
        spark, path
    )
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRecordCount()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if they are missing, and return its fully qualified URL."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"{path} could not be moved to {new_path}.")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)
