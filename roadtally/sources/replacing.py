"""Crash-safe directory replacement: an interruption leaves either the old or the new contents, never a mix.

New contents are staged in the sibling ``_next`` directory and, once complete, swapped in with two renames. The
old contents move to ``_previous``, where they remain until the owner cleans up that directory.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from roadtally.sources import filesystem

NEXT, PREVIOUS = "_next", "_previous"
_MARKER = "_complete"


def list_pending_replacements(spark: SparkSession, parent: str) -> list[str]:
    """List the directories in ``parent`` whose replacement is fully staged but not yet swapped in."""
    return [
        marker.path.split("/")[-2]
        for marker in filesystem.find(spark, parent, f"{NEXT}/*/{_MARKER}")
    ]


def resolve_current_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Return the path to read: the target directory, or its staging directory after a crash between the renames."""
    target_dir = filesystem.join(parent, name)
    if not filesystem.exists(spark, target_dir) and name in list_pending_replacements(
        spark, parent
    ):
        return filesystem.join(parent, NEXT, name)
    return target_dir


def finish_replacement(spark: SparkSession, parent: str, name: str) -> None:
    """Swap in the staging directory if it is marked complete."""
    target_dir = filesystem.join(parent, name)
    staging_dir = filesystem.join(parent, NEXT, name)
    if filesystem.exists(spark, filesystem.join(staging_dir, _MARKER)):
        if filesystem.exists(spark, target_dir):
            backup_dir = filesystem.make_folder(
                spark, filesystem.join(parent, PREVIOUS)
            )
            filesystem.rename(
                spark,
                target_dir,
                filesystem.join(backup_dir, f"{name}-{uuid.uuid4().hex}"),
            )
        filesystem.rename(spark, staging_dir, target_dir)


def replace_folder(
    spark: SparkSession, parent: str, name: str, write_fn: Callable[[str], object]
) -> None:
    """Create or replace a directory with the output of ``write_fn``, which must overwrite the path it is given."""
    finish_replacement(spark, parent, name)
    write_fn(filesystem.join(parent, NEXT, name))
    filesystem.touch(spark, filesystem.join(parent, NEXT, name, _MARKER))
    finish_replacement(spark, parent, name)
