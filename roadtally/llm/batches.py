"""Helpers for running NumPy and Arrow code over a text column in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are 10 to 20 times the size of the input text.
SLICE_BYTES = 2 << 20


def to_utf8_bytes(text_col: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return row ranges of about ``slice_bytes`` each. A longer text is never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return list(
        pairwise(
            [
                *np.flatnonzero(np.diff(starts // slice_bytes, prepend=-1)).tolist(),
                len(texts),
            ]
        )
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], slice_bytes):
            yield batch[start:end]


def apply_text_udf(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing it slices of the texts as UTF-8 bytes."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in slice_bounds(texts, slice_bytes):
                yield func(texts[start:end])

    return F.arrow_udf(map_slices, from_arrow_type(return_type))(
        to_utf8_bytes(text_col)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and append its fields as columns, replacing any with the same names."""
    field_names = df.select(struct_col).schema[0].dataType.fieldNames()
    aliases = [unique_column_name(df, name) for name in field_names]
    expanded_df = df.select("*", F.inline(F.array(struct_col)).alias(*aliases))
    return expanded_df.drop(*field_names).withColumnsRenamed(
        dict(zip(aliases, field_names))
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
