"""Row numbers, lag and lead within groups that may be too large for one task.

A window sends each group to a single task. This module range-partitions the rows into evenly sized *slices*
instead, runs the windows within each slice, and carries values across slices through a small broadcast table.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadtally.operators.reshape import summarize
from roadtally.sources.workspace import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups. ``stored`` is the sorted, materialized input; ``rows`` includes the added columns."""

    keys: Sequence[str]
    stored: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Self:
        """Sort and materialize ``df`` once. Keys must not be null; without keys the whole table is one group."""
        sorted_df = df.orderBy(*keys, *order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
        materialized = materialize(sorted_df)
        return cls(keys, materialized, materialized)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy("_place")

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _with_carry(self, slice_aggregate: str, carry: Column) -> DataFrame:
        """Add the value that ``carry`` computes from the ``slice_aggregate`` of the same group's other slices.

        Only groups that cross a slice boundary have a carry value, so there are fewer such values than slices.
        """
        join_keys = [*self.keys, "_slice"]
        carry_values = summarize(
            self.stored, join_keys, _summary=slice_aggregate
        ).select(*join_keys, carry.alias("_carry"))
        return self.rows.join(
            F.broadcast(carry_values.filter("_carry IS NOT NULL")), join_keys, "left"
        )

    def with_position(self, name: str) -> Self:
        """Add the 1-based row number within each group."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_offset = self._with_carry(
            "count(*)", F.sum("_summary").over(preceding_slices)
        )
        position = F.row_number().over(self._within_slice()) + F.zeroifnull("_carry")
        return replace(self, rows=with_offset.withColumn(name, position).drop("_carry"))

    def _with_adjacent(
        self, name: str, column: str, offset: int, boundary_aggregate: str
    ) -> Self:
        value_struct = f"struct(`{column}` AS value)"
        from_adjacent_slice = F.lead("_summary", offset).over(self._across_slices())
        with_carry = self._with_carry(
            f"{boundary_aggregate}({value_struct}, _place)", from_adjacent_slice
        )
        adjacent = F.coalesce(
            F.lead(F.expr(value_struct), offset).over(self._within_slice()), "_carry"
        )
        return replace(
            self, rows=with_carry.withColumn(name, adjacent["value"]).drop("_carry")
        )

    def with_previous(self, name: str, column: str) -> Self:
        """Add the previous row's ``column`` (lag); null for the first row of a group."""
        return self._with_adjacent(name, column, -1, "max_by")

    def with_next(self, name: str, column: str) -> Self:
        """Add the next row's ``column`` (lead); null for the last row of a group."""
        return self._with_adjacent(name, column, 1, "min_by")

    def result(self) -> DataFrame:
        """Return the rows with the columns added so far, dropping the helper columns."""
        return self.rows.drop("_slice", "_place")
