"""Reshaping and aggregation helpers shared across jobs."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.operators.sizing import repartition_by_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarize(
    rows: DataFrame, by: Sequence[Column | str], **aggregates: Column | str
) -> DataFrame:
    """Group and aggregate. Each keyword maps an output column name to a Column or a SQL expression."""
    return rows.groupBy(*by).agg(
        *(
            F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
            for name, expr in aggregates.items()
        )
    )


def sum_aggregates(*columns: str) -> dict[str, str]:
    """Build aggregates for ``summarize`` that sum each column and keep its name."""
    return {name: f"sum(`{name}`)" for name in columns}


def with_global_aggregates(rows: DataFrame, **aggregates: Column | str) -> DataFrame:
    """Add whole-table aggregates to every row using a single scalar subquery."""
    subquery = summarize(rows, [], **aggregates).select(F.struct(*aggregates)).scalar()
    return rows.withColumn("overall", subquery).select(*rows.columns, "overall.*")


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once. They come last in the result.

    Catalyst inlines a projected expression into every filter and lambda that uses it. It cannot inline generator
    output, so the columns are passed through a single-row generator.
    """
    passthrough_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.withColumns(columns).selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(columns)})))"
    )


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], needed: Iterable[str]
) -> DataFrame:
    """Return the maximum row per key, comparing the ``order`` columns lexicographically with nulls lowest.

    Columns after the last ``needed`` one only break ties between rows that agree on all needed columns, so they
    are neither read nor returned. Duplicates are combined map-side before the shuffle, however many there are.
    """
    sort_columns = order[: max((order.index(name) + 1 for name in needed), default=0)]
    if not sort_columns:
        return rows.select(*keys).distinct()
    packed = evaluate_once(rows, fields=F.struct(*sort_columns))
    return summarize(packed, keys, greatest="max(fields)").select(*keys, "greatest.*")


def cells(
    rows: DataFrame, table_name: str, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``table_name``, ``column_name`` and ``value``."""
    return rows.unpivot(list(keep), list(columns), "column_name", "value").withColumn(
        "table_name", F.lit(table_name)
    )


def _count_values_per_batch(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``column_no``, ``value`` and its count ``n`` per Arrow batch, holding one batch in memory at a time."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.columns[: len(by)]
            for column_index, values in enumerate(batch.columns[len(by) :]):
                groups = pa.table([*keys, values], [*by, "value"]).group_by(
                    [*by, "value"], use_threads=False
                )
                counts = groups.aggregate([([], "count_all")]).rename_columns(
                    [*by, "value", "n"]
                )
                yield from counts.append_column(
                    "column_no", pa.repeat(column_index, counts.num_rows)
                ).to_batches()

    schema = rows.selectExpr(
        *by, f"if(true, `{columns[0]}`, NULL) AS value", "0L AS n", "0L AS column_no"
    ).schema
    return rows.select(*by, *columns).mapInArrow(count_values, schema)


def count_column_values(
    rows: DataFrame,
    table_name: str,
    columns: Sequence[str],
    by: Sequence[str] = (),
    few_values: bool = True,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the count ``n`` of each value in each of ``columns``. Columns are grouped by index and named afterwards.

    With ``few_values``, for low-cardinality columns such as codes, each task keeps a count of every value it reads.
    Otherwise the columns, which must share a type, are counted per batch and the partial counts are summed in
    partitions of bounded size. Sizing those takes an extra scan, unless ``n_rows`` gives an approximate row count.
    """
    group_keys = [*by, "column_no", "value"]
    if few_values:
        values = rows.select(
            *by, F.posexplode(F.array(*columns)).alias("column_no", "value")
        )
        counts = summarize(values, group_keys, n="count(*)")
    else:
        n_rows = rows.count() if n_rows is None else n_rows
        counts = summarize(
            repartition_by_keys(
                _count_values_per_batch(rows, columns, by), group_keys, n_rows
            ),
            group_keys,
            n="sum(n)",
        )
    quoted_names = ", ".join(f"'{name}'" for name in columns)
    return counts.selectExpr(
        *by,
        f"'{table_name}' AS table_name",
        f"array({quoted_names})[column_no] AS column_name",
        "value",
        "n",
    )
