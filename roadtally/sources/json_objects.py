"""Extract nested objects from JSON files in parallel, regardless of file layout.

Files are split on closing braces. Prefix sums of quote and brace counts determine whether each fragment starts
inside a string and at what nesting depth, which identifies the object it belongs to.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.operators.reshape import summarize
from roadtally.sources.tables import stage_table

_SPLIT_KEY = ["file", "split"]

# Matches everything up to the next opening brace outside a string literal.
_TO_BRACE = r'(?:"(?:[^"\\]++|\\.)*+"|[^{"]++)*+'


def read_text_pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Split text on ``separator`` into ``value`` rows. ``split`` and ``place`` give their order within a ``file``."""
    return spark.read.text(path, lineSep=separator).selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
    )


def _with_prefix_sum(
    fragments: DataFrame, output_col: str, value_expr: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_expr`` within each file. Only one row per split is broadcast."""
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_fragments = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = summarize(fragments, _SPLIT_KEY, carry=f"sum({value_expr})").withColumn(
        "carry", F.sum("carry").over(preceding_splits)
    )
    prefix_sum = F.zeroifnull("carry") + F.zeroifnull(
        F.sum(F.expr(value_expr)).over(preceding_fragments)
    )
    return (
        fragments.join(F.broadcast(stage_table(offsets)), _SPLIT_KEY)
        .withColumn(output_col, prefix_sum)
        .drop("carry")
    )


def _with_nesting_depth(fragments: DataFrame) -> DataFrame:
    """Add the object nesting ``depth`` at the start of each fragment, and its net change as ``step``."""
    without_escapes = F.regexp_replace("value", r"\\.", "")
    with_counts = fragments.withColumns(
        {
            "quotes": F.regexp_count(without_escapes, F.lit('"')),
            "braces": F.regexp_count(without_escapes, F.lit(r"\{")),
            "unquoted": F.regexp_count(
                F.regexp_replace(without_escapes, '"[^"]*+"?', ""), F.lit(r"\{")
            ),
        }
    )
    depth_delta = "if(earlier % 2 = 0, unquoted, braces - unquoted) - if((earlier + quotes) % 2 = 0, 1, 0)"
    with_deltas = _with_prefix_sum(
        stage_table(with_counts), "earlier", "quotes"
    ).withColumn("step", F.expr(depth_delta))
    return _with_prefix_sum(with_deltas, "depth", "step")


def read_json_objects(spark: SparkSession, path: str, array_field: str) -> DataFrame:
    """Return the ``json`` text of objects one level deep in files whose root object has the array ``array_field``.

    For any other file, such as a sequence of objects, return the top-level objects with ``nested`` false. A file
    truncated between two objects yields a row with null ``json``. ``file``, ``split`` and ``place`` order the rows.
    """
    fragments = _with_nesting_depth(read_text_pieces(spark, path, "}"))
    closes_root_object = F.expr("depth + step = 0 AND step <= 0") & ~F.col(
        "value"
    ).rlike(r",\s*\z")
    file_flags = summarize(
        fragments,
        ["file"],
        nested=F.bool_or(
            (F.col("depth") <= 1) & F.col("value").rlike(rf'"{array_field}"\s*:\s*\[')
        ),
        closed=F.bool_or(closes_root_object),
    )
    with_flags = fragments.join(F.broadcast(stage_table(file_flags)), "file")
    objects = summarize(
        _with_prefix_sum(
            with_flags,
            "object",
            "int(depth + step <= int(nested) AND (earlier + quotes) % 2 = 0)",
        ),
        ["file", "nested", "closed", "object"],
        first="min(struct(split, place))",
        text="array_join(sort_array(collect_list(struct(split, place, value))).value, '}') || '}'",
    )
    is_first_nested = F.col("nested") & (F.col("object") == 0)
    prefix_pattern = F.when(is_first_nested, rf"^{_TO_BRACE}\{{{_TO_BRACE}").otherwise(
        f"^{_TO_BRACE}"
    )
    text = F.when(F.col("closed"), F.regexp_replace("text", prefix_pattern, ""))
    return objects.select("file", "first.*", "nested", text.alias("json")).filter(
        "json IS DISTINCT FROM ''"
    )
