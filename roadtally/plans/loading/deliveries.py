"""Validate and parse delivered files with varying column layouts.

An entire file is rejected if it targets an unknown table, has no header, or its header contains an unknown,
duplicate or incorrectly quoted column name. In the remaining files, a line is rejected if it has malformed quoting
or more fields than the header. Missing fields and columns become null. Empty lines are skipped but count towards
line numbers. Each input row holds a whole file, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.delimited import split_fields, split_lines
from roadtally.functions.text import ascii_lower
from roadtally.functions.values import null_if_missing
from roadtally.operators.reshape import evaluate_once
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources.tables import TableFolder, write_table
from roadtally.sources.workspace import resolve_output_path


def _expected_columns() -> Column:
    """Return the column names of a file's target raw table, or null if the table is unknown."""
    cases = " ".join(
        f"WHEN '{table}' THEN array{columns}" for table, columns in RAW_COLUMNS.items()
    )
    return F.expr(f"CASE table_name {cases} END")


def validate_files(deliveries: DataFrame) -> DataFrame:
    """Return each file with its ``lines``, ``header``, header line number and any rejection reason (``fault``)."""
    files = evaluate_once(deliveries, lines=split_lines(F.col("contenu"))).drop(
        "contenu"
    )
    files = evaluate_once(
        files,
        header_no=F.expr(
            "int(array_position(transform(lines, line -> line != ''), true))"
        ),
    )
    header_names = F.transform(
        split_fields(F.expr("get(lines, header_no - 1)")),
        lambda name: ascii_lower(F.trim(name)),
    )
    expected_columns = _expected_columns()
    is_valid_header = F.array_size(
        F.array_intersect("header", expected_columns)
    ) == F.array_size("header")
    rejection_reason = (
        F.when(expected_columns.isNull(), "unknown_table")
        .when(F.expr("header_no = 0"), "no_header")
        .when(F.isnull("header") | ~is_valid_header, "bad_header")
    )
    return evaluate_once(files, header=header_names).withColumn(
        "fault", rejection_reason
    )


def validate_lines(files: DataFrame) -> DataFrame:
    """Explode validated files into data lines, each with its parsed ``fields`` or a rejection ``reason``.

    ``places`` holds the field index of each target table column. A rejected file produces a single row with
    ``line_no`` 0 and a null ``line``.
    """
    field_indices = F.transform(
        _expected_columns(),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    lines = (
        files.withColumn("places", field_indices)
        .selectExpr(
            "file_id",
            "table_name",
            "places",
            "size(header) AS width",
            "header_no",
            "fault",
            "posexplode_outer(if(fault IS NULL, lines, NULL)) AS (offset, line)",
        )
        .filter("fault IS NOT NULL OR (offset >= header_no AND line != '')")
    )
    return evaluate_once(lines, fields=split_fields(F.col("line"))).selectExpr(
        "file_id",
        "coalesce(offset + 1, 0) AS line_no",
        "table_name",
        """CASE WHEN fault IS NOT NULL THEN fault
                WHEN fields IS NULL THEN 'bad_quote'
                WHEN size(fields) > width THEN 'too_many_fields' END AS reason""",
        "line",
        "places",
        "fields",
    )


def get_accepted_rows(lines: DataFrame, table: str) -> DataFrame:
    """Return the valid lines for one raw table as ``file_id``, ``line_no`` and that table's columns."""
    valid_lines = lines.filter(f"table_name = '{table}' AND reason IS NULL")
    column_exprs = (
        f"get(fields, places[{index}]) AS `{name}`"
        for index, name in enumerate(RAW_COLUMNS[table])
    )
    parsed_rows = valid_lines.selectExpr("file_id", "line_no", *column_exprs)
    return parsed_rows.withColumns(
        {name: null_if_missing(f"`{name}`") for name in RAW_COLUMNS[table]}
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected files and lines, with the rejection reason and the original line text."""
    return lines.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "table_name", "reason", "line"
    )


def parse_delivered_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered accident files, including redeliveries, into the fixed accident schema."""
    return get_accepted_rows(
        validate_lines(validate_files(TableFolder(spark, data_dir)["livraisons"])),
        "caract",
    )


def quarantine_bad_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rejected files and lines to a quarantine table, with the rejection reason."""
    lines = validate_lines(validate_files(TableFolder(spark, data_dir)["livraisons"]))
    return write_table(
        get_rejected_lines(lines), resolve_output_path(spark, "quarantine", output_dir)
    )
