"""Parsing of raw strings into typed values, independent of ANSI mode and time zone. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def _extract_full_match(column: str, pattern: str) -> Column:
    """Return the column value if it fully matches ``pattern``, ignoring surrounding spaces; otherwise null."""
    return F.expr(rf"if({column} RLIKE r'^ *(?:{pattern}) *\z', {column}, NULL)")


def null_if_missing(expr: str) -> Column:
    """Replace exact missing-value tokens with null. ``expr`` is a column name or SQL expression."""
    return F.expr(f"if({expr} IN ({_MISSING_TOKENS_SQL}), NULL, {expr})")


def number(column: str) -> Column:
    """Parse one to nine digits as an integer. Anything else is null, including the "not recorded" sentinel -1."""
    return _extract_full_match(column, "[0-9]{1,9}").cast("int")


def finite_number(column: str) -> Column:
    """Parse a finite decimal number as a double, allowing a sign and surrounding whitespace."""
    value = _extract_full_match(
        column, r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"
    ).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def month_label(column: str) -> Column:
    """Parse an integer from 1 to 12 into a two-digit month string, ignoring surrounding whitespace."""
    month = _extract_full_match(column, r"\s*\+?0*(?:1[0-2]|[1-9])\s*").cast("int")
    return F.lpad(month.cast("string"), 2, "0")


def parse_date(year: str, month: str, day: str) -> Column:
    """Build a date from year, month and day columns, or null if it is invalid or outside the years 2000 to 2099."""
    midnight = [F.lit(0)] * 3
    valid_year = _extract_full_match(year, "0{0,5}20[0-9]{2}").cast("int")
    return F.try_make_timestamp_ntz(
        valid_year, number(month), number(day), *midnight
    ).cast("date")


def parse_utc_timestamp(date: Column, time_column: str) -> Column:
    """Combine a date and an ``H:MM`` or ``HH:MM`` time into a timestamp, interpreting the time as UTC."""
    time = _extract_full_match(time_column, "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]")
    hours = F.substring_index(time, ":", 1).cast("int")
    minutes = F.substring_index(time, ":", -1).cast("int")
    return F.timestamp_seconds(
        F.unix_date(date).cast("long") * SECONDS_PER_DAY + hours * 3600 + minutes * 60
    )


def parse_decimal_degrees(column: str) -> Column:
    """Parse a coordinate with a decimal comma or point as a double, without range validation."""
    return F.replace(
        _extract_full_match(column, "-?[0-9]+(?:[.,][0-9]+)?"), F.lit(","), F.lit(".")
    ).cast("double")


def position(lat: str, lon: str) -> tuple[Column, Column]:
    """Parse and validate a pair of latitude and longitude columns.

    Both are null if either is malformed or out of range, or for (0, 0), the sentinel for an unknown location.
    """
    lat_deg = parse_decimal_degrees(lat)
    lon_deg = parse_decimal_degrees(lon)
    is_valid = (
        (F.abs(lat_deg) <= 90)
        & (F.abs(lon_deg) <= 180)
        & ((lat_deg != 0) | (lon_deg != 0))
    )
    return F.when(is_valid, lat_deg), F.when(is_valid, lon_deg)


def epoch_minute(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / 60)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)
