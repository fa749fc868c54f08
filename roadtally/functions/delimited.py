"""Parsing of semicolon-delimited text into lines and fields.

Spark's CSV reader silently repairs malformed quoting. Malformed lines in delivered files must be rejected
individually instead, so the files are parsed with these stricter expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either quoted, with inner quotes escaped by doubling, or does not start with a quote.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^;]*+)'


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, keeping empty lines and stripping any leading byte-order mark."""
    text = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def blank_quoted_fields(record: Column) -> Column:
    """Replace well-formed quoted fields with empty strings, so every remaining semicolon is a delimiter."""
    return F.regexp_replace(record, r'(^\s*|;)"(?:[^"]++|"")*+"', "$1")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({_FIELD_PATTERN});")
    )
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"),
        F.transform(quoted_fields, _unquote),
    )
