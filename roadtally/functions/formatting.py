"""Rounding, and the texts shown in reports and map tooltips."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

# The tooltip of a map marker, one line per figure.
MARKER_LABEL_TEMPLATE = "<br>".join(
    [
        "%s",
        "🟥 Accidents : %s",
        "🚗 Véhicules : %s",
        "💀 Gravité moyenne : %s",
        "👨 Hommes : %s (%s)",
        "👩 Femmes : %s (%s)",
    ]
)


def round_metric(value: Column) -> Column:
    """Two decimals as NumPy gives them. ``round`` and ``bround`` both differ from it near ties."""
    return F.rint(value * 100) / 100


def format_nullable(text: Column | str) -> Column:
    """``N/A`` in place of null."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def format_decimal(value: Column | str, decimals: int, unit: str = "") -> Column:
    """A number with a fixed count of decimals, exact ties going to the even digit."""
    return format_nullable(
        F.concat(F.replace(F.format_number(value, decimals), F.lit(",")), F.lit(unit))
    )


def format_total(count: Column | str) -> Column:
    """A count with commas between its thousands."""
    return F.format_number(count, 0)


def sex_percentages(men: Column, women: Column) -> tuple[Column, Column]:
    """Men and women as percentages of their sum; null when there is nobody."""
    everyone = men + women
    return F.try_divide(men, everyone) * 100, F.try_divide(women, everyone) * 100


def marker_radius(accidents: Column | str) -> Column:
    """A radius in pixels that makes a marker's area grow about in step with its count."""
    return F.sqrt(accidents) + 3


def format_marker_label(
    name: Column,
    accidents: Column,
    vehicles: Column,
    men: Column,
    women: Column,
    severity: Column,
) -> Column:
    """The tooltip of one commune. The name is not escaped."""
    men_share, women_share = (
        format_decimal(share, 1, "%") for share in sex_percentages(men, women)
    )
    figures = (
        accidents,
        vehicles,
        format_decimal(severity, 2),
        men,
        men_share,
        women,
        women_share,
    )
    return F.format_string(MARKER_LABEL_TEMPLATE, format_nullable(name), *figures)
