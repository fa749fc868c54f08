"""Normalisation of commune and department codes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_WIDTH = 5


@dataclass(frozen=True)
class CityRule:
    """Maps codes starting with ``prefix`` to the city code ``target``, except those in ``exemptions``."""

    prefix: str
    target: str
    exemptions: tuple[str, ...] = ()


# Paris, Lyon and Marseille, whose districts are reported under their own codes.
CITY_RULES = (
    CityRule("75", "75056"),
    CityRule("69", "69123", exemptions=("69000",)),
    CityRule("13", "13055", exemptions=("13000",)),
)

# Inclusive range of the actual district codes for each city.
CITY_DISTRICTS = {
    "75056": ("75101", "75120"),
    "69123": ("69381", "69389"),
    "13055": ("13201", "13216"),
}

# Overseas departments have three-character codes with these prefixes.
OVERSEAS_PREFIXES = ("97", "98")


def truncate_code(code: Column | str) -> Column:
    """Truncate a code to five characters, preserving whitespace and case."""
    return F.substring(code, 1, CODE_WIDTH)


def zero_pad(text: Column | str, width: int = CODE_WIDTH) -> Column:
    """Left-pad text with zeros. Unlike ``lpad``, this never truncates and pads after any leading sign."""
    sign = F.substring(text, 1, 1)
    return (
        F.when(F.length(text) >= width, F.col(text) if isinstance(text, str) else text)
        .when(
            sign.isin("+", "-"),
            F.concat(sign, F.lpad(F.substring(text, 2, width), width - 1, "0")),
        )
        .otherwise(F.lpad(text, width, "0"))
    )


def match_city_code(
    raw: Column | str, rules: Sequence[CityRule] = CITY_RULES
) -> Column:
    """Return the target of the first rule that matches a raw code, or null if none matches."""
    code = truncate_code(raw)
    targets = []
    for rule in rules:
        is_match = code.startswith(rule.prefix)
        if rule.exemptions:
            is_match &= ~code.isin(*rule.exemptions)
        targets.append(F.when(is_match, rule.target))
    return F.coalesce(*targets) if targets else F.lit(None).cast("string")


def commune_code(raw: Column | str, rules: Sequence[CityRule] = CITY_RULES) -> Column:
    """Normalise a raw commune code to the code used for aggregation.

    Rules are applied before zero-padding, so ``1342`` maps to Marseille while ``01342`` is unchanged. This
    matches how the published series has always been computed.
    """
    return F.coalesce(match_city_code(raw, rules), zero_pad(truncate_code(raw)))


def strict_commune_code(raw: Column | str) -> Column:
    """Resolve a raw code to its actual commune. Unlike ``commune_code``, only district codes roll up to a city."""
    code = zero_pad(truncate_code(F.upper(F.trim(raw))))
    return F.coalesce(
        *(
            F.when(code.between(*code_range), city)
            for city, code_range in CITY_DISTRICTS.items()
        ),
        code
    )


def department_code(com_insee: Column | str) -> Column:
    """Extract the department code from a normalised commune code."""
    is_overseas = F.substring(com_insee, 1, 2).isin(*OVERSEAS_PREFIXES)
    return F.left(com_insee, F.when(is_overseas, 3).otherwise(2))
