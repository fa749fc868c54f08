"""Text normalisation for names and addresses."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_nfc(text: Column | str) -> Column:
    """Normalise text to Unicode NFC.

    Spark has no built-in for this, so call the ICU library it bundles for collations. This avoids sending
    rows to Python workers.
    """
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.isnotnull(text), composed)


def street_name(address: Column | str) -> Column:
    """Extract the street name: apply NFC, lowercase, collapse whitespace and strip the house number."""
    cleaned = F.trim(
        F.regexp_replace(F.lower(normalize_nfc(address)), r"[ \xa0\t\r\n]+", " ")
    )
    return F.regexp_replace(cleaned, "^[0-9]+,? ", "")
