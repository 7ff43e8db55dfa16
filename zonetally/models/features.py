"""Cell-level features that generalize across deliveries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_pattern(text: Column) -> Column:
    """Replace each token with its character class: ``F-9QZ 12.50`` becomes ``A-A 9.9``.

    Numeric tokens become ``9``, uppercase alphanumeric tokens ``A``, and any run of other tokens ``a``.
    """
    words_masked = F.regexp_replace(
        text, r"(?U)\b(?:[A-Z0-9]*+[\p{L}\p{N}]++(?:,? \b)?+)++", "a"
    )
    return F.regexp_replace(
        F.regexp_replace(words_masked, r"\b\d*+[A-Z][A-Z\d]*+", "A"), r"\d++", "9"
    )


def magnitude_bucket(text: Column) -> Column:
    """Return a number's signed log-scale bucket (four per doubling), or null for non-numeric text."""
    number = text.try_cast("double")
    return (F.signum(number) * F.log2(F.abs(number) + 1) * 4).try_cast("int")
