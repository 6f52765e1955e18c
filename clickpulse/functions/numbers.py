"""Strict number reading for values written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional sign and ASCII digits, nothing else (no spaces, separators or
#: full-width digits). ``\z`` ends the match at the true end of the text.
_INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
#: A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL_SHAPE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def strict_bigint(text: Column) -> Column:
    """The 64-bit integer the text spells, or null (bad shape or out of range)."""
    return F.when(text.rlike(_INTEGER_SHAPE), text.try_cast("bigint"))


def price_or_zero(text: Column) -> Column:
    """A store price: the strict integer, else 0 (a failed parse adds nothing)."""
    return F.coalesce(strict_bigint(text), F.lit(0).cast("bigint"))


def strict_double(text: Column) -> Column:
    """The decimal number the text spells, or null."""
    return F.when(text.rlike(_DECIMAL_SHAPE), text.try_cast("double"))
