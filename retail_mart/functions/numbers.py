"""Numeric expressions: strict text-to-number parsing and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain decimal notation: optional sign, digits, optional fraction. No
# exponent, no thousands separators, no surrounding blanks.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A whole number, optionally written with a zero fraction ("5401.0").
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?$"

_WIDE = T.DecimalType(38, 10)


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Text -> decimal(precision, scale), rounding extra decimals half away
    from zero. NULL when the text is not plain decimal notation or the value
    does not fit the precision."""
    wide = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(_WIDE))
    return F.round(wide, scale).try_cast(T.DecimalType(precision, scale))


def parse_integer(text: Column, dtype: T.DataType = T.IntegerType(), whole_only: bool = False) -> Column:
    """Text -> integer type.

    With ``whole_only`` the text must be a whole number, a zero fraction
    allowed ("5401.0"); otherwise any decimal is accepted and rounded half
    away from zero. NULL when the text does not parse or overflows.
    """
    pattern = WHOLE_TEXT if whole_only else DECIMAL_TEXT
    wide = F.when(text.rlike(pattern), text.try_cast(_WIDE))
    return F.round(wide, 0).try_cast(dtype)


def divide_or_null(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0 when the denominator is 0 or
    blank, the way a dashboard's safe division behaves."""
    return F.coalesce(divide_or_null(numerator, denominator), F.lit(0.0))
