"""Column expressions used across the operators (all JVM-side built-ins)."""

from retail_mart.functions.numbers import divide_or_null, divide_or_zero, parse_decimal, parse_integer
from retail_mart.functions.text import title_case

__all__ = [
    "divide_or_null",
    "divide_or_zero",
    "parse_decimal",
    "parse_integer",
    "title_case",
]
