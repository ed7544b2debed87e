"""Column-level helpers built only from Spark built-in functions (they stay in codegen)."""

from pitlane.functions.columns import (
    clean_upper,
    empty_to_null,
    finite_or_null,
    safe_div,
    strip_leading_zeros,
    explode_months,
    clip,
    no_negative_zero,
)

__all__ = [
    "clean_upper",
    "empty_to_null",
    "finite_or_null",
    "safe_div",
    "strip_leading_zeros",
    "explode_months",
    "clip",
    "no_negative_zero",
]
