"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from shelfline.functions.columns import (
    col_of,
    day_or_null,
    first_number,
    month_start,
    no_nan,
    normalize_spaces,
    ratio_or_null,
    ratio_or_zero,
    whole_word_unit,
    yyyymmdd,
)

__all__ = [
    "col_of", "day_or_null", "first_number", "month_start", "no_nan", "normalize_spaces",
    "ratio_or_null", "ratio_or_zero", "whole_word_unit", "yyyymmdd",
]
