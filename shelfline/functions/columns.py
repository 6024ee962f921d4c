"""Column-level building blocks.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day written exactly as yyyy-MM-dd.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_or_null(c) -> Column:
    """Text to DATE when it is a real calendar day written yyyy-MM-dd, else NULL.

    A cast alone would accept ``2025-1-5`` or a trailing time; the pattern guard
    rejects those, and the cast yields NULL for impossible days such as
    ``2025-02-30``.
    """
    c = col_of(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), c.try_cast("date"))


def no_nan(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col_of(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den when den > 0, else 0 (NULL num over a positive den stays NULL)."""
    num, den = col_of(num), col_of(den)
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def ratio_or_null(num, den) -> Column:
    """num / den, NULL when den is zero or NULL."""
    num, den = col_of(num), col_of(den)
    return F.when(den != 0, num.cast("double") / den)


def yyyymmdd(day) -> Column:
    """DATE to the integer yyyymmdd, NULL for NULL."""
    day = col_of(day)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_start(day) -> Column:
    return F.trunc(col_of(day), "month")


def normalize_spaces(c) -> Column:
    """Collapse every run of Unicode white space to one space, trim, blank to NULL."""
    c = col_of(c)
    collapsed = F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    return F.when(collapsed != "", collapsed)


# First number of a pack-size text: digits, optionally a comma or point and more digits.
FIRST_NUMBER_PATTERN = r"(\d+(?:[.,]\d+)?)"


def first_number(c) -> Column:
    """First number in the text, comma read as decimal point, rounded to 2 places."""
    c = col_of(c)
    raw = F.regexp_extract(c, FIRST_NUMBER_PATTERN, 1)
    value = F.regexp_replace(raw, ",", ".").try_cast("double")
    return F.when(raw != "", F.round(value, 2))


def whole_word_unit(c, word: str) -> Column:
    """True when ``word`` occurs in the text as a whole word, ignoring case.

    A whole word is bounded by characters that are neither letters nor digits
    (or the ends of the text).
    """
    c = col_of(c)
    return c.rlike(r"(?i)(?<![\p{L}\p{N}])" + word + r"(?![\p{L}\p{N}])")
