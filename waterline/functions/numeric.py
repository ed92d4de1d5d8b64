"""Number policy shared by every report.

Money, prices and rates stay DECIMAL through aggregation so that sums do not
depend on partitioning; ratios use ``try_divide`` so a zero denominator gives
NULL; rounding is half away from zero on those exact values; results are
cast to DOUBLE only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def hundred() -> Column:
    return F.lit(100).cast(DecimalType(3, 0))


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: str) -> Column:
    """A decimal literal with exactly the written digits, e.g. dec('0.97')."""
    digits = value.lstrip("-")
    scale = len(digits.split(".")[1]) if "." in digits else 0
    precision = max(len(digits.replace(".", "")), scale + 1)
    return F.lit(value).cast(DecimalType(precision, scale))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col_(num), col_(den))


def mean(c: Column | str) -> Column:
    """Plain mean of the non-null values, computed as an exact decimal quotient."""
    c = col_(c)
    return F.try_divide(F.sum(c), F.count(c))


def round_to(c: Column | str, places: int) -> Column:
    """Round half away from zero (exact on decimals) and return a DOUBLE."""
    return F.round(col_(c), places).cast("double")


def pct(c: Column | str, places: int = 1) -> Column:
    """100 x a fraction, rounded to ``places`` and returned as DOUBLE."""
    return F.round(col_(c) * hundred(), places).cast("double")


def exact_pct(part: Column | str, whole: Column | str, places: int = 1) -> Column:
    """100 x part / whole as a decimal, rounded half away from zero; NULL when whole is 0 or NULL.

    Both sides are narrowed first, because a decimal division keeps few digits
    behind the point when its operands are as wide as sums are typed.
    """
    part, whole = (col_(c).cast(DecimalType(20, 2)) for c in (part, whole))
    return F.round(F.try_divide(part * hundred(), whole), places)


def round_quotient(num: Column | str, den: Column | str, places: int, times: int = 1) -> Column:
    """``times`` x num / den, rounded half away from zero once, as DOUBLE; NULL when den is 0 or NULL.

    Both are decimals or whole numbers.  The quotient is never cut before it is rounded: twice the
    numerator plus the denominator is divided by twice the denominator in whole numbers.
    """
    num, den = (col_(c).cast(DecimalType(26, 4)) for c in (num, den))
    scaled = F.abs(num) * F.lit(2 * times * 10**places).cast(DecimalType(10, 0))
    whole = F.abs(den)
    steps = F.call_function("div", scaled + whole, F.nullif(whole * F.lit(2).cast(DecimalType(1, 0)), F.lit(0)))
    return F.when((num < 0) != (den < 0), -steps).otherwise(steps).cast("double") / 10**places


def index_to(own: Column | str, base: Column | str) -> Column:
    """100 x own / base as a whole number (DOUBLE), rounded half away from zero.

    Eight places are kept first, so that a half stays a half although the
    averages behind it have no finite decimal form.
    """
    own, base = (col_(c).cast(DecimalType(20, 12)) for c in (own, base))
    return F.round(F.round(F.try_divide(own * hundred(), base), 8), 0).cast("double")


def as_double(c: Column | str) -> Column:
    return col_(c).cast("double")


def truncate_to_long(c: Column | str) -> Column:
    """Truncate toward zero to a whole number (BIGINT)."""
    return col_(c).cast("long")


def pct_change(curr: Column | str, prev: Column | str) -> Column:
    """100 x (curr - prev) / prev; NULL when prev is NULL or 0."""
    curr, prev = col_(curr), col_(prev)
    return F.try_divide((curr - prev) * hundred(), prev)


def rounded_change(curr: Column | str, prev: Column | str, places: int = 1) -> Column:
    """``pct_change`` of exact values, rounded once."""
    curr, prev = col_(curr), col_(prev)
    return round_quotient(curr - prev, prev, places, times=100)


def fraction(num: Column | str, den: Column | str) -> Column:
    """num / den in DOUBLE for unrounded ratios; NULL when den is 0 or NULL.

    Decimal division keeps only a handful of digits once the operands are
    wide, so reports that publish a ratio unrounded divide in double
    precision instead (the operands stay exact decimals up to this point).
    """
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))
