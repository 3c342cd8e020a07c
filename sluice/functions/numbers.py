"""Numbers read out of display text: money amounts and salary ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(\d+(?:\.\d+)?)"


def money(text: Column) -> Column:
    """``$1,234.50`` as 1234.5: currency signs, commas and blanks removed; NULL if
    no number remains."""
    cleaned = F.regexp_replace(text, r"[$,\s]", "")
    return F.when(cleaned.rlike(r"^-?\d+(\.\d+)?$"), cleaned.try_cast("double"))


def first_number(text: Column) -> Column:
    """The first number in the text (commas inside it ignored); NULL when none."""
    found = F.regexp_extract(F.regexp_replace(text, ",", ""), _NUMBER, 1)
    return F.nullif(found, F.lit("")).try_cast("double")


def range_midpoint(text: Column) -> Column:
    """Midpoint of ``lo - hi`` text (such as ``$50,000 - $70,000``); a single
    number is its own midpoint; NULL when there is none."""
    plain = F.regexp_replace(text, ",", "")
    lo = F.nullif(F.regexp_extract(plain, _NUMBER + r"\D+" + _NUMBER, 1), F.lit("")).try_cast("double")
    hi = F.nullif(F.regexp_extract(plain, _NUMBER + r"\D+" + _NUMBER, 2), F.lit("")).try_cast("double")
    return F.coalesce((lo + hi) / 2, first_number(text))


def range_text(lo: Column, hi: Column, unit: str = "$") -> Column:
    """``$lo - $hi`` display text; one side alone when the other is NULL."""
    def fmt(c: Column) -> Column:
        return F.concat(F.lit(unit), F.format_number(c, 0))

    return (F.when(lo.isNotNull() & hi.isNotNull(), F.concat(fmt(lo), F.lit(" - "), fmt(hi)))
            .when(lo.isNotNull(), fmt(lo)).when(hi.isNotNull(), fmt(hi)))


def safe_ratio(num: Column, den: Column, digits: int | None = None) -> Column:
    """``num / den`` as a double, NULL for a zero or NULL denominator."""
    r = F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))
    return F.round(r, digits) if digits is not None else r
