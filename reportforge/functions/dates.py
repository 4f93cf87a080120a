"""Date and age generalization as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws

# Date layouts found in exported workbooks, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd", "yyyyMMdd")


def parse_date(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse trimmed text with the first matching layout; null when none fits.

    A time of day is dropped.  Uses ``try_to_timestamp`` so bad values give
    null instead of failing the task under ANSI mode.
    """
    t = trim_ws(c.cast("string"))
    return F.coalesce(*[F.to_date(F.try_to_timestamp(t, F.lit(f))) for f in formats])


def normalize_date_text(c: Column) -> Column:
    """``yyyy-MM-dd`` when the value parses, else the value itself."""
    d = parse_date(c)
    return F.when(d.isNotNull(), F.date_format(d, "yyyy-MM-dd")).otherwise(c)


def generalize_date(c: Column, unit: str) -> Column:
    """First day of the month (``month``) or year (``year``) as ``yyyy-MM-dd``."""
    return F.date_format(F.trunc(parse_date(c), unit), "yyyy-MM-dd")


def month_to_first_day(c: Column) -> Column:
    return generalize_date(c, "month")


def year_to_january_first(c: Column) -> Column:
    return generalize_date(c, "year")


def parse_number(c: Column) -> Column:
    """Numeric value of text such as ``47`` or ``47.0``; null otherwise."""
    t = trim_ws(c.cast("string"))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def age_group(c: Column, width: int) -> Column:
    """``floor(age / width) * width`` as plain text; null for non-numbers."""
    a = parse_number(c)
    return F.when(a.isNotNull(), (F.floor(a / width) * width).cast("long").cast("string"))


def age_to_5year_group(c: Column) -> Column:
    """The shipped "5-year" policy: zeroes the last digit (47 -> 40, 7 -> 0)."""
    return age_group(c, 10)


def age_to_10year_group(c: Column) -> Column:
    """The shipped "10-year" policy: zeroes the last two digits, written with at
    least two digits (47 -> 00, 103 -> 100)."""
    g = age_group(c, 100)
    return F.when(g.isNotNull(), F.lpad(g, F.greatest(F.length(g), F.lit(2)), "0"))
