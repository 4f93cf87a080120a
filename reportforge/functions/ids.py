"""Patient-ID normalization as Column expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws


def pad_id(c: Column, width: int = 8) -> Column:
    """Trim; an all-ASCII-digit ID loses its leading zeros and is left-padded
    with zeros to at least ``width`` (longer IDs stay whole).  Other values are
    the trimmed text; null stays null.

    Works on strings throughout, so IDs longer than any integer type survive.
    """
    t = trim_ws(c)
    stripped = F.regexp_replace(t, r"^0+(?=.)", "")
    padded = F.lpad(stripped, F.greatest(F.length(stripped), F.lit(width)), "0")
    return F.when(t.rlike(r"^[0-9]+$"), padded).otherwise(t)


def drop_float_suffix(c: Column) -> Column:
    """``770077.0`` -> ``770077``: a whole-number float exported from a sheet."""
    return F.regexp_replace(c, r"^([0-9]+)\.0+$", "$1")


def normalize_patient_id(c: Column, width: int = 8) -> Column:
    """Trim, drop a whole-number ``.0`` suffix, then pad digit IDs (pad_id)."""
    return pad_id(drop_float_suffix(trim_ws(c)), width)


def zfill_id(c: Column, width: int = 8) -> Column:
    """Trim, drop a whole-number ``.0`` and left-pad all-digit values with zeros
    to at least ``width`` without stripping existing zeros (string zfill)."""
    t = drop_float_suffix(trim_ws(c))
    return F.when(t.rlike(r"^[0-9]+$"), F.lpad(t, F.greatest(F.length(t), F.lit(width)), "0")).otherwise(t)


# A registry ID is valid when it is exactly 4 to 8 ASCII digits, or starts
# with T, S or E in either case.  ``\A`` and ``\z`` anchor the whole value, so
# surrounding white space (a trailing newline included) makes it invalid.
VALID_ID_PATTERN = r"\A(?:[0-9]{4,8}|[TtSsEe][\s\S]*)\z"


def is_valid_id(c: Column) -> Column:
    """Null-safe validity test of a raw registry ID (null is invalid)."""
    return F.coalesce(c.rlike(VALID_ID_PATTERN), F.lit(False))


def is_junk_id(c: Column) -> Column:
    """Raw ID that marks a row carrying no patient: null, ``0``, ``0.``,
    containing a backslash, or containing ``12:``."""
    return c.isNull() | c.isin("0", "0.") | c.contains("\\") | c.contains("12:")
