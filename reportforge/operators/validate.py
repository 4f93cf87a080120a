"""Checks that a structuring run consumed the text and agrees with the sheet.

All checks are DataFrames.  Only :func:`prune_verified` returns a one-row
aggregate, from which a caller may decide to drop verified columns once for
the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import normalize_date_text
from ..functions.ids import zfill_id
from ..functions.text import is_blank, trim_ws


def normalize_twin(field: str, c: Column) -> Column:
    """Comparable form of a workbook value or its extracted twin.

    Null becomes ``''``.  IDs (``patient_id`` in the name) are trimmed, lose a
    whole-number ``.0`` and are zero-filled to 8; dates (``date`` or ``날짜``
    in the name) become ``yyyy-MM-dd`` when they parse; anything else is
    trimmed.
    """
    v = F.coalesce(c.cast("string"), F.lit(""))
    if "patient_id" in field:
        return zfill_id(v)
    if "date" in field or "날짜" in field:
        return normalize_date_text(v)
    return trim_ws(v)


def _same_text(field: str) -> Column:
    """Whether a twin pair is written alike, so that it agrees without being normalized."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return text(field) == text(f"extracted_{field}")


def twin_agrees(field: str) -> Column:
    """True when a workbook value and its extracted twin are equal after normalization."""
    return _same_text(field) | (normalize_twin(field, F.col(field)) == normalize_twin(field, F.col(f"extracted_{field}")))


def twins_agree(df: DataFrame, twins: tuple[str, ...] | list[str]) -> Column:
    """True when every present twin pair agrees after normalization."""
    checks = [
        twin_agrees(t)
        for t in twins
        if t in df.columns and f"extracted_{t}" in df.columns
    ]
    out = F.lit(True)
    for c in checks:
        out = out & c
    return out


def residual_rows(df: DataFrame, key: str = "row_id", residual_col: str = "residual") -> DataFrame:
    """Rows whose leftover text holds anything but white space."""
    return df.where(~is_blank(F.col(residual_col))).select(key, residual_col)


def reconcile_fields(df: DataFrame, twins: tuple[str, ...] | list[str], key: str = "row_id") -> DataFrame:
    """One row per ``(key, field)`` whose normalized twins differ."""
    present = [t for t in twins if t in df.columns and f"extracted_{t}" in df.columns]
    pairs = F.array(
        *[
            F.when(
                ~_same_text(t),
                F.struct(
                    F.lit(t).alias("field"),
                    normalize_twin(t, F.col(t)).alias("existing"),
                    normalize_twin(t, F.col(f"extracted_{t}")).alias("extracted"),
                ),
            )
            for t in present
        ]
    )
    return (
        df.select(key, F.inline(pairs))
        .where(F.col("existing") != F.col("extracted"))
        .select(key, "field", "existing", "extracted")
    )


def prune_verified(df: DataFrame, twins: tuple[str, ...] | list[str], residual_col: str = "residual") -> DataFrame:
    """Which verified columns may be dropped, decided once for the table.

    ``residual`` is droppable when every row is blank; each extracted twin
    when no row disagrees.  One aggregate pass; an empty table drops all.
    """
    present = [t for t in twins if t in df.columns and f"extracted_{t}" in df.columns]
    aggs = [F.coalesce(F.bool_and(is_blank(F.col(residual_col))), F.lit(True)).alias(residual_col)]
    for t in present:
        aggs.append(F.coalesce(F.bool_and(twin_agrees(t)), F.lit(True)).alias(f"extracted_{t}"))
    one = df.agg(*aggs)
    names = [residual_col] + [f"extracted_{t}" for t in present]
    stacked = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("dropped")) for n in names])
    return one.select(F.inline(stacked))


def apply_prune(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the columns that :func:`prune_verified` marked.  Collects only the
    decision table, one row per checked column."""
    drop = [r["column_name"] for r in decisions.where("dropped").collect()]
    return df.drop(*drop)
