"""Exam registry cleaning: ID padding, junk rows, exam-date back-fill, volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import is_junk_id, is_valid_id, pad_id


def pad_ids(df: DataFrame, col: str = "ptid") -> DataFrame:
    return df.withColumn(col, pad_id(F.col(col)))


def invalid_ids(df: DataFrame, col: str = "ptid") -> DataFrame:
    """Rows whose raw ID is invalid (null included)."""
    return df.where(~is_valid_id(F.col(col)))


def drop_junk_rows(df: DataFrame, id_col: str = "ptid", name_col: str = "pt_name", date_col: str = "exam_date") -> DataFrame:
    """Drop rows with no name, no exam date and a junk or missing ID."""
    junk = F.col(name_col).isNull() & F.col(date_col).isNull() & is_junk_id(F.col(id_col))
    return df.where(~junk)


def backfill(
    df: DataFrame,
    lookup: DataFrame,
    keys: tuple[str, ...] = ("ptid", "req_date"),
    value: str = "exam_date",
    order: str = "seq",
    matched_col: str | None = "matched",
) -> DataFrame:
    """Update-join ``value`` from ``lookup`` on ``keys``, null matching null.

    The lookup is reduced to one row per key (largest ``order``, ties to the
    larger value) with a partially aggregated ``max_by``; a matched row takes the lookup value even
    when it is null, an unmatched row keeps its own.  Row count unchanged.
    Null-safe equality is spelled as an equi-join on (is-null flag, value)
    pairs so the join stays a hash or sort-merge join.
    """
    # Ties on ``order`` go to the later value (a null value last), so the
    # chosen row never depends on how the lookup happens to be partitioned.
    reduced = lookup.groupBy(*keys).agg(F.max_by(F.col(value), F.struct(order, value)).alias("__v"))
    left_keys, right_keys = [], []
    lk = df
    rk = reduced
    for k in keys:
        lk = lk.withColumns({f"__ln_{k}": F.col(k).isNull(), f"__lv_{k}": F.coalesce(F.col(k).cast("string"), F.lit(""))})
        rk = rk.withColumns({f"__rn_{k}": F.col(k).isNull(), f"__rv_{k}": F.coalesce(F.col(k).cast("string"), F.lit(""))})
        left_keys += [f"__ln_{k}", f"__lv_{k}"]
        right_keys += [f"__rn_{k}", f"__rv_{k}"]
    rk = rk.select(*right_keys, "__v", F.lit(True).alias("__m"))
    cond = [F.col(a) == F.col(b) for a, b in zip(left_keys, right_keys)]
    joined = lk.join(rk, cond, "left")
    matched = F.coalesce(F.col("__m"), F.lit(False))
    out = joined.withColumn(value, F.when(matched, F.col("__v")).otherwise(F.col(value)))
    if matched_col:
        out = out.withColumn(matched_col, matched)
    return out.select(*df.columns, *([matched_col] if matched_col else []))


def monthly_counts(df: DataFrame, date_col: str = "exam_date") -> DataFrame:
    """Rows per calendar month (first day), null month last; empty months absent."""
    return (
        df.groupBy(F.trunc(F.col(date_col), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def fit_alphabet(df: DataFrame, col: str, order: list[str]) -> DataFrame:
    """Distinct characters of ``col`` in order of first appearance (rows in
    ``order``, values left to right) and the greatest value length.

    Characters are exploded and reduced to their first position per distinct
    character (partial aggregation), so only one row per distinct character
    reaches the final single-row step.
    """
    chars = df.where(F.col(col).isNotNull()).select(
        *[F.col(c) for c in order],
        F.length(col).alias("__len"),
        F.posexplode_outer(F.split(F.col(col), "")).alias("__pos", "__ch"),
    )
    first = chars.groupBy("__ch").agg(
        F.min(F.struct(*order, "__pos")).alias("__first"), F.max("__len").alias("__len")
    )
    keep = F.when(F.col("__ch").isNotNull() & (F.col("__ch") != ""), F.struct("__first", "__ch"))
    return first.agg(
        F.coalesce(
            F.array_join(F.transform(F.sort_array(F.collect_list(keep)), lambda s: s["__ch"]), ""), F.lit("")
        ).alias("alphabet"),
        F.max("__len").cast("int").alias("max_length"),
    )
