"""Natural file order, bundles of N reports and model prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.natural import natural_key
from .ordinal import with_ordinal


def natural_rank(df: DataFrame, path_col: str = "path", name: str = "rank") -> DataFrame:
    """Rank rows by the natural order of ``path_col`` (ties by the raw path),
    from 1, without a single-task window."""
    keyed = df.withColumn("__nkey", natural_key(F.col(path_col)))
    return with_ordinal(keyed, ["__nkey", path_col], name).drop("__nkey")


def assign_bundles(ranked: DataFrame, size: int = 10, rank_col: str = "rank") -> DataFrame:
    """Consecutive bundles of ``size`` in rank order, numbered from 1."""
    if size < 1:
        raise ValueError("bundle size must be positive")
    return ranked.withColumn("bundle_id", (F.floor((F.col(rank_col) - 1) / size) + 1).cast("long"))


def bundle_piece(filename, text):
    return F.concat(F.lit("Filename: "), filename, F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("\n\n---\n\n"))


def build_bundles(bundled: DataFrame, name_col: str = "filename", text_col: str = "text") -> DataFrame:
    """One row per bundle: file names in rank order and the joined payload.

    A bundle holds at most the bundle size of reports, so each group is
    bounded by that parameter.
    """
    pieces = bundled.select(
        "bundle_id", "rank", F.col(name_col).alias("__name"), bundle_piece(F.col(name_col), F.col(text_col)).alias("__piece")
    )
    grouped = pieces.groupBy("bundle_id").agg(F.sort_array(F.collect_list(F.struct("rank", "__name", "__piece"))).alias("__p"))
    return grouped.select(
        "bundle_id",
        F.transform("__p", lambda s: s["__name"]).alias("files"),
        F.array_join(F.transform("__p", lambda s: s["__piece"]), "").alias("content"),
    )


def bundle_prompts(bundles: DataFrame, instruction: str) -> DataFrame:
    """Bundle content, a blank line, then the instruction (kept literally)."""
    return bundles.select(
        F.lit("bundle").alias("kind"),
        F.col("bundle_id").alias("request_id"),
        F.concat(F.col("content"), F.lit("\n\n"), F.lit(instruction)).alias("prompt"),
    )


def row_prompts(rows: DataFrame, key: str, text_col: str, instruction: str) -> DataFrame:
    """The instruction, a blank line, then one report."""
    return rows.select(
        F.lit("row").alias("kind"),
        F.col(key).cast("long").alias("request_id"),
        F.concat(F.lit(instruction), F.lit("\n\n"), F.col(text_col)).alias("prompt"),
    )
