"""Releases in which every combination of values is shared by enough persons."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_stage_path
from .deidentify import rare_groups


def coarsen_rare(
    release: DataFrame, columns: list[str], person: str, steps: list[tuple[str, Callable[[Column], Column]]], k: int = 5
) -> DataFrame:
    """Make at least ``k`` persons share every combination of ``columns``.

    Each step ``(column, coarser)`` changes that column in the rows whose combination is still
    too rare, and in no others.  Rows that are too rare after the last step are left out.  Null
    is a value like others.

    The steps work on distinct pairs of combination and person; the rows themselves are joined
    once, to the combination that theirs became.
    """
    spark = release.sparkSession
    combination = F.struct(*columns)
    people = release.select(combination.alias("was"), combination.alias("now"), person).distinct()

    def marked(people: DataFrame) -> DataFrame:
        # A written table can be read twice without repeating the earlier steps.
        path = new_stage_path(spark, "shared_combinations")
        people.write.parquet(path)
        people = spark.read.parquet(path)
        rare = rare_groups(people, ["now"], person, k).select("now", F.lit(True).alias("rare"))
        return people.join(rare, "now", "left")

    for column, coarser in steps:
        changed = F.col("now").withField(column, coarser(F.col("now")[column]))
        people = marked(people).select("was", F.when(F.col("rare"), changed).otherwise(F.col("now")).alias("now"), person)
    moves = marked(people).where("rare is null").select("was", "now").distinct()
    shared = release.withColumn("was", combination).join(moves, "was")
    return shared.withColumns({c: F.col("now")[c] for c in columns}).select(*release.columns)
