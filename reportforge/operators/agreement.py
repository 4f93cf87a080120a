"""How far two judges agree on the same cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def agreement(pairs: DataFrame, fields: list[str]) -> DataFrame:
    """Equal values and Cohen's unweighted kappa per field, over rows ``field, first, second``.

    Null is a value like others.  There is a row for each of ``fields``: without cases
    ``agreement`` and ``kappa`` are null, and so is ``kappa`` where both judges always give one
    and the same value.
    """
    equal = F.col("first").eqNullSafe(F.col("second")).cast("long")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    votes = F.array(
        F.struct(F.col("first").alias("value"), one.alias("n_first"), none.alias("n_second"), equal.alias("n_equal")),
        F.struct(F.col("second").alias("value"), none.alias("n_first"), one.alias("n_second"), none.alias("n_equal")),
    )
    counts = ("n_first", "n_second", "n_equal")
    per_value = pairs.select("field", F.inline(votes)).groupBy("field", "value").agg(*[F.sum(c).alias(c) for c in counts])
    # Whole numbers up to the last division, so the result does not depend on the order of rows.
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    by_chance = F.sum(exact("n_first") * exact("n_second"))
    per_field = per_value.groupBy("field").agg(
        F.sum("n_first").alias("n_cases"), F.sum("n_equal").alias("n_equal"), by_chance.alias("by_chance")
    )
    above_chance = exact("n_cases") * exact("n_equal") - F.col("by_chance")
    possible = exact("n_cases") * exact("n_cases") - F.col("by_chance")
    asked = pairs.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    return asked.join(per_field, "field", "left").select(
        "field",
        *[F.coalesce(c, none).alias(c) for c in ("n_cases", "n_equal")],
        F.try_divide(F.col("n_equal").cast("double"), F.col("n_cases").cast("double")).alias("agreement"),
        F.try_divide(above_chance.cast("double"), possible.cast("double")).alias("kappa"),
    )
