"""Natural sort keys as Column expressions.

A path splits into alternating non-digit and digit runs (a leading empty
non-digit run when it starts with a digit).  Non-digit runs compare in lower
case; digit runs compare as integers of any length (by digit count without
leading zeros, then digit by digit).  Arrays of structs order element by
element with the shorter array first on a common prefix, so ``r_2`` sorts
before ``r_10``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_key(c: Column) -> Column:
    runs = F.regexp_extract_all(c, F.lit(r"([0-9]+|[^0-9]+)"), 1)
    runs = F.when(c.rlike(r"^[0-9]"), F.concat(F.array(F.lit("")), runs)).otherwise(runs)

    def token(run: Column) -> Column:
        digits = F.regexp_replace(run, r"^0+(?=[0-9])", "")
        is_num = run.rlike(r"^[0-9]+$")
        return F.struct(
            F.when(is_num, F.lit("")).otherwise(F.lower(run)).alias("t"),
            F.when(is_num, F.length(digits)).otherwise(F.lit(0)).alias("l"),
            F.when(is_num, digits).otherwise(F.lit("")).alias("d"),
        )

    return F.transform(runs, token)
