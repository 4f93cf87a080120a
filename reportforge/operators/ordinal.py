"""Gap-free global ordinals without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id`` leaves gaps.  :func:`with_ordinal` range
partitions by the order key, numbers rows inside each sorted partition, saves
that numbering with a reliable checkpoint (so a recomputed task cannot shift
it), and adds each partition's offset from a table with one row per partition,
which is small by construction and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_PID = "__ord_pid"
_MID = "__ord_mid"


def _n_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_ordinal(
    df: DataFrame,
    order_cols: list[str | Column],
    name: str = "ordinal",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based (or ``start``-based) position in ``order_cols`` order.

    The order key should be unique; ties are numbered in a fixed but arbitrary
    order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or _n_partitions(df)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    numbered = ranged.checkpoint(eager=True)
    counts = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        numbered.join(F.broadcast(offsets), _PID, "inner")
        .withColumn(name, F.col("__off") + local + F.lit(start))
        .drop(_PID, _MID, "__off")
    )


def serial_text(n: Column, width: int = 8) -> Column:
    """Serial number as text with at least ``width`` digits."""
    s = n.cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def serial_numbers(
    df: DataFrame,
    columns: list[str],
    key: str,
    start: int = 1,
    width: int = 8,
) -> DataFrame:
    """Replace each non-null cell of ``columns`` by a serial number.

    Cells are numbered column by column (in the given order), and within a
    column in ``key`` order, continuing the count across columns.  Equal
    values get different numbers; null stays null and uses no number.
    ``key`` must be unique.  Only the narrow ``(key, column)`` cell table is
    range partitioned; the wide table is joined back once.
    """
    cells = None
    for i, c in enumerate(columns):
        part = df.where(F.col(c).isNotNull()).select(F.lit(i).alias("__phase"), F.col(key))
        cells = part if cells is None else cells.unionByName(part)
    numbered = with_ordinal(cells, ["__phase", key], "__serial", start)
    wide = numbered.groupBy(key).agg(
        *[F.max(F.when(F.col("__phase") == i, F.col("__serial"))).alias(f"__serial_{i}") for i in range(len(columns))]
    )
    out = df.join(wide, key, "left")
    return out.withColumns(
        {c: F.when(F.col(c).isNotNull(), serial_text(F.col(f"__serial_{i}"), width)) for i, c in enumerate(columns)}
    ).select(*df.columns)
