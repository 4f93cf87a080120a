"""Uniform shuffle of a table into shards of exactly equal row counts.

The number of rows that each input partition sends to each shard is drawn from the
multivariate hypergeometric distribution, which is the law these counts follow under a
uniform shuffle of the whole table.  Partitions then permute their rows locally, send
them by the drawn counts, and every shard permutes what it received.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from .corpus import other_columns, quoted, stage

_BLOCK, _ROW, _RANK, _KEY, _BIN = "__shard_block", "__shard_row", "__shard_rank", "__shard_key", "__shard_bin"


def draw_hypergeometric(good: int, bad: int, draws: int, rng: random.Random) -> int:
    """How many of ``draws`` items taken without replacement are good.

    Rejection sampling under the envelope that holds for every log-concave
    distribution, so that a draw takes a few steps at any size.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low

    def log_weight(x: int) -> float:
        parts = (x, good - x, draws - x, bad - draws + x)
        return -sum(math.lgamma(p + 1) for p in parts)

    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    total = math.lgamma(good + 1) + math.lgamma(bad + 1) + math.lgamma(draws + 1)
    total += math.lgamma(good + bad - draws + 1) - math.lgamma(good + bad + 1)
    peak = math.exp(min(0.0, total + log_weight(mode)))
    width = 1 + peak / 2
    while True:
        if rng.random() <= width / (1 + width):
            step = rng.random() * width / peak
        else:
            step = (width + rng.expovariate(1)) / peak
        x = mode + rng.choice((-1, 1)) * round(step)
        height = rng.random() * min(1.0, math.exp(width - peak * step))
        if low <= x <= high and height <= math.exp(log_weight(x) - log_weight(mode)):
            return x


def draw_counts(rows: list[int], sizes: list[int], rng: random.Random) -> list[list[int]]:
    """A random matrix of counts with row sums ``rows`` and column sums ``sizes``."""
    left, matrix = list(sizes), []
    for n in rows:
        counts, rest = [], sum(left)
        for free in left:
            taken = draw_hypergeometric(free, rest - free, n, rng)
            counts.append(taken)
            n, rest = n - taken, rest - free
        left = [a - b for a, b in zip(left, counts, strict=True)]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(
    df: DataFrame, shards: int = 16, seed: int = 17, bin_rows: int = 500_000, bin_bytes: int = 128_000_000
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Every order of the table is equally likely.  Shard sizes differ by one row at most.
    Nulls, equal rows and empty texts are rows like any other, an empty table stays
    empty, and columns named ``shard`` or ``slot`` are replaced.  The slots of a shard
    are numbered in bins of about ``bin_rows`` rows or ``bin_bytes`` bytes of text, whichever
    is less, so no task holds a whole shard.

    The input is written once, in its locally permuted order, below the shared
    checkpoint folder: repeated tasks then see the same partitions.
    """
    spark = df.sparkSession
    columns = other_columns(df, "shard", "slot")
    local = (
        df.select(*map(quoted, columns))
        .withColumn(_ROW, F.monotonically_increasing_id())
        .sortWithinPartitions(F.xxhash64(F.lit(seed), _ROW), _ROW)
        .withColumn(_BLOCK, F.spark_partition_id())
        .withColumn(_RANK, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    # Text is measured while it is written, without another pass.
    texts = [F.octet_length(quoted(c)) for c in columns if isinstance(df.schema[c].dataType, (StringType, BinaryType))]
    size, written = sum((F.coalesce(t, F.lit(0)).cast("long") for t in texts), F.lit(0).cast("long")), Observation()
    rows = stage(local.observe(written, F.sum(size).alias("bytes")), "shards")
    # One count per input partition comes to the driver, never a row of data.
    counts = sorted((r[_BLOCK], r["count"]) for r in rows.groupBy(_BLOCK).count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = draw_counts([n for _, n in counts], sizes, random.Random(seed))
    bounds = [
        (block, [sum(line[: i + 1]) for i in range(shards)]) for (block, _), line in zip(counts, matrix, strict=True)
    ]
    ends = spark.createDataFrame(bounds, f"{_BLOCK} int, __shard_ends array<long>")
    bins = max(1, math.ceil(total / shards / bin_rows), math.ceil((written.get.get("bytes") or 0) / shards / bin_bytes))
    sent = (
        # Eight bytes for each input partition and shard; the rows stay where they are.
        rows.join(F.broadcast(ends), _BLOCK)
        .withColumn("shard", F.expr(f"size(filter(__shard_ends, x -> x <= {_RANK}))"))
        .withColumn(_KEY, F.xxhash64(F.lit(seed + 1), _ROW))
        .withColumn(_BIN, F.pmod(_KEY, F.lit(bins)).cast("int"))
        .drop("__shard_ends", _BLOCK, _RANK)
    )
    before = Window.partitionBy("shard").orderBy(_BIN).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sent.groupBy("shard", _BIN)
        .agg(F.count(F.lit(1)).alias("__shard_n"))
        .select("shard", _BIN, F.coalesce(F.sum("__shard_n").over(before), F.lit(0)).alias("__shard_start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", _BIN).orderBy(_KEY, _ROW)) - 1
    return (
        sent.withColumn("__shard_place", place)
        .join(starts, ["shard", _BIN])
        .select(*map(quoted, columns), "shard", (F.col("__shard_start") + F.col("__shard_place")).alias("slot"))
    )
