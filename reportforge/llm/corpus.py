"""Shared steps of the corpus operators: staging, folds and Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import new_stage_path

#: Maps the bytes of UTF-8 text for splitting into words: A-Z becomes a-z, digits, a-z and every
#: non-ASCII byte stay, and all else becomes a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return the written table.

    Later steps read the files, so a lost executor never repeats the work before
    them and values such as partition numbers cannot change between two reads.
    """
    path = new_stage_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def other_columns(df: DataFrame, *names: str) -> list[str]:
    """Columns of ``df`` except ``names``; like Spark, this ignores case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def quoted(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def add_columns(
    df: DataFrame,
    source: str | Column,
    fields: str,
    worker: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    keep: list[str] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Append columns computed from one source column, an Arrow batch at a time.

    ``worker`` runs once per task and returns the function that turns a batch of
    ``source`` into one array per field.  ``keep`` names the columns of ``df`` to
    carry along (all by default); one that has the name of a new field is replaced.
    With ``rows``, a batch is worked on and handed over in parts of so many rows, which
    bounds what a task holds beside the batch itself.
    """
    new = StructType.fromDDL(fields)
    kept = other_columns(df.select(*map(quoted, df.columns if keep is None else keep)), *new.names)
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    value = quoted(source) if isinstance(source, str) else source

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = worker()
        for batch in batches:
            for start in range(0, len(batch), rows or max(1, len(batch))):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *work(part.columns[-1])], names=schema.names)

    return df.select(*map(quoted, kept), value.alias("__source")).mapInArrow(run, schema)
