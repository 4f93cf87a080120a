"""Stack tables from several sources by column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Text form: dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss``,
    numbers in decimal notation."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def union_sources(
    sources: dict[str, DataFrame], source_col: str = "source", all_text: bool = False
) -> DataFrame:
    """UNION ALL by column name with a source tag.

    The output has the union of column names (first-seen order); a column a
    source lacks is null.  Columns whose types differ between sources become
    text; with ``all_text`` every column does.  Nothing is deduplicated.
    """
    names: list[str] = []
    types: dict[str, set] = {}
    for df in sources.values():
        for f in df.schema.fields:
            if f.name not in types:
                names.append(f.name)
                types[f.name] = set()
            types[f.name].add(f.dataType.simpleString())
    to_text = {n for n, ts in types.items() if all_text or len(ts) > 1}
    parts = []
    for tag, df in sources.items():
        fields = {f.name: f.dataType for f in df.schema.fields}
        cols = [F.lit(tag).alias(source_col)]
        for n in names:
            if n in fields:
                cols.append((as_text(F.col(n), fields[n]) if n in to_text else F.col(n)).alias(n))
            else:
                cols.append(F.lit(None).cast("string" if n in to_text else next(iter(types[n]))).alias(n))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
