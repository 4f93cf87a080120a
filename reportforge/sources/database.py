"""Database tables as sources and sinks over Spark's JDBC data source.

Reading runs the query on the database and splits the result over
executors by a numeric, date or timestamp column when one is named, so a
large result never arrives through a single connection.  Writing appends
from every partition in batches; for all-or-nothing semantics the rows go to
a staging table first and reach the target in one ``INSERT ... SELECT``
statement, committed once.

Query parameters are bound as SQL literals by :func:`render_query`, because
Spark's JDBC reader takes query text, not prepared-statement parameters.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

_PLACEHOLDER = re.compile(r"%s")


def sql_literal(value) -> str:
    """A Python value as a SQL literal (strings quoted, quotes doubled)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, Decimal)):
        return str(value)
    if isinstance(value, float):
        if value != value or value in (float("inf"), float("-inf")):
            raise ValueError("non-finite numbers have no SQL literal")
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def render_query(query: str, params: tuple | list | None = None) -> str:
    """Replace each ``%s`` in ``query`` by the next parameter's literal."""
    params = list(params or ())
    if len(_PLACEHOLDER.findall(query)) != len(params):
        raise ValueError("number of parameters does not match the placeholders")
    it = iter(params)
    return _PLACEHOLDER.sub(lambda _: sql_literal(next(it)), query)


def read_database(
    spark: SparkSession,
    url: str,
    query: str,
    params: tuple | list | None = None,
    properties: dict[str, str] | None = None,
    fetch_one: bool = False,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of a parameterized query, or only its first row with ``fetch_one``.

    With ``partition_column`` and bounds, the result is read by
    ``num_partitions`` parallel range queries.  The bounds only decide the
    ranges; no row is filtered out by them.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    sub = f"({render_query(query, params)}) q"
    reader = reader.option("dbtable", sub)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    return df.limit(1) if fetch_one else df


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run statements in one transaction on a driver-side JDBC connection.

    Only statement text crosses this connection; no rows do.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.executeUpdate(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def append_database(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    atomic: bool = True,
) -> int:
    """Insert the rows of ``df`` into ``table`` and return the row count.

    With ``atomic`` the rows are first written to a fresh staging table by
    all partitions in parallel, then moved into ``table`` by one statement in
    one transaction, and the staging table is dropped; a failure leaves the
    target unchanged.  Without it, each partition commits its own batches.
    """
    properties = dict(properties or {})
    staged = df.persist()
    try:
        n = staged.count()
        target = f"{table}__staging_{uuid.uuid4().hex[:12]}" if atomic else table
        writer = staged.write.format("jdbc").option("url", url).option("dbtable", target).option("batchsize", batch_size)
        for k, v in properties.items():
            writer = writer.option(k, v)
        writer.mode("append").save()
        if atomic:
            cols = ", ".join(df.columns)
            try:
                _execute(spark=df.sparkSession, url=url, properties=properties,
                         statements=[f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {target}"])
            finally:
                _execute(df.sparkSession, url, properties, [f"DROP TABLE {target}"])
        return n
    finally:
        staged.unpersist()
