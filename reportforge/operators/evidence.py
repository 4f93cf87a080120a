"""Repeated records settled by vote, and records checked against their reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from .answers import COUNT_COLUMNS, record_columns

#: The fields of a record that its source report must bear out.
CHECKED_FIELDS = tuple(c for c in record_columns() if c not in ("filename", "patho_number"))
NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def consensus(records: DataFrame, key: str = "patho_number") -> DataFrame:
    """One record per ``key``, each field settled by the records that have a value for it.

    Takes the record columns with ``answer_id``, ``answered_at`` and ``row_no``.  The most
    frequent value wins, among equals the one that the latest record holds.  ``disputed`` names
    the fields with several values.  Votes are counted in two partial aggregates, so a report
    with very many records is added up before its votes are shuffled.  Records without a key
    are left out.
    """
    fields = [c for c in record_columns() if c != key]
    ballots = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in ["answer_id", *fields]])
    votes = (
        records.where(F.col(key).isNotNull())
        .select(key, F.struct("answered_at", "answer_id", "row_no").alias("latest"), F.inline(ballots))
        .where(F.col("value").isNotNull())
        .groupBy(key, "field", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.max("latest").alias("latest"))
    )
    about = lambda field, c: F.when(F.col("field") == field, c)
    settled = votes.groupBy(key).agg(
        F.count(about("answer_id", F.col("n"))).alias("n_answers"),
        F.sum(about("answer_id", F.col("n"))).alias("n_records"),
        *[F.max_by("value", about(c, F.struct("n", "latest"))).cast(records.schema[c].dataType).alias(c) for c in fields],
        F.array_compact(F.array(*[F.when(F.count(about(c, F.col("n"))) > 1, c) for c in fields])).alias("disputed"),
    )
    return settled.select(key, "n_answers", "n_records", *fields, "disputed")


def report_key(number: Column) -> Column:
    """An accession number without case and outer white space."""
    return F.lower(trim_ws(number))


def _values(numbers: Column) -> Column:
    """Numbers written in one way: without leading zeros and without zeros that end the decimals."""
    short = lambda x: F.regexp_replace(F.regexp_replace(x, "^0+(?=[0-9])", ""), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")
    return F.transform(numbers, short)


def report_evidence(reports: DataFrame, number: str, texts: list[str]) -> DataFrame:
    """What each report can bear out: ``report``, its texts in lower case and the numbers in them.

    Digits right after a letter, as in ``pT3``, are no number.
    """
    lowered = F.array_compact(F.array(*[F.lower(c) for c in texts]))
    found = F.flatten(F.transform("texts", lambda t: F.regexp_extract_all(t, F.lit(rf"\p{{L}}?{NUMBER}"), 0)))
    plain = F.filter(found, lambda x: x.rlike("^[0-9]"))
    known = reports.select(report_key(F.col(number)).alias("report"), lowered.alias("texts")).where("report is not null")
    return known.withColumn("numbers", F.array_distinct(_values(plain))).distinct()


def _is_borne_out(field: str) -> Column:
    value = F.col(field).cast("string")
    if field in ("size", *COUNT_COLUMNS):
        claimed = _values(F.regexp_extract_all(value, F.lit(NUMBER), 0))
        held = F.size(F.array_except(claimed, "numbers")) == 0
    else:
        # The texts are joined by a sign that no field can hold across.
        held = F.contains(F.array_join("texts", "\0"), F.lower(value))
    return value.isNull() | held


def check_records(records: DataFrame, evidence: DataFrame, number: str = "patho_number") -> DataFrame:
    """Add ``report_found`` and ``unsupported``, the fields that no source report bears out.

    A text must occur in a report, ignoring case; for a size and the counts, numbers of equal
    value must.  Null fields always hold.  ``unsupported`` is null without a source report.
    Equal records of one report are checked once, against its differing versions.
    """
    claim = F.to_json(F.struct(report_key(F.col(number)).alias("report"), *CHECKED_FIELDS))
    marked = records.withColumn("__claim", F.when(F.col(number).isNotNull(), claim))
    claims = marked.where("__claim is not null").select(report_key(F.col(number)).alias("report"), *CHECKED_FIELDS, "__claim")
    checks = [F.bool_or(_is_borne_out(c)).alias(c) for c in CHECKED_FIELDS]
    checked = claims.distinct().join(evidence, "report").groupBy("__claim").agg(*checks)
    failed = F.array_compact(F.array(*[F.when(~F.col(c), c) for c in CHECKED_FIELDS]))
    found = checked.select("__claim", failed.alias("unsupported"))
    return marked.join(found, "__claim", "left").withColumn("report_found", F.col("unsupported").isNotNull()).drop("__claim")
