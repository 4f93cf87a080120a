"""Running counts of arriving pathology reports per arrival day.

Each micro-batch contributes partial counts (reports, late reports) and its
distinct ``(day, patient)`` pairs, written as its own batch partition.  A
replayed batch overwrites its partition, so counts never double; the running
result sums partials and counts distinct pairs across batches.  No watermark
drops anything: a report counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.ids import pad_id
from ..operators.profile import RESULT_DATE_LABEL, first_iso_date_after
from .common import parquet_stream, read_partitions, write_batch_partition

COUNTS_SCHEMA = "arrival_day date, n_reports long, n_late long, batch long"
PAIRS_SCHEMA = "arrival_day date, patient string, batch long"


def arrival_facts(rows: DataFrame, late_days: int = 30) -> DataFrame:
    """Per row: arrival day, lateness flag and normalized patient."""
    start = F.to_timestamp_ntz(first_iso_date_after(F.col("pathology_report"), RESULT_DATE_LABEL))
    late = F.coalesce(F.expr("timestampdiff(SECOND, __start, received_at)") > late_days * 86400, F.lit(False))
    return rows.select(
        F.to_date("received_at").alias("arrival_day"),
        start.alias("__start"),
        "received_at",
        pad_id(F.col("patient_id")).alias("patient"),
    ).select("arrival_day", late.alias("late"), "patient")


def _write_batch(counts_path: str, pairs_path: str, late_days: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        facts = arrival_facts(batch, late_days)
        counts = facts.groupBy("arrival_day").agg(
            F.count(F.lit(1)).alias("n_reports"), F.count_if("late").alias("n_late")
        )
        pairs = facts.where(F.col("patient").isNotNull()).select("arrival_day", "patient").distinct()
        write_batch_partition(counts, counts_path, batch_id)
        write_batch_partition(pairs, pairs_path, batch_id)

    return run


def start_arrivals_stream(
    spark: SparkSession,
    source: str,
    schema,
    state_folder: str,
    files_per_batch: int | None = None,
    late_days: int = 30,
    available_now: bool = True,
) -> StreamingQuery:
    rows = parquet_stream(spark, source, schema, files_per_batch)
    writer = rows.writeStream.foreachBatch(
        _write_batch(f"{state_folder}/counts", f"{state_folder}/pairs", late_days)
    ).option("checkpointLocation", f"{state_folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_arrivals(spark: SparkSession, state_folder: str) -> DataFrame:
    """Current running counts from the committed batch partitions."""
    counts = read_partitions(spark, f"{state_folder}/counts", COUNTS_SCHEMA)
    pairs = read_partitions(spark, f"{state_folder}/pairs", PAIRS_SCHEMA)
    totals = counts.groupBy("arrival_day").agg(
        F.sum("n_reports").cast("long").alias("n_reports"), F.sum("n_late").cast("long").alias("n_late")
    )
    patients = pairs.select("arrival_day", "patient").distinct().groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("n_patients")
    )
    return totals.join(patients, "arrival_day", "left").select(
        "arrival_day", "n_reports", "n_late", F.coalesce(F.col("n_patients"), F.lit(0)).cast("long").alias("n_patients")
    )
