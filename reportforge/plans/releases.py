"""Releases that continue earlier ones, and what a release gives away.

A history folder holds a row for each batch that went out: where its release lies, digests of
its source rows and the last serial number.  That row is written last, so a batch that stopped
half way does not count and can simply be run again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ff3 import Cipher
from ..operators import deidentify as deid
from ..operators.anonymity import coarsen_rare
from ..session import new_output_path, new_stage_path, read_table
from ..streaming.common import read_partitions
from .pathology import (
    deidentified_frame,
    load_policies,
    stage_structured,
    structured_frame,
    write_release,
)

#: A row is exported again when it equals an earlier one in these columns.
EXPORT_COLUMNS = ("patient_id", "result_date", "pathology_id", "pathology_report")
HISTORY_SCHEMA = "release_path string, digest_path string, last_serial long"
RISK_COLUMNS = ("result_date", "age", "icd_code")
#: No other date is released beside the result date, since it would undo its coarsening.
SHARED_COLUMNS = ("patient_id", *RISK_COLUMNS, "exam", "specimen", "gross_findings", "pathologic_diagnosis")
#: First the disease category in place of the diagnosis, then one value less at a time.
COARSENING = [
    ("icd_code", lambda code: F.substring(code, 1, 3)),
    *[(column, lambda value: F.lit(None).cast("string")) for column in ("icd_code", "age", "result_date")],
]


def export_digest() -> Column:
    """Equal for copies of a report row and, as a SHA-256, for nothing else."""
    return F.unhex(F.sha2(F.to_json(F.struct(*EXPORT_COLUMNS)), 256))


@dataclass
class BatchRun:
    """A batch's release rows, and the ``row_id`` of the rows left out as exported before."""

    release: DataFrame
    left_out: DataFrame


def read_releases(spark: SparkSession, history: str) -> DataFrame:
    """All rows released so far."""
    paths = [r["release_path"] for r in read_partitions(spark, f"{history}/batches", HISTORY_SCHEMA).collect()]
    return spark.read.parquet(*paths)


def _last_serial(release: DataFrame, policies: dict[str, deid.Policy]) -> int:
    cells = [F.max(F.col(c).cast("long")) for c, method in deid.covered_columns(release, policies) if method == "serial_number"]
    return max((n for n in release.agg(*cells).first() if n is not None), default=0) if cells else 0


def release_batch(
    reports: DataFrame,
    policies: dict[str, deid.Policy],
    history: str,
    cipher: Cipher | None = None,
    repeat_exports: bool = False,
) -> BatchRun:
    """Release the report rows that no earlier batch of ``history`` holds, as its continuation.

    Of equal rows in the batch the one with the smallest ``row_id`` goes out, unless
    ``repeat_exports`` keeps all of them.  Serial numbers go on after the last one used.  A batch
    that went out before is left out as a whole.
    """
    spark = reports.sparkSession
    # One row per batch.
    batches = read_partitions(spark, f"{history}/batches", HISTORY_SCHEMA).collect()
    digest_path = new_stage_path(spark, "released_digests")
    reports.select("row_id", export_digest().alias("digest")).write.parquet(digest_path)
    rows = spark.read.parquet(digest_path)

    fresh = rows.groupBy("digest").agg(F.min("row_id").alias("row_id"))
    if batches:
        released = spark.read.parquet(*[b["digest_path"] for b in batches]).select("digest")
        fresh = fresh.join(released, "digest", "left_anti")
    left_out_path = new_output_path(spark, "stages", "exported_again")
    left_out = rows.limit(0) if repeat_exports else rows.join(fresh, ["row_id", "digest"], "left_anti")
    left_out.select("row_id").write.parquet(left_out_path)
    left_out = spark.read.parquet(left_out_path)

    start = 1 + max((b["last_serial"] for b in batches), default=0)
    run = stage_structured(reports.join(left_out, "row_id", "left_anti"))
    out = write_release(run, policies, cipher, serial_start=start)
    if not out.release.isEmpty():
        last = max(start - 1, _last_serial(out.release, policies))
        done = spark.createDataFrame([(out.release_path, digest_path, last)], HISTORY_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{history}/batches")
    return BatchRun(out.release, left_out)


def release_new_reports(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2032, 1, 1),
    history: str | None = None,
    cipher: Cipher | None = None,
) -> DataFrame:
    """Release the reports received since ``cutoff`` so that they fit onto the earlier release.

    ``history`` names the earlier release's folder; without it, the reports before ``cutoff``
    are released first.
    """
    reports, policies = read_table(spark, data_dir, "pathology_reports"), load_policies(spark, data_dir)
    received = F.col("received_at") < F.lit(cutoff).cast(reports.schema["received_at"].dataType)
    if history is None:
        history = new_output_path(spark, "stages", "release_history")
        release_batch(reports.where(received), policies, history, cipher, repeat_exports=True)
    return release_batch(reports.where(~received), policies, history, cipher).release


def _released_fields(spark: SparkSession, data_dir: str, fields: list[str], cipher: Cipher | None) -> DataFrame:
    """The named fields of every report, as a release holds them."""
    needed = [f"extracted_{f}" for f in fields]
    structured = structured_frame(read_table(spark, data_dir, "pathology_reports")).select("row_id", *needed)
    release = deidentified_frame(structured, load_policies(spark, data_dir), cipher)
    return release.select(*[F.col(c).alias(f) for c, f in zip(needed, fields, strict=True)])


def reidentification_risk(spark: SparkSession, data_dir: str, k: int = 5, cipher: Cipher | None = None) -> DataFrame:
    """Combinations of released year, age band and diagnosis that fewer than ``k`` patients share."""
    release = _released_fields(spark, data_dir, ["patient_id", *RISK_COLUMNS], cipher)
    return deid.rare_groups(release, list(RISK_COLUMNS), "patient_id", k)


def k_anonymous_release(spark: SparkSession, data_dir: str, k: int = 5, cipher: Cipher | None = None) -> DataFrame:
    """Write a release in which ``k`` patients or more share every year, age band and diagnosis.

    Only rows with a rarer combination lose detail, and only as much as they need to.
    """
    stage = new_stage_path(spark, "released_fields")
    _released_fields(spark, data_dir, list(SHARED_COLUMNS), cipher).write.parquet(stage)
    path = new_output_path(spark, "release", "k_anonymous")
    coarsen_rare(spark.read.parquet(stage), list(RISK_COLUMNS), "patient_id", COARSENING, k).write.parquet(path)
    return spark.read.parquet(path)
