"""One de-identified timeline per patient from registry exams, pathology and PET."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.hashing import HmacKey, hmac_sha256_hex
from ..functions.ids import is_valid_id, pad_id
from ..operators import registry as reg
from ..session import new_output_path, new_stage_path, read_table
from .pathology import SAMPLE_HMAC_KEY, structured_frame
from .pet import PET_KEY, label_answers
from .releases import export_digest


def _registry_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = reg.drop_junk_rows(read_table(spark, data_dir, "registry_rows")).where(is_valid_id(F.col("ptid")))
    # Rows with the same place in the same file are copies.
    exams = reg.backfill(rows.dropDuplicates(["registry_file", "row_no"]), read_table(spark, data_dir, "exam_lookup"))
    return exams.select(F.col("ptid").alias("person"), F.col("exam_date").alias("day"), F.lit("registry").alias("kind"))


def _pathology_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_table(spark, data_dir, "pathology_reports")
    once = reports.groupBy(export_digest()).agg(F.min("row_id").alias("row_id")).select("row_id")
    return structured_frame(reports).join(once, "row_id").select(
        F.col("extracted_patient_id").alias("person"),
        parse_date(F.col("extracted_result_date")).alias("day"),
        F.lit("pathology").alias("kind"),
        F.col("extracted_icd_code").alias("icd_code"),
    )


def _pet_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    exams = read_table(spark, data_dir, "pet_reports").join(label_answers(spark, data_dir), PET_KEY, "left")
    return exams.select(
        F.col("patient_no").alias("person"),
        F.col("exam_date").alias("day"),
        F.lit("pet").alias("kind"),
        F.col("label").alias("distant_metastasis"),
    )


def release_patient_timeline(spark: SparkSession, data_dir: str, key: HmacKey | None = None) -> DataFrame:
    """Every dated event of every patient, in days since the patient's first.

    Patients are matched across tables by padded ID and released under a keyed pseudonym.
    Reports that were exported twice and repeated registry rows count once; events without a
    patient or a valid date are left out.  No date, ID or row key is released.
    """
    kinds = [read(spark, data_dir) for read in (_registry_exams, _pathology_reports, _pet_exams)]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)
    dated = events.withColumn("person", pad_id(F.col("person"))).where("person != '' and day is not null")
    named = (key or HmacKey(SAMPLE_HMAC_KEY)).attach(dated)
    stage = new_stage_path(spark, "patient_events")
    named.select(hmac_sha256_hex(F.col("person")).alias("patient"), "day", "kind", "icd_code", "distant_metastasis").write.parquet(stage)
    staged = spark.read.parquet(stage)
    first = staged.groupBy("patient").agg(F.min("day").alias("first_day"))
    path = new_output_path(spark, "release", "patient_timeline")
    staged.join(first, "patient").select(
        "patient", F.date_diff("day", "first_day").alias("day_no"), "kind", "icd_code", "distant_metastasis"
    ).write.parquet(path)
    return spark.read.parquet(path)
