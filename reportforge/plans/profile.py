"""Volume, lateness, duplicate and completeness profiles of the report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as pr
from ..operators.cohort import tag_keyword
from ..functions.sql_fragments import WHITE_SPACE, normalized_patient_id
from ..session import read_table

# Reference SQL (DuckDB, tables as views under their names) for the jobs below
# whose result SQL can state; tests compare each job with it.
REPORTS_PER_PATIENT_SQL = f"""
WITH n AS (
  SELECT {normalized_patient_id("patient_id")} AS pid, pathology_id, received_at FROM pathology_reports
)
SELECT pid AS patient_id, count(*) AS n_reports, count(DISTINCT pathology_id) AS n_distinct_reports,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM n WHERE pid IS NOT NULL
GROUP BY pid
"""

PATIENTS_IN_PATHOLOGY_AND_PET_SQL = f"""
WITH p AS (
  SELECT pid, count(*) AS n_pathology FROM (
    SELECT {normalized_patient_id("patient_id")} AS pid FROM pathology_reports
  ) WHERE pid IS NOT NULL GROUP BY pid
), q AS (
  SELECT pid, count(*) AS n_pet, count(*) FILTER (WHERE staging) AS n_staging FROM (
    SELECT {normalized_patient_id("patient_no")} AS pid,
           coalesce(contains(lower(findings), 'staging'), false) AS staging
    FROM pet_reports
  ) WHERE pid IS NOT NULL GROUP BY pid
)
SELECT p.pid AS patient_id, n_pathology, n_pet, n_staging FROM p JOIN q USING (pid)
"""

LATE_REPORTS_SQL = f"""
WITH d AS (
  SELECT row_id, received_at,
         try_strptime(regexp_extract(pathology_report,
             '결 과 일{WHITE_SPACE}*:{WHITE_SPACE}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS start_ts
  FROM pathology_reports
), s AS (
  SELECT row_id, CAST(floor(epoch(received_at - start_ts)) AS BIGINT) AS secs FROM d WHERE start_ts IS NOT NULL
)
SELECT row_id, CAST(floor(secs / 86400) AS BIGINT) AS delay_days FROM s WHERE secs > 30 * 86400
"""

DUPLICATE_EXPORT_GROUPS_SQL = """
SELECT min(row_id) AS keep_row_id, count(*) AS n_copies,
       list_sort(list_distinct(list(source_path))) AS source_paths
FROM pathology_reports
GROUP BY patient_id, result_date, pathology_id, pathology_report
HAVING count(*) >= 2
"""

ROWS_AND_MISSING_PER_SOURCE_SQL = """
WITH m AS (
  SELECT source_path,
         CAST(patient_id IS NULL AS INT) + CAST(result_date IS NULL AS INT)
         + CAST(pathology_id IS NULL AS INT) + CAST(pathology_report IS NULL AS INT) AS missing
  FROM pathology_reports
)
SELECT source_path, count(*) AS n_rows, 4 AS n_columns, CAST(sum(missing) AS BIGINT) AS n_missing
FROM m GROUP BY source_path
UNION ALL
SELECT NULL, count(*), 4, CAST(sum(missing) AS BIGINT) FROM m
"""


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pathology_reports")


def patient_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.patient_report_counts(_reports(spark, data_dir)).orderBy(F.col("n_reports").desc(), "patient_id")


def join_pathology_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients present in both tables with their report counts.

    Each side is aggregated to one row per patient before the join, so a
    patient with a large share of rows never meets a large join partner.
    """
    path = (
        _reports(spark, data_dir)
        .select(pr.normalized_patient(F.col("patient_id")).alias("patient_id"))
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n_pathology"))
    )
    pet = (
        read_table(spark, data_dir, "pet_reports")
        .select(
            pr.normalized_patient(F.col("patient_no")).alias("patient_id"),
            (tag_keyword(F.col("findings")) == "staging").alias("__staging"),
        )
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n_pet"), F.count_if("__staging").alias("n_staging"))
    )
    return path.join(pet, "patient_id", "inner").select("patient_id", "n_pathology", "n_pet", "n_staging")


def late_arrivals(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return pr.late_arrivals(_reports(spark, data_dir), days)


def approx_patients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.approx_patients_per_month(_reports(spark, data_dir))


def approx_report_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.approx_length_quantiles(_reports(spark, data_dir))


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.duplicate_exports(_reports(spark, data_dir))


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.ingest_profile(
        _reports(spark, data_dir), ("patient_id", "result_date", "pathology_id", "pathology_report")
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pathology and PET rows stacked by column name, every value as text."""
    from ..operators.union import union_sources as stack

    return stack(
        {
            "pathology": read_table(spark, data_dir, "pathology_reports"),
            "pet": read_table(spark, data_dir, "pet_reports"),
        },
        all_text=True,
    )
