"""Exam registry jobs: ID normalization, junk rows, exam-date back-fill,
monthly volume, masking and alphabet fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ff3 import Cipher, attach_alphabet_cipher, max_length
from ..functions.ids import pad_id
from ..functions.sql_fragments import padded_id
from ..operators import deidentify as deid
from ..operators import registry as reg
from ..session import new_output_path, read_table
from .pathology import sample_cipher

REGISTRY_COLUMNS = ("registry_file", "row_no", "ptid", "pt_name", "req_date", "exam_date", "dept")

# Reference SQL (DuckDB, tables as views under their names) for the jobs below
# whose result SQL can state; tests compare each job with it.
PADDED_IDS_SQL = f"""
SELECT registry_file, row_no, ptid AS ptid_raw, {padded_id("ptid")} AS ptid
FROM registry_rows
"""

INVALID_ID_ROWS_SQL = r"""
SELECT registry_file, row_no, ptid, pt_name, req_date, exam_date, dept
FROM registry_rows
WHERE NOT coalesce(regexp_full_match(ptid, '(?s)[0-9]{4,8}|[TtSsEe].*'), false)
"""

ROWS_WITHOUT_JUNK_SQL = r"""
SELECT registry_file, row_no, ptid, pt_name, req_date, exam_date, dept
FROM registry_rows
WHERE NOT (pt_name IS NULL AND exam_date IS NULL
           AND (ptid IS NULL OR ptid IN ('0', '0.') OR contains(ptid, '\') OR contains(ptid, '12:')))
"""

BACKFILLED_EXAM_DATES_SQL = """
WITH reduced AS (
  SELECT ptid, req_date, exam_date, true AS hit FROM (
    SELECT *, row_number() OVER (PARTITION BY ptid, req_date ORDER BY seq DESC, exam_date DESC NULLS LAST) AS rn
    FROM exam_lookup
  ) WHERE rn = 1
)
SELECT l.registry_file, l.row_no, l.ptid, l.pt_name, l.req_date,
       CASE WHEN r.hit THEN r.exam_date ELSE l.exam_date END AS exam_date,
       l.dept, coalesce(r.hit, false) AS matched
FROM registry_rows l
LEFT JOIN reduced r
  ON l.ptid IS NOT DISTINCT FROM r.ptid AND l.req_date IS NOT DISTINCT FROM r.req_date
"""

MONTHLY_EXAM_COUNTS_SQL = """
SELECT CAST(date_trunc('month', exam_date) AS DATE) AS month, count(*) AS n_rows
FROM registry_rows
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
"""

MASKED_NAME_AND_DEPT_SQL = """
SELECT registry_file, row_no, ptid,
       CASE WHEN pt_name IS NOT NULL THEN 'OOOO' END AS pt_name,
       req_date, exam_date,
       CASE WHEN dept IS NOT NULL THEN 'OOOO' END AS dept
FROM registry_rows
"""

FITTED_PTID_ALPHABET_SQL = """
WITH v AS (SELECT registry_file, row_no, ptid FROM registry_rows WHERE ptid IS NOT NULL),
ch AS (
  SELECT registry_file, row_no, i, substr(ptid, i, 1) AS c
  FROM v, range(1, length(ptid) + 1) t(i)
),
firsts AS (
  SELECT c, registry_file, row_no, i FROM (
    SELECT *, row_number() OVER (PARTITION BY c ORDER BY registry_file, row_no, i) AS rn FROM ch
  ) WHERE rn = 1
)
SELECT coalesce((SELECT string_agg(c, '' ORDER BY registry_file, row_no, i) FROM firsts), '') AS alphabet,
       (SELECT CAST(max(length(ptid)) AS INT) FROM v) AS max_length
"""


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_rows").select(*REGISTRY_COLUMNS)


def pad_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _registry(spark, data_dir)
    return df.select("registry_file", "row_no", F.col("ptid").alias("ptid_raw"), pad_id(F.col("ptid")).alias("ptid"))


def invalid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.invalid_ids(_registry(spark, data_dir))


def drop_junk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.drop_junk_rows(_registry(spark, data_dir))


def backfill_exam_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = read_table(spark, data_dir, "exam_lookup")
    return reg.backfill(_registry(spark, data_dir), lookup)


def cleaned_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop junk rows, back-fill exam dates on the raw IDs, then pad the IDs."""
    lookup = read_table(spark, data_dir, "exam_lookup")
    kept = reg.drop_junk_rows(_registry(spark, data_dir))
    filled = reg.backfill(kept, lookup, matched_col=None)
    return filled.withColumn("ptid", pad_id(F.col("ptid"))).select(*REGISTRY_COLUMNS)


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid-ID review list and the cleaned registry; return the latter."""
    reg.invalid_ids(_registry(spark, data_dir)).write.parquet(new_output_path(spark, "stages", "registry_invalid_ids"))
    path = new_output_path(spark, "stages", "registry_clean")
    cleaned_registry(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.monthly_counts(_registry(spark, data_dir))


def mask_columns(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("pt_name", "dept"), value: str = "OOOO") -> DataFrame:
    df = _registry(spark, data_dir)
    return df.withColumns({c: deid.mask(F.col(c), value) for c in columns})


def fit_alphabet(spark: SparkSession, data_dir: str, column: str = "ptid") -> DataFrame:
    return reg.fit_alphabet(_registry(spark, data_dir), column, ["registry_file", "row_no"])


def tokenize_fitted(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("ptid", "pt_name"), cipher: Cipher | None = None
) -> DataFrame:
    """Format-preserving tokens over each column's own fitted alphabet, in
    ``P_<column>`` columns that take the column's place."""
    cipher = cipher or sample_cipher()
    df = _registry(spark, data_dir)
    known = [c for c in columns if c in df.columns]
    if not known:
        raise ValueError("none of the chosen columns exists")
    for c in known:
        fitted = reg.fit_alphabet(df, c, ["registry_file", "row_no"]).first()
        width, limit = fitted["max_length"] or 0, max_length(max(2, len(fitted["alphabet"])))
        if width > limit:  # values that get no token must not widen the others
            width = df.where(F.length(c) <= limit).agg(F.max(F.length(c))).first()[0] or 0
        df = attach_alphabet_cipher(df, c, f"P_{c}", fitted["alphabet"], width, cipher)
    return df.select(*[f"P_{c}" if c in known else c for c in REGISTRY_COLUMNS])
