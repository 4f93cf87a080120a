"""PET report triage: tag, select, classify from staged answers, write back,
count, review; plus the generic workbook de-identifier on the PET table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ff3 import Cipher
from ..functions.ids import pad_id
from ..functions.sql_fragments import WHITE_SPACE
from ..functions.text import is_blank
from ..operators import cohort as co
from ..operators import deidentify as deid
from ..session import new_output_path, new_stage_path, read_table
from .pathology import sample_cipher

PET_KEY = "pet_row_id"


# Reference SQL (DuckDB, tables as views under their names) for the jobs below
# whose result SQL can state; tests compare each job with it.
STAGING_TAGS_SQL = """
SELECT pet_row_id,
       CASE WHEN coalesce(contains(lower(findings), 'staging'), false) THEN 'staging' ELSE '' END AS scan_purpose
FROM pet_reports
"""

STAGING_COHORT_SQL = """
SELECT pet_row_id, source_file, source_row, patient_no, exam_date, findings
FROM pet_reports
WHERE coalesce(contains(lower(findings), 'staging'), false)
"""

STAGING_TAG_COUNTS_SQL = """
WITH t AS (
  SELECT CASE WHEN coalesce(contains(lower(findings), 'staging'), false) THEN 'staging' ELSE '' END AS v
  FROM pet_reports
)
SELECT v AS value, count(*) AS n_rows FROM t WHERE v <> ''
GROUP BY v ORDER BY n_rows DESC, value
"""

CURRENT_ANSWERS_SQL = """
SELECT task, request_id, answer_id, response, error, n_answers FROM (
  SELECT *, row_number() OVER (PARTITION BY task, request_id ORDER BY answered_at DESC, answer_id DESC) AS rn,
         count(*) OVER (PARTITION BY task, request_id) AS n_answers
  FROM model_answers
) WHERE rn = 1
"""

FIRST_STAGING_ROWS_SQL = """
SELECT pet_row_id, findings
FROM pet_reports
WHERE coalesce(contains(lower(findings), 'staging'), false)
ORDER BY pet_row_id
LIMIT 10
"""

LABELLED_ANSWERS_SQL = f"""
WITH latest AS (
  SELECT request_id, response, error FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY answered_at DESC, answer_id DESC) AS rn
    FROM model_answers WHERE task = 'classify'
  ) WHERE rn = 1
)
SELECT p.pet_row_id,
       CASE WHEN p.findings IS NULL OR regexp_full_match(p.findings, '{WHITE_SPACE}*') THEN '판독문없음'
            WHEN l.error IS NOT NULL THEN 'API오류'
            WHEN contains(l.response, '높음') THEN '높음'
            WHEN contains(l.response, '낮음') THEN '낮음'
            ELSE '불명확' END AS label
FROM pet_reports p JOIN latest l ON l.request_id = p.pet_row_id
"""

LABELLED_REPORTS_SQL = f"""
SELECT p.*, coalesce(l.label, '') AS distant_metastasis
FROM pet_reports p LEFT JOIN ({LABELLED_ANSWERS_SQL}) l ON l.pet_row_id = p.pet_row_id
"""

PENDING_REQUESTS_SQL = f"""
WITH req AS (
  SELECT pet_row_id FROM pet_reports
  WHERE coalesce(contains(lower(findings), 'staging'), false)
    AND NOT regexp_full_match(findings, '{WHITE_SPACE}*')
), ans AS (
  SELECT request_id, count(*) AS attempts,
         count(*) FILTER (WHERE error IS NULL AND response IS NOT NULL) AS ok
  FROM model_answers WHERE task = 'classify' GROUP BY request_id
)
SELECT r.pet_row_id, coalesce(a.attempts, 0) AS attempts
FROM req r LEFT JOIN ans a ON a.request_id = r.pet_row_id
WHERE coalesce(a.ok, 0) = 0
"""


def tagged(pets: DataFrame) -> DataFrame:
    return pets.withColumn("scan_purpose", co.tag_keyword(F.col("findings"), "staging"))


def tag_staging_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag reports that mention staging and write the tagged stage table."""
    path = new_stage_path(spark, "pet_tagged")
    tagged(read_table(spark, data_dir, "pet_reports")).select(PET_KEY, "scan_purpose").write.parquet(path)
    return spark.read.parquet(path)


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tagged table to a new stage path and read it back."""
    return tag_staging_reports(spark, data_dir)


def select_staging_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    pets = read_table(spark, data_dir, "pet_reports")
    return co.select_cohort(tagged(pets), "scan_purpose", "staging").select(*pets.columns)


def first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    cohort = select_staging_cohort(spark, data_dir)
    return co.first_rows(cohort, PET_KEY, n).select(PET_KEY, "findings")


def _cohort(pets: DataFrame, n: int) -> DataFrame:
    return co.first_rows(co.select_cohort(tagged(pets), "scan_purpose", "staging"), PET_KEY, n)


def cohort_labels(spark: SparkSession, data_dir: str, n: int = 10, labels: co.Labels = co.Labels()) -> DataFrame:
    """The first ``n`` staging-tagged reports with their ``label``, staged.

    Only the answers to these reports are compared.
    """
    cohort = _cohort(read_table(spark, data_dir, "pet_reports"), n).select(PET_KEY, "patient_no", "findings")
    path = new_stage_path(spark, "pet_cohort")
    cohort.write.parquet(f"{path}/reports")
    cohort = spark.read.parquet(f"{path}/reports")
    asked = cohort.select(F.col(PET_KEY).alias("request_id"))
    answers = read_table(spark, data_dir, "model_answers").join(asked, "request_id", "left_semi")
    cohort.join(co.classify(cohort, answers, PET_KEY, "findings", labels), PET_KEY).write.parquet(f"{path}/labelled")
    return spark.read.parquet(f"{path}/labelled")


def _labelled(spark: SparkSession, data_dir: str, cohort: DataFrame) -> DataFrame:
    full = tagged(read_table(spark, data_dir, "pet_reports")).select(PET_KEY, "scan_purpose")
    new = cohort.select(PET_KEY, F.col("label").alias("distant_metastasis"))
    path = new_output_path(spark, "stages", "pet_labelled")
    co.attach_labels(full, new, PET_KEY, "distant_metastasis").write.parquet(path)
    _preview(cohort).write.parquet(new_output_path(spark, "stages", "pet_review"))
    return spark.read.parquet(path)


def classify_pet_metastasis(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Label the cohort from the latest answers, write labels back to the
    full table, and write the labelled table and the review listing."""
    return _labelled(spark, data_dir, cohort_labels(spark, data_dir, n))


def attach_labels(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """New cohort labels over prior labels (none here) over ``''``."""
    pets = read_table(spark, data_dir, "pet_reports").select(PET_KEY, F.lit(None).cast("string").alias("prior"))
    return co.attach_labels(pets, cohort_labels(spark, data_dir, n), PET_KEY, "label", "prior").select(PET_KEY, "label")


def triage_pet_reports(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Tag, select, classify, write back; then label counts of the cohort."""
    cohort = cohort_labels(spark, data_dir, n)
    in_cohort = _labelled(spark, data_dir, cohort).join(cohort, PET_KEY, "left_semi")
    return co.label_counts(in_cohort, "distant_metastasis", "distant_metastasis", "n_reports")


def _preview(cohort: DataFrame) -> DataFrame:
    seq = F.row_number().over(Window.orderBy(PET_KEY))
    # The cohort is at most n rows (a top-n), so numbering it in one window is bounded.
    listed = cohort.withColumn("seq", seq.cast("long"))
    return listed.select(
        "seq",
        F.coalesce(F.col("patient_no"), F.concat(F.lit("ID_"), (F.col("seq") - 1).cast("string"))).alias("patient_no"),
        F.col("label").alias("distant_metastasis"),
        co.preview_text(F.col("findings")).alias("preview"),
    )


def preview_reports(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Review listing: sequence, patient number, label and shortened text."""
    return _preview(cohort_labels(spark, data_dir, n))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.label_counts(tagged(read_table(spark, data_dir, "pet_reports")), "scan_purpose")


def latest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.latest_answers(read_table(spark, data_dir, "model_answers"))


def label_answers(spark: SparkSession, data_dir: str, labels: co.Labels = co.Labels()) -> DataFrame:
    """Label of every PET report that has a classify answer."""
    return answer_labels(read_table(spark, data_dir, "pet_reports"), read_table(spark, data_dir, "model_answers"), labels)


def answer_labels(pets: DataFrame, answers: DataFrame, labels: co.Labels = co.Labels()) -> DataFrame:
    """``pet_row_id`` and ``label`` of the reports that ``answers`` classify."""
    pets = pets.select(PET_KEY, "findings")
    latest = co.latest_answers(answers.where(F.col("task") == "classify"))
    joined = pets.join(latest.select(F.col("request_id").alias(PET_KEY), "response", "error"), PET_KEY, "inner")
    return joined.select(
        PET_KEY, co.label_from_answer(F.col("findings"), F.lit(True), F.col("response"), F.col("error"), labels).alias("label")
    )


def patient_metastasis_history(spark: SparkSession, data_dir: str, labels: co.Labels = co.Labels()) -> DataFrame:
    """First exam rated likely and the latest rating of every patient with a rated exam.

    On a day with several ratings the gravest counts.  Exams without a usable answer are
    counted in ``n_exams`` only.
    """
    pets = read_table(spark, data_dir, "pet_reports").select(PET_KEY, pad_id(F.col("patient_no")).alias("patient_id"), "exam_date")
    rated = pets.where("patient_id != ''").join(label_answers(spark, data_dir, labels), PET_KEY, "left")
    ratings = [*labels.keywords, labels.unclear]
    # Graver ratings have a larger rank; a report without a rating has none.
    rank = F.coalesce(*[F.when(F.col("label") == r, len(ratings) - i) for i, r in enumerate(ratings)])
    latest = F.max(F.when(F.col("rank").isNotNull(), F.struct("exam_date", "rank", "label")))
    return (
        rated.withColumn("rank", rank)
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("n_exams"),
            F.count("rank").alias("n_rated"),
            F.min(F.when(F.col("label") == ratings[0], F.col("exam_date"))).alias("first_high_date"),
            latest.alias("latest"),
        )
        .where("n_rated > 0")
        .select(
            "patient_id",
            "n_exams",
            "n_rated",
            "first_high_date",
            F.col("latest.exam_date").alias("latest_date"),
            F.col("latest.label").alias("latest_label"),
        )
    )


def pending_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging requests with no successful staged answer, with failed attempts."""
    pets = tagged(read_table(spark, data_dir, "pet_reports"))
    requests = pets.where((F.col("scan_purpose") == "staging") & ~is_blank(F.col("findings"))).select(PET_KEY)
    answers = read_table(spark, data_dir, "model_answers").where(F.col("task") == "classify")
    per_request = answers.groupBy(F.col("request_id").alias(PET_KEY)).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error").isNull() & F.col("response").isNotNull()).alias("__ok"),
    )
    return (
        requests.join(per_request, PET_KEY, "left")
        .where(F.coalesce(F.col("__ok"), F.lit(0)) == 0)
        .select(PET_KEY, F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))
    )


DEFAULT_PET_POLICIES = {
    "patient_no": deid.Policy("pseudonymization", "fpe_numeric"),
    "exam_date": deid.Policy("pseudonymization", "month_to_first_day"),
    "source_file": deid.Policy("anonymization", "masking", "OOOO"),
}


def deidentify_pet_workbooks(
    spark: SparkSession,
    data_dir: str,
    policies: dict[str, deid.Policy] | None = None,
    cipher: Cipher | None = None,
) -> DataFrame:
    """Apply a column policy map to the PET table and write the result."""
    policies = DEFAULT_PET_POLICIES if policies is None else policies
    pets = read_table(spark, data_dir, "pet_reports")
    present = {c: p for c, p in policies.items() if c in pets.columns}
    if not present:
        raise ValueError("the policy map names no column of the table")
    cipher = cipher or sample_cipher()
    out = deid.deidentify(pets, present, cipher, cipher, key=PET_KEY)
    out = out.withColumn("exam_date", F.col("exam_date").cast("string"))
    path = new_output_path(spark, "release", "pet")
    out.select(*pets.columns).write.parquet(path)
    return spark.read.parquet(path)
