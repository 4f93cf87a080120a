"""Single steps of the pathology chain, each runnable over the whole table.

These expose one operator at a time (one removal pass, one rule, one policy)
so that a data team can check or reuse it on its own.  All take
``(spark, data_dir)`` and return a DataFrame keyed by ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.ff3 import Cipher
from ..functions.hashing import HmacKey
from ..functions.ids import drop_float_suffix
from ..functions.sql_fragments import trimmed
from ..functions.text import trim_ws
from ..operators import deidentify as deid
from ..operators import structure as st
from ..operators.ordinal import serial_numbers as number_cells
from ..rules import Guard, Rule
from ..session import read_table, spread
from .pathology import SAMPLE_HMAC_KEY, sample_cipher, site_rules

PATIENT_ID_RULE = Rule("patient_id", r"등록번호\s*:\s*(?P<pid>[0-9]{8})")
SPECIMEN_RULE = Rule("specimen", r"^\s*검 체\s*:\s*(?P<specimen>[^\r\n]*)$", guard=Guard("육", r"검\s*체\s*:"))
GROSS_HEADING = "◎ 육 안 소 견"
DIAGNOSIS_HEADING = "◎ 병 리 진 단"

# Reference SQL (DuckDB, tables as views under their names) for the date
# generalization step; tests compare the job with it.
_PARSED_RESULT_DATE = (
    "coalesce("
    + ", ".join(
        f"CAST(try_strptime({trimmed('result_date')}, '{f}') AS DATE)"
        for f in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d", "%Y%m%d")
    )
    + ")"
)
GENERALIZED_RESULT_DATES_SQL = f"""
SELECT row_id,
       strftime(date_trunc('month', {_PARSED_RESULT_DATE}), '%Y-%m-%d') AS month_first,
       strftime(date_trunc('year', {_PARSED_RESULT_DATE}), '%Y-%m-%d') AS year_first
FROM pathology_reports
"""


def _reports(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "pathology_reports").select("row_id", *cols))


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text with title, signature, page headers, footers and the
    trailing page number deleted."""
    df = _reports(spark, data_dir, "pathology_report")
    return st.strip_boilerplate(df, "pathology_report", site_rules().removals, "text").select("row_id", "text")


def extract_field(spark: SparkSession, data_dir: str, rule: Rule = PATIENT_ID_RULE) -> DataFrame:
    """First capture of one rule and the text with every match consumed."""
    df = _reports(spark, data_dir, "pathology_report").withColumn("text", F.col("pathology_report"))
    return st.extract_rule(df, "text", rule, "value").select("row_id", "value", "text")


def extract_guarded(spark: SparkSession, data_dir: str, rule: Rule = SPECIMEN_RULE) -> DataFrame:
    """The specimen line with its guard against swallowing the next heading."""
    return extract_field(spark, data_dir, rule)


def extract_section(
    spark: SparkSession, data_dir: str, heading: str = GROSS_HEADING, end_marker: str = DIAGNOSIS_HEADING
) -> DataFrame:
    """The block between a heading line and an end marker that stays."""
    df = _reports(spark, data_dir, "pathology_report")
    return st.extract_section(df, "pathology_report", heading, end_marker).select("row_id", "value", "text")


def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-extraction clean-up of specimen and gross findings."""
    rules = site_rules()
    df = _reports(spark, data_dir, "pathology_report")
    raw = st.structure_reports(df, "pathology_report", rules, clean=False)
    return raw.select(
        "row_id",
        st.clean_specimen(F.col("extracted_specimen")).alias("specimen"),
        st.clean_gross_findings(F.col("extracted_gross_findings")).alias("gross_findings"),
    )


def tokenize_numeric(spark: SparkSession, data_dir: str, cipher: Cipher | None = None) -> DataFrame:
    """FF3-1 radix-10 tokens of patient IDs."""
    df = _reports(spark, data_dir, "patient_id").withColumn("token", F.col("patient_id"))
    return deid.tokenize(df, {"token": "numeric"}, cipher or sample_cipher()).select("row_id", "token")


def tokenize_alphanumeric(spark: SparkSession, data_dir: str, cipher: Cipher | None = None) -> DataFrame:
    """FF3-1 radix-62 tokens of accession numbers."""
    df = _reports(spark, data_dir, "pathology_id").withColumn("token", F.col("pathology_id"))
    return deid.tokenize(df, {"token": "alphanumeric"}, cipher or sample_cipher()).select("row_id", "token")


def detokenize(spark: SparkSession, data_dir: str, cipher: Cipher | None = None) -> DataFrame:
    """Patient IDs restored from their tokens (zero-padded form)."""
    cipher = cipher or sample_cipher()
    tokens = tokenize_numeric(spark, data_dir, cipher)
    return deid.detokenize(tokens, "token", "value", cipher).select("row_id", "value")


def verify_round_trip(spark: SparkSession, data_dir: str, cipher: Cipher | None = None) -> DataFrame:
    """Counts of rows, tokens and tokens that decrypt back to the padded ID."""
    cipher = cipher or sample_cipher()
    df = _reports(spark, data_dir, "patient_id")
    norm = F.replace(drop_float_suffix(trim_ws(F.col("patient_id"))), F.lit("-"), F.lit(""))
    expected = F.when(norm.rlike(r"^[0-9]+$"), F.lpad(norm, F.greatest(F.length(norm), F.lit(8)), "0"))
    df = df.withColumns({"expected": expected, "token": F.col("patient_id")})
    df = deid.tokenize(df, {"token": "numeric"}, cipher)
    df = deid.detokenize(df, "token", "value", cipher)
    value = F.replace(F.col("value"), F.lit("-"), F.lit(""))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("token").alias("n_tokenized"),
        F.count_if(F.col("token").isNotNull() & (value == F.col("expected"))).alias("n_recovered"),
    )


def hash_ids(spark: SparkSession, data_dir: str, key: bytes = SAMPLE_HMAC_KEY) -> DataFrame:
    """HMAC-SHA-256 pseudonyms of normalized patient IDs."""
    df = _reports(spark, data_dir, "patient_id")
    return deid.hash_ids(df, "patient_id", "pseudonym", HmacKey(key)).select("row_id", "pseudonym")


def generalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result dates coarsened to the first of the month and of the year."""
    df = _reports(spark, data_dir, "result_date")
    return df.select(
        "row_id",
        dates.month_to_first_day(F.col("result_date")).alias("month_first"),
        dates.year_to_january_first(F.col("result_date")).alias("year_first"),
    )


def generalize_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted ages coarsened by both shipped age policies."""
    df = _reports(spark, data_dir, "pathology_report")
    rules = site_rules()
    age = st.structure_reports(df, "pathology_report", rules).select("row_id", "extracted_age")
    return age.select(
        "row_id",
        dates.age_to_5year_group(F.col("extracted_age")).alias("age_5"),
        dates.age_to_10year_group(F.col("extracted_age")).alias("age_10"),
    )


def serial_numbers(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Eight-digit serial numbers for non-null accession numbers, row_id order."""
    df = read_table(spark, data_dir, "pathology_reports").select("row_id", F.col("pathology_id").alias("serial"))
    return number_cells(df, ["serial"], "row_id", start=start)
