"""Pathology report jobs: structure, validate, de-identify and release.

Each public function takes ``(spark, data_dir)`` plus keyword options and
returns a DataFrame.  ``data_dir`` holds the input tables as
``<name>.parquet``.  Jobs that stage or release data write under the shared
``spark.checkpoint.dir`` unless the caller names a folder; identifiable stage
tables and de-identified releases never share a folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.ff3 import Cipher
from ..functions.hashing import HmacKey
from ..functions.sql_fragments import WHITE_SPACE
from ..functions.text import is_blank
from ..operators import deidentify as deid
from ..operators import structure as st
from ..operators import validate as val
from ..rules import RuleSet, pathology_rules
from ..session import checkpoint_root, new_output_path, new_stage_path, read_table, spread

# The department line that opens every page header and footer of the reports
# these jobs read: a hospital name at the start of a line, a space, then
# 병리과 (pathology department).  It serves every site of this layout; the
# space keeps a referring department such as 임상병리과 from matching.  Pass
# another pattern, and the e-signature sentence, for another layout.
SITE_INSTITUTION = r"^[ \t\u3000]*[가-힣A-Za-z]+[ \t\u3000]+병리과"
SITE_SIGNATURE = r"본\s*결과지는\s*전자서명\s*되었습니다."

# Public FF3-1 sample key and tweak (NIST SP 800-38G Rev. 1 test data), used
# only when the caller supplies no key.  Production runs must pass their own.
SAMPLE_KEY = "2DE79D232DF5585D68CE47882AE256D6"
SAMPLE_TWEAK = "CBD09280979564"
SAMPLE_HMAC_KEY = b"reportforge-sample-hmac-key"

REPORT_COLUMNS = ("row_id", "patient_id", "result_date", "pathology_id", "pathology_report")

# Reference SQL (DuckDB, tables as views under their names) for the yearly
# age-band counts.  It reads the result date and the age straight from the
# labelled lines, without the rule chain, so it checks the chain's result
# independently: the age is the number after the sex on the sex/age line.
REPORTS_PER_YEAR_AGE_BAND_SQL = f"""
WITH f AS (
  SELECT try_strptime(regexp_extract(pathology_report,
             '결 과 일{WHITE_SPACE}*:{WHITE_SPACE}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS d,
         regexp_extract(pathology_report,
             '성별/나이{WHITE_SPACE}*:{WHITE_SPACE}*[FM]{WHITE_SPACE}*/{WHITE_SPACE}*([0-9]{{1,3}})', 1) AS age
  FROM pathology_reports
)
SELECT CAST(year(d) AS INT) AS result_year,
       CASE WHEN age <> '' THEN CAST(CAST(floor(CAST(age AS INT) / 10) * 10 AS BIGINT) AS VARCHAR) END AS age_band,
       count(*) AS n_reports
FROM f
GROUP BY 1, 2
"""


def site_rules(institution: str = SITE_INSTITUTION, signature: str = SITE_SIGNATURE) -> RuleSet:
    return pathology_rules(institution, signature)


def sample_cipher() -> Cipher:
    return Cipher(SAMPLE_KEY, SAMPLE_TWEAK)


def field_columns(rules: RuleSet) -> list[str]:
    return [f"extracted_{k}" for k in rules.keys]


def structured_frame(
    reports: DataFrame, rules: RuleSet | None = None, stats: bool = False, parallel: bool = True
) -> DataFrame:
    """Lazy structuring of report rows: 25 fields, leftover text and checks.

    Output: ``row_id``, the three workbook twins, ``extracted_*``,
    ``residual``, ``residual_ok`` and ``agrees``.  One row per input row.
    """
    rules = rules or site_rules()
    base = reports.select(*REPORT_COLUMNS)
    if parallel and not reports.isStreaming:
        base = spread(base)
    out = st.structure_reports(base, "pathology_report", rules, stats=stats)
    out = out.withColumns(
        {"residual_ok": is_blank(F.col("residual")), "agrees": val.twins_agree(out, rules.twins)}
    )
    cols = ["row_id", *rules.twins, *field_columns(rules), "residual", "residual_ok", "agrees"]
    if stats:
        cols += [c for c in out.columns if c.startswith("__n_") or c.startswith("__g_")]
    return out.select(*cols)


@dataclass
class StructuringRun:
    structured: DataFrame
    stage_path: str
    residual_path: str
    reconcile_path: str


def run_structuring(
    spark: SparkSession,
    data_dir: str,
    rules: RuleSet | None = None,
    stage_path: str | None = None,
    report_dir: str | None = None,
) -> StructuringRun:
    """:func:`stage_structured` for all rows of ``pathology_reports``."""
    reports = read_table(spark, data_dir, "pathology_reports")
    return stage_structured(reports, rules, stage_path, report_dir)


def stage_structured(
    reports: DataFrame, rules: RuleSet | None = None, stage_path: str | None = None, report_dir: str | None = None
) -> StructuringRun:
    """Structure report rows, write the identifiable stage table and the
    two validation reports (leftover text; twin disagreements), and return the
    stage read back.

    Reading the stage back keeps later filters from re-running the rule chain
    and lets later steps restart from it.
    """
    spark, rules = reports.sparkSession, rules or site_rules()
    stage_path = stage_path or new_stage_path(spark, "structured_pathology")
    report_dir = report_dir or new_stage_path(spark, "structuring_reports")
    structured_frame(reports, rules).write.parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    residual_path = f"{report_dir}/residual_rows"
    reconcile_path = f"{report_dir}/reconcile_fields"
    # The staged checks say which rows have anything to report.
    val.residual_rows(staged.where("not residual_ok")).write.parquet(residual_path)
    val.reconcile_fields(staged.where("not agrees"), rules.twins).write.parquet(reconcile_path)
    return StructuringRun(staged, stage_path, residual_path, reconcile_path)


def structure_pathology_reports(spark: SparkSession, data_dir: str, rules: RuleSet | None = None) -> DataFrame:
    """Structured pathology table (staged), one row per report row."""
    return run_structuring(spark, data_dir, rules).structured


def load_policies(spark: SparkSession, data_dir: str) -> dict[str, deid.Policy]:
    return deid.policies_from_table(read_table(spark, data_dir, "deid_policies"))


def release_columns(rules: RuleSet) -> list[str]:
    return [*rules.twins, *field_columns(rules)]


def deidentified_frame(
    structured: DataFrame,
    policies: dict[str, deid.Policy],
    cipher: Cipher | None = None,
    hmac_key: HmacKey | None = None,
    keep_inputs: bool = False,
    serial_start: int = 1,
) -> DataFrame:
    """Apply the policies to a structured table; keeps ``row_id``."""
    cipher = cipher or sample_cipher()
    return deid.deidentify(
        structured,
        policies,
        cipher_numeric=cipher,
        cipher_alphanumeric=cipher,
        hmac_key=hmac_key or HmacKey(SAMPLE_HMAC_KEY),
        key="row_id",
        serial_start=serial_start,
        keep_inputs=keep_inputs,
    )


def deidentify_pathology_reports(
    spark: SparkSession, data_dir: str, cipher: Cipher | None = None, rules: RuleSet | None = None
) -> DataFrame:
    """De-identified release rows of the structured pathology table."""
    rules = rules or site_rules()
    structured = run_structuring(spark, data_dir, rules).structured
    policies = load_policies(spark, data_dir)
    release_dir = new_output_path(spark, "release", "pathology")
    deidentified_frame(structured, policies, cipher).select(*release_columns(rules)).write.parquet(release_dir)
    return spark.read.parquet(release_dir)


@dataclass
class ReleaseRun:
    release: DataFrame
    structured: DataFrame
    release_path: str
    stage_path: str
    residual_path: str
    reconcile_path: str
    audit_path: str
    leak_path: str
    run_id: str


def run_release(
    spark: SparkSession,
    data_dir: str,
    cipher: Cipher | None = None,
    hmac_key: HmacKey | None = None,
    rules: RuleSet | None = None,
    release_path: str | None = None,
    audit_path: str | None = None,
) -> ReleaseRun:
    """End-to-end: structure, stage, validate, de-identify, release and audit.

    Validation never stops the release; its reports are written beside it.
    Leftover text is never released.  The audit (one JSON record per
    protected column and policy, counts only) is appended to ``audit_path``.
    """
    run = run_structuring(spark, data_dir, rules)
    return write_release(
        run, load_policies(spark, data_dir), cipher, hmac_key, rules, release_path, audit_path
    )


def write_release(
    run: StructuringRun,
    policies: dict[str, deid.Policy],
    cipher: Cipher | None = None,
    hmac_key: HmacKey | None = None,
    rules: RuleSet | None = None,
    release_path: str | None = None,
    audit_path: str | None = None,
    serial_start: int = 1,
) -> ReleaseRun:
    """De-identify staged rows; write the release, its audit and its leak check."""
    rules, spark = rules or site_rules(), run.structured.sparkSession
    columns = release_columns(rules)
    full = deidentified_frame(run.structured, policies, cipher, hmac_key, keep_inputs=True, serial_start=serial_start)
    # One pass computes tokens and serial numbers, counts the changed cells and
    # looks for leaks.  Its table still links rows to their reports, so the
    # release is a copy of its columns elsewhere.
    work_path = new_stage_path(spark, "release_work")
    covered, counts = deid.covered_columns(run.structured, policies), Observation()
    leaks = deid.leaking_columns(full, policies, columns)
    full.observe(counts, *deid.audit_measures(covered)).select("row_id", *columns, leaks.alias("leaks")).write.parquet(work_path)
    work = spark.read.parquet(work_path)
    root = checkpoint_root(spark)
    run_id = work_path.rsplit("/", 1)[1]
    release_path = release_path or f"{root}/release/pathology/{run_id}"
    audit_path = audit_path or f"{root}/audit/pathology"
    work.select(*columns).write.parquet(release_path)
    (
        spark.createDataFrame(deid.audit_rows(covered, counts.get), deid.AUDIT_SCHEMA)
        .coalesce(1)
        .withColumns({"run_id": F.lit(run_id), "recorded_at": F.current_timestamp()})
        .write.mode("append")
        .json(audit_path)
    )
    leak_path = f"{root}/stages/leak_check/{run_id}"
    work.select("row_id", F.explode("leaks").alias("column_name")).write.parquet(leak_path)
    return ReleaseRun(
        spark.read.parquet(release_path),
        run.structured,
        release_path,
        run.stage_path,
        run.residual_path,
        run.reconcile_path,
        audit_path,
        leak_path,
        run_id,
    )


def release_pathology_reports(spark: SparkSession, data_dir: str, cipher: Cipher | None = None) -> DataFrame:
    return run_release(spark, data_dir, cipher).release


def audit_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells changed per protected column and policy, with no cell values
    (the audit record of one release run)."""
    run = run_release(spark, data_dir)
    return spark.read.json(run.audit_path).where(F.col("run_id") == run.run_id).select(
        "column_name", "policy", "n_rows", "n_null_in", "n_changed"
    )


def leak_check_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Released cells that still contain a protected source value."""
    return spark.read.parquet(run_release(spark, data_dir).leak_path)


def reports_per_year_age_band(spark: SparkSession, data_dir: str, rules: RuleSet | None = None) -> DataFrame:
    """Reports per result year and age band, from de-identified fields only.

    Computes the two released columns with the release's own policies
    (generalized result date, generalized age) and counts rows per pair.
    """
    rules = rules or site_rules()
    reports = read_table(spark, data_dir, "pathology_reports")
    structured = structured_frame(reports, rules).select("row_id", "extracted_result_date", "extracted_age")
    policies = load_policies(spark, data_dir)
    needed = {k: v for k, v in policies.items() if k in ("result_date", "age")}
    released = deid.deidentify(structured, needed).select("extracted_result_date", "extracted_age")
    return (
        released.groupBy(
            F.year(F.to_date("extracted_result_date")).cast("int").alias("result_year"),
            F.col("extracted_age").alias("age_band"),
        )
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )


# ------------------------------------------------------------ validation views


def residual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_structuring(spark, data_dir)
    return spark.read.parquet(run.residual_path)


def reconcile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_structuring(spark, data_dir)
    return spark.read.parquet(run.reconcile_path)


def prune_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = site_rules()
    # Rows that passed both checks keep no column from being dropped.
    doubtful = run_structuring(spark, data_dir, rules).structured.where("not (residual_ok and agrees)")
    return val.prune_verified(doubtful, rules.twins)


def extraction_stats(spark: SparkSession, data_dir: str, rules: RuleSet | None = None) -> DataFrame:
    """Per extraction rule: rows, rows matched, matches and guard hits, over
    the text each rule saw.  One aggregate pass over the structuring chain."""
    rules = rules or site_rules()
    s = structured_frame(read_table(spark, data_dir, "pathology_reports"), rules, stats=True)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for r in rules.fields:
        aggs += [
            F.count_if(F.col(f"__n_{r.key}") > 0).alias(f"m_{r.key}"),
            F.sum(F.col(f"__n_{r.key}")).alias(f"s_{r.key}"),
            F.count_if(F.col(f"__g_{r.key}")).alias(f"g_{r.key}"),
        ]
    one = s.agg(*aggs)
    recs = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("rule_order"),
                F.lit(r.key).alias("rule_key"),
                F.col("__rows").alias("n_rows"),
                F.col(f"m_{r.key}").alias("n_matched"),
                F.coalesce(F.col(f"s_{r.key}"), F.lit(0)).cast("long").alias("n_matches"),
                F.col(f"g_{r.key}").alias("n_guard"),
            )
            for i, r in enumerate(rules.fields, start=1)
        ]
    )
    return one.select(F.inline(recs))
