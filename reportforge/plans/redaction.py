"""De-identify the report text itself: tokens, coarsened dates and ages,
serial numbers and masks in place, then boilerplate removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ff3 import Cipher
from ..functions.text import java, nonblank_or_null, trim_ws
from ..operators import redact as rd
from ..operators import structure as st
from ..operators.deidentify import Policy
from ..session import new_output_path, new_stage_path, read_table, spread
from .pathology import load_policies, sample_cipher, site_rules

# In-text rules: labelled values inside pathology report text.
REGISTRATION_NUMBER = r"등록번호\s*:\s*(?P<pid>[0-9]{8})"
DATE_RULES = (
    r"접 수 일\s*:\s*(?P<receipt_date>\d{4}-\d{2}-\d{2})",
    r"결 과 일\s*:\s*(?P<result_date>\d{4}-\d{2}-\d{2})",
    r"출력일\s*:\s*(?P<print_date>\d{4}-\d{2}-\d{2})",
)
AGE_RULE = r"성별/나이\s*:[^/\n]*/\s*(?P<age>\d{1,3})"
ACCESSION_RULE = r"병리번호\s*:\s*(?P<pathology_id>[A-Za-z0-9]{3,4}-[0-9]{4,5})"
NAME_RULES = (
    r"환 자 명\s*:\s*(?P<pname>[가-힣]+)",
    r"의뢰의사\s*:\s*(?P<ref_physician>[가-힣]+)",
    r"담당의사\s*:\s*(?P<attending_physician>[가-힣]+)",
)
NAME_MASK = "OOOO"
# Fields whose column rule only matches once earlier rules have deleted text.  Nothing is deleted
# here, so these patterns find the value by its own label, or a name in brackets after the findings.
LABELLED_RULES = {
    "gross_pathologist": (NAME_RULES[2], r"\[(?P<gross_examiner>[가-힣]+)\]"),
    "receipt_date": (r"접[ \u3000]수[ \u3000]일\s*:\s*(?P<receipt_date>\d{4}-\d{2}-\d{2})",),
    "age": (AGE_RULE,),
    "room": (r"병동/병실\s*:[^/\n]*/\s*(?P<room>\d+)",),
    "diagnosis_pathologist_2": (r"병리전문의\s*:[^/\n]*/\s*(?P<diagnosis_pathologist_2>[가-힣]+)",),
}
# The sections of a report lie between its heading lines, which belong to none.
REPORT_SECTIONS = {
    "patient_info": r"\A(?P<patient_info>[\s\S]*?)^[^\S\n]*◎ 육 안 소 견",
    "gross_findings": r"^[^\S\n]*◎ 육 안 소 견[^\n]*\n(?P<gross_findings>[\s\S]*?)^[^\S\n]*◎ 병 리 진 단",
    "pathologic_diagnosis": r"^[^\S\n]*◎ 병 리 진 단[^\n]*\n(?P<pathologic_diagnosis>[\s\S]*?)^[^\S\n]*결과 입력",
}
AFTER_SECTIONS = r"(?P<sections>^[^\S\n]*◎ 병 리 진 단[^\n]*\n[\s\S]*?^[^\S\n]*결과 입력)[\s\S]*"
DEID_COPIES = ("patient_id", "pathology_id", "printer_id", "pgm_id", "photo_id")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "pathology_reports").select("row_id", F.col("pathology_report").alias("text"))
    return spread(df)


def tokenize_in_text(spark: SparkSession, data_dir: str, cipher: Cipher | None = None, scope: str = "matches") -> DataFrame:
    rule = rd.split_rule(REGISTRATION_NUMBER)
    return rd.tokenize_in_text(_texts(spark, data_dir), "text", rule, cipher or sample_cipher(), scope=scope).select(
        "row_id", "text"
    )


def generalize_dates_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _texts(spark, data_dir)
    for r in DATE_RULES:
        df = rd.replace_each_value(df, "text", rd.split_rule(r), rd.year_first_values)
    return df.select("row_id", "text")


def generalize_ages_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = rd.replace_each_value(_texts(spark, data_dir), "text", rd.split_rule(AGE_RULE), rd.age_group_values(10))
    return df.select("row_id", "text")


def serial_in_text(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    return rd.serial_in_text(_texts(spark, data_dir), "text", rd.split_rule(ACCESSION_RULE), "row_id", start).select(
        "row_id", "text"
    )


def mask_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    text = F.col("text")
    for r in NAME_RULES:
        text = rd.mask_in_text(text, rd.split_rule(r), NAME_MASK)
    return _texts(spark, data_dir).select("row_id", text.alias("text"))


def _redact_labelled(
    df: DataFrame,
    policies: dict[str, Policy],
    cipher: Cipher,
    labelled: dict[str, tuple[str, ...]],
    copies: tuple[str, ...] = (),
    exact: bool = True,
) -> DataFrame:
    """Apply every non-``no_apply`` policy to the labelled values of its field in ``text``, in rule order.

    ``labelled`` has the patterns of fields whose column rule does not fit.  The first token or
    serial number of a field in ``copies`` is kept as ``<field>_deid``.
    """
    edits: list[rd.Edit] = []
    for rule in site_rules().fields:
        p = policies.get(rule.key)
        if p is None or not p.applies:
            continue
        patterns = [rd.split_rule(r, exact=exact) for r in labelled.get(rule.key, (rule.pattern,))]
        copy_col = f"{rule.key}_deid" if rule.key in copies else None
        if p.method == "serial_number":
            df = df.drop(copy_col) if copy_col else df
            # Serial numbering reads its input twice (matching rows, then the
            # join back).  Staging the text so far runs the edits above once.
            # The stage still holds identifiers, so it goes to the stage area,
            # not the release.
            path = new_stage_path(df.sparkSession, "redaction_partial")
            rd.edit_in_text(df, "text", edits, cipher).write.parquet(path)
            df, edits = df.sparkSession.read.parquet(path), []
            df = rd.serial_in_text(df, "text", patterns[0], "row_id", first_col=copy_col)
        elif p.method == "masking":
            edits += [rd.Edit(pattern, p.method, p.mask) for pattern in patterns]
        else:
            edits.append(rd.Edit(patterns[0], p.method, first_col=copy_col if p.method in rd.ALPHABETS else None))
    return rd.edit_in_text(df, "text", edits, cipher)


def redact_text(spark: SparkSession, data_dir: str, cipher: Cipher | None = None) -> DataFrame:
    """Apply every non-``no_apply`` policy to the labelled values of its field in
    the text, in rule order, then strip the page boilerplate.  Pseudonymized
    values (tokens, serials) are copied to ``<field>_deid``."""
    copies = {f"{k}_deid": F.lit(None).cast("string") for k in DEID_COPIES}
    df = _texts(spark, data_dir).withColumns(copies)
    df = _redact_labelled(df, load_policies(spark, data_dir), cipher or sample_cipher(), LABELLED_RULES, DEID_COPIES)
    df = st.strip_boilerplate(df, "text", site_rules().removals)
    return df.select("row_id", "text", *copies)


def deidentify_sections(spark: SparkSession, data_dir: str, cipher: Cipher | None = None) -> DataFrame:
    """Each report's sections, raw and de-identified.

    The text is redacted once, up to the end of the last section, and then cut by the headings
    that the raw text is cut by.  Labels, line breaks and all words that no label marks stay.
    Raw sections are written to the stage area, the de-identified ones to the release.
    """
    texts = st.strip_boilerplate(_texts(spark, data_dir), "text", site_rules().removals)
    needed = F.regexp_replace("text", F.lit(java(AFTER_SECTIONS)), F.lit("$1"))
    redacted = _redact_labelled(
        texts.withColumns({"raw": needed, "text": needed}),
        load_policies(spark, data_dir),
        cipher or sample_cipher(),
        LABELLED_RULES | {"gross_pathologist": NAME_RULES[2:]},
        exact=False,
    )
    for column, suffix in (("raw", "raw"), ("text", "deid")):
        redacted = st.first_captures(redacted, column, {f"{name}_{suffix}": p for name, p in REPORT_SECTIONS.items()})
    named = st.clean_gross_findings(F.col("gross_findings_deid"))
    redacted = redacted.withColumn("gross_findings_deid", nonblank_or_null(trim_ws(named)))
    sections = [f"{name}_{suffix}" for suffix in ("raw", "deid") for name in REPORT_SECTIONS]
    path = new_stage_path(spark, "report_sections")
    redacted.select("row_id", *sections).write.parquet(path)
    staged = spark.read.parquet(path)
    staged.select(*[c for c in sections if c.endswith("_deid")]).write.parquet(new_output_path(spark, "release", "sections"))
    return staged
