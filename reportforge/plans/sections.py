"""Bracket-headed text reports split into named raw sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.sql_fragments import trimmed
from ..operators.structure import Section, structure_sections as split_sections
from ..session import read_table

# Sections of the lung pathology text reports, in report order: accession
# number, reviewers, gross description and result.
LUNG_REPORT_SECTIONS = (
    Section("accession", "【병리번호】"),
    Section("reviewers", "【확 인 자】"),
    Section("gross", "【 Gross  】"),
    Section("result", "【확인결과】"),
)


def _section_sql(section: Section) -> str:
    after = f"substr(text, strpos(text, '{section.heading}') + {len(section.heading)})"
    body = trimmed(f"regexp_extract({after}, '^([^【]*)', 1)")
    return f"CASE WHEN strpos(text, '{section.heading}') > 0 THEN {body} END AS {section.name}_raw"


# Reference SQL (DuckDB, tables as views under their names); tests compare
# the job with it.
LUNG_REPORT_SECTIONS_SQL = (
    "SELECT path, text AS original, "
    + ", ".join(_section_sql(s) for s in LUNG_REPORT_SECTIONS)
    + " FROM text_reports"
)


def structure_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per text report: path, the unchanged text and the raw body of
    each section (null when its heading is absent)."""
    reports = read_table(spark, data_dir, "text_reports")
    out = split_sections(reports.select("path", "text"), "text", LUNG_REPORT_SECTIONS)
    return out.select("path", "original", *[f"{s.name}_raw" for s in LUNG_REPORT_SECTIONS])
