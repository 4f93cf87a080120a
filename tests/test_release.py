"""The pathology release end to end over the smallest table set."""

import io
import os
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from reportforge.operators import deidentify as deid
from reportforge.plans import pathology as P


@pytest.fixture(scope="module")
def run(spark, data_root):
    return P.run_release(spark, os.path.join(data_root, "sf0.001"))


def test_release_shape_and_separation(run):
    cols = run.release.columns
    assert "residual" not in cols and "row_id" not in cols
    assert len(cols) == 28
    assert os.path.dirname(run.release_path) != os.path.dirname(run.stage_path)
    assert run.release.count() == run.structured.count()


def test_policies_applied(spark, data_root, run):
    rel = run.release
    policies = P.load_policies(spark, os.path.join(data_root, "sf0.001"))
    rows = rel.collect()
    for target, p in policies.items():
        col = f"extracted_{target}"
        values = [r[col] for r in rows if r[col] is not None]
        if p.method == "masking":
            assert set(values) <= {p.mask}, target
        elif p.method == "year_to_january_first":
            assert all(v.endswith("-01-01") for v in values), target
        elif p.method == "age_to_5year_group":
            assert all(v.endswith("0") for v in values), target
        elif p.method == "serial_number":
            assert all(len(v) >= 8 and v.isdigit() for v in values), target
        elif p.method == "fpe_numeric":
            assert all(v.replace("-", "").isdigit() for v in values), target
    serials = [r["extracted_pathology_id"] for r in rows if r["extracted_pathology_id"]]
    assert len(serials) == len(set(serials))


def test_no_name_or_registration_number_survives(run):
    leaks = run.release.sparkSession.read.parquet(run.leak_path)
    leaked = {r["column_name"] for r in leaks.collect()}
    # Dates on 1 January and ages of 100 are left as they are by their policies;
    # names, IDs and accession numbers must never survive.
    assert not leaked & {
        "extracted_patient_name",
        "extracted_patient_id",
        "patient_id",
        "extracted_pathology_id",
        "pathology_id",
        "extracted_pathologic_diagnosis",
        "extracted_gross_findings",
    }


def test_audit_counts_without_values(spark, run):
    audit = spark.read.json(run.audit_path).where(F.col("run_id") == run.run_id)
    assert set(audit.columns) >= {"column_name", "policy", "n_rows", "n_null_in", "n_changed"}
    n = run.structured.count()
    assert all(r["n_rows"] == n for r in audit.collect())


def test_key_not_in_plan(spark, data_root):
    structured = P.structured_frame(spark.read.parquet(os.path.join(data_root, "sf0.001", "pathology_reports.parquet")))
    policies = P.load_policies(spark, os.path.join(data_root, "sf0.001"))
    df = P.deidentified_frame(structured, policies)
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(True)
    assert P.SAMPLE_KEY not in buf.getvalue().upper()


def test_filters_on_the_stage_do_not_rerun_the_rule_chain(spark, data_root):
    # Pushdown would inline the whole rule chain into every predicate over
    # extracted fields; reading the stage back keeps such filters plain.
    data_dir = os.path.join(data_root, "sf0.001")
    fields = [F.col(c).isNotNull() for c in ("extracted_patient_id", "extracted_age", "extracted_result_date")]
    cond = fields[0] & fields[1] & fields[2] & ~F.col("residual_ok")

    def regex_calls(df):
        return df._jdf.queryExecution().executedPlan().toString().count("regexp_replace(")

    staged = P.run_structuring(spark, data_dir).structured.where(cond)
    lazy = P.structured_frame(spark.read.parquet(os.path.join(data_dir, "pathology_reports.parquet"))).where(cond)
    assert regex_calls(staged) == 0
    assert regex_calls(lazy) > 25
    assert staged.count() == lazy.count()


def test_generated_code_is_small_enough_to_be_compiled(run, spark, data_root):
    # The JVM interprets methods of more than 8,000 bytes, which makes each row several times slower.
    data_dir = os.path.join(data_root, "sf0.001")
    policies, columns = P.load_policies(spark, data_dir), P.release_columns(P.site_rules())
    released = P.deidentified_frame(run.structured, policies, keep_inputs=True)
    measures = deid.audit_measures(deid.covered_columns(run.structured, policies))
    work = released.observe(Observation(), *measures).select(*columns, deid.leaking_columns(released, policies, columns))
    buf, adaptive = io.StringIO(), spark.conf.get("spark.sql.adaptive.enabled")
    # An adaptive plan has no code before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with redirect_stdout(buf):
            work.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", buf.getvalue())]
    assert sizes and max(sizes) <= 8000
