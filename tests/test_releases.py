"""Releases in batches, their risk and patients' histories, against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reportforge.plans import pathology, pet, releases

CUTOFF = datetime(2032, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_a_batch_continues_the_earlier_release(spark, tables, tmp_path):
    reports = spark.read.parquet(f"{tables}/pathology_reports.parquet")
    policies = pathology.load_policies(spark, tables)
    history = str(tmp_path / "history")
    old = reports.where(F.col("received_at") < F.lit(CUTOFF).cast("timestamp_ntz"))
    new = reports.where(F.col("received_at") >= F.lit(CUTOFF).cast("timestamp_ntz"))
    earlier = releases.release_batch(old, policies, history, repeat_exports=True).release
    run = releases.release_batch(new, policies, history)

    content = lambda r: tuple(r[c] for c in releases.EXPORT_COLUMNS)
    seen, again = {content(r) for r in old.collect()}, set()
    for row in sorted(new.collect(), key=lambda r: r["row_id"]):
        again |= {row["row_id"]} if content(row) in seen else set()
        seen.add(content(row))
    assert {r["row_id"] for r in run.left_out.collect()} == again
    assert earlier.count() == old.count() and run.release.count() == new.count() - len(again)

    serials = [r[c] for part in (earlier, run.release) for r in part.collect() for c in ("pathology_id", "extracted_pathology_id")]
    serials = [s for s in serials if s is not None]
    assert len(serials) == len(set(serials)) and {len(s) for s in serials} <= {8}

    # Both parts have the tokens of one release over all rows.
    tokens = {r["patient_id"] for r in pathology.deidentify_pathology_reports(spark, tables).collect()}
    assert {r["patient_id"] for r in releases.read_releases(spark, history).collect()} <= tokens

    rerun = releases.release_batch(new, policies, history)
    assert rerun.release.count() == 0 and rerun.left_out.count() == new.count()
    assert releases.read_releases(spark, history).count() == earlier.count() + run.release.count()


def test_rare_groups_of_a_release(spark, tables):
    groups = defaultdict(list)
    for r in pathology.release_pathology_reports(spark, tables).collect():
        groups[r["extracted_result_date"], r["extracted_age"], r["extracted_icd_code"]].append(r["extracted_patient_id"])
    want = {g: (len(set(p) - {None}), len(p)) for g, p in groups.items()}
    for k in (2, 5):
        got = {tuple(r)[:3]: tuple(r)[3:] for r in releases.reidentification_risk(spark, tables, k).collect()}
        assert got == {g: n for g, n in want.items() if n[0] < k}


def test_metastasis_history(spark, tables):
    labels = {r["pet_row_id"]: r["label"] for r in pet.label_answers(spark, tables).collect()}
    grave, exams = {"높음": 3, "낮음": 2, "불명확": 1}, defaultdict(list)
    for r in spark.read.parquet(f"{tables}/pet_reports.parquet").collect():
        number = (r["patient_no"] or "").strip()
        if number:
            exams[number.lstrip("0").zfill(8) if number.isdigit() else number].append((r["exam_date"], labels.get(r["pet_row_id"])))
    want = {}
    for patient, own in exams.items():
        rated = [(day, label) for day, label in own if label in grave]
        if rated:
            latest = max(rated, key=lambda e: (e[0], grave[e[1]]))
            first = min((day for day, label in rated if label == "높음"), default=None)
            want[patient] = (len(own), len(rated), first, *latest)
    found = pet.patient_metastasis_history(spark, tables).collect()
    assert Counter(r["patient_id"] for r in found) == Counter(want.keys())
    assert {r["patient_id"]: tuple(r)[1:] for r in found} == want
