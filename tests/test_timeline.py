"""The de-identified timeline against plain Python over the identified tables."""

import hashlib
import hmac
import os
import re
from collections import Counter
from datetime import date

import pytest

from reportforge.functions.hashing import HmacKey
from reportforge.plans import pathology, pet, registry, timeline
from reportforge.plans.releases import EXPORT_COLUMNS

KEY = b"a key made up for this test"


def _events(spark, tables):
    """Identified events ``(patient, day, kind, code, rating)``."""
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet").collect()
    filled = {(r["registry_file"], r["row_no"]): r for r in registry.backfill_exam_dates(spark, tables).collect()}
    exams = {(r["registry_file"], r["row_no"]) for r in registry.drop_junk_rows(spark, tables).collect()}
    exams -= {(r["registry_file"], r["row_no"]) for r in registry.invalid_ids(spark, tables).collect()}
    for place in exams:
        yield filled[place]["ptid"], filled[place]["exam_date"], "registry", None, None

    structured = {r["row_id"]: r for r in pathology.structure_pathology_reports(spark, tables).collect()}
    for row_id in {tuple(r[c] for c in EXPORT_COLUMNS): r["row_id"] for r in read("pathology_reports")}.values():
        r = structured[row_id]
        try:
            day = date.fromisoformat(r["extracted_result_date"] or "")
        except ValueError:
            day = None
        yield r["extracted_patient_id"], day, "pathology", r["extracted_icd_code"], None

    labels = {r["pet_row_id"]: r["label"] for r in pet.label_answers(spark, tables).collect()}
    for r in read("pet_reports"):
        yield r["patient_no"], r["exam_date"], "pet", None, labels.get(r["pet_row_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_keeps_days_and_no_dates(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    events = []
    for patient, day, *rest in _events(spark, tables):
        patient = (patient or "").strip()
        patient = patient.lstrip("0").zfill(8) if re.fullmatch("[0-9]+", patient) else patient
        if patient and day:
            events.append((patient, day, *rest))
    first = {}
    for patient, day, *_ in events:
        first[patient] = min(day, first.get(patient, day))
    pseudonym = {p: hmac.new(KEY, p.encode(), hashlib.sha256).hexdigest() for p in first}
    want = Counter((pseudonym[p], (day - first[p]).days, *rest) for p, day, *rest in events)

    found = timeline.release_patient_timeline(spark, tables, HmacKey(KEY))
    assert found.columns == ["patient", "day_no", "kind", "icd_code", "distant_metastasis"]
    assert Counter(tuple(r) for r in found.collect()) == want
    assert {kind for _, _, kind, _, _ in want} == {"registry", "pathology", "pet"}
