"""Releases in which enough patients share every combination, against plain Python."""

import os
import random
from collections import Counter, defaultdict

import pytest

from reportforge.operators.anonymity import coarsen_rare
from reportforge.plans import pathology, releases

FIELDS = releases.SHARED_COLUMNS


def _coarsen(rows, k):
    """Rows as lists ``[patient, date, age, code, ...]``, one step after the other."""

    def rare():
        patients = defaultdict(set)
        for r in rows:
            patients[tuple(r[1:4])] |= {r[0]} - {None}
        return [r for r in rows if len(patients[tuple(r[1:4])]) < k]

    for r in rare():
        r[3] = r[3] and r[3][:3]
    for column in (3, 2, 1):
        for r in rare():
            r[column] = None
    gone = {id(r) for r in rare()}
    return Counter(tuple(r) for r in rows if id(r) not in gone)


@pytest.mark.parametrize("k", [1, 3, 6])
def test_only_rare_rows_lose_detail(spark, k):
    rng = random.Random(k)
    rows = [
        [rng.choice(("a", "b", "c", "d", "e", "f", "g", None)), rng.choice(("2031", "2032", None)), rng.choice(("40", "50", None)),
         rng.choice(("C34.1", "C34.9", "C34", "D1", "", None)), str(rng.randrange(3))]
        for _ in range(150)
    ]
    df = spark.createDataFrame(rows, "patient_id string, result_date string, age string, icd_code string, exam string")
    found = coarsen_rare(df, list(releases.RISK_COLUMNS), "patient_id", releases.COARSENING, k)
    assert found.columns == df.columns
    assert Counter(tuple(r) for r in found.collect()) == _coarsen(rows, k)
    assert coarsen_rare(df.limit(0), list(releases.RISK_COLUMNS), "patient_id", releases.COARSENING, k).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_release_is_k_anonymous(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    full = pathology.release_pathology_reports(spark, tables).select(*[f"extracted_{f}" for f in FIELDS])
    want = _coarsen([list(r) for r in full.collect()], 5)
    found = releases.k_anonymous_release(spark, tables)
    assert found.columns == list(FIELDS)
    assert Counter(tuple(r) for r in found.collect()) == want
