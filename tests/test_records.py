"""Votes over repeated records and checks against reports, on made-up records."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from reportforge.operators import evidence
from reportforge.operators.answers import record_columns
from reportforge.plans import records as plans

FIELDS = record_columns()
OTHERS = [f for f in FIELDS if f != "patho_number"]
SCHEMA = "answer_id long, answered_at timestamp, row_no long, " + ", ".join(
    f"{f} {'int' if f in ('meta_ln', 'total_ln') else 'string'}" for f in FIELDS
)


def _vote(rows):
    out = {}
    groups = defaultdict(list)
    for row in rows:
        if row["patho_number"] is not None:
            groups[row["patho_number"]].append(row)
    for number, own in groups.items():
        own.sort(key=lambda r: (r["answered_at"], r["answer_id"], r["row_no"]))
        record, disputed = {"n_answers": len({r["answer_id"] for r in own}), "n_records": len(own)}, []
        for f in OTHERS:
            values = [r[f] for r in own if r[f] is not None]
            count = Counter(values)
            last = {v: i for i, v in enumerate(values)}
            record[f] = max(count, key=lambda v: (count[v], last[v]), default=None)
            disputed += [f] * (len(count) > 1)
        out[number] = record | {"disputed": disputed}
    return out


def test_consensus_is_the_vote_per_field(spark):
    rng = random.Random(11)
    rows = []
    for answer in range(60):
        at = datetime(2031, 1, 1) + timedelta(days=rng.randrange(5))
        for row_no in range(1, rng.randrange(2, 6)):
            values = [rng.choice(("x", "X", "y", None)) if f not in ("meta_ln", "total_ln") else rng.choice((1, 2, None)) for f in FIELDS]
            record = dict(zip(FIELDS, values, strict=True)) | {"patho_number": rng.choice(("a", "A", "b", "c", None))}
            rows.append({"answer_id": answer, "answered_at": at, "row_no": row_no} | record)
    # A report whose fields are all missing but one.
    rows.append(dict.fromkeys(("answered_at", *FIELDS)) | {"answer_id": 99, "row_no": 1, "patho_number": "z", "size": "2", "answered_at": at})
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in rows], SCHEMA)
    found = evidence.consensus(df)
    assert found.columns == ["patho_number", "n_answers", "n_records", *OTHERS, "disputed"]
    assert {r["patho_number"]: {k: v for k, v in r.asDict().items() if k != "patho_number"} for r in found.collect()} == _vote(rows)
    assert evidence.consensus(df.limit(0)).count() == 0


def test_reports_bear_records_out(spark):
    # Made-up reports; the second has two differing versions.
    reports = [
        (" L00-1 ", "Mass of 2.0 x 10 cm, pT3", "Squamous cell carcinoma, 3 nodes"),
        ("L00-2", "Lobectomy, 5cm", None),
        ("L00-2", None, "adenocarcinoma in 07 nodes"),
        ("L00-2", "Lobectomy, 5cm", None),
        (None, "Lobectomy", "adenocarcinoma"),
    ]
    evidence_of = evidence.report_evidence(spark.createDataFrame(reports, "number string, gross string, result string"), "number", ["gross", "result"])
    records = [
        ("l00-1", None, "squamous CELL carcinoma", "2 x 10.00 cm", "pT3", "N0", 3, 2),
        ("L00-1", "lobectomy", "2", "3", "T3", None, 0, 20),
        ("L00-2", "LOBECTOMY", "Adenocarcinoma", "5.0, 7", None, None, 7, 5),
        ("L00-3", "lobectomy", None, None, None, None, None, None),
        (None, "lobectomy", None, None, None, None, None, None),
        ("L00-2", None, None, None, None, None, None, None),
        ("L00-2", None, None, None, None, None, None, None),
    ]
    schema = "patho_number string, resection_method string, cell_type string, size string, t_stage string, n_stage string, meta_ln int, total_ln int"
    df = spark.createDataFrame(records, schema).withColumn("n", F.monotonically_increasing_id())
    rows = evidence.check_records(df, evidence_of).orderBy("n").collect()
    assert [r["unsupported"] for r in rows] == [
        ["n_stage"],
        ["resection_method", "meta_ln", "total_ln"],
        ["size"],  # the numbers are in different versions
        None,
        None,
        [],
        [],
    ]
    assert [r["report_found"] for r in rows] == [True, True, True, False, False, True, True]


def test_curated_records_have_no_accession_number(spark, sf0001):
    curated = {r["record_id"]: r for r in plans.curate_report_records(spark, sf0001).collect()}
    agreed = plans.consensus_records(spark, sf0001)
    checked = evidence.check_records(agreed, plans._evidence(spark, sf0001)).where("report_found").collect()
    assert sorted(curated) == [f"{i + 1:08d}" for i in range(len(checked))]
    for i, want in enumerate(sorted(checked, key=lambda r: r["patho_number"])):
        got = curated[f"{i + 1:08d}"]
        assert got["withheld"] == want["unsupported"]
        assert all(got[f] == (None if f in got["withheld"] else want[f]) for f in evidence.CHECKED_FIELDS)
    assert not {"patho_number", "filename"} & set(next(iter(curated.values())).asDict() if curated else ())
