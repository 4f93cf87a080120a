"""Linking releases by patient token, and the stage summary of extracted records."""

import io
import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from reportforge.operators import deidentify as deid
from reportforge.plans import extraction, linkage
from reportforge.plans import pathology as P


def _padded(v):
    """The ID as the numeric tokenizer normalizes it, or None."""
    if v is None:
        return None
    s = str(v).strip().removesuffix(".0").replace("-", "")
    return s.zfill(8) if s.isdigit() else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linked_counts_match_a_join_on_raw_ids(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = linkage.linked_release_counts(spark, data_dir).collect()

    # Brute force on the identifiable side: the structured stage and the PET
    # table joined on raw, padded IDs.
    structured = P.run_structuring(spark, data_dir).structured.select("extracted_patient_id", "patient_id").collect()
    path_ids = Counter(
        _padded(r["extracted_patient_id"] if r["extracted_patient_id"] is not None else r["patient_id"])
        for r in structured
    )
    pet_ids = Counter(_padded(v) for v in pq.read_table(os.path.join(data_dir, "pet_reports.parquet"))["patient_no"].to_pylist())
    path_ids.pop(None, None)
    pet_ids.pop(None, None)
    want = {pid: (path_ids[pid], pet_ids[pid]) for pid in path_ids.keys() & pet_ids.keys()}

    assert sorted((r["n_pathology"], r["n_pet"]) for r in got) == sorted(want.values())
    # Tokens decrypt to exactly the shared raw IDs.
    tokens = spark.createDataFrame([(r["patient_token"],) for r in got], "t string")
    back = {r["p"] for r in deid.detokenize(tokens, "t", "p", P.sample_cipher()).collect()}
    assert back == set(want)
    assert not set(want) & {r["patient_token"] for r in got}


def test_link_releases_odd_rows(spark):
    # Made-up tokens: nulls, a repeated patient, patients on one side only.
    pathology_release = spark.createDataFrame(
        [("11", None), ("11", "99"), (None, "22"), (None, None), ("33", "33")],
        "extracted_patient_id string, patient_id string",
    )
    pet_release = spark.createDataFrame([("11",), ("22",), ("22",), (None,), ("44",)], "patient_no string")
    got = {r["patient_token"]: (r["n_pathology"], r["n_pet"]) for r in linkage.link_releases(pathology_release, pet_release).collect()}
    assert got == {"11": (2, 1), "22": (1, 2)}


def _records_by_pandas(data_dir):
    frames = []
    for row in pq.read_table(os.path.join(data_dir, "result_csvs.parquet")).to_pylist():
        text = (row["content"] or "").lstrip("﻿")
        if not text.strip() or not text.split("\n", 1)[0].strip():
            continue
        df = pd.read_csv(io.StringIO(text), sep="|", dtype=str, keep_default_na=False, skip_blank_lines=True)
        df.columns = [c.strip() for c in df.columns]
        frames.append(df)
    df = pd.concat(frames, ignore_index=True)

    def cell(col):
        if col not in df.columns:
            return pd.Series([None] * len(df))
        return df[col].map(lambda v: None if v is None or v.strip() in ("N/A", "-", "") else v.strip())

    def count(col):
        def whole(v):
            try:
                f = float(v)
            except (TypeError, ValueError):
                return None
            return int(f) if f == int(f) else None

        return cell(col).map(whole)

    return pd.DataFrame(
        {
            "t_stage": cell("T Stage"),
            "n_stage": cell("N Stage"),
            "patho_number": cell("Patho Number"),
            "meta_ln": count("Meta LN"),
            "total_ln": count("Total LN"),
        }
    )


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_stage_distribution_matches_pandas(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    recs = _records_by_pandas(data_dir)
    want = {}
    for (t, n), g in recs.groupby(["t_stage", "n_stage"], dropna=False):
        key = (None if pd.isna(t) else t, None if pd.isna(n) else n)
        want[key] = (
            len(g),
            g["patho_number"].dropna().nunique(),
            int(g["meta_ln"].dropna().sum()) if g["meta_ln"].notna().any() else None,
            int(g["total_ln"].dropna().sum()) if g["total_ln"].notna().any() else None,
        )
    rows = extraction.stage_distribution(spark, data_dir).collect()
    got = {(r["t_stage"], r["n_stage"]): (r["n_records"], r["n_reports"], r["positive_nodes"], r["examined_nodes"]) for r in rows}
    assert got == want
