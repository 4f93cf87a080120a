"""Sections of pathology reports, raw and de-identified."""

import os
import re

import pytest

from reportforge.plans import pathology, redaction

# A made-up report with CR LF line ends, wide spaces in a label and words that end lines.
REPORT = """조직병리 검사 결과지
병리번호 : AA32-00053   접　수　일 : 2032-01-10
환 자 명 : 후도시   의뢰의사 : 두누
등록번호 : 63953353   의 뢰 과 : 외과
성별/나이 : M / 56
병동/병실 : A11 / 2
외래/입원: 입원   결 과 일 : 2032-01-14
검 체 : 유방
◎ 육 안 소 견
회백색 조직, 2 cm 크기의 종괴
[파푸디]
담당의사 : 지수포
◎ 병 리 진 단
유방암 의심
AA32-4664 육안사진촬영
결과 입력 : 부수리
병리전문의 : 로쿠/하사부
출력자ID : 73163980"""


@pytest.fixture(scope="module")
def table(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    parts = REPORT.split("◎ 육 안 소 견")
    rows = [(1, REPORT), (2, REPORT.replace("\n", "\r\n")), (3, None), (4, ""), (5, parts[0]), (6, "◎ 육 안 소 견\n\n◎ 병 리 진 단\n끝\n")]
    spark.createDataFrame(rows, "row_id long, pathology_report string").write.parquet(f"{folder}/pathology_reports.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/deid_policies.parquet").write.parquet(f"{folder}/deid_policies.parquet")
    return folder


def test_sections_keep_labels_lines_and_words(spark, table):
    rows = {r["row_id"]: r.asDict() for r in redaction.deidentify_sections(spark, table).collect()}
    unix, dos = rows[1], rows[2]
    assert unix["gross_findings_raw"] == "회백색 조직, 2 cm 크기의 종괴\n[파푸디]\n담당의사 : 지수포"
    assert unix["gross_findings_deid"] == "회백색 조직, 2 cm 크기의 종괴\n\n담당의사 : OOOO"
    assert unix["pathologic_diagnosis_raw"] == "유방암 의심\nAA32-4664 육안사진촬영"
    assert re.fullmatch("유방암 의심\n[0-9A-Za-z]{4}-[0-9A-Za-z]{4} 육안사진촬영", unix["pathologic_diagnosis_deid"])
    info = unix["patient_info_deid"].splitlines()
    assert info[0] == "병리번호 : 00000001   접　수　일 : 2032-01-01"
    assert info[1] == "환 자 명 : OOOO   의뢰의사 : OOOO"
    assert info[3:] == ["성별/나이 : O / 50", "병동/병실 : OO / OO", "외래/입원: OO   결 과 일 : 2032-01-01", "검 체 : 유방"]
    for name, text in dos.items():
        if name not in ("row_id", "patient_info_deid"):
            assert text.replace("\r\n", "\n") == unix[name]
    for i in (3, 4, 5, 6):
        assert {v for k, v in rows[i].items() if k != "row_id"} == {None}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_no_planted_value_survives(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    fields = pathology.structure_pathology_reports(spark, folder)
    policies = pathology.load_policies(spark, folder)
    # Coarse dates and ages may equal their source: 1 January, or an age of 100.
    coarse = ("year_to_january_first", "age_to_5year_group")
    planted = [f"extracted_{t}" for t, p in policies.items() if p.applies and p.method not in coarse]
    rows = redaction.deidentify_sections(spark, folder).join(fields.select("row_id", *planted), "row_id").collect()
    for row in rows:
        texts = [v for k, v in row.asDict().items() if k.endswith("_deid") and v]
        values = [row[c] for c in planted if row[c] and len(row[c]) > 2 and c != "extracted_diagnosis_pathologist_2"]
        assert not [v for v in values for t in texts if v in t]
