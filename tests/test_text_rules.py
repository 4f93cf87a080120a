"""Rule compilation and the extract-then-consume semantics of structuring."""

import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reportforge.functions.text import count_groups, delete_matches, is_blank, to_java, trim_ws
from reportforge.operators import structure as st
from reportforge.rules import Guard, Rule, RuleSet, pathology_rules


def test_named_groups_become_numbered():
    jp = to_java(r"a(?P<x>\d+)b(?P<y_z>\w)")
    assert "(?P<" not in jp.pattern
    assert jp.pattern.startswith("(?Umd)")
    assert jp.group_names == ("x", "y_z")
    assert jp.n_groups == 2


def test_rule_needs_exactly_one_group():
    with pytest.raises(ValueError):
        Rule("two", r"(a)(b)")
    with pytest.raises(ValueError):
        Rule("none", r"abc")
    assert count_groups(r"(?P<v>a)(?:b)") == 1


def test_unknown_policy_is_rejected():
    with pytest.raises(ValueError):
        Rule("k", r"(a)", policy="encrypt")
    with pytest.raises(ValueError):
        Rule("k", r"(a)", policy="anonymization", method=None)


def test_first_match_kept_all_matches_consumed(spark):
    rule = Rule("pid", r"등록번호\s*:\s*(?P<pid>[0-9]{8})")
    df = spark.createDataFrame(
        [(1, "등록번호 : 12345678\n등록번호 : 87654321\nrest"), (2, "nothing here"), (3, None)],
        "id int, text string",
    )
    out = st.extract_rule(df, "text", rule, "v").orderBy("id").collect()
    assert out[0]["v"] == "12345678"
    assert out[0]["text"] == "\n\nrest"
    assert out[1]["v"] is None and out[1]["text"] == "nothing here"
    assert out[2]["v"] is None and out[2]["text"] is None


def test_empty_capture_is_null(spark):
    rule = Rule("exam", r"^\s*검 사\s*:\s*(?P<exam>.*)$")
    # The field is empty and ends the text; elsewhere \s* would cross the line
    # end and capture the next line, which is what the specimen guard handles.
    df = spark.createDataFrame([(1, "검 사 :   ")], "id int, text string")
    row = st.extract_rule(df, "text", rule, "v").first()
    assert row["v"] is None


def test_guard_keeps_next_heading(spark):
    rule = Rule("specimen", r"^\s*검 체\s*:\s*(?P<specimen>[^\r\n]*)$", guard=Guard("육", r"검\s*체\s*:"))
    # An empty specimen line: the capture runs into the next heading.
    df = spark.createDataFrame([(1, "검 체 :◎ 육 안 소 견\nbody"), (2, "검 체 : liver\nbody")], "id int, text string")
    out = st.extract_rule(df, "text", rule, "v", stats=True).orderBy("id").collect()
    assert out[0]["v"] == "" and out[0]["text"].startswith("◎ 육 안 소 견")
    assert out[0]["__g_specimen"] is True
    assert out[1]["v"] == "liver" and out[1]["text"] == "\nbody"
    assert out[1]["__n_specimen"] == 1


def test_crlf_and_ideographic_space(spark):
    rule = Rule("exam", r"^\s*검 사\s*:\s*(?P<exam>.*)$")
    df = spark.createDataFrame([(1, "검 사 :　Frozen section\r\nnext")], "id int, text string")
    row = st.extract_rule(df, "text", rule, "v").first()
    assert row["v"] == "Frozen section"
    assert row["text"] == "\nnext"


def test_trim_and_blank(spark):
    df = spark.createDataFrame([(" 　a b\r\n",), ("　\n",), (None,)], "t string")
    rows = df.select(trim_ws(F.col("t")).alias("x"), is_blank(F.col("t")).alias("b")).collect()
    assert [r["x"] for r in rows] == ["a b", "", None]
    assert [r["b"] for r in rows] == [False, True, True]


def test_extract_section_leaves_marker(spark):
    df = spark.createDataFrame([(1, "◎ 육 안 소 견\nline one\nline two\n◎ 병 리 진 단\ndx")], "id int, t string")
    row = st.extract_section(df, "t", "◎ 육 안 소 견", "◎ 병 리 진 단").first()
    assert row["value"] == "line one\nline two"
    assert "◎ 병 리 진 단" in row["text"]


# A made-up two-page report in the shipped layout: every name and number below
# is invented for this test.
REPORT = (
    "조직병리 검사 결과지\n"
    "병리번호 : AB31-00001   접 수 일 : 2031-09-08\n"
    "환 자 명 : 가나   의뢰의사 : 다라\n"
    "등록번호 : 00112233   의 뢰 과 : 내과\n"
    "성별/나이 : F / 47\n"
    "병동/병실 : F8 / 29\n"
    "외래/입원: 외래   결 과 일 : 2031-09-09\n"
    "상 병 : C34.1 malignant neoplasm\n"
    "검 사 : Frozen section\n"
    "검 체 : lung, right\n"
    "◎ 육 안 소 견\n"
    "One fragment, 3 cm.[마바]\n"
    "담당의사 : 사아\n"
    "◎ 병 리 진 단\n"
    "Adenocarcinoma.\n"
    "본 결과지는 전자서명 되었습니다.\n"
    "샘플병원 병리과   1 / 2\n"
    "샘플병원 병리과 조직병리 검사 결과지\n"
    "병리번호 : AB31-00001   환 자 명 : 가나\n"
    "검 체 : lung, right\n"
    "More text.\n"
    "AB31-1234 육안사진촬영\n"
    "결과 입력 : 자차\n"
    "병리전문의 : 카타/파하\n"
    "출력자ID : 63186656   PGM_ID : XXFG8160   출력일 : 2031-10-15   2 / 2"
)


def site_rules():
    return pathology_rules(r"^[ \t　]*[가-힣A-Za-z]+[ \t　]+병리과", r"본\s*결과지는\s*전자서명\s*되었습니다.")


def test_full_rule_set_leaves_no_text(spark):
    df = spark.createDataFrame([(1, REPORT), (2, None)], "row_id long, report string")
    out = st.structure_reports(df, "report", site_rules()).orderBy("row_id").collect()
    r = out[0]
    expected = {
        "icd_code": "C34.1 malignant neoplasm",
        "exam": "Frozen section",
        "specimen": "lung, right",
        "gross_pathologist": "사아",
        "gross_findings": "One fragment, 3 cm.",
        "photo_id": "AB31-1234",
        "pathologic_diagnosis": "Adenocarcinoma.\n\nMore text.",
        "printer_id": "63186656",
        "pgm_id": "XXFG8160",
        "print_date": "2031-10-15",
        "pathology_id": "AB31-00001",
        "receipt_date": "2031-09-08",
        "patient_name": "가나",
        "referring_physician": "다라",
        "patient_id": "00112233",
        "referring_department": "내과",
        "sex": "F",
        "age": "47",
        "ward": "F8",
        "room": "29",
        "patient_type": "외래",
        "result_date": "2031-09-09",
        "result_inputter": "자차",
        "diagnosis_pathologist_1": "카타",
        "diagnosis_pathologist_2": "파하",
    }
    for key, value in expected.items():
        assert r[f"extracted_{key}"] == value, key
    assert r["residual"].strip() == ""
    assert all(out[1][f"extracted_{k}"] is None for k in expected)


def test_rule_set_keys_in_order():
    rules = site_rules()
    assert isinstance(rules, RuleSet)
    assert len(rules.removals) == 5 and len(rules.fields) == 25
    assert rules.keys[0] == "icd_code" and rules.keys[-1] == "diagnosis_pathologist_2"
    assert rules.keys.index("gross_pathologist") < rules.keys.index("gross_findings")
    assert rules.keys.index("sex") < rules.keys.index("age")


def test_layout_rules_accept_any_white_space_and_line_end(spark):
    # A made-up report with CR LF line ends and wide spaces in its labels.
    text = "검 체 : colon\r\n접　수　일 : 2031-02-03\r\n상 병 : C18 tumour\r\n검 사 : Biopsy\r\n◎ 육　안 소 견\r\nGrey mass.\r\n◎ 병 리 진 단\r\n"
    unix = text.replace("\r\n", "\n").replace("　", " ").replace(" ", " ")
    df = spark.createDataFrame([(text,), (unix,)], "text string")
    wide, plain = st.structure_reports(df, "text", pathology_rules("병원")).drop("text", "residual").collect()
    assert wide == plain
    assert wide["extracted_specimen"] == "colon" and wide["extracted_receipt_date"] == "2031-02-03"
    assert wide["extracted_icd_code"] == "C18 tumour" and wide["extracted_gross_findings"] == "Grey mass."


def test_spaces_in_classes_and_escapes_stay():
    assert to_java(r"a b[ $\]]c\ d\s e\$").pattern == r"(?Umd)a\sb[ $\]]c\sd\s\se\$"
    assert to_java("a b$", exact=True).pattern == "(?Umd)a b$"


def test_rule_set_reads_a_text_once_and_matches_single_rules(spark):
    # Made-up lines with the white space and control characters that regex dialects treat differently.
    texts = [
        None, "", "\x1c검 사 : a\x1f\r\n검\u3000체\x85: b \n", "등록번호\xa0:\x1c12345678", "검 체 :◎ 육 안 소 견\nx\n ◎ 병 리 진 단\ny\n결과 입력 : 가",
        "등록번호 : 12345678\n등록번호 : 87654321\n", "결과 입력 :\u2003가나\n병리전문의 : 다라/마바  \n",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "row_id int, text string")
    rules = site_rules()
    whole = st.structure_reports(df, "text", rules, stats=True, clean=False)
    single = st.strip_boilerplate(df, "text", rules.removals, "residual")
    for rule in rules.fields:
        single = st.extract_rule(single, "residual", rule, f"extracted_{rule.key}", stats=True)
    assert whole.orderBy("row_id").collect() == single.select(*whole.columns).orderBy("row_id").collect()
    assert "regexp" not in whole.select("residual")._jdf.queryExecution().optimizedPlan().toString()


def test_first_captures_leave_the_text_and_read_it_once(spark):
    df = spark.createDataFrame([(1, "a: x \na: y\nb:\u3000\n"), (2, "c"), (3, None)], "id int, text string")
    out = st.first_captures(df, "text", {"a": r"^a:(?P<a>.*)$", "b": r"b:(?P<b>[^\n]*)"})
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, "a: x \na: y\nb:\u3000\n", "x", None), (2, "c", None, None), (3, None, None, None)]
    assert "regexp_extract" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_white_space_before_a_rule_goes_with_its_match(spark):
    # The second rule has an alternative, so it is tried as it stands.
    rules = RuleSet((), (Rule("code", r"\s*Code\s*:\s*(?P<code>[A-Z]+)"), Rule("kind", r"\s*(?P<kind>old|new)")))
    df = spark.createDataFrame([("a \n\u3000Code: X  \tCode:Y \n new b",), ("Code",), (None,)], "text string")
    out = st.structure_reports(df, "text", rules).select("extracted_code", "extracted_kind", "residual").collect()
    assert [tuple(r) for r in out] == [("X", "new", "a b"), (None, None, "Code"), (None, None, None)]


def test_page_headers_are_looked_for_only_where_the_institution_can_be(spark):
    header, footer = pathology_rules("^[가-힣]+ 병리과").removals[2:4]
    assert header.holds == footer.holds == "병리과"
    assert {r.holds for site in ("^병원|의원", "^병리과[0-9]") for r in pathology_rules(site).removals} == {""}
    # A made-up report.
    df = spark.createDataFrame([("a\n가나 병리과\nx\n검 체 : y\nb",), ("a\n가나 외과\nb",), (None,)], "text string")
    left = st.strip_boilerplate(df, "text", (header, footer)).collect()
    assert [r["text"] for r in left] == ["a\nb", "a\n가나 외과\nb", None]


def test_filters_on_fields_do_not_run_the_rules_again(spark):
    rules = RuleSet((), (Rule("code", r"Code: (?P<code>[A-Z]+)"),))
    df = spark.createDataFrame([("Code: X",), ("none",)], "text string")
    found = st.structure_reports(df, "text", rules).where("extracted_code is not null")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r["extracted_code"] for r in found.collect()] == ["X"]


def test_line_starts_page_numbers_and_blocks_are_found_as_single_rules_find_them(spark):
    # Made-up lines: fields within a line, after blank lines and twice, page numbers over two lines, unfinished blocks.
    texts = [
        "x 검 사 : a\n \n\u3000검 사 : b\nc", "\n 검 사 : a\r\n검 사 : b", "검 체 : a 검 체 : b\n", "a 조직병리 검사 결과지\n조직병리 검사 결과지",
        "a 1\n/ 2 \nb 3 / 4\n12 / 3\n5/6/7", "1 / 2", " 1 / 2", "◎ 육 안 소 견\na\n\n b\n ◎ 병 리 진 단\nc\n◎ 병 리 진 단\n", "◎ 육 안 소 견\na\nb",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "row_id int, text string")
    rules = site_rules()
    whole = st.structure_reports(df, "text", rules, stats=True, clean=False)
    single = df.withColumn("residual", F.col("text"))
    for rule in rules.removals:
        single = single.withColumn("residual", delete_matches(F.col("residual"), to_java(rule.pattern).pattern))
    for rule in rules.fields:
        single = st.extract_rule(single, "residual", rule, f"extracted_{rule.key}", stats=True)
    assert whole.orderBy("row_id").collect() == single.select(*whole.columns).orderBy("row_id").collect()


def test_a_wide_gap_does_not_slow_the_search_for_page_numbers():
    # Trying the rule at each of the spaces would take the square of their number.
    text = "a" + " " * 60_000 + "b  1 / 2"
    start = time.perf_counter()
    left = st._rule_runner(RuleSet(site_rules().removals, ()))(pa.array([text]))
    assert left.field("text").to_pylist() == [text[:-7]]
    assert time.perf_counter() - start < 2
