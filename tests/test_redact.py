"""De-identification inside report text."""

import re

from pyspark.sql import functions as F

from reportforge.functions.dates import age_to_10year_group
from reportforge.functions.ff3 import Cipher
from reportforge.operators import redact as rd
from reportforge.plans import redaction
from reportforge.session import read_table

CIPHER = Cipher("2DE79D232DF5585D68CE47882AE256D6", "CBD09280979564")

# Made-up report lines; the names and numbers are invented for this test.
TEXTS = [
    (1, "환 자 명 : 가나   의뢰의사 : 다라\n등록번호 : 00112233\n결 과 일 : 2031-09-09\n재검 등록번호 : 00445566"),
    (2, "no labelled values here"),
    (3, None),
    (4, "성별/나이 : F / 47\n결 과 일 : 2030-12-31 and 결 과 일 : 2032-02-29"),
]


def _df(spark):
    return spark.createDataFrame(TEXTS, "row_id long, text string")


def _by_id(df, col="text"):
    return {r["row_id"]: r[col] for r in df.collect()}


def test_mask_keeps_labels(spark):
    rule = rd.split_rule(r"환 자 명\s*:\s*(?P<pname>[가-힣]+)")
    out = _by_id(_df(spark).withColumn("text", rd.mask_in_text(F.col("text"), rule, "OOOO")))
    assert out[1].startswith("환 자 명 : OOOO   의뢰의사 : 다라")
    assert out[2] == "no labelled values here" and out[3] is None


def test_dates_rewritten_in_place(spark):
    rule = rd.split_rule(r"결 과 일\s*:\s*(?P<result_date>\d{4}-\d{2}-\d{2})")
    out = _by_id(rd.replace_each_value(_df(spark), "text", rule, rd.year_first_values))
    assert "결 과 일 : 2031-01-01" in out[1]
    assert out[4].endswith("결 과 일 : 2030-01-01 and 결 과 일 : 2032-01-01")
    assert out[2] == "no labelled values here" and out[3] is None


def test_ages_banded(spark):
    rule = rd.split_rule(r"성별/나이\s*:[^/\n]*/\s*(?P<age>\d{1,3})")
    out = _by_id(rd.replace_each_value(_df(spark), "text", rule, rd.age_group_values(10)))
    assert out[4].startswith("성별/나이 : F / 40\n")


def test_tokens_each_match_or_first_value(spark):
    rule = rd.split_rule(r"등록번호\s*:\s*(?P<pid>[0-9]{8})")
    each = _by_id(rd.tokenize_in_text(_df(spark), "text", rule, CIPHER, first_col="first"))
    assert "00112233" not in each[1] and "00445566" not in each[1]
    first = _by_id(rd.tokenize_in_text(_df(spark), "text", rule, CIPHER, scope="first_value"))
    # The first-value scope rewrites only the first captured value.
    assert "00112233" not in first[1] and "00445566" in first[1]
    token = _by_id(rd.tokenize_in_text(_df(spark), "text", rule, CIPHER, first_col="first"), "first")[1]
    assert token in each[1] and len(token) == 8


def test_serial_one_number_per_matching_row(spark):
    rule = rd.split_rule(r"결 과 일\s*:\s*(?P<result_date>\d{4}-\d{2}-\d{2})")
    out = _by_id(rd.serial_in_text(_df(spark), "text", rule, "row_id"))
    assert "결 과 일 : 00000001" in out[1]
    assert out[4].count("00000002") == 2
    assert out[2] == "no labelled values here"


def test_plan_grows_linearly_with_rules(spark):
    rule = rd.split_rule(r"결 과 일\s*:\s*(?P<result_date>\d{4}-\d{2}-\d{2})")

    def plan_size(n):
        df = _df(spark)
        for _ in range(n):
            df = rd.replace_each_value(df, "text", rule, rd.year_first_values)
        return len(df._jdf.queryExecution().optimizedPlan().toString())

    small, large = plan_size(2), plan_size(8)
    assert large < 6 * small


def test_in_text_tokens_equal_column_tokens(spark):
    # Row 1 holds two registration numbers, tokenized in one batch; each must
    # equal the column tokenizer's token of the same ID.
    from reportforge.operators import deidentify as deid

    rule = rd.split_rule(r"등록번호\s*:\s*(?P<pid>[0-9]{8})")
    each = _by_id(rd.tokenize_in_text(_df(spark), "text", rule, CIPHER))
    ids = spark.createDataFrame([(1, "00112233"), (2, "00445566")], "k int, pid string")
    tok = {r["k"]: r["pid"] for r in deid.tokenize(ids, {"pid": "numeric"}, CIPHER).collect()}
    assert f"등록번호 : {tok[1]}\n" in each[1]
    assert each[1].endswith(f"재검 등록번호 : {tok[2]}")


def test_edits_together_match_single_rules_without_reading_the_text_for_each(spark):
    # Made-up values: hyphens, digits of another script, a day that does not exist.
    texts = [*TEXTS, (5, "등록번호 : 12-34\n결 과 일 : 2031-02-31\n나이 : ٣\n나이 : 103"), (6, "")]
    df = spark.createDataFrame(texts, "row_id long, text string")
    pid, date = rd.split_rule(r"등록번호\s*:\s*(?P<pid>[0-9-]+)"), rd.split_rule(r"결 과 일\s*:\s*(?P<d>\d{4}-\d{2}-\d{2})")
    age, name = rd.split_rule(r"나이\s*:(?:[^/\n]*/)?\s*(?P<age>\d{1,3})"), rd.split_rule(r"환 자 명\s*:\s*(?P<pname>[가-힣]+)")
    edits = [
        rd.Edit(pid, "fpe_numeric", first_col="first"), rd.Edit(date, "month_to_first_day"),
        rd.Edit(age, "age_to_10year_group"), rd.Edit(name, "masking", "$1\\O"),
    ]
    together = rd.edit_in_text(df, "text", edits, CIPHER)
    single = rd.tokenize_in_text(df, "text", pid, CIPHER, first_col="first")
    single = rd.replace_each_value(single, "text", date, rd.month_first_values)
    single = rd.replace_each_value(single, "text", age, lambda ages: F.transform(ages, age_to_10year_group))
    single = single.withColumn("text", rd.mask_in_text(F.col("text"), name, "$1\\O"))
    assert together.orderBy("row_id").collect() == single.select(*together.columns).orderBy("row_id").collect()
    assert "regexp" not in together._jdf.queryExecution().optimizedPlan().toString()


def test_no_identifier_stays_in_redacted_reports(spark, sf0001):
    def labelled(label, value, text):
        return re.findall(rf"{label}\s*:\s*{value}", text)

    before = {r["row_id"]: r["pathology_report"] for r in read_table(spark, sf0001, "pathology_reports").collect()}
    after = _by_id(redaction.redact_text(spark, sf0001))
    assert after.keys() == before.keys()
    checked = 0
    for row_id, old in before.items():
        new = after[row_id]
        if old is None:
            assert new is None
            continue
        names = re.findall(r"\[([가-힣]+)\]", old)
        names += re.findall(r"병리전문의\s*:[^/\n]*/([가-힣]+)", old)
        for label in ("환 자 명", "의뢰의사", "담당의사", "결과 입력", "병리전문의"):
            names += labelled(label, "([가-힣]+)", old)
        words = set(re.findall("[가-힣]+", new))
        assert not words & set(names), new
        for label, value in (("등록번호", r"(\d{8})"), ("출력자ID", r"(\d{4,8})"), ("PGM_ID", r"(\w{8})")):
            assert not any(found in new for found in labelled(label, value, old))
        assert all(int(age) % 10 == 0 for age in re.findall(r"성별/나이\s*:[^/\n]*/\s*(\d+)", new))
        assert not re.search(r"병동/병실\s*:[^/\n]*/\s*\d", new)
        assert all(d.endswith("-01-01") for d in re.findall(r"일\s*:\s*(\d{4}-\d{2}-\d{2})", new))
        assert "검사 결과지" not in new
        assert ("◎ 병 리 진 단" in new) == ("◎ 병 리 진 단" in old)
        checked += "성별/나이" in old
    assert checked > 50
