"""Column functions: IDs, dates, ages, natural order, previews and labels."""

from pyspark.sql import functions as F

from reportforge.functions.dates import age_to_5year_group, age_to_10year_group, month_to_first_day, year_to_january_first
from reportforge.functions.ids import is_junk_id, is_valid_id, normalize_patient_id, pad_id
from reportforge.functions.natural import natural_key
from reportforge.operators.cohort import Labels, label_from_answer, preview_text, tag_keyword


def _col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_pad_id(spark):
    values = ["1234", " 00001234 ", "123456789012", "t77", None, "", "0"]
    assert _col(spark, values, pad_id) == ["00001234", "00001234", "123456789012", "t77", None, "", "00000000"]


def test_normalize_patient_id_drops_float_suffix(spark):
    assert _col(spark, ["770077.0", " 770077 ", "9999", None], normalize_patient_id) == [
        "00770077", "00770077", "00009999", None]


def test_valid_and_junk_ids(spark):
    values = ["1234", "123", "123456789", "t77", "S0012", "e1", "0", "0.", "12:30", "a\\b", None]
    assert _col(spark, values, is_valid_id) == [True, False, False, True, True, True, False, False, False, False, False]
    assert _col(spark, values, is_junk_id) == [False, False, False, False, False, False, True, True, True, True, True]


def test_date_generalization(spark):
    values = ["2031-03-14", "2031-03-14 10:22:00", "2031/03/14", "20310314", "unknown", None, " 2031-03-14 "]
    assert _col(spark, values, year_to_january_first) == [
        "2031-01-01", "2031-01-01", "2031-01-01", "2031-01-01", None, None, "2031-01-01"]
    assert _col(spark, values, month_to_first_day)[:4] == ["2031-03-01"] * 4


def test_age_policies(spark):
    values = ["47", "7", "47.0", "103", "abc", None, " 64 "]
    assert _col(spark, values, age_to_5year_group) == ["40", "0", "40", "100", None, None, "60"]
    assert _col(spark, values, age_to_10year_group) == ["00", "00", "00", "100", None, None, "00"]


def test_natural_order(spark):
    names = ["r_10.txt", "r_2.txt", "R_1.txt", "r_002.txt", "a.txt", "10.txt", "9.txt", "r_1b.txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.orderBy(natural_key(F.col("n")), F.col("n")).collect()]
    assert got == ["9.txt", "10.txt", "a.txt", "R_1.txt", "r_1b.txt", "r_002.txt", "r_2.txt", "r_10.txt"]


def test_tag_keyword_any_case(spark):
    values = ["Restaging scan", "STAGING", "follow-up", None, ""]
    assert _col(spark, values, tag_keyword) == ["staging", "staging", "", "", ""]


def test_preview_text(spark):
    long = "a" * 120
    got = _col(spark, ["x\n\n  \ny", long, None], lambda c: preview_text(c, 100))
    assert got[0] == "x\ny"
    assert got[1] == "a" * 100 + "..."
    assert got[2] == ""


def test_label_rule_order(spark):
    rows = [
        ("", True, "높음", None),
        ("text", False, None, None),
        ("text", True, None, "quota exceeded"),
        ("text", True, "높음 또는 낮음", None),
        ("text", True, "낮음", None),
        ("text", True, "모름", None),
    ]
    df = spark.createDataFrame(rows, "f string, has boolean, r string, e string")
    got = [x[0] for x in df.select(label_from_answer(F.col("f"), F.col("has"), F.col("r"), F.col("e"))).collect()]
    lab = Labels()
    assert got == [lab.no_report, lab.api_error, lab.api_error, "높음", "낮음", lab.unclear]
