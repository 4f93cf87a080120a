"""Checks of workbook values against the values extracted from the report."""

from reportforge.operators import deidentify as deid
from reportforge.operators import validate as val


def test_twins_agree_when_written_alike_or_alike_once_normalized(spark):
    pairs = [
        ("2031-02-03", "2031-02-03", True),
        ("2031-02-03 00:00:00", "2031-02-03", True),
        (" no date ", " no date ", True),
        (None, None, True),
        (None, "", True),
        ("2031-02-03", "2031-02-04", False),
        (None, "2031-02-04", False),
    ]
    rows = [(i, a, b, "") for i, (a, b, _) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "row_id int, result_date string, extracted_result_date string, residual string")
    agree = df.select("row_id", val.twins_agree(df, ["result_date"]).alias("agrees")).collect()
    assert {r["row_id"]: r["agrees"] for r in agree} == {i: same for i, (_, _, same) in enumerate(pairs)}
    differing = val.reconcile_fields(df, ["result_date"]).collect()
    assert sorted(map(tuple, differing)) == [
        (5, "result_date", "2031-02-03", "2031-02-04"),
        (6, "result_date", "", "2031-02-04"),
    ]
    dropped = {r["column_name"]: r["dropped"] for r in val.prune_verified(df, ["result_date"]).collect()}
    assert dropped == {"residual": True, "extracted_result_date": False}


def test_leaks_are_found_column_by_column(spark):
    policies = {"id": deid.Policy("anonymization", "masking", "O"), "name": deid.Policy("anonymization", "masking", "O")}
    # Made-up values; "34\nab" appears only where two cells meet, and "ab" is too short.
    rows = [("1234", "ab", "x1234", "1234", None), ("34\nab", None, "1234", "abc", "c"), (None, "한글이", "", None, "(한글이)")]
    df = spark.createDataFrame(rows, "__in_extracted_id string, __in_extracted_name string, a string, b string, c string")
    leaks = df.select(deid.leaking_columns(df, policies, ["a", "b", "c"]).alias("leaks"))
    assert [r["leaks"] for r in leaks.collect()] == [["a", "b"], [], ["c"]]
