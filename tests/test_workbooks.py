"""Workbook writer and reader: exact round trips and unreadable files."""

import os
import tracemalloc
from datetime import date, datetime

from pyspark.sql import functions as F

from reportforge.sources import workbooks as wb

ODD_TEXTS = [
    "plain",
    "  leading and trailing  ",
    "line one\r\nline two",
    "bell\x07 and vertical tab\x0b",
    "looks escaped _x0041_ but is not",
    "병리 보고서 　 ideographic space",
    "x" * 40000,
    "",
    None,
]


def test_sheet_round_trip_of_odd_values():
    data = wb.workbook_bytes(["id", "text"], [(i, t) for i, t in enumerate(ODD_TEXTS)])
    rows = list(wb.sheet_rows(data))
    assert rows[0] == (1, ["id", "text"])
    got = [values[1] if len(values) > 1 else None for _, values in rows[1:]]
    # An empty string is written as an empty inline string and reads back as
    # such; a null is an absent cell.
    assert got == ODD_TEXTS


def test_written_sheet_is_held_once():
    texts = [("x" * 1000,)] * 5000
    tracemalloc.start()
    wb.workbook_bytes(["text"], texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * 1000 * 5000


def test_write_then_read(spark, scratch_dir):
    rows = [(f"dir{i % 2}/book_{i % 3}.xlsx", i, f"r{i}", t) for i, t in enumerate(ODD_TEXTS * 3)]
    df = spark.createDataFrame(rows, "src string, n long, name string, text string")
    out = os.path.join(scratch_dir, "books")
    manifest = wb.write_workbooks(df, "src", "n", out, prefix="copy_", max_rows=4).collect()
    assert all(m["saved"] for m in manifest)
    assert sum(m["n_rows"] for m in manifest) == len(rows)
    assert all(os.path.basename(m["file_path"]).startswith("copy_book_") for m in manifest)
    back = wb.read_workbooks(spark, out, typed=False)
    assert set(back.columns) == {"source_file", "source_path", "source_row", "name", "text"}
    got = sorted(((r["name"], r["text"]) for r in back.collect()), key=repr)
    assert got == sorted(((r[2], r[3]) for r in rows), key=repr)


def test_unreadable_file_is_reported(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mixed")
    os.makedirs(folder)
    with open(os.path.join(folder, "good.xlsx"), "wb") as fh:
        fh.write(wb.workbook_bytes(["a", "b"], [(1, "x"), (2, "y")]))
    # Made-up junk bytes that are not a workbook.
    with open(os.path.join(folder, "junk.xlsx"), "wb") as fh:
        fh.write(b"\xff\xfe\xfa\xfb not a zip")
    table = wb.read_workbooks(spark, folder)
    assert sorted(r["a"] for r in table.collect()) == [1, 2]
    bad = wb.unreadable_workbooks(spark, folder).collect()
    assert len(bad) == 1 and bad[0]["source_path"].endswith("junk.xlsx")


def test_output_names():
    assert wb.output_name("a/b/report.xls", "deid_") == "deid_report.xlsx"
    assert wb.output_name("report.xlsx", "deid") == "deid_report.xlsx"
    assert wb.output_name("report.xlsx") == "report.xlsx"


def test_date_cells_are_dates(spark, scratch_dir):
    rows = [(1, date(2031, 2, 28), datetime(2031, 2, 28, 13, 45, 10), 44000), (2, None, datetime(2030, 1, 1), 7)]
    df = spark.createDataFrame(rows, "n int, day date, seen timestamp_ntz, number int").withColumn("book", F.lit("a.xlsx"))
    wb.write_workbooks(df, "book", "n", scratch_dir).collect()
    with open(f"{scratch_dir}/old.xls", "wb") as f:
        f.write(bytes.fromhex("d0cf11e0a1b11ae1"))
    found = wb.read_workbooks(spark, scratch_dir).orderBy("source_row")
    assert [tuple(r)[3:] for r in found.collect()] == [r[1:] for r in rows]
    assert [r["source_path"][-7:] for r in wb.unreadable_workbooks(spark, scratch_dir).collect()] == ["old.xls"]


def test_day_counts_as_in_spreadsheet_programs():
    days = {"1": "1900-01-01", "59": "1900-02-28", "61": "1900-03-01", "25569": "1970-01-01", "43831.5": "2020-01-01 12:00:00", "1e12": "1e12"}
    assert {n: wb.date_text(n) for n in days} == days
    assert wb.date_text("0", from_1904=True) == "1904-01-01"
