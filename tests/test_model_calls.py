"""Model calls, bundle extraction, result files and where files are written."""

import os

import pytest
from pyspark.sql import functions as F

from reportforge.functions.ff3 import Cipher, attach_alphabet_cipher
from reportforge.operators import answers as ans
from reportforge.operators import inference as inf
from reportforge.operators import redact as rd
from reportforge.plans import extraction
from reportforge.plans.pathology import structure_pathology_reports
from reportforge.plans.pet import label_answers
from reportforge.sources.files import filesystem, qualified


def counting(folder):
    """Factory of a made-up model that notes each call as a file in a folder."""
    names = "|".join(head for head, _ in ans.RESULT_HEADERS)
    answer = f"|{names}|\n|{'---|' * 9}\n|r_1.txt|L1|VATS|ADC|2.0cm|T1|N0|0|8.0|"

    def factory():
        class Client:
            def invoke(self, prompt, temperature):
                assert temperature == 0
                open(os.path.join(folder, os.urandom(8).hex()), "w").close()
                return answer

        return Client()

    return factory


def test_equal_prompts_each_get_an_answer(spark, scratch_dir):
    prompts = spark.createDataFrame(
        [("row", 1, "same"), ("row", 2, "same"), ("row", 3, "other")], "kind string, request_id long, prompt string"
    )
    done = prompts.where("request_id = 1").select(
        "kind", "request_id", inf.prompt_hash("m").alias("prompt_hash"), F.lit("m").alias("model"),
        F.lit("known").alias("response"), F.lit(None).cast("string").alias("error"),
    )
    rows = inf.batch_infer(prompts, counting(scratch_dir), "m", done).collect()
    assert sorted(r["request_id"] for r in rows) == [1, 2, 3]
    assert [r["response"] for r in rows if r["request_id"] == 1] == ["known"]


def test_extraction_asks_once_and_reuses_answers(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    client = counting(scratch_dir)
    first = extraction.extract_report_records(spark, data_dir, client, "counting").collect()
    calls = len(os.listdir(scratch_dir))
    assert calls > 0
    again = extraction.extract_report_records(spark, data_dir, client, "counting").collect()
    assert len(os.listdir(scratch_dir)) == calls
    assert sorted(map(str, first)) == sorted(map(str, again))
    bundles = extraction.bundles(spark, data_dir).count()
    assert len({r["bundle_id"] for r in first}) == bundles


def test_other_bundles_are_other_prompts(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    client = counting(scratch_dir)
    extraction.extract_report_records(spark, data_dir, client, "sizes", size=10).collect()
    before = len(os.listdir(scratch_dir))
    extraction.extract_report_records(spark, data_dir, client, "sizes", size=5).collect()
    assert len(os.listdir(scratch_dir)) - before == extraction.bundles(spark, data_dir, 5).count()


def test_answers_outlive_a_stopped_run(spark, scratch_dir):
    prompts = spark.createDataFrame([("row", i, f"prompt {i}") for i in range(60)], "kind string, request_id long, prompt string")
    none = spark.createDataFrame([], inf.ANSWER_SCHEMA)
    store, calls = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "calls")
    os.mkdir(calls)
    answering = counting(calls)

    def stopping():
        # Ends the task, as a lost cluster would, once half of the prompts are answered.
        if len(os.listdir(calls)) >= 30:
            raise SystemExit("stopped")
        return answering()

    with pytest.raises(Exception, match="."):
        inf.infer_in_steps(prompts, stopping, "m", none, f"{store}/run=1", f"{scratch_dir}/work1", 10).count()
    saved = spark.read.schema(inf.ANSWER_SCHEMA).parquet(f"{store}/run=1/step=*")
    n, asked = saved.count(), len(os.listdir(calls))
    assert 0 < n < 60
    rows = inf.infer_in_steps(prompts, answering, "m", saved, f"{store}/run=2", f"{scratch_dir}/work2", 10).collect()
    assert sorted(r["request_id"] for r in rows) == list(range(60)) and not any(r["error"] for r in rows)
    assert len(os.listdir(calls)) - asked == 60 - n


def test_short_lines_give_nulls(spark):
    content = "Filename|Patho Number|Size\na.txt|L1|2.0cm\nb.txt\n"
    files = spark.createDataFrame([("x.csv", content)], "path string, content string")
    rows = ans.records(ans.result_file_lines(files)).orderBy("line_no").collect()
    assert [(r["filename"], r["patho_number"], r["size"]) for r in rows] == [("a.txt", "L1", "2.0cm"), ("b.txt", None, None)]


def test_impossible_dates_are_coarsened(spark):
    df = spark.createDataFrame([(["2031-02-30", "2031-07-04"],)], "v array<string>")
    assert df.select(rd.year_first_values(F.col("v"))).first()[0] == ["2031-01-01", "2031-01-01"]
    assert df.select(rd.month_first_values(F.col("v"))).first()[0] == ["2031-02-01", "2031-07-01"]


def test_one_long_value_leaves_other_tokens(spark):
    cipher = Cipher("2DE79D232DF5585D68CE47882AE256D6", "CBD09280979564")
    df = spark.createDataFrame([("1234",), ("9" * 60,)], "v string")
    rows = attach_alphabet_cipher(df, "v", "t", "0123456789", 60, cipher).collect()
    assert sorted(r["t"] is None for r in rows) == [False, True]


def test_paths_resolve_as_for_spark(spark):
    assert qualified(spark, "/a/b") == "file:/a/b"
    assert qualified(spark, "file:///a/b") in ("file:/a/b", "file:///a/b")
    assert filesystem("file:/a/b")[1] == "/a/b"


def _as_folders(spark, data_dir, out, *names):
    for name in names:
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
