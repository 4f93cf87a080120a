"""Streaming jobs across several micro-batches and a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from reportforge.operators.cohort import latest_answers
from reportforge.streaming import answers as sa
from reportforge.streaming import arrivals as sv

SCHEMA = "answer_id long, task string, request_id long, model string, response string, error string, answered_at timestamp_ntz"


def _answers(spark, ids, base):
    t0 = dt.datetime(2031, 1, 1)
    rows = []
    for i in ids:
        # Made-up answers: request i % 5 is answered repeatedly, later ones
        # sometimes failing, and one arrives with an older timestamp (late).
        when = t0 + dt.timedelta(minutes=base + i if i != 7 else 0)
        rows.append((i, "classify", i % 5, "m", None if i % 4 == 0 else f"answer {i} 높음", "quota" if i % 4 == 0 else None, when))
    return spark.createDataFrame(rows, SCHEMA)


def test_answers_stream_survives_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "answers_in")
    state = os.path.join(scratch_dir, "answers_state")
    first, second = _answers(spark, range(0, 10), 0), _answers(spark, range(10, 20), 100)
    first.write.parquet(os.path.join(src, "part1"))
    q = sa.start_answers_stream(spark, os.path.join(src, "part1"), first.schema, state)
    q.awaitTermination()
    # Stop, add more files, restart from the same checkpoint.
    second.repartition(3).write.parquet(os.path.join(src, "part1"), mode="append")
    q = sa.start_answers_stream(spark, os.path.join(src, "part1"), first.schema, state)
    q.awaitTermination()
    got = sorted(tuple(r) for r in sa.current_answers(spark, state).collect())
    want_df = latest_answers(first.unionByName(second)).select("task", "request_id", "answer_id", "response", "error")
    assert got == sorted(tuple(r) for r in want_df.collect())


def test_daily_arrivals_across_batches(spark, scratch_dir):
    # Made-up report rows: each holds a result date; some arrive late.
    rows = []
    for i in range(40):
        result = dt.date(2031, 3, 1) + dt.timedelta(days=i % 7)
        received = dt.datetime(2031, 3, 2) + dt.timedelta(days=(i % 3) * 20, hours=i)
        rows.append((i, f"{i % 6:08d}", f"결 과 일 : {result.isoformat()}", received))
    df = spark.createDataFrame(rows, "row_id long, patient_id string, pathology_report string, received_at timestamp_ntz")
    src = os.path.join(scratch_dir, "reports_in")
    df.repartition(4).write.parquet(src)
    state = os.path.join(scratch_dir, "arrivals_state")
    sv.start_arrivals_stream(spark, src, df.schema, state).awaitTermination()
    got = {r["arrival_day"]: (r["n_reports"], r["n_late"], r["n_patients"]) for r in sv.daily_arrivals(spark, state).collect()}
    facts = sv.arrival_facts(df)
    want = {
        r["arrival_day"]: (r["n"], r["late"], r["p"])
        for r in facts.groupBy("arrival_day")
        .agg(F.count("*").alias("n"), F.count_if("late").alias("late"), F.count_distinct("patient").alias("p"))
        .collect()
    }
    assert got == want
