"""Bundle extraction: report files in natural order, bundles of N, one model
call per bundle, markdown answers to typed records, result files merged."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.natural import natural_key
from ..functions.sql_fragments import trimmed
from ..functions.text import is_blank
from ..operators import answers as ans
from ..operators import bundles as bd
from ..operators import cohort as co
from ..operators import inference as inf
from ..operators.ordinal import with_ordinal
from ..session import checkpoint_root, new_output_path, read_table
from ..sources import decode
from ..sources.files import write_named_files
from ..streaming.common import read_partitions
from .pet import PET_KEY, _cohort, tagged

# Instruction of the shipped extraction prompt: one markdown table with nine
# columns per bundle.
EXTRACTION_INSTRUCTION = (
    "For each report above, extract one row with the columns "
    "Filename | Patho Number | Resection Method | Cell Type | Size | T Stage | N Stage | Meta LN | Total LN. "
    "Answer with one markdown table only; write N/A where a value is absent."
)
CLASSIFY_INSTRUCTION = "이 PET 검사 결과를 읽고 원격 전이가 의심되는 정도를 한 단어로 쓰시오. 높음, 낮음, 불명확 가운데 하나:"
# Model name recorded with fresh answers when the caller names none.
DEFAULT_MODEL = "caller-supplied"
# Reports per bundle in the runs that the recorded answers come from.
RECORDED_BUNDLE_SIZE = 10
# Answer task names by prompt kind.
TASK_OF_KIND = {"bundle": "extract", "row": "classify"}

# Reference SQL (DuckDB, tables as views under their names) for the failure
# summary; tests compare the job with it.
CALL_FAILURES_SQL = """
WITH c AS (
  SELECT task, count(*) AS n_calls, count(*) FILTER (WHERE error IS NULL) AS n_ok,
         count(*) FILTER (WHERE contains(lower(error), 'per day') OR contains(lower(error), 'daily')) AS n_daily,
         count(*) FILTER (WHERE contains(lower(error), 'rate') OR contains(lower(error), 'per minute')) AS n_rate,
         count(*) FILTER (WHERE contains(lower(error), 'month')) AS n_monthly,
         count(*) FILTER (WHERE contains(lower(error), 'token')) AS n_token
  FROM model_answers GROUP BY task
)
SELECT task, n_calls, n_ok, n_daily, n_rate, n_monthly, n_token,
       n_ok / n_calls AS success_rate,
       CASE WHEN n_ok / n_calls >= 0.8 THEN 'good' WHEN n_ok / n_calls >= 0.5 THEN 'fair' ELSE 'poor' END AS grade
FROM c
"""


class OfflineClient:
    """The client used when the caller supplies none.  The library ships no
    remote model client, so every call fails with a clear message and the
    prompt shows as an error row, to be sent again by a run with a client."""

    model = DEFAULT_MODEL

    def invoke(self, prompt: str, temperature: float) -> str:
        raise RuntimeError("no model client configured")


def natural_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_table(spark, data_dir, "text_reports")
    return bd.natural_rank(reports.select("path"), "path").select("path", "rank")


def assign_bundles(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    paths = read_table(spark, data_dir, "text_reports").select("path")
    return bd.assign_bundles(bd.natural_rank(paths, "path"), size).select("path", "rank", "bundle_id")


def _bundled(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    """Reports with their bundles; only the paths are ranked, and the texts move once."""
    return read_table(spark, data_dir, "text_reports").join(assign_bundles(spark, data_dir, size), "path")


def bundles(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    return bd.build_bundles(_bundled(spark, data_dir, size))


def build_bundles(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Bundle payloads; each is also saved as ``bundle_<n>.txt`` for review."""
    path = new_output_path(spark, "stages", "bundles")
    bundles(spark, data_dir, size).write.parquet(path)
    staged = spark.read.parquet(path)
    out_dir = new_output_path(spark, "review", "bundles")
    named = staged.select(F.format_string("bundle_%d.txt", "bundle_id").alias("file_name"), "content")
    write_named_files(named, "file_name", "content", out_dir).count()
    return staged


def write_bundles(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Save each bundle as ``bundle_<n>.txt``; rows name the files and sizes."""
    out_dir = new_output_path(spark, "review", "bundles")
    named = bundles(spark, data_dir, size).select(
        F.format_string("bundle_%d.txt", "bundle_id").alias("file_name"), "content"
    )
    manifest = write_named_files(named, "file_name", "content", out_dir)
    path = new_output_path(spark, "stages", "bundle_manifest")
    manifest.write.parquet(path)
    return spark.read.parquet(path).select("file_name", "n_bytes")


def render_prompts(
    spark: SparkSession,
    data_dir: str,
    instruction: str = EXTRACTION_INSTRUCTION,
    size: int = 10,
    n: int = 10,
) -> DataFrame:
    """Bundle prompts (content, then instruction) and row prompts for the
    classification cohort (instruction, then report), one row per prompt."""
    bundle_p = bd.bundle_prompts(bundles(spark, data_dir, size), instruction)
    pets = read_table(spark, data_dir, "pet_reports")
    cohort = _cohort(pets, n).where(~is_blank(F.col("findings")))
    row_p = bd.row_prompts(cohort, PET_KEY, "findings", instruction)
    return bundle_p.unionByName(row_p)


def all_prompts(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Every prompt of a run: one per bundle of text reports (bundle content,
    then the extraction instruction) and one per non-blank report of the
    whole staging cohort (the classification instruction, then the report)."""
    bundle_p = bd.bundle_prompts(bundles(spark, data_dir, size), EXTRACTION_INSTRUCTION)
    pets = read_table(spark, data_dir, "pet_reports")
    cohort = co.select_cohort(tagged(pets), "scan_purpose", "staging").where(~is_blank(F.col("findings")))
    row_p = bd.row_prompts(cohort, PET_KEY, "findings", CLASSIFY_INSTRUCTION)
    return bundle_p.unionByName(row_p)


def _answered(
    spark: SparkSession, data_dir: str, prompts: DataFrame, client_factory, model: str, size: int, step_prompts: int = 10_000
) -> DataFrame:
    """Answers to ``prompts``: from an earlier run, from ``model_answers``, or by a new call.

    New answers are saved below the shared checkpoint folder while the job runs, and later runs
    look there for answers to the same prompts.  ``model_answers`` names requests only; its
    requests are the prompts of bundles of ``RECORDED_BUNDLE_SIZE``, so with another size the
    model is asked anew.
    """
    columns = ["kind", "request_id", "prompt_hash", "model", "response", "error"]
    store = f"{checkpoint_root(spark)}/answers"
    staged = read_partitions(spark, f"{store}/run=*/step=*", inf.ANSWER_SCHEMA).select(columns)
    if size == RECORDED_BUNDLE_SIZE:
        kind = F.create_map(*[x for k, t in TASK_OF_KIND.items() for x in (F.lit(t), F.lit(k))])
        on_record = read_table(spark, data_dir, "model_answers")
        latest = co.latest_answers(on_record).join(on_record.select("answer_id", "model"), "answer_id")
        recorded = latest.select(kind[F.col("task")].alias("kind"), "request_id", "model", "response", "error")
        hashed = prompts.withColumn("prompt_hash", inf.prompt_hash(model))
        staged = staged.unionByName(hashed.join(recorded, ["kind", "request_id"]).select(columns))
    run, work = f"{store}/run={uuid.uuid4().hex}", new_output_path(spark, "stages", "prompts")
    return inf.infer_in_steps(prompts, client_factory or OfflineClient, model, staged, run, work, step_prompts)


def batch_infer(
    spark: SparkSession,
    data_dir: str,
    client_factory=None,
    model: str = DEFAULT_MODEL,
    size: int = 10,
    step_prompts: int = 10_000,
) -> DataFrame:
    """One answer or error message per prompt, at temperature 0.

    Answers already on record (the latest answer per task and request in
    ``model_answers``, when it succeeded) and those of earlier runs are reused; only the
    other prompts are sent, by ``client_factory()`` clients on the executors.  Answers are
    saved every ``step_prompts`` prompts, so a stopped run is not paid for twice.
    """
    return _answered(spark, data_dir, all_prompts(spark, data_dir, size), client_factory, model, size, step_prompts)


def _extract_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_answers").where(F.col("task") == "extract")


def explode_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows of extraction answers; malformed lines go to a rejects table."""
    answers = _extract_answers(spark, data_dir)
    ans.table_rejects(answers).write.parquet(new_output_path(spark, "stages", "answer_rejects"))
    return ans.explode_tables(answers)


def records_from_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ans.explode_tables(_extract_answers(spark, data_dir))
    return ans.records(rows).select("answer_id", "row_no", *ans.record_columns())


def _result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_csvs")


def file_order(files: DataFrame, path_col: str = "path") -> DataFrame:
    return with_ordinal(
        files.select(path_col).withColumn("__nkey", natural_key(F.col(path_col))), ["__nkey", path_col], "file_order"
    ).drop("__nkey")


def merge_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result file's rows stacked by header name into typed records.

    Files without a header are listed in a manifest instead of failing.
    """
    files = _result_files(spark, data_dir)
    headers = ans.file_headers(files)
    headers.where(F.size("columns") == 0).select("path", F.lit("no header").alias("reason")).write.parquet(
        new_output_path(spark, "stages", "unreadable_result_files")
    )
    lines = ans.result_file_lines(files)
    typed = ans.records(lines)
    order = file_order(files)
    out = typed.join(order, "path", "inner")
    path = new_output_path(spark, "stages", "merged_results")
    out.select("path", "line_no", "file_order", *ans.record_columns()).write.parquet(path)
    return spark.read.parquet(path)


def schema_drift(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return ans.schema_drift(ans.file_headers(_result_files(spark, data_dir)), strict=strict)


def result_file_content(rows: DataFrame, key: str = "answer_id") -> DataFrame:
    """``file_name, content, n_lines``: one pipe-separated file per answer,
    UTF-8 BOM, header line, then the rows in ``row_no`` order."""
    grouped = rows.groupBy(key).agg(
        F.first("header").alias("header"),
        F.sort_array(F.collect_list(F.struct("row_no", "cells"))).alias("__rows"),
    )
    body = F.transform("__rows", lambda r: F.concat(F.array_join(r["cells"], "|"), F.lit("\n")))
    content = F.concat(F.lit("﻿"), F.array_join("header", "|"), F.lit("\n"), F.array_join(body, ""))
    return grouped.select(
        F.format_string("result_%d.csv", key).alias("file_name"),
        content.alias("content"),
        F.size("__rows").cast("long").alias("n_lines"),
    )


def write_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``result_<answer_id>.csv`` per answer; rows name files and lines."""
    rows = ans.explode_tables(_extract_answers(spark, data_dir))
    files = result_file_content(rows)
    path = new_output_path(spark, "stages", "result_file_content")
    files.write.parquet(path)
    staged = spark.read.parquet(path)
    out_dir = new_output_path(spark, "results", "files")
    write_named_files(staged, "file_name", "content", out_dir).count()
    return staged.select("file_name", "n_lines")


def extract_report_records(
    spark: SparkSession, data_dir: str, client_factory=None, model: str = DEFAULT_MODEL, size: int = 10
) -> DataFrame:
    """Natural order, bundles, one model call per bundle, typed records and one file per bundle.

    Each file holds the nine record fields.  A bundle without records has one row whose
    ``error`` says why: the call failed, or its answer holds no table row.
    """
    path = new_output_path(spark, "stages", "bundles")
    bundles(spark, data_dir, size).write.parquet(path)
    prompts = bd.bundle_prompts(spark.read.parquet(path), EXTRACTION_INSTRUCTION)
    answers = _answered(spark, data_dir, prompts, client_factory, model, size).select(
        F.col("request_id").alias("bundle_id"), "response", "error"
    )
    fields = ans.record_columns()
    rows = ans.explode_tables(answers.where(F.col("response").isNotNull()).withColumnRenamed("bundle_id", "answer_id"))
    path = new_output_path(spark, "stages", "bundle_records")
    ans.records(rows).select(F.col("answer_id").alias("bundle_id"), "row_no", *fields).write.parquet(path)
    records = spark.read.parquet(path)
    typed = records.select(
        F.col("bundle_id").alias("answer_id"),
        "row_no",
        F.array(*[F.lit(head) for head, _ in ans.RESULT_HEADERS]).alias("header"),
        F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields]).alias("cells"),
    )
    write_named_files(
        result_file_content(typed), "file_name", "content", new_output_path(spark, "results", "bundles")
    ).count()
    without = answers.join(records.select("bundle_id").distinct(), "bundle_id", "left_anti").select(
        "bundle_id", F.coalesce("error", F.lit("no table row in the answer")).alias("error")
    )
    return records.unionByName(without, allowMissingColumns=True)


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ans.failure_summary(read_table(spark, data_dir, "model_answers"))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.utf8_reports(read_table(spark, data_dir, "report_files"))


def decode_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_files(read_table(spark, data_dir, "report_files"))


def _result_cell(name: str) -> str:
    v = trimmed(f"cells[list_position(header, '{name}')]")
    return f"CASE WHEN list_position(header, '{name}') > 0 AND {v} NOT IN ('N/A', '-', '') THEN {v} END"


def _whole(name: str) -> str:
    d = f"TRY_CAST({_result_cell(name)} AS DECIMAL(38,10))"
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS INTEGER) END"


# Reference SQL (DuckDB, tables as views under their names) for the stage
# summary.  It parses the result files itself: BOM dropped, first line the
# header, later non-blank lines the rows, cells matched by header name, the
# missing markers N/A, '-' and '' read as null, node counts as whole numbers.
STAGE_DISTRIBUTION_SQL = f"""
WITH files AS (
  SELECT string_split(regexp_replace(content, '^\\x{{FEFF}}', ''), chr(10)) AS lines FROM result_csvs
), headed AS (
  SELECT lines, list_transform(string_split(lines[1], '|'), lambda x: {trimmed('x')}) AS header
  FROM files WHERE {trimmed('lines[1]')} <> ''
), body AS (
  SELECT header, unnest(lines[2:]) AS line FROM headed
), rows AS (
  SELECT header, list_transform(string_split(line, '|'), lambda x: {trimmed('x')}) AS cells
  FROM body WHERE {trimmed('line')} <> ''
), recs AS (
  SELECT {_result_cell('T Stage')} AS t_stage, {_result_cell('N Stage')} AS n_stage,
         {_result_cell('Patho Number')} AS patho_number,
         {_whole('Meta LN')} AS meta_ln, {_whole('Total LN')} AS total_ln
  FROM rows
)
SELECT t_stage, n_stage, count(*) AS n_records, count(DISTINCT patho_number) AS n_reports,
       CAST(sum(meta_ln) AS BIGINT) AS positive_nodes, CAST(sum(total_ln) AS BIGINT) AS examined_nodes
FROM recs
GROUP BY t_stage, n_stage
"""

def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted records per T and N stage: the research summary the bundle
    extraction feeds.

    Over every result file: records, distinct accession numbers, and the sums
    of positive and examined lymph nodes per ``(t_stage, n_stage)``.  A missing
    stage is its own group.  One grouped aggregate with map-side partial
    aggregation, so a stage pair holding most records is reduced before any
    shuffle.
    """
    recs = merge_result_files(spark, data_dir)
    return (
        recs.groupBy("t_stage", "n_stage")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("patho_number").alias("n_reports"),
            F.sum("meta_ln").cast("long").alias("positive_nodes"),
            F.sum("total_ln").cast("long").alias("examined_nodes"),
        )
        .orderBy(F.asc_nulls_last("t_stage"), F.asc_nulls_last("n_stage"))
    )
