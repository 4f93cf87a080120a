"""From repeated model answers to one checked research record per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import answers as ans
from ..operators import evidence as ev
from ..operators.agreement import agreement
from ..operators.cohort import Labels
from ..operators.ordinal import serial_text, with_ordinal
from ..session import new_output_path, read_table
from .extraction import merge_result_files
from .pet import answer_labels
from .sections import structure_sections


def _evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the findings and the result of a report are evidence, not its header."""
    return ev.report_evidence(structure_sections(spark, data_dir), "accession_raw", ["gross_raw", "result_raw"])


def verify_extracted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the result files, with the fields that its source report does not bear out."""
    records = merge_result_files(spark, data_dir)
    return ev.check_records(records, _evidence(spark, data_dir)).select(
        "path", "line_no", "patho_number", "report_found", "unsupported"
    )


def consensus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per report from all model answers, field by field, with the disputed fields."""
    return _consensus(read_table(spark, data_dir, "model_answers"))


def _consensus(answers: DataFrame) -> DataFrame:
    answers = answers.where(F.col("task") == "extract")
    rows = ans.explode_tables(answers.withColumn("answer", F.struct("answer_id", "answered_at")), "answer")
    return ev.consensus(ans.records(rows).select("answer.*", "row_no", *ans.record_columns()))


def compare_models(spark: SparkSession, data_dir: str, first: str = "model-a", second: str = "model-b") -> DataFrame:
    """Per field, how often two models agree on the reports that both have answered.

    Each model is judged by its own answers alone: its consensus record of a report, and its
    rating of distant metastasis where it gave one.
    """
    answers, pets = read_table(spark, data_dir, "model_answers"), read_table(spark, data_dir, "pet_reports")
    ratings = [*Labels().keywords, Labels().unclear]

    def judged(model: str, side: str) -> tuple[DataFrame, DataFrame]:
        own = answers.where(F.col("model") == model)
        rated = answer_labels(pets, own).where(F.col("label").isin(ratings))
        return _consensus(own).select("patho_number", F.struct(*ev.CHECKED_FIELDS).alias(side)), rated.withColumnRenamed("label", side)

    (records, rated), (other_records, other_rated) = judged(first, "first"), judged(second, "second")
    values = [
        F.struct(F.lit(f).alias("field"), *[F.col(side)[f].cast("string").alias(side) for side in ("first", "second")])
        for f in ev.CHECKED_FIELDS
    ]
    fields = records.join(other_records, "patho_number").select(F.inline(F.array(*values)))
    labels = rated.join(other_rated, "pet_row_id").select(F.lit("distant_metastasis").alias("field"), "first", "second")
    return agreement(fields.unionByName(labels), [*ev.CHECKED_FIELDS, "distant_metastasis"])


def curate_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research records that their reports bear out, numbered instead of named.

    Fields without evidence are withheld.  Records without a source report go to a review list,
    and the link from ``record_id`` to the accession number is kept in the stage area; neither
    lies beside the release.
    """
    path = new_output_path(spark, "stages", "checked_consensus")
    ev.check_records(consensus_records(spark, data_dir), _evidence(spark, data_dir)).write.parquet(path)
    checked = spark.read.parquet(path)
    checked.where(~F.col("report_found")).drop("report_found", "unsupported").write.parquet(
        new_output_path(spark, "review", "records_without_report")
    )
    links = new_output_path(spark, "stages", "record_links")
    numbered = with_ordinal(checked.where("report_found").select("patho_number"), ["patho_number"], "n")
    numbered.select(serial_text(F.col("n")).alias("record_id"), "patho_number").write.parquet(links)
    fields = [F.when(~F.array_contains("unsupported", c), F.col(c)).alias(c) for c in ev.CHECKED_FIELDS]
    release = new_output_path(spark, "release", "report_records")
    checked.join(spark.read.parquet(links), "patho_number").select(
        "record_id", *fields, F.col("unsupported").alias("withheld")
    ).write.parquet(release)
    return spark.read.parquet(release)
