"""Workbook export and import jobs.

Exports write each source's rows as its own workbook (split into bounded
parts), returning a manifest with the files saved and failed.  Imports read
every workbook below a folder into one table, tagged with its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_path, new_stage_path, read_table
from ..sources import workbooks as wb

# (table, source column, order column) of the report tables that came from
# workbooks.
WORKBOOK_TABLES = (
    ("pathology_reports", "source_path", "source_row"),
    ("pet_reports", "source_file", "source_row"),
)


def export_tables(spark: SparkSession, data_dir: str, out_dir: str, prefix: str = "export") -> DataFrame:
    """Write every workbook table, one workbook per source, and return the
    combined manifest with a ``table`` column."""
    manifests = []
    for table, source, order in WORKBOOK_TABLES:
        df = read_table(spark, data_dir, table)
        m = wb.write_workbooks(df, source, order, f"{out_dir.rstrip('/')}/{table}", prefix)
        manifests.append(m.withColumn("table", F.lit(table)))
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


def write_workbooks(spark: SparkSession, data_dir: str, prefix: str = "export") -> DataFrame:
    """Export the report tables as workbooks into a new stage folder (they
    hold identifiers) and count, per table, the files saved and failed."""
    out_dir = new_stage_path(spark, "workbooks")
    manifest_path = new_output_path(spark, "stages", "workbook_manifest")
    export_tables(spark, data_dir, out_dir, prefix).write.parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    return manifest.groupBy("table").agg(
        F.count_if("saved").alias("n_saved"),
        F.count_if(~F.col("saved")).alias("n_failed"),
        F.sum(F.when(F.col("saved"), F.col("n_rows")).otherwise(0)).cast("long").alias("n_rows"),
    )


def load_pet_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first sheet of every PET workbook below ``folder`` into one
    typed table with its source file, path and row (unreadable files are
    left out and listed by ``unreadable_workbooks``), and stage it so that
    tagging can run as a separate step."""
    path = new_stage_path(spark, "pet_loaded")
    wb.read_workbooks(spark, folder).write.parquet(path)
    return spark.read.parquet(path)
