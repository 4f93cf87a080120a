"""Linking de-identified releases without raw identifiers.

The pathology release and the PET release tokenize patient IDs with the same
FF3-1 key and the same normalization (trim, hyphens out, zero-padded to
eight), and the cipher is a bijection, so equal IDs give equal tokens.  A
research team holding only the releases can still count, per patient, how many
reports of each kind exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ff3 import Cipher
from . import pathology, pet


def per_token_counts(df: DataFrame, token: str, count_name: str) -> DataFrame:
    """One row per non-null token with its row count (partial aggregation
    first, so a patient holding a large share of rows is reduced map-side)."""
    return (
        df.where(F.col(token).isNotNull())
        .groupBy(F.col(token).alias("patient_token"))
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def link_releases(pathology_release: DataFrame, pet_release: DataFrame) -> DataFrame:
    """Patients present in both releases, by token, with their report counts.

    The pathology token is the one extracted from the report text, or the
    workbook column's token where the text had none.  Each side is reduced to
    one row per token before the join, so no patient meets a large partner.
    """
    path_side = per_token_counts(
        pathology_release.select(
            F.coalesce(F.col("extracted_patient_id"), F.col("patient_id")).alias("__token")
        ),
        "__token",
        "n_pathology",
    )
    pet_side = per_token_counts(pet_release.select(F.col("patient_no").alias("__token")), "__token", "n_pet")
    return path_side.join(pet_side, "patient_token", "inner").select("patient_token", "n_pathology", "n_pet")


def linked_release_counts(spark: SparkSession, data_dir: str, cipher: Cipher | None = None) -> DataFrame:
    """Release both tables with one key, then link them by patient token."""
    cipher = cipher or pathology.sample_cipher()
    pathology_release = pathology.release_pathology_reports(spark, data_dir, cipher)
    pet_release = pet.deidentify_pet_workbooks(spark, data_dir, cipher=cipher)
    return link_releases(pathology_release, pet_release)
