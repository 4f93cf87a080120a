"""Prepare a document table for training, stage by stage.

Toxic documents go first, then those whose language cannot be told, then near-duplicates and
documents that hold benchmark passages.  What is left is encoded as token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportforge.llm import decontamination, language, near_duplicates, pieces, toxicity
from reportforge.llm.corpus import held_out, stage
from reportforge.session import read_table


def _as_rows(docs: DataFrame) -> DataFrame:
    """Each document in one column beside its text, safe from the names that a step adds."""
    return docs.select(F.struct(*docs.columns).alias("__document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.train(docs, labels)
    scored = toxicity.score(_as_rows(docs), model, keep=["__document"])
    return scored.where(F.col("score") < 0.5).select("__document.*")


def drop_unclear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that two languages fit alike."""
    known = language.train_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(_as_rows(docs), known, keep=["__document"]).where("accepted").select("__document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its shingles or more."""
    return near_duplicates.keep_representatives(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_passages(_as_rows(docs), read_table(spark, sf_dir, "benchmark"), keep=["__document"])
    return found.where(~decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("__document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text."""
    keep = [c for c in docs.columns if c.lower() != "text"]
    return pieces.encode(docs, keep=keep).withColumn("n_tokens", F.size("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", drop_unclear_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each reads what the one before it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
