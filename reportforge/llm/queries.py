"""The corpus operators applied to whole tables: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from . import (
    byte_pairs,
    decontamination,
    filter_audit,
    language,
    language_model,
    licences,
    near_duplicates,
    neighbours,
    packing,
    pieces,
    sharding,
    toxicity,
)
from .corpus import held_out


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence paragraph of the documents, with its family."""
    docs = read_table(spark, data_dir, "documents")
    return licences.scan(docs, licences.train(docs))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents").withColumn("checksum", F.crc32(F.col("text").cast("binary")))
    encoded = pieces.encode(docs, keep=["doc_id", "checksum"])
    decoded = pieces.decode(encoded)
    same = F.crc32(F.col("decoded").cast("binary")) == F.coalesce("checksum", F.lit(0))
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", same.alias("round_trip"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the corpus' own trigrams."""
    return language_model.score(read_table(spark, data_dir, "documents"))


def learn_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(docs, learn_toxicity(spark, data_dir), keep=["doc_id"])
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "spans"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one to keep of each."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of the documents into 16 shards of equal row counts."""
    data = F.col("text").cast("binary")
    return sharding.shuffle_into_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.coalesce(F.octet_length(data), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(data, F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def learn_languages(spark: SparkSession, data_dir: str) -> dict[str, bytes]:
    """Dictionaries of the languages of the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return language.train_dictionaries(docs.where(~held_out(F.col("doc_id"))))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, learn_languages(spark, data_dir), keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that spoils it."""
    docs, tests = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.find_passages(docs, tests, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in rows of 2048, ready for training."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(pieces.encode(docs, keep=["doc_id"]))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they could run in."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return filter_audit.audit(filter_audit.find_failures(docs, labels))


def encode_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digest of every document's byte-level BPE ids, and a digest of what they decode to."""
    vocabulary = byte_pairs.load()
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents"), vocabulary, keep=["doc_id"])
    decoded = byte_pairs.decode(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
