"""The corpus operators over whole tables, with production settings. Each takes the session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm import (
    filter_audit,
    lattice,
    manifest,
    mixing,
    packing,
    pii,
    quality_rules,
    quality_svm,
    secret_scan,
    sharding,
    simhash,
    vectors,
    warc,
)
from aerolens.session import work_dir
from aerolens.sources.tables import read_table

TEST_FOLDS = 5  # one of so many folds of document ids is held out of training
HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2  # the fold held out of the language model
DRILL_FOLDS = 7  # one of so many folds of document ids is altered to see that the manifest notices


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def quality_rules_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the learned rules keep it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality_rules.quality_verdicts(docs, quality_rules.train_rules(docs, labels))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every suspicious token of every document, and whether it is a secret."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.train_forest(secret_scan.labelled_findings(docs)))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document; every fifth fold of ids is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TEST_FOLDS
    docs = read_table(spark, data_dir, "documents")
    model = quality_svm.train(docs, read_table(spark, data_dir, "labels").where(fold != 0))
    return quality_svm.score_documents(docs, model).select("doc_id", (fold == 0).alias("held_out"), "score", "predicted")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back, rebuild its records and list them."""
    path = work_dir(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    records = warc.record_complete(warc.read_archive(spark, path))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the others; every seventh fold of ids is held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    docs = read_table(spark, data_dir, "documents")
    scored = lattice.score_texts(docs, docs.where(fold != HELD_OUT_FOLD))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (fold == HELD_OUT_FOLD).alias("held_out"), *columns)


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups among all embeddings."""
    return vectors.vector_links(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(read_table(spark, data_dir, "documents"))


def manifest_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root and proof of every document, checked against a copy of the table in which every seventh has one character more."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % DRILL_FOLDS == 0
    found = {"n_chars": F.col("n_chars") + F.when(altered, 1).otherwise(0)}
    rows = manifest.dataset_manifest(read_table(spark, data_dir, "documents"), found)
    proof = F.array_join(F.transform("proof", lambda node: F.substring(node, 2, 64)), "")
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root", "verified")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, per language."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, shards being near equal in bytes."""
    rows = sharding.shard_documents(read_table(spark, data_dir, "documents"))
    unused = F.lit(None).cast("int")  # shards are cut anew when their number changes
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", unused.alias("grown_shard"))
