"""Raw documents to packed training sequences.

Quality rules drop bad texts, one document of each group of near-copies stays, secrets are masked, sources
are mixed to their target weights, and what is left is packed. Each stage takes the documents its
predecessor kept, as written Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.llm import mixing, packing, quality_rules, secret_scan, simhash
from aerolens.llm.common import saved
from aerolens.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the learned quality rules accept."""
    rules = quality_rules.train_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask leaked credentials in the texts."""
    return secret_scan.mask_secrets(docs, secret_scan.train_forest(secret_scan.labelled_findings(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents to its target weight."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("SimHash near-dedup", drop_duplicates),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (_name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = saved(docs, f"stage-{i + 1}")
    return docs
