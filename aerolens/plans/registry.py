"""Jobs over the model archive, the forecast log and the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.operators import alerts as AL
from aerolens.operators import registry as RG
from aerolens.plans.common import store
from aerolens.sources.tables import read_table


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.best_model(read_table(spark, data_dir, "model_archive"))


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.model_catalog(read_table(spark, data_dir, "model_archive"))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.training_history(read_table(spark, data_dir, "model_archive"))


def archived_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.archived_models(read_table(spark, data_dir, "model_archive"))


# The model whose history is listed by default: the one served most often.
VERSIONS_OF = "gradient_boosting"


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.model_versions(read_table(spark, data_dir, "model_archive"), VERSIONS_OF)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.alert_summary(read_table(spark, data_dir, "alert_log"), read_table(spark, data_dir, "stations"))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.alert_cooldown(store(spark, data_dir))
