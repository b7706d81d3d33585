"""Report jobs over the hourly store built from the ``readings`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerolens.operators import reports as R
from aerolens.operators.regions import regional_report as by_region
from aerolens.plans.common import AS_OF, readings, store, store_between
from aerolens.sources.tables import read_table


def hourly_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir)


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.store_stats(store(spark, data_dir))


def data_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.data_sufficiency(store(spark, data_dir), AS_OF)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.describe_measures(store(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_counts(readings(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_distribution(store(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.histogram(store(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.box_stats(store(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.target_correlation(store(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.correlation_matrix(store(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_stats(store(spark, data_dir))


def daily_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_health_summary(store(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_extremes(R.daily_stats(store(spark, data_dir)))


def daily_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_moving_avg(R.daily_stats(store(spark, data_dir)))


def daily_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_pollutants(store(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_profile(store(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekday_profile(store(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_profile(store(spark, data_dir))


def half_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.half_trend(store(spark, data_dir))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.history_summary(store_between(spark, data_dir, AS_OF - dt.timedelta(days=90), AS_OF), AS_OF)


def exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.exceedances(store(spark, data_dir))


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.labelled_categories(store(spark, data_dir))


def store_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the hourly merge rejects, one row per seq, with the names of their missing fields."""
    from aerolens.operators.store_merge import split_valid

    return split_valid(readings(spark, data_dir))[1]


def regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_region(store(spark, data_dir), read_table(spark, data_dir, "stations"))
