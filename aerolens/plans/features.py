"""Feature and per-reading jobs over the ``readings`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerolens.operators import features as FE
from aerolens.operators import readings as RD
from aerolens.plans.common import AS_OF, readings, store, store_between

# Default range of the range scan, UTC, both ends inclusive.
RANGE_START = dt.datetime(2026, 9, 1, 0, 0, 0)
RANGE_END = dt.datetime(2026, 9, 7, 0, 0, 0)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.lag_features(store(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rolling_features(store(spark, data_dir))


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.change_features(store(spark, data_dir))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.training_matrix(store(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.fill_gaps(FE.last_per_hour_unvalidated(readings(spark, data_dir)))


def forecast_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.forecast_state(store(spark, data_dir), AS_OF)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.latest_rows(store(spark, data_dir), 3)


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.current_status(store(spark, data_dir))


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.range_scan(store_between(spark, data_dir, RANGE_START, RANGE_END), RANGE_START, RANGE_END)


# Trailing window of the trailing scan, in days.
TRAILING_DAYS = 30


def trailing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the last 30 days before the reference time."""
    start = AS_OF - dt.timedelta(days=TRAILING_DAYS)
    return FE.trailing_scan(store_between(spark, data_dir, start, AS_OF), AS_OF, TRAILING_DAYS)


def aqi_from_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.index_from_pm25(readings(spark, data_dir))


def pm25_from_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.pm25_estimates(readings(spark, data_dir))


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.drop_sparse_rows(readings(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return RD.one_hot_source(readings(spark, data_dir))
