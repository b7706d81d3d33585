"""Shared inputs of the jobs: the run's reference time and the hourly store built from readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators.store_merge import hourly_store_merge
from aerolens.sources.tables import read_table

# Reference time of the jobs ("now" for trailing windows and forecasts), UTC.
AS_OF = dt.datetime(2026, 10, 29, 0, 0, 0)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly store: validated readings, last write per station and clock hour, calendar fields."""
    return hourly_store_merge(readings(spark, data_dir))


def store_between(spark: SparkSession, data_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The hourly store restricted to rows with ``start <= ts <= end``.

    The merge keeps one row per clock hour and that row's own ``ts``, so only readings of the clock
    hours touching the range can matter: they are filtered before the merge, where the filter reaches
    the Parquet scan, and the exact bounds are applied to the merged rows.
    """
    lo = start.replace(minute=0, second=0, microsecond=0)
    hi = end.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    raw = readings(spark, data_dir).where(
        (F.col("ts") >= F.lit(lo).cast("timestamp")) & (F.col("ts") < F.lit(hi).cast("timestamp"))
    )
    merged = hourly_store_merge(raw)
    return merged.where(F.col("ts").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
