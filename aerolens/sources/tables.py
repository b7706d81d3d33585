"""Read the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.session import ship_package, use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; timestamps are UTC instants and the session is pinned to UTC.

    The package is shipped to the executors on first use, for the jobs that run Python there.
    """
    use_utc(spark)
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))
