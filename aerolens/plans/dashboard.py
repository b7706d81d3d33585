"""Serving and reporting jobs: the weekly exploratory report and the per-station dashboard."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators import features as FE
from aerolens.operators import forecast_log as FL
from aerolens.operators import reports as R
from aerolens.plans.common import AS_OF, readings
from aerolens.operators.store_merge import hourly_store_merge
from aerolens.session import use_utc, work_dir
from aerolens.sources.fs import remove_own
from aerolens.sources.index_summaries import IndexSummaries
from aerolens.sources.store import HourlyStore
from aerolens.sources.tables import read_table


# Sections written at the same time by the weekly report.
REPORT_WRITERS = 4


def report_sections(store: DataFrame, raw: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Every section of the weekly report, each a per-station table."""
    daily = R.daily_stats(store)
    return {
        "describe_measures": R.describe_measures(store),
        "missing_counts": R.missing_counts(raw),
        "category_distribution": R.category_distribution(store),
        "histogram": R.histogram(store),
        "box_stats": R.box_stats(store),
        "target_correlation": R.target_correlation(store),
        "correlation_matrix": R.correlation_matrix(store),
        "daily_stats": daily,
        "daily_extremes": R.daily_extremes(daily),
        "daily_moving_avg": R.daily_moving_avg(daily),
        "daily_pollutants": R.daily_pollutants(store),
        "hourly_profile": R.hourly_profile(store),
        "weekday_profile": R.weekday_profile(store),
        "monthly_profile": R.monthly_profile(store),
        "half_trend": R.half_trend(store),
        "exceedances": R.exceedances(store),
        "store_stats": R.store_stats(store),
        "history_summary": R.history_summary(store, as_of),
    }


def run_weekly_report(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Build the store once (written to a staging table to cut lineage), then write every section as
    Parquet under ``out_dir``; returns the index of sections with their row counts and paths."""
    use_utc(spark)
    staged = work_dir(spark, "weekly-store")
    hourly_store_merge(readings(spark, data_dir)).write.mode("overwrite").parquet(staged)
    store = spark.read.parquet(staged)
    sections = report_sections(store, readings(spark, data_dir), as_of)

    def write(item):
        name, df = item
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    # The sections are independent jobs over the staged store; submitting them from a few threads
    # lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        index = list(pool.map(write, sections.items()))
    remove_own(spark, staged)
    return spark.createDataFrame(index, "section string, rows bigint, path string")


def run_index_report(summaries: IndexSummaries, store: HourlyStore, out_dir: str, since: dt.datetime | None = None) -> dict:
    """The report's sections on the index, from monthly summaries brought up to date with the store's changes.

    Between full reports this reads only the months that received rows at ``since`` or later.
    """
    done = summaries.refresh(store, since)
    for name, section in summaries.sections().items():
        section.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    return done


def weekly_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_weekly_report(spark, data_dir, work_dir(spark, "weekly-report"))


def station_dashboard(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per station: current conditions and advice, the shown 3-day forecast, the forecast
    timeline and the 90-day history summary."""
    use_utc(spark)
    store = hourly_store_merge(readings(spark, data_dir))
    log = read_table(spark, data_dir, "forecast_log")
    status = FE.current_status(store)
    forecast = FL.select_forecast(log).groupBy("series_id").agg(
        F.first("run_ts").alias("forecast_run_ts"),
        F.first("model_name").alias("forecast_model"),
        F.array_sort(F.collect_list(F.struct("day", "date", "weekday", "aqi", "category"))).alias("forecast"),
    )
    timeline = FL.forecast_timeline(log).groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "kind", "date", "aqi"))).alias("timeline")
    )
    history = R.history_summary(R.clean_history(store), as_of).select(
        "series_id",
        F.struct("rows", "first_ts", "last_ts", "mean", "max", "min", "std").alias("history_90d"),
    )
    return (
        status.join(forecast, "series_id", "full_outer")
        .join(timeline, "series_id", "full_outer")
        .join(history, "series_id", "full_outer")
    )
