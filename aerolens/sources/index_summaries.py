"""Monthly summaries of the index that add up to whole-history reports.

The index is a whole number, so hours per value, station and month give exact quartiles, histograms and categories of
any span of months, and whole-number sums per weekday and hour of day give exact means and spreads. Rows that arrive late
change the summaries of their own month only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators import reports as R
from aerolens.sources.fs import exists
from aerolens.sources.store import HourlyStore


class IndexSummaries:
    """Two Parquet tables partitioned by month: hours per index value, and sums per weekday and hour of day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.values_path = path.rstrip("/") + "/values"
        self.slots_path = path.rstrip("/") + "/slots"

    def refresh(self, store: HourlyStore, since: dt.datetime | None = None) -> dict:
        """Summarise the months with rows written at ``since`` or later; all of them without it, or the first time.

        A month is always summarised as a whole, so a failed or repeated refresh does no harm.
        """
        month = F.trunc("date", "month")
        full = since is None or not exists(self.spark, self.slots_path)
        changed = store.read() if full else store.changed_since(since)
        months = [r[0] for r in changed.select(month).distinct().collect()]
        if months or full:
            rows = store.read().where(month.isin(months)).withColumn("period", month)
            aqi = F.col("aqi").cast("long")
            values = rows.groupBy("period", "series_id", "aqi").agg(F.count("*").alias("hours"))
            slots = rows.groupBy("period", "series_id", "month", "day_of_week", "hour").agg(
                F.count("*").alias("rows"), F.sum(aqi).alias("total"), F.sum(aqi * aqi).alias("squares")
            )
            # The table whose presence marks a finished first build is written last.
            for table, path in ((values, self.values_path), (slots, self.slots_path)):
                out = table.hint("rebalance", F.col("period")).write.mode("overwrite")
                out.option("partitionOverwriteMode", "static" if full else "dynamic").partitionBy("period").parquet(path)
        return {"full": full, "months": len(months)}

    def sections(self) -> dict[str, DataFrame]:
        """The whole-history reports on the index, equal to those computed from the stored hours."""
        values = self.spark.read.parquet(self.values_path).groupBy("series_id", "aqi").agg(F.sum("hours").alias("hours"))
        slots = self.spark.read.parquet(self.slots_path)
        return {
            "category_distribution": R.category_distribution(values, weight="hours"),
            "histogram": R.histogram(values, weight="hours"),
            "box_stats": R.box_stats(values, weight="hours"),
            "hourly_profile": R.hourly_profile(slots, summed=True),
            "weekday_profile": R.weekday_profile(slots, summed=True),
            "monthly_profile": R.monthly_profile(slots, summed=True),
        }
