"""The hourly feature store on Parquet, partitioned by ``date``.

An upsert rewrites only the date partitions that received rows: it reads those partitions (static
partition pruning on the list of touched dates, which is bounded by the days a batch spans), merges
them with the batch per station and clock hour, stages the result in a fresh folder and then replaces the
touched partitions with dynamic partition overwrite. Rows are shuffled once, by date, for both the merge and the
files. The largest ``seq`` wins an hour, and of equal ones the
later write. That makes a replayed batch harmless, so an upsert can be retried after a failure. It assumes a
single writer, and one sequence for all that is written to a store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.operators.store_merge import split_tagged, tag_missing, with_calendar
from aerolens.schema import MEASURES, STORE_COLUMNS
from aerolens.session import work_dir, written
from aerolens.sources.fs import exists, remove_own

STORE_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("aqi", T.IntegerType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("time_of_day", T.IntegerType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
    ]
)
_BASE = ["series_id", "seq", "ts", "aqi"] + MEASURES + ["latitude", "longitude"]

# Tasks and files that the rows of one date may be spread over.
SPREAD = 8


def latest_by_date(rows: DataFrame, *order: Column, either: str | None = None) -> DataFrame:
    """The first row by ``order`` of every station and clock hour, with the rows of a date side by side.

    The column ``either`` is true where it is so for any row of the hour.
    """
    placed = rows.withColumns(
        {"_date": F.to_date("ts"), "_part": F.pmod(F.xxhash64("series_id"), F.lit(SPREAD)), "_hour": F.date_trunc("hour", "ts")}
    ).repartition("_date", "_part")
    hour = Window.partitionBy("_date", "_part", "series_id", "_hour")
    ranked = placed.withColumn("_rank", F.row_number().over(hour.orderBy(*order)))
    if either:
        ranked = ranked.withColumn(either, F.max(either).over(hour))
    return ranked.where(F.col("_rank") == 1).select(*rows.columns)


class HourlyStore:
    """Date-partitioned Parquet table with one row per station and clock hour."""

    def __init__(self, spark: SparkSession, path: str, rejects_path: str | None = None):
        self.spark = spark
        self.path = path
        self.rejects_path = rejects_path or path.rstrip("/") + "_rejects"

    def read(self) -> DataFrame:
        """The stored rows (with ``inserted_at``); empty when nothing was written yet."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def table(self) -> DataFrame:
        """The store columns without storage metadata."""
        return self.read().select(*STORE_COLUMNS)

    def upsert(self, readings: DataFrame, now: dt.datetime | None = None, batch_id: int | None = None) -> dict:
        """Validate readings, merge them into the store by hour and quarantine rejects.

        The readings are evaluated once, into a staged table that every later step reads. Returns the counts of
        received, stored (hours this batch has a valid reading for) and rejected rows.
        """
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        batch_id = batch_id if batch_id is not None else int(now.timestamp() * 1000)
        work = work_dir(self.spark, "store-upsert")
        staged = written(tag_missing(readings).select(*_BASE, "missing"), f"{work}/batch")
        valid, rejected = split_tagged(staged)
        dates = [r["date"] for r in valid.select(F.to_date("ts").alias("date")).distinct().collect()]
        stats = {"received": staged.count(), "rejected": rejected.count(), "stored": 0, "dates": len(dates)}
        if dates:
            batch = valid.select(*_BASE, F.lit(now).cast("timestamp").alias("inserted_at"), F.lit(True).alias("landed"))
            existing = self.read().where(F.col("date").isin(dates)).withColumn("landed", F.lit(False)).select(*batch.columns)
            latest = latest_by_date(existing.unionByName(batch), F.desc("seq"), F.desc("landed"), F.desc("ts"), either="landed")
            merged = written(latest, f"{work}/merged")
            stats["stored"] = merged.where("landed").count()
            self._write(merged)
        quarantine = rejected.withColumn("batch_id", F.lit(batch_id)).withColumn(
            "rejected_at", F.lit(now).cast("timestamp")
        )
        # Rejects of a batch replace that batch's partition, so a retried batch is not quarantined twice.
        (
            quarantine.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.rejects_path)
        )
        remove_own(self.spark, work)
        return stats

    def replace(self, readings: DataFrame, now: dt.datetime | None = None) -> int:
        """Replace the whole store with these valid readings, one per hour; returns the rows it had before."""
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        deleted = self.read().count()
        stamped = readings.select(*_BASE).withColumn("inserted_at", F.lit(now).cast("timestamp"))
        work = work_dir(self.spark, "store-replace")
        latest = latest_by_date(stamped, F.desc("seq"), F.desc("ts"))
        if exists(self.spark, self.path):  # what is stored goes only when its successor is complete
            self._write(written(latest, work), "static")
            remove_own(self.spark, work)
        else:
            self._write(latest, "static")
        return deleted

    def add(self, readings: DataFrame, now: dt.datetime | None = None) -> None:
        """Add valid readings of hours that aren't stored yet, one per hour; stored rows are neither read nor rewritten."""
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        stamped = readings.select(*_BASE).withColumn("inserted_at", F.lit(now).cast("timestamp"))
        self._write(latest_by_date(stamped, F.desc("seq"), F.desc("ts")), mode="append")

    def copy(self, path: str) -> HourlyStore:
        """A new store at ``path`` with the same rows."""
        other = HourlyStore(self.spark, path)
        other._write(self.read(), "static")
        return other

    def changed_since(self, since: dt.datetime) -> DataFrame:
        """Rows written at ``since`` or later. Files of untouched dates are skipped by their statistics."""
        return self.read().where(F.col("inserted_at") >= F.lit(since).cast("timestamp"))

    def _write(self, rows: DataFrame, overwrite: str = "dynamic", mode: str = "overwrite") -> None:
        """Write whole date partitions of rows that lie side by side by date."""
        (
            with_calendar(rows).select(*[f.name for f in STORE_SCHEMA.fields])
            .write.mode(mode)
            .option("partitionOverwriteMode", overwrite)
            .partitionBy("date")
            .parquet(self.path)
        )
