"""Training inputs kept beside the hourly store and refreshed by change.

Inputs of a row read at most ``REACH`` earlier rows of its station. A written hour therefore changes its own
row and the ``REACH`` after it, and nothing else. Offsets count stored rows, not hours, so with outages those rows may
lie any number of days away; a small table of stored rows per station and date tells which dates to read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.operators.features import MATRIX_COLUMNS, training_matrix
from aerolens.session import work_dir, written
from aerolens.sources.fs import exists, remove_own
from aerolens.sources.store import HourlyStore

REACH = 24  # earlier rows that the inputs of a row read


def dates_in_reach(day_rows: DataFrame, touched: DataFrame, reach: int = REACH) -> DataFrame:
    """``series_id, date`` of all rows that are at most ``reach`` stored rows before or after a touched date.

    ``day_rows`` has the stored ``rows`` of each station and date, ``touched`` the station-dates that changed.
    """
    w = Window.partitionBy("series_id").orderBy("date")
    marked = day_rows.join(touched.withColumn("touched", F.lit(True)), ["series_id", "date"], "left")
    placed = marked.withColumn("end", F.sum("rows").over(w)).withColumn("start", F.col("end") - F.col("rows"))
    before = F.min(F.when(F.col("touched"), F.col("start"))).over(w.rowsBetween(0, Window.unboundedFollowing)) - F.col("end")
    after = F.col("start") - F.max(F.when(F.col("touched"), F.col("end"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    near = placed.select("series_id", "date", before.alias("before"), after.alias("after"))
    return near.where((F.col("before") < reach) | (F.col("after") < reach)).select("series_id", "date")


class FeatureTable:
    """Date-partitioned Parquet table of training inputs, one row per stored hour. It assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.days_path = self.path + "_days"

    def refresh(self, store: HourlyStore, since: dt.datetime | None = None) -> dict:
        """Bring the table up to date with what the store received at ``since`` or later; returns what was done.

        Without ``since``, or before the first build, everything is computed; that is also the way after the store was
        replaced, since rows that are gone leave no trace of change. Repeating a refresh changes nothing, so one that
        failed is simply run again with its ``since``.
        """
        if since is None or not exists(self.spark, self.path):
            self._count_days(store.read(), "static")
            self._write(training_matrix(store.table(), warmup=0), "static")
            return {"full": True, "rows": self.spark.read.parquet(self.path).count()}
        work = work_dir(self.spark, "feature-refresh")
        touched = written(store.changed_since(since).select("series_id", F.to_date("ts").alias("date")).distinct(), f"{work}/touched")
        dates = _dates(touched)
        if not dates:
            remove_own(self.spark, work)
            return {"full": False, "rows": 0}
        self._count_days(store.read().where(F.col("date").isin(dates)), "dynamic")
        days = self.spark.read.parquet(self.days_path).join(touched.select("series_id").distinct(), "series_id", "left_semi")
        near = written(dates_in_reach(days, touched), f"{work}/near")
        rows = store.read().where(F.col("date").isin(_dates(near))).join(near, ["series_id", "date"], "left_semi")
        # Between two touched dates rows may be left out, but only after REACH untouched ones, so no change reaches over the hole.
        last = F.max("inserted_at").over(Window.partitionBy("series_id").orderBy("ts").rowsBetween(-REACH, 0))
        stale = training_matrix(rows.withColumn("reached", last >= F.lit(since).cast("timestamp")), warmup=0, keep=["reached"])
        fresh = written(stale.where("reached").drop("reached"), f"{work}/fresh")
        stored = self.spark.read.parquet(self.path).where(F.col("date").isin(_dates(fresh.select(F.to_date("ts").alias("date")))))
        key = [F.col("series_id"), F.date_trunc("hour", "ts").alias("_hour")]
        kept = stored.withColumn("_hour", key[1]).join(fresh.select(*key), ["series_id", "_hour"], "left_anti")
        self._write(written(kept.select(*MATRIX_COLUMNS).unionByName(fresh), f"{work}/merged"), "dynamic")
        done = {"full": False, "rows": fresh.count()}
        remove_own(self.spark, work)
        return done

    def between(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """Training rows with ``start <= ts <= end``: the same as computing them from the stored hours of that range.

        The first ``REACH`` rows of each station in the range are left out, as their inputs reach back over its start.
        """
        lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
        rows = self.spark.read.parquet(self.path).where(F.col("date").between(F.lit(start.date()), F.lit(end.date())) & F.col("ts").between(lo, hi))
        place = F.row_number().over(Window.partitionBy("series_id").orderBy("ts"))
        return rows.withColumn("_place", place).where(F.col("_place") > REACH).select(*MATRIX_COLUMNS)

    def _count_days(self, rows: DataFrame, overwrite: str) -> None:
        counts = rows.groupBy("series_id", "date").agg(F.count("*").alias("rows"))
        _write_dates(counts, self.days_path, overwrite)

    def _write(self, rows: DataFrame, overwrite: str) -> None:
        _write_dates(rows.select(*MATRIX_COLUMNS, F.to_date("ts").alias("date")), self.path, overwrite)


def _dates(rows: DataFrame) -> list[dt.date]:
    """Distinct dates, of which there are no more than the store has days."""
    return [r["date"] for r in rows.select("date").distinct().collect()]


def _write_dates(rows: DataFrame, path: str, overwrite: str) -> None:
    out = rows.hint("rebalance", F.col("date")).write.mode("overwrite").option("partitionOverwriteMode", overwrite)
    out.partitionBy("date").parquet(path)
