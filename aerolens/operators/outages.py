"""Outages in the hourly store, and the archive hours that can fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.operators.backfill import HISTORICAL_BACKFILL_SQL
from aerolens.operators.store_merge import STORE_CTE


def place_in_outages(store: DataFrame, archive: DataFrame) -> DataFrame:
    """The archive's station-hours inside outages and the stored hours that end one, each with the last stored hour
    before the outage and the next one after it.

    ``stored`` tells the store's hours from those that only the archive has. An outage lies between ``before`` and
    ``next``. One window over both tables' hours takes the place of a join by range, and one shuffle by station serves
    the window and the merge of both tables' hours.
    """
    def hours(rows: DataFrame, stored: bool) -> DataFrame:
        return rows.select("series_id", F.date_trunc("hour", "ts").alias("hour"), F.lit(stored).alias("stored"))

    every = hours(store, True).union(hours(archive, False)).repartition("series_id").groupBy("series_id", "hour").agg(F.max("stored").alias("stored"))
    w = Window.partitionBy("series_id").orderBy("hour")
    known = F.when(F.col("stored"), F.col("hour"))
    placed = every.select(
        "*",
        F.max(known).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min(known).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("next"),
    )
    return placed.where(F.unix_timestamp("next") - F.unix_timestamp("before") > 3600)


def outages(placed: DataFrame) -> DataFrame:
    """One row per outage: its first and last missing hour, and how many hours are missing, filled and left."""
    hour = F.expr("INTERVAL 1 HOUR")
    missing = ((F.unix_timestamp("next") - F.unix_timestamp("before")) / 3600 - 1).cast("long")
    found = placed.groupBy("series_id", "before", "next").agg(F.count_if(~F.col("stored")).alias("filled"))
    return found.select(
        "series_id",
        (F.col("before") + hour).alias("start_hour"),
        (F.col("next") - hour).alias("end_hour"),
        missing.alias("missing"),
        "filled",
        (missing - F.col("filled")).alias("remaining"),
    )


def fillers(placed: DataFrame, archive: DataFrame) -> DataFrame:
    """The archive's rows for hours inside outages, of several in an hour the latest."""
    wanted = placed.where(~F.col("stored")).select("series_id", "hour")
    rows = archive.withColumn("hour", F.date_trunc("hour", "ts")).join(wanted, ["series_id", "hour"])
    rest = [c for c in archive.columns if c != "series_id"]
    return rows.groupBy("series_id", "hour").agg(*[F.max_by(c, "ts").alias(c) for c in rest]).drop("hour")


OUTAGES_SQL = (
    f"WITH {STORE_CTE}, s AS (SELECT series_id, date_trunc('hour', ts) AS h, lag(date_trunc('hour', ts)) OVER (PARTITION BY series_id ORDER BY ts) AS p FROM store), "
    "g AS (SELECT series_id, p + INTERVAL 1 HOUR AS start_hour, h - INTERVAL 1 HOUR AS end_hour, CAST(epoch(h - p) / 3600 - 1 AS BIGINT) AS missing "
    f"FROM s WHERE h > p + INTERVAL 1 HOUR), b AS (SELECT DISTINCT series_id AS sid, date_trunc('hour', ts) AS h FROM ({HISTORICAL_BACKFILL_SQL})), "
    "f AS (SELECT g.*, count(b.h) AS filled FROM g LEFT JOIN b ON sid = series_id AND h BETWEEN start_hour AND end_hour GROUP BY ALL) "
    "SELECT *, missing - filled AS remaining FROM f"
)
