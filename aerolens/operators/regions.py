"""Air quality by city, country and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.operators.store_merge import STORE_CTE

UNHEALTHY_ABOVE = 150


def regional_report(store: DataFrame, stations: DataFrame) -> DataFrame:
    """Per month and region: stations, station-days, their mean index, unhealthy days and the change from the month before.

    Every station-day weighs the same, however many hours it has. Stations are reduced to one row a month before their
    region is looked up, so the three levels are totals over few rows. An unknown city or country is a group of its own;
    ``level`` tells it from a total.
    """
    days = store.groupBy("series_id", "date").agg(F.avg("aqi").alias("value"))
    monthly = days.groupBy("series_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"), F.sum("value").alias("total"), F.count_if(F.col("value") > UNHEALTHY_ABOVE).alias("unhealthy")
    )
    placed = monthly.join(stations.select("series_id", "country", "city"), "series_id", "left")
    month, country, city = F.col("month"), F.col("country"), F.col("city")
    level = F.when(F.grouping("country") == 1, "all").when(F.grouping("city") == 1, "country").otherwise("city")
    totals = placed.groupingSets([[month, country, city], [month, country], [month]], month, country, city).agg(
        level.alias("level"),
        F.count("*").alias("stations"),
        F.sum("days").alias("station_days"),
        (F.sum("total") / F.sum("days")).alias("mean"),
        F.sum("unhealthy").alias("unhealthy_days"),
    )
    w = Window.partitionBy("level", "country", "city").orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    change = F.when(follows, F.col("mean") - F.lag("mean").over(w))
    return totals.select("month", "level", "country", "city", "stations", "station_days", "mean", "unhealthy_days", change.alias("change"))


REGIONAL_REPORT_SQL = (
    f"WITH {STORE_CTE}, d AS (SELECT series_id, date, avg(aqi) AS value FROM store GROUP BY ALL), "
    "p AS (SELECT d.*, CAST(date_trunc('month', date) AS DATE) AS month, country, city FROM d LEFT JOIN stations USING (series_id)), "
    "l AS (SELECT 'city' AS level, * FROM p UNION ALL SELECT 'country', * REPLACE (NULL AS city) FROM p "
    "UNION ALL SELECT 'all', * REPLACE (NULL AS city, NULL AS country) FROM p), "
    "m AS (SELECT month, level, country, city, count(DISTINCT series_id) AS stations, count(*) AS station_days, avg(value) AS mean, "
    f"count(*) FILTER (WHERE value > {UNHEALTHY_ABOVE}) AS unhealthy_days FROM l GROUP BY ALL) "
    "SELECT m.*, m.mean - e.mean AS change FROM m LEFT JOIN m e ON e.month = m.month - INTERVAL 1 MONTH AND e.level = m.level "
    "AND e.country IS NOT DISTINCT FROM m.country AND e.city IS NOT DISTINCT FROM m.city"
)
