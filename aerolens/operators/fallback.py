"""Combine the station network (primary) with the current-conditions service (secondary).

Both sides are first reduced to one row per (series_id, clock hour) by aggregates, then joined with
a full outer equi-join on that key, so a station's polls never pair up with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.schema import MEASURES

FALLBACK_COLUMNS = ["series_id", "ts", "aqi"] + MEASURES + ["station_name", "latitude", "longitude", "source"]


def source_fallback(station: DataFrame, current: DataFrame) -> DataFrame:
    """One reading per station and hour from the station feed, filled or replaced by the secondary source.

    Coordinate-only stations (``geo:`` ids) and hours whose feed failed use the secondary reading;
    otherwise NULL measures of the feed are filled from it and ``source`` becomes
    ``aqicn+open-meteo`` when anything was filled.
    """
    fields = ["ts", "aqi"] + MEASURES + ["station_name", "latitude", "longitude", "source"]
    f = (
        station.groupBy("series_id", F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.max_by(F.struct(*fields), "seq").alias("f"))
    )
    o_fields = [c for c in fields if c != "station_name"]
    o = (
        current.groupBy("series_id", F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.max_by(F.struct(*o_fields), "ts").alias("o"))
    )
    j = f.join(o, ["series_id", "hour"], "full_outer")
    use_o = F.col("series_id").startswith("geo:") | F.col("f").isNull()
    any_null = F.lit(False)
    for m in MEASURES:
        any_null = any_null | F.col(f"f.{m}").isNull()
    filled = F.col("o").isNotNull() & any_null

    def pick(c: str):
        if c == "station_name":
            return F.when(use_o, F.lit(None).cast("string")).otherwise(F.col("f.station_name"))
        if c in MEASURES:
            return F.when(use_o, F.col(f"o.{c}")).otherwise(F.coalesce(F.col(f"f.{c}"), F.col(f"o.{c}")))
        if c == "source":
            return F.when(use_o, F.col("o.source")).when(filled, F.lit("aqicn+open-meteo")).otherwise(F.col("f.source"))
        return F.when(use_o, F.col(f"o.{c}")).otherwise(F.col(f"f.{c}"))

    out = j.where(~(use_o & F.col("o").isNull()))
    return out.select("series_id", *[pick(c).alias(c) for c in FALLBACK_COLUMNS if c != "series_id"])


def source_fallback_sql(station_sql: str, current_sql: str) -> str:
    """DuckDB check SQL over the two readings queries."""
    m = MEASURES
    return (
        f"WITH sr AS ({station_sql}), cr AS ({current_sql}), "
        "f AS (SELECT *, date_trunc('hour', ts) AS hr FROM sr QUALIFY row_number() OVER (PARTITION BY series_id, date_trunc('hour', ts) ORDER BY seq DESC) = 1), "
        "o AS (SELECT *, date_trunc('hour', ts) AS hr FROM cr QUALIFY row_number() OVER (PARTITION BY series_id, date_trunc('hour', ts) ORDER BY ts DESC) = 1), "
        "j AS (SELECT coalesce(f.series_id, o.series_id) AS sid, f.seq IS NULL AS f_missing, o.series_id IS NOT NULL AS o_exists, "
        + ", ".join(f"f.{c} AS f_{c}, o.{c} AS o_{c}" for c in ["ts", "aqi"] + m + ["latitude", "longitude", "source"])
        + ", f.station_name AS f_station_name FROM f FULL OUTER JOIN o ON f.series_id = o.series_id AND f.hr = o.hr), "
        "k AS (SELECT *, starts_with(sid, 'geo:') OR f_missing AS use_o, o_exists AND ("
        + " OR ".join(f"f_{c} IS NULL" for c in m)
        + ") AS filled FROM j) SELECT sid AS series_id, "
        + ", ".join(
            f"CASE WHEN use_o THEN o_{c} ELSE {'coalesce(f_' + c + ', o_' + c + ')' if c in m else 'f_' + c} END AS {c}"
            for c in ["ts", "aqi"] + m
        )
        + ", CASE WHEN use_o THEN NULL ELSE f_station_name END AS station_name, "
        "CASE WHEN use_o THEN o_latitude ELSE f_latitude END AS latitude, CASE WHEN use_o THEN o_longitude ELSE f_longitude END AS longitude, "
        "CASE WHEN use_o THEN o_source WHEN filled THEN 'aqicn+open-meteo' ELSE f_source END AS source "
        "FROM k WHERE NOT (use_o AND NOT o_exists)"
    )
