"""Archive backfill: hourly air rows joined with hourly weather, imputed, normalised and deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.calendar import calendar_columns
from aerolens.functions.index import aqi_from_pm25, pm25_from_aqi
from aerolens.functions.numeric import co_from_micrograms, round1
from aerolens.schema import CALENDAR, MEASURES
from aerolens.sources.payloads import AIR_HISTORY_SQL, WEATHER_ARRAYS, WEATHER_HISTORY_SQL

BACKFILL_COLUMNS = ["series_id", "ts", "aqi"] + MEASURES + CALENDAR + ["source"]

# Values used when an archive value is missing or 0 (0 means missing in the archive).
BACKFILL_DEFAULTS = {
    "aqi": 50, "pm25": 12.0, "pm10": 25.0, "o3": 30.0, "no2": 15.0, "so2": 5.0, "co": 0.5,
    "temperature": 28.0, "humidity": 65.0, "pressure": 1013.0, "wind_speed": 8.0,
}


def _or_default(raw: Column, value: Column, default: float) -> Column:
    return F.when(raw.isNull() | (raw == 0), F.lit(default)).otherwise(value)


def latest_landed(rows: DataFrame) -> DataFrame:
    """The last landed archive row per station and timestamp.

    Hardly any rows share a timestamp, so they are shuffled as they are and sorted: an aggregate would keep a buffer
    for each of them in every task before the shuffle too.
    """
    w = Window.partitionBy("series_id", "ts").orderBy(F.desc("seq"), F.desc("pos"))
    return rows.repartition("series_id", "ts").withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def historical_backfill(air_rows: DataFrame, weather_rows: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Hourly readings from exploded archive air and weather rows.

    Weather is the latest landed row per station and hour, left-joined on (series_id, ts). Rows with
    neither index nor PM2.5 are dropped; a missing one is derived from the other. Values are rounded
    (CO converted to mg/m³) and a missing or 0 value takes its default. The row from the latest
    landed air response wins per station and hour. With ``keep_seq`` the winning ``seq`` (and the
    response coordinates, when the air rows carry them) are kept for writing into the store.
    """
    weather = latest_landed(weather_rows.select("series_id", "ts", "seq", "pos", *WEATHER_ARRAYS)).drop("seq", "pos")
    air = latest_landed(air_rows.drop("fetched_at").where(F.col("us_aqi").isNotNull() | F.col("pm2_5").isNotNull()))
    joined = air.join(weather, ["series_id", "ts"], "left")
    us = F.coalesce(F.col("us_aqi"), aqi_from_pm25(F.col("pm2_5")).cast("double"))
    pm = F.coalesce(F.col("pm2_5"), pm25_from_aqi(F.col("us_aqi")))
    d = BACKFILL_DEFAULTS
    location = [c for c in ("latitude", "longitude") if c in air_rows.columns and keep_seq]
    values = joined.select(
        "series_id",
        "seq",
        "ts",
        *location,
        _or_default(us, F.rint(us), d["aqi"]).cast("int").alias("aqi"),
        _or_default(pm, round1(pm), d["pm25"]).alias("pm25"),
        _or_default(F.col("pm10"), round1(F.col("pm10")), d["pm10"]).alias("pm10"),
        _or_default(F.col("ozone"), round1(F.col("ozone")), d["o3"]).alias("o3"),
        _or_default(F.col("nitrogen_dioxide"), round1(F.col("nitrogen_dioxide")), d["no2"]).alias("no2"),
        _or_default(F.col("sulphur_dioxide"), round1(F.col("sulphur_dioxide")), d["so2"]).alias("so2"),
        _or_default(F.col("carbon_monoxide"), co_from_micrograms(F.col("carbon_monoxide")), d["co"]).alias("co"),
        _or_default(F.col("temperature_2m"), round1(F.col("temperature_2m")), d["temperature"]).alias("temperature"),
        _or_default(F.col("relative_humidity_2m"), round1(F.col("relative_humidity_2m")), d["humidity"]).alias("humidity"),
        _or_default(F.col("surface_pressure"), round1(F.col("surface_pressure")), d["pressure"]).alias("pressure"),
        _or_default(F.col("wind_speed_10m"), round1(F.col("wind_speed_10m")), d["wind_speed"]).alias("wind_speed"),
    )
    extra = (["seq"] + location) if keep_seq else []
    return values.select(
        "series_id", "ts", "aqi", *MEASURES, *calendar_columns(F.col("ts")), F.lit("open-meteo").alias("source"), *extra
    )


def _dflt_sql(raw: str, value: str, default: float) -> str:
    return f"CASE WHEN {raw} IS NULL OR {raw} = 0 THEN {default!r} ELSE {value} END"


def _backfill_sql() -> str:
    from aerolens.operators.readings import aqi_from_pm25_sql, pm25_from_aqi_sql

    d = BACKFILL_DEFAULTS
    us = f"coalesce(us_aqi, CAST({aqi_from_pm25_sql('pm2_5')} AS DOUBLE))"
    pm = f"coalesce(pm2_5, {pm25_from_aqi_sql('us_aqi')})"

    def r1(x: str) -> str:
        return f"round_even({x} * 10, 0) / 10"

    cols = [
        (f"CAST({_dflt_sql(us, f'round_even({us}, 0)', d['aqi'])} AS INTEGER)", "aqi"),
        (_dflt_sql(pm, r1(pm), d["pm25"]), "pm25"),
        (_dflt_sql("pm10", r1("pm10"), d["pm10"]), "pm10"),
        (_dflt_sql("ozone", r1("ozone"), d["o3"]), "o3"),
        (_dflt_sql("nitrogen_dioxide", r1("nitrogen_dioxide"), d["no2"]), "no2"),
        (_dflt_sql("sulphur_dioxide", r1("sulphur_dioxide"), d["so2"]), "so2"),
        (_dflt_sql("carbon_monoxide", "round_even(carbon_monoxide / 10, 0) / 100", d["co"]), "co"),
        (_dflt_sql("temperature_2m", r1("temperature_2m"), d["temperature"]), "temperature"),
        (_dflt_sql("relative_humidity_2m", r1("relative_humidity_2m"), d["humidity"]), "humidity"),
        (_dflt_sql("surface_pressure", r1("surface_pressure"), d["pressure"]), "pressure"),
        (_dflt_sql("wind_speed_10m", r1("wind_speed_10m"), d["wind_speed"]), "wind_speed"),
    ]
    return (
        f"WITH a AS ({AIR_HISTORY_SQL}), wr AS ({WEATHER_HISTORY_SQL}), "
        "w AS (SELECT * FROM wr QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY seq DESC, pos DESC) = 1), "
        "j AS (SELECT a.*, w.temperature_2m, w.relative_humidity_2m, w.surface_pressure, w.wind_speed_10m FROM a "
        "LEFT JOIN w USING (series_id, ts) WHERE a.us_aqi IS NOT NULL OR a.pm2_5 IS NOT NULL), "
        "v AS (SELECT series_id, seq, pos, ts, " + ", ".join(f"{e} AS {n}" for e, n in cols) + " FROM j), "
        "l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY seq DESC, pos DESC) = 1) "
        "SELECT series_id, ts, aqi, " + ", ".join(MEASURES) + ", CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, "
        "CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, "
        "CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend, "
        "CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 1 WHEN hour(ts) BETWEEN 12 AND 17 THEN 2 WHEN hour(ts) BETWEEN 18 AND 21 THEN 3 ELSE 4 END AS time_of_day, "
        "'open-meteo' AS source FROM l"
    )


HISTORICAL_BACKFILL_SQL = _backfill_sql()
