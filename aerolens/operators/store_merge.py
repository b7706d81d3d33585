"""Hourly store merge: validate ingested readings and keep the last write per station and clock hour.

The merge is a hash aggregate on ``(series_id, clock hour)`` with ``max_by(column, seq)``: partial
aggregation runs before the shuffle, so a station that sends dozens of polls per hour (or replays a
batch) only ships one candidate per hour and map task. Every downstream report works on this table,
whose size per station is bounded by the hours it covers, not by how often the station polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.calendar import calendar_columns
from aerolens.functions.numeric import nan_to_null
from aerolens.schema import MEASURES, REQUIRED, STORE_COLUMNS

def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings with NaN measures turned into NULL; other columns as read."""
    cols = []
    for name in readings.columns:
        if name in MEASURES:
            cols.append(nan_to_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return readings.select(*cols)


def missing_fields(required: list[str] = REQUIRED) -> Column:
    """Names of the required fields that are NULL, ``ts`` first."""
    checks = [F.when(F.col("ts").isNull(), F.lit("ts"))]
    checks += [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    return F.array_compact(F.array(*checks))


def tag_missing(readings: DataFrame) -> DataFrame:
    """Cleaned readings with ``missing``, the names of the required fields they lack."""
    return clean_readings(readings).withColumn("missing", missing_fields())


def split_valid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into rows fit for the store and rejects with the names of missing fields."""
    return split_tagged(tag_missing(readings))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same for readings that ``tag_missing`` has tagged."""
    valid = tagged.where(F.size("missing") == 0).drop("missing")
    rejected = (
        tagged.where(F.size("missing") > 0)
        .select("series_id", "seq", "ts", "missing")
        .distinct()
    )
    return valid, rejected


def last_write_per_hour(valid: DataFrame) -> DataFrame:
    """One row per station and clock hour: the row with the largest ``seq`` (its own ts and values).

    Each column is taken with its own ``max_by(col, seq)``: ``seq`` identifies the row (copies are
    identical), so all columns come from the same row, and fixed-width buffers keep the aggregate a
    hash aggregate with map-side partial merging (a single struct buffer would force a sort).
    """
    payload = [c for c in valid.columns if c != "series_id"]
    aggs = [F.max("seq").alias("seq") if c == "seq" else F.max_by(F.col(c), F.col("seq")).alias(c) for c in payload]
    return valid.groupBy("series_id", F.date_trunc("hour", "ts").alias("_hour")).agg(*aggs).drop("_hour")


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the UTC calendar fields of ``ts``."""
    base = [c for c in df.columns if c not in ("date", "hour", "day", "month", "year", "day_of_week", "is_weekend", "time_of_day")]
    return df.select(*base, *calendar_columns(F.col("ts")))


def hourly_store_merge(readings: DataFrame) -> DataFrame:
    """Validated readings, last write per station and clock hour, with calendar fields."""
    valid, _ = split_valid(readings)
    base = ["series_id", "seq", "ts", "aqi"] + MEASURES + ["latitude", "longitude"]
    merged = last_write_per_hour(valid.select(*base))
    return with_calendar(merged).select(*STORE_COLUMNS)


# DuckDB check SQL: the hourly store built from the ``readings`` view (a CTE named ``store``).
STORE_CTE = (
    "store_raw AS (SELECT seq, series_id, timezone('UTC', ts) AS ts, aqi, "
    + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)
    + ", latitude, longitude FROM readings), "
    "store_valid AS (SELECT * FROM store_raw WHERE ts IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)
    + "), "
    "store AS (SELECT series_id, seq, ts, aqi, "
    + ", ".join(MEASURES)
    + ", latitude, longitude, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, "
    "CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, "
    "CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, "
    "CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend, "
    "CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 1 WHEN hour(ts) BETWEEN 12 AND 17 THEN 2 "
    "WHEN hour(ts) BETWEEN 18 AND 21 THEN 3 ELSE 4 END AS time_of_day "
    "FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date_trunc('hour', ts) ORDER BY seq DESC) AS rn "
    "FROM store_valid) WHERE rn = 1)"
)

HOURLY_STORE_SQL = "WITH " + STORE_CTE + " SELECT " + ", ".join(STORE_COLUMNS) + " FROM store"


# DuckDB check SQL: readings rejected by the merge, one row per seq, with the missing fields in order.
STORE_REJECTS_SQL = (
    "WITH r AS (SELECT DISTINCT seq, series_id, timezone('UTC', ts) AS ts, aqi, "
    + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)
    + " FROM readings), m AS (SELECT series_id, seq, ts, list_filter([CASE WHEN ts IS NULL THEN 'ts' END, "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in REQUIRED)
    + "], lambda x: x IS NOT NULL) AS missing FROM r) SELECT series_id, seq, ts, missing FROM m WHERE len(missing) > 0"
)
