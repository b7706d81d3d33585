"""Time-series features per station over the hourly store.

Offsets count stored rows, not hours: a missing hour shifts the meaning of every lag, as the models
were trained that way. All windows are ``partitionBy(series_id).orderBy(ts)`` with bounded row
frames; rows per station are bounded by the hours its history covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.index import advice_level, advice_text, aqi_category
from aerolens.operators.store_merge import STORE_CTE, clean_readings, last_write_per_hour
from aerolens.schema import CALENDAR_FEATURES, LAG_STEPS, MEASURES, POLLUTANTS, ROLLING_STEPS, STORE_COLUMNS, WEATHER

LAGGED = ["aqi", "pm25", "pm10", "temperature", "humidity"]


def _series_window():
    return Window.partitionBy("series_id").orderBy("ts")


def lag_features(store: DataFrame, columns: list[str] = LAGGED, steps: list[int] = LAG_STEPS) -> DataFrame:
    """``<col>_lag_<k>h``: the value ``k`` stored rows earlier in the same station."""
    w = _series_window()
    return store.select(
        "series_id", "ts", *[F.lag(c, k).over(w).alias(f"{c}_lag_{k}h") for c in columns for k in steps]
    )


LAG_FEATURES_SQL = (
    "WITH " + STORE_CTE + " SELECT series_id, ts, "
    + ", ".join(f"lag({c}, {k}) OVER w AS {c}_lag_{k}h" for c in LAGGED for k in LAG_STEPS)
    + " FROM store WINDOW w AS (PARTITION BY series_id ORDER BY ts)"
)


def rolling_features(store: DataFrame, steps: list[int] = ROLLING_STEPS) -> DataFrame:
    """Mean and sample std of the index and mean PM2.5 over this row and up to ``k - 1`` earlier rows."""
    cols = []
    for k in steps:
        w = _series_window().rowsBetween(-(k - 1), 0)
        cols += [
            F.avg("aqi").over(w).alias(f"aqi_rolling_mean_{k}h"),
            F.stddev_samp("aqi").over(w).alias(f"aqi_rolling_std_{k}h"),
            F.avg("pm25").over(w).alias(f"pm25_rolling_mean_{k}h"),
        ]
    return store.select("series_id", "ts", *cols)


ROLLING_FEATURES_SQL = (
    "WITH " + STORE_CTE + " SELECT series_id, ts, "
    + ", ".join(
        f"avg(aqi) OVER w{k} AS aqi_rolling_mean_{k}h, stddev_samp(aqi) OVER w{k} AS aqi_rolling_std_{k}h, "
        f"avg(pm25) OVER w{k} AS pm25_rolling_mean_{k}h"
        for k in ROLLING_STEPS
    )
    + " FROM store WINDOW "
    + ", ".join(
        f"w{k} AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)" for k in ROLLING_STEPS
    )
)


def change_features(store: DataFrame) -> DataFrame:
    """Index minus the index one and six stored rows earlier."""
    w = _series_window()
    return store.select(
        "series_id",
        "ts",
        (F.col("aqi") - F.lag("aqi", 1).over(w)).alias("aqi_change_1h"),
        (F.col("aqi") - F.lag("aqi", 6).over(w)).alias("aqi_change_6h"),
    )


CHANGE_FEATURES_SQL = (
    "WITH " + STORE_CTE + " SELECT series_id, ts, aqi - lag(aqi, 1) OVER w AS aqi_change_1h, "
    "aqi - lag(aqi, 6) OVER w AS aqi_change_6h FROM store WINDOW w AS (PARTITION BY series_id ORDER BY ts)"
)

MATRIX_COLUMNS = (
    ["series_id", "ts", "aqi"]
    + CALENDAR_FEATURES
    + WEATHER
    + [f"aqi_lag_{k}h" for k in LAG_STEPS]
    + [f"aqi_rolling_mean_{k}h" for k in ROLLING_STEPS]
    + ["aqi_rolling_std_24h", "aqi_change_1h", "aqi_change_6h"]
)


def training_matrix(store: DataFrame, warmup: int = 24, keep: list[str] | None = None) -> DataFrame:
    """Past-only model inputs per stored row and the label ``aqi``; the first ``warmup`` rows are dropped.

    Columns of the store named in ``keep`` follow the inputs.

    A row's features only read earlier rows (frames end one row before the current one), so changing a
    row never changes its own or earlier rows' features.
    """
    w = _series_window()
    cols = [F.lag("aqi", k).over(w).alias(f"aqi_lag_{k}h") for k in LAG_STEPS]
    cols += [F.avg("aqi").over(w.rowsBetween(-k, -1)).alias(f"aqi_rolling_mean_{k}h") for k in ROLLING_STEPS]
    cols.append(F.stddev_samp("aqi").over(w.rowsBetween(-24, -1)).alias("aqi_rolling_std_24h"))
    cols.append((F.lag("aqi", 1).over(w) - F.lag("aqi", 2).over(w)).alias("aqi_change_1h"))
    cols.append((F.lag("aqi", 1).over(w) - F.lag("aqi", 7).over(w)).alias("aqi_change_6h"))
    cols.append(F.row_number().over(w).alias("_rn"))
    base = ["series_id", "ts", "aqi"] + CALENDAR_FEATURES + WEATHER
    keep = keep or []
    return store.select(*base, *keep, *cols).where(F.col("_rn") > warmup).select(*MATRIX_COLUMNS, *keep)


TRAINING_MATRIX_SQL = (
    "WITH " + STORE_CTE + ", m AS (SELECT series_id, ts, aqi, "
    + ", ".join(CALENDAR_FEATURES + WEATHER)
    + ", "
    + ", ".join(f"lag(aqi, {k}) OVER w AS aqi_lag_{k}h" for k in LAG_STEPS)
    + ", "
    + ", ".join(
        f"avg(aqi) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) AS aqi_rolling_mean_{k}h"
        for k in ROLLING_STEPS
    )
    + ", stddev_samp(aqi) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS aqi_rolling_std_24h, "
    "lag(aqi, 1) OVER w - lag(aqi, 2) OVER w AS aqi_change_1h, lag(aqi, 1) OVER w - lag(aqi, 7) OVER w AS aqi_change_6h, "
    "row_number() OVER w AS rn FROM store WINDOW w AS (PARTITION BY series_id ORDER BY ts)) "
    "SELECT " + ", ".join(MATRIX_COLUMNS) + " FROM m WHERE rn > 24"
)


def last_per_hour_unvalidated(readings: DataFrame) -> DataFrame:
    """Readings with a timestamp, NaN as NULL, last write (largest seq) per station and clock hour."""
    clean = clean_readings(readings).where(F.col("ts").isNotNull())
    return last_write_per_hour(clean.select("series_id", "seq", "ts", "aqi", *MEASURES))


def fill_gaps(hourly: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Fill each measure from the nearest earlier value of the station, else the nearest later one."""
    back = _series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The next value is a running frame over descending time: an unbounded-following frame would be
    # re-evaluated for every row.
    ahead = Window.partitionBy("series_id").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = [
        F.coalesce(F.last(c, ignorenulls=True).over(back), F.last(c, ignorenulls=True).over(ahead)).alias(c)
        for c in columns
    ]
    return hourly.select("series_id", "seq", "ts", "aqi", *filled)


FILL_GAPS_SQL = (
    "WITH r AS (SELECT seq, series_id, timezone('UTC', ts) AS ts, aqi, "
    + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)
    + " FROM readings WHERE ts IS NOT NULL), h AS (SELECT * FROM r QUALIFY row_number() OVER "
    "(PARTITION BY series_id, date_trunc('hour', ts) ORDER BY seq DESC) = 1) SELECT series_id, seq, ts, aqi, "
    + ", ".join(
        f"coalesce(last_value({m} IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({m} IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {m}"
        for m in MEASURES
    )
    + " FROM h"
)


def forecast_state(store: DataFrame, as_of: dt.datetime, history_days: int = 2, needed: int = 24) -> DataFrame:
    """Starting state of a recursive forecast per station.

    ``v`` is the index of the stored rows in ``[as_of - history_days, as_of]``, newest first, or the
    current index repeated when there are fewer than ``needed`` rows. Lags are v[0], v[2], v[5], v[11],
    v[23]; means of the first 6, 12 and 24 values; population std of the first 24.
    """
    lo = F.lit(as_of - dt.timedelta(days=history_days)).cast("timestamp")
    hi = F.lit(as_of).cast("timestamp")
    current = store.groupBy("series_id").agg(F.struct(F.max("ts").alias("ts"), F.max_by("aqi", "ts").alias("aqi")).alias("c"))
    w = Window.partitionBy("series_id").orderBy(F.col("ts").desc())
    recent = (
        store.where(F.col("ts").between(lo, hi))
        .select("series_id", "aqi", F.row_number().over(w).alias("rn"))
    )
    counted = store.where(F.col("ts").between(lo, hi)).groupBy("series_id").agg(F.count(F.lit(1)).alias("rows_2d"))
    top = recent.where(F.col("rn") <= needed)

    def at(i: int) -> Column:
        return F.max(F.when(F.col("rn") == i, F.col("aqi")))

    stats = top.groupBy("series_id").agg(
        at(1).alias("v1"), at(3).alias("v3"), at(6).alias("v6"), at(12).alias("v12"), at(24).alias("v24"),
        F.avg(F.when(F.col("rn") <= 6, F.col("aqi"))).alias("m6"),
        F.avg(F.when(F.col("rn") <= 12, F.col("aqi"))).alias("m12"),
        F.avg("aqi").alias("m24"),
        F.stddev_pop("aqi").alias("s24"),
    )
    joined = current.join(counted, "series_id", "left").join(stats, "series_id", "left")
    n = F.coalesce(F.col("rows_2d"), F.lit(0).cast("long"))
    enough = n >= needed
    cur = F.col("c.aqi")

    def pick(value: str, fallback: Column) -> Column:
        return F.when(enough, F.col(value)).otherwise(fallback)

    return joined.select(
        "series_id",
        F.col("c.ts").alias("current_ts"),
        cur.alias("current_aqi"),
        n.alias("rows_2d"),
        pick("v1", cur).alias("lag_1h"),
        pick("v3", cur).alias("lag_3h"),
        pick("v6", cur).alias("lag_6h"),
        pick("v12", cur).alias("lag_12h"),
        pick("v24", cur).alias("lag_24h"),
        pick("m6", cur.cast("double")).alias("mean_6h"),
        pick("m12", cur.cast("double")).alias("mean_12h"),
        pick("m24", cur.cast("double")).alias("mean_24h"),
        pick("s24", F.lit(0.0)).alias("std_24h"),
    )


def forecast_state_sql(as_of: dt.datetime) -> str:
    a = f"TIMESTAMP '{as_of:%Y-%m-%d %H:%M:%S}'"
    return (
        "WITH " + STORE_CTE + ", cur AS (SELECT series_id, arg_max(ts, ts) AS current_ts, arg_max(aqi, ts) AS current_aqi "
        "FROM store GROUP BY series_id), rec AS (SELECT series_id, aqi, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn "
        f"FROM store WHERE ts BETWEEN {a} - INTERVAL 2 DAY AND {a}), cnt AS (SELECT series_id, count(*) AS n FROM rec GROUP BY series_id), "
        "st AS (SELECT series_id, max(aqi) FILTER (WHERE rn = 1) AS v1, max(aqi) FILTER (WHERE rn = 3) AS v3, "
        "max(aqi) FILTER (WHERE rn = 6) AS v6, max(aqi) FILTER (WHERE rn = 12) AS v12, max(aqi) FILTER (WHERE rn = 24) AS v24, "
        "avg(aqi) FILTER (WHERE rn <= 6) AS m6, avg(aqi) FILTER (WHERE rn <= 12) AS m12, avg(aqi) FILTER (WHERE rn <= 24) AS m24, "
        "stddev_pop(aqi) FILTER (WHERE rn <= 24) AS s24 FROM rec GROUP BY series_id) "
        "SELECT cur.series_id, current_ts, current_aqi, coalesce(cnt.n, 0) AS rows_2d, "
        + ", ".join(
            f"CASE WHEN coalesce(cnt.n, 0) >= 24 THEN {v} ELSE {fb} END AS {name}"
            for v, fb, name in [
                ("v1", "current_aqi", "lag_1h"), ("v3", "current_aqi", "lag_3h"), ("v6", "current_aqi", "lag_6h"),
                ("v12", "current_aqi", "lag_12h"), ("v24", "current_aqi", "lag_24h"),
                ("m6", "CAST(current_aqi AS DOUBLE)", "mean_6h"), ("m12", "CAST(current_aqi AS DOUBLE)", "mean_12h"),
                ("m24", "CAST(current_aqi AS DOUBLE)", "mean_24h"), ("s24", "0.0", "std_24h"),
            ]
        )
        + " FROM cur LEFT JOIN cnt USING (series_id) LEFT JOIN st USING (series_id)"
    )


def latest_rows(store: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest stored rows per station, rank 1 the newest (a per-group top-k)."""
    w = Window.partitionBy("series_id").orderBy(F.col("ts").desc())
    ranked = store.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("series_id", "rank", *[c for c in STORE_COLUMNS if c != "series_id"])


LATEST_READINGS_SQL = (
    "WITH " + STORE_CTE + ", r AS (SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS INTEGER) AS rank FROM store) "
    "SELECT series_id, rank, " + ", ".join(c for c in STORE_COLUMNS if c != "series_id") + " FROM r WHERE rank <= 3"
)


def current_status(store: DataFrame) -> DataFrame:
    """The newest stored row per station with its health category, pollutants and advice."""
    newest = latest_rows(store, 1)
    level = advice_level(F.col("aqi"))
    return newest.select(
        "series_id", "ts", "aqi", aqi_category(F.col("aqi")).alias("category"), *POLLUTANTS,
        level.alias("advice_level"), advice_text(level).alias("advice"),
    )


def trailing_scan(store: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Stored rows of the last ``days`` up to ``as_of`` (both ends inclusive), oldest first."""
    return range_scan(store, as_of - dt.timedelta(days=days), as_of)


def range_scan(store: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Stored rows with ``start <= ts <= end`` (both inclusive), oldest first.

    The date bounds are added as well so a store on disk, partitioned by date, prunes partitions.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    cond = F.col("date").between(F.lit(start.date()), F.lit(end.date())) & F.col("ts").between(lo, hi)
    return store.where(cond).select(*STORE_COLUMNS).orderBy("ts", "series_id")


def range_scan_sql(start: dt.datetime, end: dt.datetime) -> str:
    return (
        "WITH " + STORE_CTE + " SELECT " + ", ".join(STORE_COLUMNS) + " FROM store "
        f"WHERE ts BETWEEN TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}' AND TIMESTAMP '{end:%Y-%m-%d %H:%M:%S}' ORDER BY ts, series_id"
    )


def _advice_sql(x: str) -> str:
    from aerolens.functions.index import ADVICE

    level = f"CASE WHEN {x} > 300 THEN 'hazardous' WHEN {x} > 200 THEN 'very_unhealthy' WHEN {x} > 150 THEN 'unhealthy' END"
    text = "CASE " + " ".join(f"WHEN {x} > {b} THEN '{ADVICE[n]}'" for b, n in [(300, "hazardous"), (200, "very_unhealthy"), (150, "unhealthy")]) + " END"
    return f"{level} AS advice_level, {text} AS advice"


def _current_status_sql() -> str:
    from aerolens.operators.reports import category_sql

    return (
        "WITH " + STORE_CTE + ", n AS (SELECT * FROM store QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) = 1) "
        "SELECT series_id, ts, aqi, " + category_sql("aqi") + " AS category, " + ", ".join(POLLUTANTS) + ", "
        + _advice_sql("aqi") + " FROM n"
    )


CURRENT_STATUS_SQL = _current_status_sql()


def trailing_scan_sql(as_of: dt.datetime, days: int) -> str:
    return range_scan_sql(as_of - dt.timedelta(days=days), as_of)
