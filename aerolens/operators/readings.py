"""Per-reading conversions over ingested readings (replayed rows, same ``seq``, count once).

Deduplication by ``seq`` is an aggregate with map-side partial merging, so a batch replayed many
times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.index import PM25_BREAKPOINTS, aqi_from_pm25, pm25_from_aqi
from aerolens.functions.numeric import nan_to_null
from aerolens.schema import MEASURES, READING_COLUMNS

NUMERIC_READING_COLUMNS = ["aqi"] + MEASURES + ["latitude", "longitude"]
_DOUBLES = MEASURES + ["latitude", "longitude"]


def distinct_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``seq`` with the given columns.

    Replays are exact copies, so a plain ``distinct`` on the needed columns removes them; every
    column is a grouping key, which keeps it a hash aggregate (``dropDuplicates`` on ``seq`` would keep
    the other columns in sort-based buffers).
    """
    return (readings if columns is None else readings.select(*columns)).distinct()


def index_from_pm25(readings: DataFrame) -> DataFrame:
    """The index computed from PM2.5 for every reading with a PM2.5 value."""
    d = distinct_readings(readings, ["seq", "series_id", "pm25"]).where(F.col("pm25").isNotNull() & ~F.isnan("pm25"))
    return d.select("seq", "series_id", "pm25", aqi_from_pm25(F.col("pm25")).alias("aqi_calc"))


def _bands_sql(value: str, inverse: bool) -> str:
    parts = []
    for clo, chi, ilo, ihi in PM25_BREAKPOINTS:
        if inverse:
            parts.append(f"WHEN {value} >= {ilo} AND {value} <= {ihi} THEN {chi - clo!r} / {float(ihi - ilo)!r} * ({value} - {ilo}) + {clo!r}")
        else:
            parts.append(
                f"WHEN {value} >= {clo!r} AND {value} <= {chi!r} THEN round_even({float(ihi - ilo)!r} / {chi - clo!r} * ({value} - {clo!r}) + {float(ilo)!r}, 0)"
            )
    tail = "ELSE 500.0 END" if inverse else f"WHEN {value} > 500.4 THEN 500 ELSE 0 END"
    return "CASE " + " ".join(parts) + " " + tail


def aqi_from_pm25_sql(value: str) -> str:
    """DuckDB expression: the index of a PM2.5 value (NULL stays NULL)."""
    c = f"greatest({value}, 0.0)"
    return f"CASE WHEN {value} IS NULL THEN NULL ELSE CAST({_bands_sql(c, False)} AS INTEGER) END"


def pm25_from_aqi_sql(value: str) -> str:
    """DuckDB expression: PM2.5 estimated from an index (NULL stays NULL)."""
    return f"CASE WHEN {value} IS NULL THEN NULL ELSE {_bands_sql(value, True)} END"


AQI_FROM_PM25_SQL = (
    "WITH d AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1) "
    "SELECT seq, series_id, pm25, " + aqi_from_pm25_sql("pm25") + " AS aqi_calc FROM d WHERE pm25 IS NOT NULL AND NOT isnan(pm25)"
)


def pm25_estimates(readings: DataFrame) -> DataFrame:
    """PM2.5 estimated from the reported index for every reading with an index."""
    d = distinct_readings(readings, ["seq", "series_id", "aqi"]).where(F.col("aqi").isNotNull())
    return d.select("seq", "series_id", "aqi", pm25_from_aqi(F.col("aqi")).alias("pm25_est"))


PM25_FROM_AQI_SQL = (
    "WITH d AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1) "
    "SELECT seq, series_id, aqi, " + pm25_from_aqi_sql("aqi") + " AS pm25_est FROM d WHERE aqi IS NOT NULL"
)


def drop_sparse_rows(readings: DataFrame, keep_share: float = 0.3) -> DataFrame:
    """Keep readings with at least ``keep_share`` of their columns present and set numeric gaps to 0.

    NaN counts as missing. With 18 columns the threshold is 6 present values.
    """
    import math

    cols = READING_COLUMNS
    threshold = math.ceil(keep_share * len(cols))
    d = distinct_readings(readings, cols).select(
        *[nan_to_null(F.col(c)).alias(c) if c in _DOUBLES else F.col(c) for c in cols]
    )
    present = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    kept = d.where(present >= threshold)
    return kept.select(
        *[F.coalesce(F.col(c), F.lit(0).cast(d.schema[c].dataType)).alias(c) if c in NUMERIC_READING_COLUMNS else F.col(c) for c in cols]
    )


DROP_SPARSE_ROWS_SQL = (
    "WITH d AS (SELECT seq, series_id, ts, aqi, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)
    + ", station_name, source FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1), "
    "k AS (SELECT * FROM d WHERE ("
    + " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in READING_COLUMNS)
    + ") >= 6) SELECT seq, series_id, timezone('UTC', ts) AS ts, coalesce(aqi, 0) AS aqi, "
    + ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in _DOUBLES)
    + ", station_name, source FROM k"
)


def one_hot_source(readings: DataFrame, column: str = "source") -> DataFrame:
    """Indicator rows ``<column>_<level>`` per reading, dropping the first level in sorted order.

    The sorted distinct levels are computed by one aggregate and attached as a scalar subquery, so
    each reading expands locally into one row per retained level, without a join.
    """
    d = distinct_readings(readings, ["seq", column])
    levels = d.where(F.col(column).isNotNull()).agg(F.array_sort(F.collect_set(column)).alias("levels"))
    first = d.agg(F.min(column).alias("first"))
    every = d.select("seq", F.col(column).alias("_value"), F.explode(levels.scalar()).alias("_level"))
    exploded = every.where(F.col("_level") != first.scalar())
    return exploded.select(
        "seq",
        F.concat(F.lit(f"{column}_"), F.col("_level")).alias("column"),
        F.when(F.col("_value") == F.col("_level"), F.lit(1)).otherwise(F.lit(0)).alias("indicator"),
    )


ONE_HOT_ENCODE_SQL = (
    "WITH d AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1), "
    "l AS (SELECT source AS level FROM d WHERE source IS NOT NULL GROUP BY source ORDER BY source OFFSET 1) "
    "SELECT d.seq, 'source_' || l.level AS \"column\", CASE WHEN d.source = l.level THEN 1 ELSE 0 END AS indicator "
    "FROM d CROSS JOIN l"
)
