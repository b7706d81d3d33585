"""Exploratory reports over the hourly store, per station.

Every report groups by ``series_id`` (plus a date, hour or measure). Wide aggregates are computed
first and reshaped afterwards with ``inline``, so the data is never multiplied by the number of
measures before it is reduced. Windows are partitioned by station over the hourly store, whose rows
per station are bounded by the hours covered (24 a day), not by the polling rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.calendar import MONTH_NAMES, WEEKDAY_NAMES, month_name, weekday_name
from aerolens.functions.index import CATEGORIES, CATEGORY_NAMES, aqi_category, category_band, category_colour, category_tag
from aerolens.operators.store_merge import STORE_CTE
from aerolens.schema import MEASURES, POLLUTANTS

DESCRIBED = ["aqi"] + MEASURES
CORRELATED = ["aqi"] + POLLUTANTS


def _ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def _window_bounds(as_of: dt.datetime, days: int) -> Column:
    return F.col("ts").between(_ts_lit(as_of - dt.timedelta(days=days)), _ts_lit(as_of))


def _sql_ts(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def _hours(weight: str | None, where: Column | None = None) -> Column:
    """Number of stored hours (that fulfil a condition): rows, or the sum of a column that counts them."""
    one = F.lit(1).cast("long") if weight is None else F.col(weight)
    return F.sum(one if where is None else F.when(where, one).otherwise(F.lit(0).cast("long")))


# ----------------------------------------------------------------------------------------------
# Store size and readiness


def store_stats(store: DataFrame) -> DataFrame:
    """Rows, oldest and newest reading and whole elapsed days (24-hour periods) per station."""
    return store.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("oldest"),
        F.max("ts").alias("newest"),
        F.floor((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(86_400_000_000))
        .cast("int")
        .alias("elapsed_days"),
    )


STORE_STATS_SQL = (
    "WITH " + STORE_CTE + " SELECT series_id, count(*) AS rows, min(ts) AS oldest, max(ts) AS newest, "
    "CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000) AS INTEGER) AS elapsed_days "
    "FROM store GROUP BY series_id"
)


def data_sufficiency(store: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Whether each station has enough stored rows to train (100 rows and some in 90 days),
    explain (100 rows in 30 days) and forecast (24 rows in 2 days)."""
    agg = store.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("stored"),
        F.count_if(_window_bounds(as_of, 90)).alias("rows_90d"),
        F.count_if(_window_bounds(as_of, 30)).alias("rows_30d"),
        F.count_if(_window_bounds(as_of, 2)).alias("rows_2d"),
    )
    return agg.select(
        "*",
        ((F.col("stored") >= 100) & (F.col("rows_90d") >= 1)).alias("train_ready"),
        (F.col("rows_30d") >= 100).alias("explain_ready"),
        (F.col("rows_2d") >= 24).alias("forecast_ready"),
    )


def data_sufficiency_sql(as_of: dt.datetime) -> str:
    a = _sql_ts(as_of)
    return (
        "WITH " + STORE_CTE + ", c AS (SELECT series_id, count(*) AS stored, "
        f"count(*) FILTER (WHERE ts BETWEEN {a} - INTERVAL 90 DAY AND {a}) AS rows_90d, "
        f"count(*) FILTER (WHERE ts BETWEEN {a} - INTERVAL 30 DAY AND {a}) AS rows_30d, "
        f"count(*) FILTER (WHERE ts BETWEEN {a} - INTERVAL 2 DAY AND {a}) AS rows_2d FROM store GROUP BY series_id) "
        "SELECT *, stored >= 100 AND rows_90d >= 1 AS train_ready, rows_30d >= 100 AS explain_ready, "
        "rows_2d >= 24 AS forecast_ready FROM c"
    )


# ----------------------------------------------------------------------------------------------
# Distributions


def describe_measures(store: DataFrame, measures: list[str] = DESCRIBED) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles (linear interpolation) and max per station and measure."""
    aggs = []
    for m in measures:
        x = F.col(m).cast("double")
        aggs += [
            F.count(x).alias(f"{m}__count"),
            F.avg(x).alias(f"{m}__mean"),
            F.stddev_samp(x).alias(f"{m}__std"),
            F.min(x).alias(f"{m}__min"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{m}__q"),
            F.max(x).alias(f"{m}__max"),
        ]
    wide = store.groupBy("series_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__count").alias("count"),
                F.col(f"{m}__mean").alias("mean"),
                F.col(f"{m}__std").alias("std"),
                F.col(f"{m}__min").alias("min"),
                F.get(F.col(f"{m}__q"), 0).alias("p25"),
                F.get(F.col(f"{m}__q"), 1).alias("p50"),
                F.get(F.col(f"{m}__q"), 2).alias("p75"),
                F.col(f"{m}__max").alias("max"),
            )
            for m in measures
        ]
    )
    return wide.select("series_id", F.inline(rows))


DESCRIBE_MEASURES_SQL = (
    "WITH " + STORE_CTE + ", u AS (UNPIVOT (SELECT series_id, CAST(aqi AS DOUBLE) AS aqi, "
    + ", ".join(MEASURES)
    + " FROM store) ON "
    + ", ".join(DESCRIBED)
    + " INTO NAME measure VALUE value) "
    "SELECT series_id, measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, "
    "min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, "
    "quantile_cont(value, 0.75) AS p75, max(value) AS max FROM u GROUP BY series_id, measure"
)

MISSING_COLUMNS = ["ts", "aqi"] + MEASURES + ["latitude", "longitude", "station_name", "source"]
_DOUBLE_COLUMNS = set(MEASURES + ["latitude", "longitude"])


def _is_missing(name: str) -> Column:
    c = F.col(name)
    if name in _DOUBLE_COLUMNS:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(readings: DataFrame, columns: list[str] = MISSING_COLUMNS) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per station and column; replayed rows count once."""
    # Replays are exact copies: distinct rows of (series_id, seq, missing flags) count each seq once.
    flags = readings.select("series_id", "seq", *[_is_missing(c).alias(f"{c}__m") for c in columns]).distinct()
    wide = flags.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f"{c}__m")).alias(f"{c}__m") for c in columns]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__m").alias("missing")) for c in columns])
    long = wide.select("series_id", "rows", F.inline(pairs)).where(F.col("missing") > 0)
    return long.select(
        "series_id", "column", "missing", "rows", (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("pct")
    )


MISSING_COUNTS_SQL = (
    "WITH d AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1), w AS (SELECT series_id, "
    "count(*) AS rows, "
    + ", ".join(
        (
            f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}"
            if c in _DOUBLE_COLUMNS
            else f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
        )
        for c in MISSING_COLUMNS
    )
    + " FROM d GROUP BY series_id), u AS (UNPIVOT w ON "
    + ", ".join(MISSING_COLUMNS)
    + " INTO NAME \"column\" VALUE missing) "
    "SELECT series_id, \"column\", missing, rows, 100.0 * missing / rows AS pct FROM u WHERE missing > 0"
)


def category_distribution(store: DataFrame, weight: str | None = None) -> DataFrame:
    """Hours and share of hours per station in each of the six health categories, empty ones included.

    A row stands for one hour, or for as many as its column ``weight`` says.
    """
    band = category_band(F.col("aqi"))
    wide = store.groupBy("series_id").agg(
        _hours(weight).alias("rows"), *[_hours(weight, band == i).alias(f"b{i}") for i in range(1, 7)]
    )
    bands = F.array(
        *[
            F.struct(F.lit(i).alias("band"), F.lit(name).alias("category"), F.col(f"b{i}").alias("hours"))
            for i, name in enumerate(CATEGORY_NAMES, start=1)
        ]
    )
    return wide.select("series_id", "rows", F.inline(bands)).select(
        "series_id", "band", "category", "hours", (F.lit(100.0) * F.col("hours") / F.col("rows")).alias("pct")
    )


_CATEGORY_SQL = (
    "CASE WHEN {x} <= 50 THEN 'Good' WHEN {x} <= 100 THEN 'Moderate' WHEN {x} <= 150 THEN "
    "'Unhealthy for Sensitive Groups' WHEN {x} <= 200 THEN 'Unhealthy' WHEN {x} <= 300 THEN 'Very Unhealthy' "
    "ELSE 'Hazardous' END"
)


def category_sql(x: str) -> str:
    """DuckDB CASE expression giving the health category of ``x``."""
    return _CATEGORY_SQL.format(x=x)


CATEGORY_DISTRIBUTION_SQL = (
    "WITH " + STORE_CTE + ", cats(band, category) AS (VALUES "
    + ", ".join(f"({i}, '{n}')" for i, n in enumerate(CATEGORY_NAMES, start=1))
    + "), s AS (SELECT series_id, count(*) AS n FROM store GROUP BY series_id), "
    "c AS (SELECT series_id, " + category_sql("aqi") + " AS category, count(*) AS hours FROM store GROUP BY ALL) "
    "SELECT s.series_id, CAST(cats.band AS INTEGER) AS band, cats.category, CAST(coalesce(c.hours, 0) AS BIGINT) AS hours, "
    "100.0 * coalesce(c.hours, 0) / s.n AS pct FROM s CROSS JOIN cats LEFT JOIN c "
    "ON c.series_id = s.series_id AND c.category = cats.category"
)


def histogram(store: DataFrame, bins: int = 30, weight: str | None = None) -> DataFrame:
    """Index counts per station in ``bins`` equal-width bins from its min to its max (last bin closed).

    A row stands for one hour, or for as many as its column ``weight`` says.
    """
    w = Window.partitionBy("series_id")
    lo0, hi0 = F.min("aqi").over(w), F.max("aqi").over(w)
    ranged = store.select(
        "series_id",
        "aqi",
        *([weight] if weight else []),
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0.cast("double")).alias("lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0.cast("double")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # Whole numbers (and halves) times the bins divide exactly on an edge; dividing by the rounded width doesn't.
    place = F.floor(F.lit(bins) * (F.col("aqi") - F.col("lo")) / (F.col("hi") - F.col("lo"))).cast("int")
    binned = ranged.withColumn("bin", F.least(place + 1, F.lit(bins)))
    counts = binned.groupBy("series_id", "lo", "width", "bin").agg(_hours(weight).alias("hours"))
    per_series = counts.groupBy("series_id", "lo", "width").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "hours"))).alias("h")
    )
    out = per_series.select("series_id", "lo", "width", "h", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return out.select(
        "series_id",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.try_element_at("h", F.col("bin")), F.lit(0).cast("long")).alias("hours"),
    )


HISTOGRAM_SQL = (
    "WITH " + STORE_CTE + ", s AS (SELECT series_id, CASE WHEN min(aqi) = max(aqi) THEN min(aqi) - 0.5 ELSE CAST(min(aqi) AS DOUBLE) END AS lo, "
    "CASE WHEN min(aqi) = max(aqi) THEN max(aqi) + 0.5 ELSE CAST(max(aqi) AS DOUBLE) END AS hi FROM store GROUP BY series_id), "
    "s2 AS (SELECT series_id, lo, hi, (hi - lo) / 30 AS width FROM s), "
    "b AS (SELECT st.series_id, least(CAST(floor(30 * (st.aqi - s2.lo) / (s2.hi - s2.lo)) AS INTEGER) + 1, 30) AS bin "
    "FROM store st JOIN s2 USING (series_id)), c AS (SELECT series_id, bin, count(*) AS hours FROM b GROUP BY ALL), "
    "g AS (SELECT series_id, lo, width, CAST(i AS INTEGER) AS bin FROM s2, range(1, 31) t(i)) "
    "SELECT g.series_id, g.bin, g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper, "
    "CAST(coalesce(c.hours, 0) AS BIGINT) AS hours FROM g LEFT JOIN c USING (series_id, bin)"
)


def box_stats(store: DataFrame, weight: str | None = None) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the number of outliers per station.

    A row stands for one hour, or for as many as its column ``weight`` says.
    """
    w = Window.partitionBy("series_id")
    often = F.col(weight) if weight else F.lit(1)
    q = F.percentile(F.col("aqi").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), often).over(w)
    counted = [weight] if weight else []
    with_q = store.select("series_id", "aqi", *counted, q.alias("q"))
    q1, med, q3 = F.get("q", 0), F.get("q", 1), F.get("q", 2)
    fenced = with_q.select(
        "series_id", "aqi", *counted, q1.alias("q1"), med.alias("median"), q3.alias("q3"), (q3 - q1).alias("iqr")
    )
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    return fenced.groupBy("series_id").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(F.col("aqi") >= lo_fence, F.col("aqi"))).cast("double").alias("lower_whisker"),
        F.max(F.when(F.col("aqi") <= hi_fence, F.col("aqi"))).cast("double").alias("upper_whisker"),
        _hours(weight, (F.col("aqi") < lo_fence) | (F.col("aqi") > hi_fence)).alias("outliers"),
    )


BOX_STATS_SQL = (
    "WITH " + STORE_CTE + ", q AS (SELECT series_id, quantile_cont(aqi, 0.25) AS q1, quantile_cont(aqi, 0.5) AS median, "
    "quantile_cont(aqi, 0.75) AS q3 FROM store GROUP BY series_id), f AS (SELECT *, q3 - q1 AS iqr FROM q) "
    "SELECT f.series_id, f.q1, f.median, f.q3, f.iqr, "
    "CAST(min(aqi) FILTER (WHERE aqi >= q1 - 1.5 * iqr) AS DOUBLE) AS lower_whisker, "
    "CAST(max(aqi) FILTER (WHERE aqi <= q3 + 1.5 * iqr) AS DOUBLE) AS upper_whisker, "
    "count(*) FILTER (WHERE aqi < q1 - 1.5 * iqr OR aqi > q3 + 1.5 * iqr) AS outliers "
    "FROM store JOIN f USING (series_id) GROUP BY f.series_id, f.q1, f.median, f.q3, f.iqr"
)


# ----------------------------------------------------------------------------------------------
# Correlations


def _pearson_parts(store: DataFrame, names: list[str]) -> DataFrame:
    aggs = [F.stddev_samp(F.col(n).cast("double")).alias(f"sd__{n}") for n in names]
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"cv__{a}__{b}"))
    return store.groupBy("series_id").agg(*aggs)


def _pearson(a: str, b: str, names: list[str]) -> Column:
    if a == b:
        sd = F.col(f"sd__{a}")
        return F.when(sd > 0, F.lit(1.0)).otherwise(F.lit(None).cast("double"))
    x, y = (a, b) if names.index(a) < names.index(b) else (b, a)
    sx, sy = F.col(f"sd__{x}"), F.col(f"sd__{y}")
    return F.when((sx > 0) & (sy > 0), F.try_divide(F.col(f"cv__{x}__{y}"), sx * sy)).otherwise(
        F.lit(None).cast("double")
    )


def correlation_matrix(store: DataFrame, names: list[str] = CORRELATED) -> DataFrame:
    """Pearson r of every ordered pair of index and pollutants per station (NULL without variance)."""
    parts = _pearson_parts(store, names)
    cells = F.array(
        *[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), _pearson(a, b, names).alias("r")) for a in names for b in names]
    )
    return parts.select("series_id", F.inline(cells))


def _pearson_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
    return (
        f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN "
        f"covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END"
    )


CORRELATION_MATRIX_SQL = (
    "WITH " + STORE_CTE + ", "
    + ", ".join(
        f"p{i}_{j} AS (SELECT series_id, '{a}' AS x, '{b}' AS y, CAST({_pearson_sql(*sorted([a, b], key=CORRELATED.index))} AS DOUBLE) AS r FROM store GROUP BY series_id)"
        for i, a in enumerate(CORRELATED)
        for j, b in enumerate(CORRELATED)
    )
    + " "
    + " UNION ALL ".join(f"SELECT * FROM p{i}_{j}" for i in range(len(CORRELATED)) for j in range(len(CORRELATED)))
)


def target_correlation(store: DataFrame, pollutants: list[str] = POLLUTANTS) -> DataFrame:
    """Pearson r of each pollutant with the index per station, ranked strongest first (NULLs last)."""
    names = ["aqi"] + pollutants
    parts = _pearson_parts(store, names)
    cells = F.array(*[F.struct(F.lit(p).alias("pollutant"), _pearson("aqi", p, names).alias("r")) for p in pollutants])
    long = parts.select("series_id", F.inline(cells))
    w = Window.partitionBy("series_id").orderBy(F.col("r").desc_nulls_last(), F.col("pollutant"))
    return long.select("series_id", "pollutant", "r", F.row_number().over(w).alias("rank"))


TARGET_CORRELATION_SQL = (
    "WITH " + STORE_CTE + ", c AS ("
    + " UNION ALL ".join(
        f"SELECT series_id, '{p}' AS pollutant, CAST({_pearson_sql('aqi', p)} AS DOUBLE) AS r FROM store GROUP BY series_id"
        for p in POLLUTANTS
    )
    + ") SELECT series_id, pollutant, r, CAST(row_number() OVER (PARTITION BY series_id ORDER BY r DESC NULLS LAST, pollutant) AS INTEGER) AS rank FROM c"
)


# ----------------------------------------------------------------------------------------------
# Daily, hourly, weekday and monthly patterns


def daily_stats(store: DataFrame) -> DataFrame:
    """Hours, mean, min, max and sample std of the index per station and UTC date."""
    return store.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("aqi").alias("mean"),
        F.min("aqi").alias("min"),
        F.max("aqi").alias("max"),
        F.stddev_samp("aqi").alias("std"),
    )


DAILY_STATS_SQL = (
    "WITH " + STORE_CTE + " SELECT series_id, date, count(*) AS hours, avg(aqi) AS mean, min(aqi) AS min, "
    "max(aqi) AS max, stddev_samp(aqi) AS std FROM store GROUP BY series_id, date"
)


def daily_health_summary(store: DataFrame) -> DataFrame:
    """Hours, mean, min, max and the health category of the daily mean per station and date."""
    daily = store.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("aqi").alias("mean"), F.min("aqi").alias("min"), F.max("aqi").alias("max")
    )
    return daily.withColumn("category", aqi_category(F.col("mean")))


DAILY_HEALTH_SUMMARY_SQL = (
    "WITH " + STORE_CTE + ", d AS (SELECT series_id, date, count(*) AS hours, avg(aqi) AS mean, min(aqi) AS min, "
    "max(aqi) AS max FROM store GROUP BY series_id, date) SELECT *, " + category_sql("mean") + " AS category FROM d"
)


def daily_extremes(daily: DataFrame) -> DataFrame:
    """From daily stats: mean of daily means, worst and best day (earliest on ties), mean daily std."""
    agg = daily.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("mean").alias("mean_of_days"),
        F.min(F.struct((-F.col("mean")).alias("k"), F.col("date").alias("d"), F.col("mean").alias("m"))).alias("worst"),
        F.min(F.struct(F.col("mean").alias("k"), F.col("date").alias("d"))).alias("best"),
        F.avg("std").alias("mean_daily_std"),
    )
    return agg.select(
        "series_id",
        "days",
        "mean_of_days",
        F.col("worst.d").alias("worst_date"),
        F.col("worst.m").alias("worst_mean"),
        F.col("best.d").alias("best_date"),
        F.col("best.k").alias("best_mean"),
        "mean_daily_std",
    )


DAILY_EXTREMES_SQL = (
    "WITH " + STORE_CTE + ", d AS (SELECT series_id, date, avg(aqi) AS mean, stddev_samp(aqi) AS std FROM store GROUP BY ALL) "
    "SELECT series_id, count(*) AS days, avg(mean) AS mean_of_days, arg_min(date, (-mean, date)) AS worst_date, "
    "max(mean) AS worst_mean, arg_min(date, (mean, date)) AS best_date, min(mean) AS best_mean, "
    "avg(std) AS mean_daily_std FROM d GROUP BY series_id"
)


def daily_moving_avg(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the daily means of this and the previous ``days - 1`` rows; NULL until there are ``days``."""
    w = Window.partitionBy("series_id").orderBy("date").rowsBetween(-(days - 1), 0)
    return daily.select(
        "series_id",
        "date",
        "mean",
        F.when(F.count(F.lit(1)).over(w) == days, F.avg("mean").over(w)).alias("ma7"),
    )


DAILY_MOVING_AVG_SQL = (
    "WITH " + STORE_CTE + ", d AS (SELECT series_id, date, avg(aqi) AS mean FROM store GROUP BY ALL) "
    "SELECT series_id, date, mean, CASE WHEN count(*) OVER w = 7 THEN avg(mean) OVER w END AS ma7 FROM d "
    "WINDOW w AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
)


def daily_pollutants(store: DataFrame, pollutants: list[str] = POLLUTANTS) -> DataFrame:
    """Daily mean of each pollutant per station."""
    wide = store.groupBy("series_id", "date").agg(*[F.avg(p).alias(p) for p in pollutants])
    cells = F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("mean")) for p in pollutants])
    return wide.select("series_id", "date", F.inline(cells))


DAILY_POLLUTANTS_SQL = (
    "WITH " + STORE_CTE + ", d AS (SELECT series_id, date, "
    + ", ".join(f"avg({p}) AS {p}" for p in POLLUTANTS)
    + " FROM store GROUP BY ALL) SELECT series_id, date, pollutant, mean FROM (UNPIVOT d ON "
    + ", ".join(POLLUTANTS)
    + " INTO NAME pollutant VALUE mean)"
)


def _profile(store: DataFrame, key: str, with_std: bool, summed: bool = False) -> DataFrame:
    """Mean index per value of a calendar column, from stored hours or from their ``rows``, ``total`` and ``squares``."""
    if summed:
        n, total, squares = F.sum("rows"), F.sum("total"), F.sum("squares")
        aggs = [n.alias("rows"), (total / n).alias("mean")]
        spread = F.sqrt((n * squares - total * total) / F.nullif(n * (n - 1), F.lit(0)))
    else:
        aggs = [F.count(F.lit(1)).alias("rows"), F.avg("aqi").alias("mean")]
        spread = F.stddev_samp("aqi")
    return store.groupBy("series_id", key).agg(*aggs, *([spread.alias("std")] if with_std else []))


def _flag_extremes(df: DataFrame, key: str, high: str, low: str) -> DataFrame:
    w_hi = Window.partitionBy("series_id").orderBy(F.col("mean").desc(), F.col(key))
    w_lo = Window.partitionBy("series_id").orderBy(F.col("mean").asc(), F.col(key))
    return df.withColumn(high, F.row_number().over(w_hi) == 1).withColumn(low, F.row_number().over(w_lo) == 1)


def hourly_profile(store: DataFrame, summed: bool = False) -> DataFrame:
    """Mean and sample std of the index by hour of day, mean ± std, and the peak and best hour."""
    prof = _profile(store, "hour", True, summed).select(
        "series_id",
        "hour",
        "rows",
        "mean",
        "std",
        (F.col("mean") - F.col("std")).alias("low"),
        (F.col("mean") + F.col("std")).alias("high"),
    )
    return _flag_extremes(prof, "hour", "is_peak", "is_best")


HOURLY_PROFILE_SQL = (
    "WITH " + STORE_CTE + ", h AS (SELECT series_id, hour, count(*) AS rows, avg(aqi) AS mean, stddev_samp(aqi) AS std "
    "FROM store GROUP BY ALL) SELECT series_id, hour, rows, mean, std, mean - std AS low, mean + std AS high, "
    "row_number() OVER (PARTITION BY series_id ORDER BY mean DESC, hour) = 1 AS is_peak, "
    "row_number() OVER (PARTITION BY series_id ORDER BY mean, hour) = 1 AS is_best FROM h"
)


def weekday_profile(store: DataFrame, summed: bool = False) -> DataFrame:
    """Mean index by weekday (Monday 0) with English names, and the worst and best weekday."""
    prof = _profile(store, "day_of_week", False, summed).select(
        "series_id", "day_of_week", weekday_name(F.col("day_of_week")).alias("weekday"), "rows", "mean"
    )
    return _flag_extremes(prof, "day_of_week", "is_worst", "is_best")


WEEKDAY_PROFILE_SQL = (
    "WITH " + STORE_CTE + ", h AS (SELECT series_id, day_of_week, count(*) AS rows, avg(aqi) AS mean FROM store GROUP BY ALL) "
    "SELECT series_id, day_of_week, ["
    + ", ".join(f"'{n}'" for n in WEEKDAY_NAMES)
    + "][day_of_week + 1] AS weekday, rows, mean, "
    "row_number() OVER (PARTITION BY series_id ORDER BY mean DESC, day_of_week) = 1 AS is_worst, "
    "row_number() OVER (PARTITION BY series_id ORDER BY mean, day_of_week) = 1 AS is_best FROM h"
)


def monthly_profile(store: DataFrame, summed: bool = False) -> DataFrame:
    """Mean index by calendar month, years pooled, with English names and the worst and best month."""
    prof = _profile(store, "month", False, summed).select(
        "series_id", "month", month_name(F.col("month")).alias("month_name"), "rows", "mean"
    )
    return _flag_extremes(prof, "month", "is_worst", "is_best")


MONTHLY_PROFILE_SQL = (
    "WITH " + STORE_CTE + ", h AS (SELECT series_id, month, count(*) AS rows, avg(aqi) AS mean FROM store GROUP BY ALL) "
    "SELECT series_id, month, ["
    + ", ".join(f"'{n}'" for n in MONTH_NAMES)
    + "][month] AS month_name, rows, mean, "
    "row_number() OVER (PARTITION BY series_id ORDER BY mean DESC, month) = 1 AS is_worst, "
    "row_number() OVER (PARTITION BY series_id ORDER BY mean, month) = 1 AS is_best FROM h"
)


def half_trend(store: DataFrame) -> DataFrame:
    """Mean index of the older floor(n/2) rows against the newer rest; a tie counts as Decreasing."""
    w_all = Window.partitionBy("series_id")
    w_ord = Window.partitionBy("series_id").orderBy("ts")
    ranked = store.select(
        "series_id", "aqi", F.row_number().over(w_ord).alias("rn"), F.count(F.lit(1)).over(w_all).alias("n")
    ).where(F.col("n") >= 2)
    first = F.col("rn") <= F.floor(F.col("n") / 2)
    agg = ranked.groupBy("series_id").agg(
        F.first("n").alias("rows"),
        F.avg(F.when(first, F.col("aqi"))).alias("first_mean"),
        F.avg(F.when(~first, F.col("aqi"))).alias("second_mean"),
    )
    return agg.select(
        "series_id",
        "rows",
        "first_mean",
        "second_mean",
        F.when(F.col("first_mean") != 0, F.lit(100.0) * (F.col("second_mean") - F.col("first_mean")) / F.col("first_mean")).alias(
            "change_pct"
        ),
        F.when(F.col("second_mean") > F.col("first_mean"), F.lit("Increasing")).otherwise(F.lit("Decreasing")).alias("trend"),
    )


HALF_TREND_SQL = (
    "WITH " + STORE_CTE + ", r AS (SELECT series_id, aqi, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS rn, "
    "count(*) OVER (PARTITION BY series_id) AS n FROM store), a AS (SELECT series_id, any_value(n) AS rows, "
    "avg(aqi) FILTER (WHERE rn <= n // 2) AS first_mean, avg(aqi) FILTER (WHERE rn > n // 2) AS second_mean "
    "FROM r WHERE n >= 2 GROUP BY series_id) SELECT series_id, rows, first_mean, second_mean, "
    "CASE WHEN first_mean <> 0 THEN 100.0 * (second_mean - first_mean) / first_mean END AS change_pct, "
    "CASE WHEN second_mean > first_mean THEN 'Increasing' ELSE 'Decreasing' END AS trend FROM a"
)


def clean_history(rows: DataFrame) -> DataFrame:
    """Dashboard history: time and index cast (unparsable values become NULL), rows without a numeric
    index dropped, oldest first."""
    typed = rows.withColumn("ts", F.col("ts").try_cast("timestamp")).withColumn("aqi", F.col("aqi").try_cast("int"))
    return typed.where(F.col("aqi").isNotNull() & F.col("ts").isNotNull()).orderBy("series_id", "ts")


def history_summary(store: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Rows, first and last time, mean, max, min and sample std of the index over the last ``days``."""
    return (
        store.where(_window_bounds(as_of, days))
        .groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.avg("aqi").alias("mean"),
            F.max("aqi").alias("max"),
            F.min("aqi").alias("min"),
            F.stddev_samp("aqi").alias("std"),
        )
    )


def history_summary_sql(as_of: dt.datetime) -> str:
    a = _sql_ts(as_of)
    return (
        "WITH " + STORE_CTE + " SELECT series_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts, "
        "avg(aqi) AS mean, max(aqi) AS max, min(aqi) AS min, stddev_samp(aqi) AS std FROM store "
        f"WHERE ts BETWEEN {a} - INTERVAL 90 DAY AND {a} GROUP BY series_id"
    )


def exceedances(store: DataFrame, listed: int = 10) -> DataFrame:
    """Hours per station in (150, 200], (200, 300] and above 300, and the first hazardous hours.

    One window pass ranks hazardous hours first by time; the aggregate that follows reuses the
    window's partitioning, so the store is shuffled once.
    """
    hazardous = F.col("aqi") > 300
    w = Window.partitionBy("series_id").orderBy(hazardous.desc(), F.col("ts"))
    ranked = store.select("series_id", "ts", "aqi", F.row_number().over(w).alias("rn"))
    first = F.when((F.col("aqi") > 300) & (F.col("rn") <= listed), F.col("ts"))
    return ranked.groupBy("series_id").agg(
        F.count_if((F.col("aqi") > 150) & (F.col("aqi") <= 200)).alias("unhealthy"),
        F.count_if((F.col("aqi") > 200) & (F.col("aqi") <= 300)).alias("very_unhealthy"),
        F.count_if(F.col("aqi") > 300).alias("hazardous"),
        F.array_sort(F.collect_list(first)).alias("first_hazardous"),
    )


EXCEEDANCES_SQL = (
    "WITH " + STORE_CTE + ", h AS (SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS rn "
    "FROM store WHERE aqi > 300), l AS (SELECT series_id, list(ts ORDER BY ts) AS first_hazardous FROM h WHERE rn <= 10 GROUP BY series_id) "
    "SELECT s.series_id, count(*) FILTER (WHERE aqi > 150 AND aqi <= 200) AS unhealthy, "
    "count(*) FILTER (WHERE aqi > 200 AND aqi <= 300) AS very_unhealthy, count(*) FILTER (WHERE aqi > 300) AS hazardous, "
    "coalesce(any_value(l.first_hazardous), []::TIMESTAMP[]) AS first_hazardous "
    "FROM store s LEFT JOIN l USING (series_id) GROUP BY s.series_id"
)


def labelled_categories(store: DataFrame) -> DataFrame:
    """Every stored hour with its health category, colour and tag."""
    a = F.col("aqi")
    return store.select(
        "series_id", "ts", "aqi", aqi_category(a).alias("category"), category_colour(a).alias("colour"), category_tag(a).alias("tag")
    )


def _category_case_sql(x: str, pick: int) -> str:
    parts = []
    for bound, *fields in CATEGORIES:
        if bound is None:
            parts.append(f"ELSE '{fields[pick]}' END")
        else:
            parts.append(f"WHEN {x} <= {bound} THEN '{fields[pick]}'")
    return "CASE " + " ".join(parts)


AQI_CATEGORY_SQL = (
    "WITH " + STORE_CTE + " SELECT series_id, ts, aqi, " + _category_case_sql("aqi", 0) + " AS category, "
    + _category_case_sql("aqi", 1) + " AS colour, " + _category_case_sql("aqi", 2) + " AS tag FROM store"
)
