"""Hand-worked cases: index bands, categories, alert levels, cooldown, windows and the hourly merge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolens.functions.index import aqi_category, aqi_from_pm25, alert_level, pm25_from_aqi
from aerolens.operators.alerts import alert_cooldown
from aerolens.operators.features import forecast_state, training_matrix
from aerolens.operators.store_merge import hourly_store_merge

PM25_CASES = [(-3, 0), (0, 0), (3.0, 12), (12.0, 50), (12.05, 0), (12.1, 51), (35.4, 100), (35.5, 101),
              (55.0, 149), (150.4, 200), (250.5, 301), (500.4, 500), (600, 500)]


def test_aqi_from_pm25_bands(spark):
    df = spark.createDataFrame([(float(p),) for p, _ in PM25_CASES], "pm25 double")
    got = [r[0] for r in df.select(aqi_from_pm25(F.col("pm25"))).collect()]
    assert got == [a for _, a in PM25_CASES]


def test_aqi_from_pm25_truncate_closes_gaps(spark):
    df = spark.createDataFrame([(12.05,), (None,)], "pm25 double")
    got = [r[0] for r in df.select(aqi_from_pm25(F.col("pm25"), truncate=True)).collect()]
    assert got == [50, None]


def test_pm25_from_aqi(spark):
    df = spark.createDataFrame([(50.0,), (51.0,), (75.0,), (50.5,), (501.0,), (-1.0,)], "aqi double")
    got = [r[0] for r in df.select(pm25_from_aqi(F.col("aqi"))).collect()]
    assert got[0] == pytest.approx(12.0)
    assert got[1] == pytest.approx(12.1)
    assert got[2] == pytest.approx(23.512, abs=1e-3)
    assert got[3:] == [500.0, 500.0, 500.0]


def test_reference_sample_category_and_level(spark):
    df = spark.createDataFrame([(150,), (-5,), (301,)], "aqi int")
    rows = df.select(aqi_category(F.col("aqi")), alert_level(F.col("aqi"))).collect()
    assert tuple(rows[0]) == ("Unhealthy for Sensitive Groups", "unhealthy")
    assert rows[1][0] == "Good"
    assert tuple(rows[2]) == ("Hazardous", "hazardous")


def _store_rows(spark, aqis, start=dt.datetime(2026, 10, 1)):
    rows = []
    for i, a in enumerate(aqis):
        ts = start + dt.timedelta(hours=i)
        rows.append((i + 1, "s1", ts, a, 10.0, 20.0, 30.0, 15.0, 5.0, 0.5, 20.0, 60.0, 1010.0, 5.0, 1.0, 2.0, "x", "aqicn"))
    schema = ("seq long, series_id string, ts timestamp, aqi int, pm25 double, pm10 double, o3 double, no2 double, so2 double, "
              "co double, temperature double, humidity double, pressure double, wind_speed double, latitude double, "
              "longitude double, station_name string, source string")
    return spark.createDataFrame(rows, schema)


def test_cooldown_example(spark):
    hours = [0, 3, 4, 6, 7, 8, 11, 12]
    aqis = [160, 170, 210, 155, 165, 120, 200, 300]
    base = dt.datetime(2026, 10, 1)
    readings = _store_rows(spark, aqis).drop("ts").withColumn(
        "ts", F.element_at(F.array(*[F.lit(base + dt.timedelta(hours=h)) for h in hours]), F.col("seq").cast("int"))
    )
    out = alert_cooldown(hourly_store_merge(readings)).orderBy("ts").collect()
    assert [r["outcome"] for r in out] == ["sent", "suppressed", "sent", "suppressed", "sent", "none", "sent", "sent"]


def test_training_matrix_and_forecast_state(spark):
    store = hourly_store_merge(_store_rows(spark, list(range(1, 31))))
    m = training_matrix(store).orderBy("ts").collect()
    assert len(m) == 6
    first = m[0]
    assert first["aqi"] == 25
    assert [first[f"aqi_lag_{k}h"] for k in (1, 3, 6, 12, 24)] == [24, 22, 19, 13, 1]
    assert first["aqi_rolling_mean_6h"] == pytest.approx(21.5)
    assert first["aqi_rolling_mean_12h"] == pytest.approx(18.5)
    assert first["aqi_rolling_mean_24h"] == pytest.approx(12.5)
    assert first["aqi_rolling_std_24h"] == pytest.approx(7.0711, abs=1e-4)
    assert (first["aqi_change_1h"], first["aqi_change_6h"]) == (1, 6)
    as_of = dt.datetime(2026, 10, 1, 23, 0)
    st = forecast_state(store, as_of + dt.timedelta(hours=6)).first()
    assert [st[f"lag_{k}h"] for k in (1, 3, 6, 12, 24)] == [30, 28, 25, 19, 7]
    assert (st["mean_6h"], st["mean_12h"], st["mean_24h"]) == pytest.approx((27.5, 24.5, 18.5))
    assert st["std_24h"] == pytest.approx(6.9222, abs=1e-4)


def test_last_write_wins_per_hour(spark):
    readings = _store_rows(spark, [80, 90, 70]).drop("ts").withColumn(
        "ts",
        F.element_at(
            F.array(F.lit(dt.datetime(2026, 10, 1, 10, 45)), F.lit(dt.datetime(2026, 10, 1, 10, 5)), F.lit(dt.datetime(2026, 10, 1, 11, 0))),
            F.col("seq").cast("int"),
        ),
    )
    out = [(r["ts"].strftime("%H:%M"), r["aqi"]) for r in hourly_store_merge(readings).orderBy("ts").collect()]
    assert out == [("10:05", 90), ("11:00", 70)]


def test_merge_rejects_missing_and_nan(spark):
    from aerolens.operators.store_merge import split_valid

    df = _store_rows(spark, [80, 90]).withColumn("pm10", F.when(F.col("seq") == 1, F.lit(float("nan"))).otherwise(F.col("pm10")))
    df = df.withColumn("co", F.when(F.col("seq") == 1, F.lit(None)).otherwise(F.col("co")))
    valid, rejected = split_valid(df)
    assert valid.count() == 1
    assert rejected.first()["missing"] == ["pm10", "co"]
