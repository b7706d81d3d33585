"""Edge cases on small made-up rows: indicator encoding levels, history cleaning, category bands."""

import datetime as dt

from pyspark.sql import functions as F

from aerolens.operators.readings import one_hot_source
from aerolens.operators.reports import category_distribution, clean_history, histogram


def test_one_hot_drops_the_first_level_and_handles_null(spark):
    rows = [(1, "b"), (2, "a"), (2, "a"), (3, None), (4, "c ")]
    df = spark.createDataFrame(rows, "seq long, source string")
    got = sorted((r["seq"], r["column"], r["indicator"]) for r in one_hot_source(df).collect())
    assert got == [
        (1, "source_b", 1), (1, "source_c ", 0),
        (2, "source_b", 0), (2, "source_c ", 0),
        (3, "source_b", 0), (3, "source_c ", 0),
        (4, "source_b", 0), (4, "source_c ", 1),
    ]
    single = spark.createDataFrame([(1, "a"), (2, "a")], "seq long, source string")
    assert one_hot_source(single).count() == 0


def test_clean_history_drops_rows_without_a_numeric_index(spark):
    df = spark.createDataFrame(
        [("s", "2026-10-01 01:00:00", "80"), ("s", "2026-10-01 00:00:00", "n/a"), ("s", "not a time", "90"), ("s", "2026-09-30 23:00:00", "70")],
        "series_id string, ts string, aqi string",
    )
    out = clean_history(df).collect()
    assert [(r["ts"], r["aqi"]) for r in out] == [(dt.datetime(2026, 9, 30, 23), 70), (dt.datetime(2026, 10, 1, 1), 80)]


def test_constant_series_histogram_and_categories(spark):
    ts = [dt.datetime(2026, 10, 1, h) for h in range(3)]
    store = spark.createDataFrame([("s", t, 42) for t in ts], "series_id string, ts timestamp, aqi int")
    h = histogram(store).orderBy("bin").collect()
    assert len(h) == 30 and sum(r["hours"] for r in h) == 3
    assert h[0]["lower"] == 41.5 and abs(h[-1]["upper"] - 42.5) < 1e-9
    c = {r["band"]: (r["category"], r["hours"], r["pct"]) for r in category_distribution(store).collect()}
    assert c[1] == ("Good", 3, 100.0) and all(c[b][1] == 0 for b in range(2, 7))
