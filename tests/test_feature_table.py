"""Training inputs refreshed by change equal those computed from the whole store."""

import datetime as dt

from pyspark.sql import functions as F

from aerolens.operators.features import training_matrix
from aerolens.schema import MEASURES
from aerolens.sources.feature_table import FeatureTable
from aerolens.sources.store import HourlyStore

START = dt.datetime(2026, 3, 1)
LONG_AGO, LONG_AFTER = dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1)


def _readings(spark, rows):
    """Made-up readings from (station, hours after the start, minute, seq, index)."""
    frame = spark.createDataFrame(
        [(s, seq, START + dt.timedelta(hours=h, minutes=m), aqi) for s, h, m, seq, aqi in rows], "series_id string, seq long, ts timestamp, aqi int"
    )
    fixed = {name: F.lit(1.5) for name in [*MEASURES, "latitude", "longitude"]}
    return frame.withColumns(fixed)


def _same(features, store):
    want = training_matrix(store.table())
    got = features.between(LONG_AGO, LONG_AFTER)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    return want.count()


def test_refresh_equals_a_full_build_after_late_and_new_rows(spark, tmp_path):
    store, features = HourlyStore(spark, str(tmp_path / "store")), FeatureTable(spark, str(tmp_path / "features"))
    # Station b reports every fifth hour and pauses for weeks, so 24 rows of it span many dates.
    hours = {"a": range(0, 480), "b": [*range(0, 200, 5), *range(1000, 1500, 5)], "c": range(0, 100, 2)}
    first = [(s, h, 10, i * 10_000 + h, (h * 37 + i * 11) % 210) for i, (s, hs) in enumerate(hours.items()) for h in hs]
    store.upsert(_readings(spark, first), now=dt.datetime(2026, 6, 1))
    assert features.refresh(store)["full"]
    assert _same(features, store) == sum(len(hs) - 24 for hs in hours.values())

    now = dt.datetime(2026, 6, 2)
    late = [("a", 50, 40, 90_001, 499), ("a", 300, 5, 90_002, 3), ("b", 195, 10, 90_003, 77), ("c", 31, 0, 90_004, 120), ("new", 7, 0, 90_005, 60)]
    store.upsert(_readings(spark, late), now=now)
    done = features.refresh(store, since=now)
    # Each written hour and the 24 after it; c has 34 more rows after its new one, the new station none.
    assert done == {"full": False, "rows": 4 * 25 + 1}
    _same(features, store)
    assert features.refresh(store, since=now) == done
    _same(features, store)
    assert features.refresh(store, since=dt.datetime(2026, 6, 3)) == {"full": False, "rows": 0}


def test_a_range_leaves_out_its_own_warm_up_rows(spark, tmp_path):
    store, features = HourlyStore(spark, str(tmp_path / "store")), FeatureTable(spark, str(tmp_path / "features"))
    store.upsert(_readings(spark, [("a", h, 0, h, h % 97) for h in range(200)]))
    features.refresh(store)
    lo, hi = START + dt.timedelta(hours=60), START + dt.timedelta(hours=150)
    want = training_matrix(store.table().where(F.col("ts").between(F.lit(lo), F.lit(hi))))
    got = features.between(lo, hi)
    assert got.count() == want.count() == 91 - 24
    assert got.exceptAll(want).count() == 0
