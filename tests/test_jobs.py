"""Writing and serving jobs on the odd tables: ingest, backfill, weekly report and dashboard."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from aerolens.operators.backfill import HISTORICAL_BACKFILL_SQL
from aerolens.operators.store_merge import hourly_store_merge
from aerolens.plans import dashboard, ingest
from aerolens.schema import MEASURES
from aerolens.sources.store import HourlyStore
from aerolens.sources.tables import read_table
from tests.oracle import assert_same, duck


def test_backfill_replace_merge_and_dry_run(spark, odd):
    base = tempfile.mkdtemp(prefix="run-backfill-")
    dry = ingest.run_backfill(spark, odd, base + "/store", dry_run=True)
    assert dry["records"] > 0 and not os.path.exists(base + "/store")
    first = ingest.run_backfill(spark, odd, base + "/store", mode="replace")
    assert first["stored"] == dry["stored"] == first["rows_after"] and first["deleted"] == first["failed"] == 0
    second = ingest.run_backfill(spark, odd, base + "/store", mode="replace")
    assert second["deleted"] == first["stored"]
    merged = ingest.run_backfill(spark, odd, base + "/store", mode="merge")
    table = HourlyStore(spark, base + "/store").table()
    assert table.count() == first["stored"] == merged["rows_after"] and merged["failed"] == 0
    want = duck(HISTORICAL_BACKFILL_SQL, odd)
    got = table.select("series_id", "ts", "aqi", "pm25").toPandas()
    assert len(got) == len(want)


def test_backfill_counts_match_sql(spark, odd):
    got = ingest.backfill_counts(spark, odd)
    assert_same(got, ingest.BACKFILL_COUNTS_SQL, odd, list(got.columns))


def _reading(spark, seq, minute, aqi):
    """One made-up reading of a station within the same clock hour."""
    columns = {"series_id": F.lit("st-1"), "seq": F.lit(seq).cast("long"), "aqi": F.lit(aqi), **{m: F.lit(1.0) for m in MEASURES}}
    ts = F.lit(dt.datetime(2026, 10, 1, 5, minute)).cast("timestamp")
    return spark.range(1).select(*[c.alias(n) for n, c in columns.items()], ts.alias("ts"), F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"))


def test_a_backfill_beats_stored_rows_and_loses_to_later_readings(spark):
    store = HourlyStore(spark, tempfile.mkdtemp(prefix="run-order-") + "/store")

    def stored():
        return [r["aqi"] for r in store.table().collect()]

    store.upsert(_reading(spark, 100, 10, 1))
    archive = _reading(spark, 1, 0, 2).unionByName(_reading(spark, 1, 30, 3))
    counts = ingest.load_archive(archive, store, "merge")
    assert stored() == [3] and counts["stored"] == 2 and counts["rows_after"] == 1
    ingest.load_archive(_reading(spark, 1, 0, 4), store, "merge")
    assert stored() == [4]
    store.upsert(_reading(spark, 101, 20, 5))
    assert stored() == [5]


def test_a_copied_store_has_the_same_rows_and_changes_alone(spark):
    folder = tempfile.mkdtemp(prefix="run-copy-")
    store = HourlyStore(spark, folder + "/store")
    store.upsert(_reading(spark, 1, 10, 1))
    copy = store.copy(folder + "/copy")
    assert copy.read().collect() == store.read().collect()
    copy.upsert(_reading(spark, 2, 20, 2))
    assert [s.table().first()["aqi"] for s in (store, copy)] == [1, 2]


def test_gap_repair_fills_each_outage_once_and_keeps_measured_hours(spark, odd):
    store = HourlyStore(spark, tempfile.mkdtemp(prefix="run-gaps-") + "/store")
    store.replace(hourly_store_merge(read_table(spark, odd, "readings")))
    before = spark.createDataFrame(store.table().collect(), store.table().schema)
    archive, _unread = ingest.archive_readings(spark, odd)
    sums = [F.sum(c) for c in ("missing", "filled", "remaining")]
    first = ingest.repair_gaps(store, archive).agg(*sums).first()
    assert first[1] > 0 and before.exceptAll(store.table()).count() == 0
    assert store.table().count() == before.count() + first[1]
    assert tuple(ingest.repair_gaps(store, archive).agg(*sums).first()) == (first[2], 0, first[2])


def test_gap_repair_adds_files_and_rewrites_none(spark):
    """Made-up readings: an hour is missing between two stored ones, and the archive has it twice."""
    store = HourlyStore(spark, tempfile.mkdtemp(prefix="run-added-") + "/store")

    def shifted(row, hours):
        return row.withColumn("ts", F.col("ts") + F.expr(f"INTERVAL {hours} HOURS"))

    store.replace(_reading(spark, 1, 10, 1).unionByName(shifted(_reading(spark, 2, 10, 2), 2)))
    before = set(store.read().inputFiles())
    archive = shifted(_reading(spark, 9, 0, 3).unionByName(_reading(spark, 8, 30, 4)), 1).unionByName(_reading(spark, 9, 0, 5))
    assert [r["filled"] for r in ingest.repair_gaps(store, archive).collect()] == [1]
    assert before < set(store.read().inputFiles())
    assert [r["aqi"] for r in store.table().orderBy("ts").collect()] == [1, 4, 2]


def test_a_later_station_feed_beats_current_conditions(spark, tmp_path):
    """Made-up responses: the feed's own numbers are lower, though it was polled later."""
    poll = dt.datetime(2026, 10, 1, 5, 10)
    ok = '{"status": "ok", "data": {"aqi": 77, "iaqi": {}}}'
    air = '{"current": {"us_aqi": 60, "pm2_5": 16.0}}'
    tables = {
        "stations": spark.sql("SELECT 'st-1' AS series_id, 1.0D AS latitude, 2.0D AS longitude"),
        "current_raw": spark.createDataFrame([(900, "st-1", poll, "air", air)], "seq long, series_id string, fetched_at timestamp, kind string, body string"),
        "station_feed_raw": spark.createDataFrame([], "seq long, series_id string, fetched_at timestamp, body string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / "first" / f"{name}.parquet"))
    tables["current_raw"] = tables["current_raw"].limit(0)
    tables["station_feed_raw"] = spark.createDataFrame([(1, "st-1", poll + dt.timedelta(minutes=30), ok)], tables["station_feed_raw"].schema)
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / "second" / f"{name}.parquet"))
    store = str(tmp_path / "store")
    for folder in ("first", "second", "first"):
        ingest.run_feature_ingest(spark, str(tmp_path / folder), store)
        assert HourlyStore(spark, store).table().count() == 1
    assert HourlyStore(spark, store).table().first()["aqi"] == 77


def test_weekly_report_and_dashboard(spark, odd):
    out = tempfile.mkdtemp(prefix="run-report-")
    index = {r["section"]: r["rows"] for r in dashboard.run_weekly_report(spark, odd, out).collect()}
    assert index["category_distribution"] == 6 * index["store_stats"]
    assert index["histogram"] == 30 * index["store_stats"]
    assert all(os.path.isdir(os.path.join(out, s)) for s in index)
    board = dashboard.station_dashboard(spark, odd)
    stations = read_table(spark, odd, "stations").count()
    assert board.count() == board.select("series_id").distinct().count() >= stations - 1
    assert board.where(F.size("forecast") > 3).count() == 0
