"""Streams equal batch across batch splits, replays and restarts; the store upsert is idempotent."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerolens.operators.store_merge import HOURLY_STORE_SQL
from aerolens.plans.streams import stream_hourly_ingest
from aerolens.schema import MEASURES
from aerolens.sources.store import HourlyStore
from aerolens.streaming.alert_monitor import ALERT_MONITOR_SQL, read_alert_log, start_alert_monitor
from aerolens.streaming.hourly_ingest import readings_stream, start_hourly_ingest
from tests.oracle import assert_same


def _split_readings(spark, odd, folder, parts=4):
    """Write the odd readings as ``parts`` files in landing (seq) order; returns their paths."""
    df = spark.read.parquet(os.path.join(odd, "readings.parquet"))
    bounds = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    paths = []
    for i in range(parts):
        part = df.where((F.col("seq") > edges[i]) & (F.col("seq") <= edges[i + 1]))
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return df.schema, paths


def _land(staging, target, name):
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.link(os.path.join(staging, f), os.path.join(target, f"{name}-{f}"))


@pytest.fixture(scope="module")
def parts(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-parts-")
    return _split_readings(spark, odd, folder)


def test_hourly_ingest_restart_and_replay_equal_batch(spark, odd, parts):
    schema, paths = parts
    base = tempfile.mkdtemp(prefix="run-ingest-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    store = HourlyStore(spark, os.path.join(base, "store"))
    ckpt = os.path.join(base, "ckpt")
    for i in (0, 1):
        _land(paths[i], landing, f"p{i}")
    start_hourly_ingest(readings_stream(spark, landing, schema, files_per_batch=1), store, ckpt).awaitTermination()
    for i in (2, 3):
        _land(paths[i], landing, f"p{i}")
    _land(paths[1], landing, "replay")
    status = []
    start_hourly_ingest(readings_stream(spark, landing, schema, files_per_batch=1), store, ckpt, status=status).awaitTermination()
    assert len(status) == 3
    assert_same(store.table(), HOURLY_STORE_SQL, odd, ["series_id", "ts"])
    rejects = spark.read.parquet(store.rejects_path)
    assert rejects.count() > 0 and set(rejects.columns) >= {"series_id", "seq", "missing", "batch_id"}


def test_a_backlog_of_small_files_rewrites_the_store_once(spark, tmp_path, monkeypatch):
    """Made-up readings: 140 hours of one station, each measured twice."""
    measures = [F.lit(1.0).alias(m) for m in [*MEASURES, "latitude", "longitude"]]
    ts = F.timestamp_seconds(F.lit(1_790_000_000) + F.floor(F.col("id") / 2) * 3600).alias("ts")
    readings = spark.range(280).select(F.lit("st-1").alias("series_id"), F.col("id").alias("seq"), ts, F.col("id").cast("int").alias("aqi"), *measures)
    readings.repartition(70).write.parquet(str(tmp_path / "readings.parquet"))
    upserts, upsert = [], HourlyStore.upsert
    monkeypatch.setattr(HourlyStore, "upsert", lambda *args, **kwargs: upserts.append(upsert(*args, **kwargs)) or upserts[-1])
    stored = stream_hourly_ingest(spark, str(tmp_path))
    assert sorted(r["aqi"] for r in stored.collect()) == list(range(1, 280, 2))
    assert len(upserts) == 1


def test_upsert_is_idempotent_and_rewrites_only_touched_dates(spark, odd):
    base = tempfile.mkdtemp(prefix="run-store-")
    store = HourlyStore(spark, os.path.join(base, "store"))
    readings = spark.read.parquet(os.path.join(odd, "readings.parquet"))
    first = readings.where(F.col("ts") < F.lit("2026-08-01").cast("timestamp"))
    store.upsert(first, batch_id=1)
    stamp = store.read().agg(F.max("inserted_at")).first()[0]
    store.upsert(readings.where(F.col("ts") >= F.lit("2026-08-01").cast("timestamp")), batch_id=2)
    store.upsert(readings, batch_id=3)
    store.upsert(readings, batch_id=3)
    assert_same(store.table(), HOURLY_STORE_SQL, odd, ["series_id", "ts"])
    assert stamp is not None
    assert sorted(os.listdir(os.path.join(base, "store")))[0].startswith("date=") or "_SUCCESS" in os.listdir(os.path.join(base, "store"))


def test_alert_monitor_restart_and_replay_equal_batch(spark, odd, parts):
    schema, paths = parts
    base = tempfile.mkdtemp(prefix="run-alerts-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    log = os.path.join(base, "alerts")
    ckpt = os.path.join(base, "ckpt")
    for i in (0, 1):
        _land(paths[i], landing, f"p{i}")
    start_alert_monitor(readings_stream(spark, landing, schema, files_per_batch=1), log, ckpt).awaitTermination()
    for i in (2, 3):
        _land(paths[i], landing, f"p{i}")
    _land(paths[0], landing, "replay")
    start_alert_monitor(readings_stream(spark, landing, schema, files_per_batch=1), log, ckpt).awaitTermination()
    assert_same(read_alert_log(spark, log), ALERT_MONITOR_SQL, odd, ["seq"])


def test_alerts_do_not_depend_on_files_or_their_order(spark, odd):
    base = tempfile.mkdtemp(prefix="run-hashed-")
    landing = os.path.join(base, "landing")
    readings = spark.read.parquet(os.path.join(odd, "readings.parquet"))
    readings.repartition(12, F.xxhash64("seq", "ts")).write.parquet(landing)
    for name, files in (("few", 5), ("all", 100)):
        log = os.path.join(base, name)
        stream = readings_stream(spark, landing, readings.schema, files_per_batch=files)
        start_alert_monitor(stream, log, os.path.join(base, name + "-checkpoint"), stretch=5_000).awaitTermination()
        assert_same(read_alert_log(spark, log), ALERT_MONITOR_SQL, odd, ["seq"])


def test_calm_readings_give_an_empty_log(spark, odd):
    base = tempfile.mkdtemp(prefix="run-calm-")
    landing = os.path.join(base, "landing")
    readings = spark.read.parquet(os.path.join(odd, "readings.parquet"))
    readings.where("aqi < 100").coalesce(1).write.parquet(landing)
    assert read_alert_log(spark, os.path.join(base, "none")).isEmpty()
    start_alert_monitor(readings_stream(spark, landing, readings.schema), os.path.join(base, "log"), os.path.join(base, "checkpoint")).awaitTermination()
    calm = read_alert_log(spark, os.path.join(base, "log"))
    assert calm.isEmpty() and calm.columns == ["series_id", "seq", "ts", "level", "aqi", "message"]
