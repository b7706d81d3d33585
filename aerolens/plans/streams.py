"""Streaming jobs run to completion over the landed ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.schema import STORE_COLUMNS
from aerolens.session import use_utc, work_dir
from aerolens.sources.fs import is_folder
from aerolens.sources.store import HourlyStore
from aerolens.sources.tables import read_table, table_path
from aerolens.streaming.alert_monitor import read_alert_log, start_alert_monitor
from aerolens.streaming.hourly_ingest import readings_stream, start_hourly_ingest


def _readings_source(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Folder and file name pattern of the stream: the table's own folder, or the single file beside others."""
    path = table_path(data_dir, "readings")
    if is_folder(spark, path):
        return path, None
    return data_dir, "readings.parquet"


# Files per micro-batch: bounds the rows a batch can hold, not what comes out.
FILES_PER_BATCH = 64
# An ingest batch rewrites every date that it touches, so a backlog goes into few large batches.
INGEST_BYTES_PER_BATCH = 16 * 2**30


def stream_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous ingest over every landed readings file and return the store it built."""
    use_utc(spark)
    schema = read_table(spark, data_dir, "readings").schema
    folder, glob = _readings_source(spark, data_dir)
    base = work_dir(spark, "hourly-ingest")
    store = HourlyStore(spark, f"{base}/store")
    query = start_hourly_ingest(readings_stream(spark, folder, schema, glob, bytes_per_batch=INGEST_BYTES_PER_BATCH), store, f"{base}/checkpoint")
    query.awaitTermination()
    return store.table()


def alert_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert monitor over every landed readings file and return the alerts it sent."""
    use_utc(spark)
    schema = read_table(spark, data_dir, "readings").schema
    folder, glob = _readings_source(spark, data_dir)
    base = work_dir(spark, "alert-monitor")
    query = start_alert_monitor(readings_stream(spark, folder, schema, glob, FILES_PER_BATCH), f"{base}/alerts", f"{base}/checkpoint")
    query.awaitTermination()
    return read_alert_log(spark, f"{base}/alerts")


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert log rebuilt in batch from the whole readings history (same result as the monitor)."""
    from aerolens.streaming.alert_monitor import as_alert_log, sent_alerts_batch

    use_utc(spark)
    return as_alert_log(sent_alerts_batch(read_table(spark, data_dir, "readings")))
