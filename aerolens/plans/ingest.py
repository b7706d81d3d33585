"""Batch jobs that write the hourly store: the hourly feature ingest and the archive backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerolens.operators.backfill import HISTORICAL_BACKFILL_SQL, historical_backfill
from aerolens.operators.fallback import source_fallback
from aerolens.operators.outages import fillers, outages, place_in_outages
from aerolens.operators.store_merge import STORE_CTE, hourly_store_merge, split_valid
from aerolens.schema import REQUIRED
from aerolens.session import saved, use_utc, work_dir
from aerolens.sources import payloads as PL
from aerolens.sources.store import HourlyStore, latest_by_date
from aerolens.sources.tables import read_table

BACKFILL_MODES = ("replace", "merge")


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from the landed payloads: station feed, filled or replaced by current conditions.

    The two feeds number their responses separately, so the time of the poll is the write order of both.
    """
    station = PL.station_readings(read_table(spark, data_dir, "station_feed_raw"), read_table(spark, data_dir, "stations"))
    current = PL.current_readings(read_table(spark, data_dir, "current_raw")).drop("index_replaced")
    return source_fallback(station, current).withColumn("seq", F.unix_micros("ts"))


def run_feature_ingest(spark: SparkSession, data_dir: str, store_path: str, dry_run: bool = False) -> dict:
    """Parse landed payloads, fill from the secondary source, validate, add calendar fields and upsert.

    Reports failed station-feed responses and the upsert's received, stored and rejected counts; a
    dry run only counts.
    """
    use_utc(spark)
    failed = PL.failed_feed_counts(read_table(spark, data_dir, "station_feed_raw")).agg(F.sum("failed")).first()[0]
    rows = ingest_readings(spark, data_dir)
    if dry_run:
        return {"received": rows.count(), "failed_feeds": int(failed or 0), "dry_run": True}
    stats = HourlyStore(spark, store_path).upsert(rows)
    return {**stats, "failed_feeds": int(failed or 0), "dry_run": False}


def feature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly ingest into a fresh store and return the stored rows."""
    path = work_dir(spark, "feature-ingest") + "/store"
    run_feature_ingest(spark, data_dir, path)
    return HourlyStore(spark, path).table()


def archive_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """The archive's hourly readings, parsed once into a staged table, and what could not be read: whole bodies
    and hourly positions without a usable time."""
    use_utc(spark)
    air_obs, weather_obs = Observation("air"), Observation("weather")
    air = PL.air_history(read_table(spark, data_dir, "air_history_raw"), air_obs, with_location=True)
    weather = PL.weather_history(read_table(spark, data_dir, "weather_history_raw"), weather_obs)
    rows = saved(historical_backfill(air, weather, keep_seq=True).drop("source"), "backfill")
    unread = {k: sum(int(o.get.get(k) or 0) for o in (air_obs, weather_obs)) for k in ("unreadable_bodies", "skipped_positions")}
    return rows, unread


def load_archive(records: DataFrame, store: HourlyStore, mode: str, dry_run: bool = False) -> dict:
    """Load archive readings into a store, in place of all its rows (``replace``) or merged by hour (``merge``).

    Counts the records, the stored rows deleted, the records stored (also those that share an hour) and failed, and
    the store's rows afterwards. A dry run counts the same and writes nothing.
    """
    if mode not in BACKFILL_MODES:
        raise ValueError(f"unknown backfill mode {mode!r}")
    valid, _rejected = split_valid(records)
    before = store.read().agg(F.count("*").alias("rows"), F.coalesce(F.max("seq"), F.lit(0)).alias("seq")).first()
    total, stored = records.count(), valid.count()
    if not dry_run and mode == "replace":
        store.replace(valid)
    elif not dry_run:
        # A backfill is newer than all that is stored and older than any reading that lands after it. So its hours
        # take the largest stored seq: of equal ones the later write wins.
        store.upsert(latest_by_date(valid, F.desc("seq"), F.desc("ts")).withColumn("seq", F.lit(before["seq"])))
    return {
        "mode": mode,
        "dry_run": dry_run,
        "records": total,
        "deleted": before["rows"] if mode == "replace" else 0,
        "stored": stored,
        "failed": total - stored,
        "rows_after": before["rows"] if dry_run else store.read().count(),
    }


def run_backfill(spark: SparkSession, data_dir: str, store_path: str, mode: str = "replace", dry_run: bool = False) -> dict:
    """Load the landed archive responses into the store; the counts of ``load_archive`` and what could not be read."""
    records, unread = archive_readings(spark, data_dir)
    return {**load_archive(records, HourlyStore(spark, store_path), mode, dry_run), **unread}


def backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a backfill of the archive does to the hourly store: one row per mode, for a dry and a real run.

    Every run starts from the store of all readings.
    """
    records, _unread = archive_readings(spark, data_dir)
    base = work_dir(spark, "backfill-counts")
    start = HourlyStore(spark, f"{base}/start")
    start.replace(hourly_store_merge(read_table(spark, data_dir, "readings")))
    runs = []
    for store, mode in zip((start.copy(f"{base}/copy"), start), BACKFILL_MODES, strict=True):
        runs += [load_archive(records, store, mode, dry_run) for dry_run in (True, False)]
    columns = "mode string, dry_run boolean, records long, deleted long, stored long, failed long, rows_after long"
    return spark.createDataFrame(runs, columns)


def repair_gaps(store: HourlyStore, archive: DataFrame) -> DataFrame:
    """Fill the store's outages from archive readings and report each outage; measured hours stay as they are.

    Only archive readings that are complete enough for the store count. They are read twice, so ``archive`` should be
    a saved table. Running it again fills nothing.
    """
    usable, _rejected = split_valid(archive)
    placed = saved(place_in_outages(store.read(), usable), "gap-hours")
    # Readings that land later have a larger seq, so they replace the filled hours.
    latest = store.read().agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    store.add(fillers(placed, usable).withColumn("seq", F.lit(latest)))
    return outages(placed)


def gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outages in the store of all readings, each with what the archive could fill."""
    records, _unread = archive_readings(spark, data_dir)
    store = HourlyStore(spark, work_dir(spark, "gap-repair"))
    measured, _rejected = split_valid(read_table(spark, data_dir, "readings"))
    store.replace(measured)  # which keeps the last write of every hour
    return repair_gaps(store, records)


def _backfill_counts_sql() -> str:
    valid = " AND ".join(f"{c} IS NOT NULL" for c in ["ts", *REQUIRED])
    return (
        f"WITH {STORE_CTE}, r AS ({HISTORICAL_BACKFILL_SQL}), v AS (SELECT series_id, date_trunc('hour', ts) AS h FROM r WHERE {valid}), "
        "s AS (SELECT series_id, date_trunc('hour', ts) AS h FROM store), "
        "n AS (SELECT (SELECT count(*) FROM r) AS records, (SELECT count(*) FROM v) AS stored, (SELECT count(*) FROM s) AS before, "
        "(SELECT count(*) FROM (SELECT DISTINCT * FROM v)) AS replaced, (SELECT count(*) FROM (FROM v UNION FROM s)) AS merged) "
        "SELECT mode, dry_run, records, CASE WHEN mode = 'replace' THEN before ELSE 0 END AS deleted, stored, records - stored AS failed, "
        "CASE WHEN dry_run THEN before WHEN mode = 'replace' THEN replaced ELSE merged END AS rows_after "
        "FROM n, (VALUES ('replace'), ('merge')) m(mode), (VALUES (true), (false)) d(dry_run)"
    )


BACKFILL_COUNTS_SQL = _backfill_counts_sql()
