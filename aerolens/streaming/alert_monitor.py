"""Alert monitor on a stream of readings.

Whether an alert is sent depends on the last one sent before it, in landing order (``seq``), per station and level.
Files may land in any order, though, and a reading that landed earlier may arrive in a later batch. So each key's state
holds its alerting rows in stretches of landing positions, with the last sent time that each stretch hands on. A batch
folds again the stretches it touches, and goes on into the next one only if that time has changed, which soon stops: its
work follows its own size, not the length of the history. The state is part of the stream's checkpoint.

What changes is appended to the log: alerts sent, and alerts taken back because an earlier reading came in late. Reading
the log resolves them, so the alerts depend on the readings alone, not on how they were cut into files.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from aerolens.functions.index import ALERTING_LEVELS, alert_level, alert_message
from aerolens.operators.alerts import COOLDOWN, cooldown_fold
from aerolens.operators.cooldown import chunked_cooldown
from aerolens.session import ship_package
from aerolens.sources.fs import exists

CHUNK_ROWS = 5_000_000  # landing positions per stretch of the batch job
STRETCH = 200_000  # landing positions per stretch of the stream's state
CHANGES = "series_id string, level string, seq long, ts timestamp, aqi int, sent boolean, turn long"
KEYS = ["series_id", "level"]


def alerting_rows(readings: DataFrame) -> DataFrame:
    """Readings with a time and an index whose level sends alerts."""
    rows = readings.where(F.col("ts").isNotNull() & F.col("aqi").isNotNull())
    rows = rows.select("series_id", "seq", "ts", "aqi", alert_level(F.col("aqi")).alias("level"))
    return rows.where(F.col("level").isin(ALERTING_LEVELS))


def sent_alerts_batch(readings: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The monitor's result over a whole readings history in one batch job.

    Replays count once; rows are folded in landing order (``seq``) per station and level, stretch by
    stretch of ``chunk_rows`` landing positions, so a busy station is spread over tasks.
    """
    rows = alerting_rows(readings.select("series_id", "seq", "ts", "aqi").distinct())
    rows = rows.withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_rows)).cast("long"))
    sent = chunked_cooldown(rows.select(*KEYS, "seq", "ts", "chunk"), KEYS, "seq", "chunk")
    return sent.join(rows.select("seq", "aqi"), "seq").select("series_id", "seq", "ts", "level", F.col("aqi").cast("double").alias("aqi"))


def as_alert_log(alerts: DataFrame) -> DataFrame:
    """Alert log rows: level in upper case with spaces, whole-number index and the advisory message."""
    return alerts.select(
        "series_id",
        "seq",
        "ts",
        F.upper(F.replace(F.col("level"), F.lit("_"), F.lit(" "))).alias("level"),
        F.rint("aqi").alias("aqi"),
        alert_message(F.col("level"), F.col("aqi")).alias("message"),
    )


class CooldownState(StatefulProcessor):
    """Last sent times per station and level, kept by stretch of landing positions."""

    def __init__(self, stretch: int):
        self.stretch = stretch

    def init(self, handle: StatefulProcessorHandle) -> None:
        # The stretches in order, the last sent time (microseconds) after each, and the number of batches so far.
        self.order = handle.getValueState("order", "stretches array<long>, last array<long>, turn long")
        self.rows = handle.getMapState("rows", "stretch long", "seq array<long>, ts array<long>, aqi array<int>, sent array<boolean>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows))[["seq", "ts", "aqi"]]
        batch["ts"] = batch["ts"].to_numpy().astype("datetime64[us]").astype(np.int64)
        batch["sent"] = False
        new = dict(iter(batch.groupby(batch["seq"] // self.stretch)))
        stretches, last, turn = self.order.get() if self.order.exists() else ([], [], 0)
        known = dict(zip(stretches, last, strict=True))
        stretches = sorted({*stretches, *map(int, new)})
        changes, changed, before = [], False, None
        first = bisect_left(stretches, min(new))
        if first:
            before = known[stretches[first - 1]]
        for number in stretches[first:]:
            if changed or number in new:
                parts = [pd.DataFrame(dict(zip(batch.columns, self.rows.getValue((number,)), strict=True)))] if number in known else []
                table = pd.concat([*parts, *([new[number]] if number in new else [])]).drop_duplicates("seq").sort_values("seq", ignore_index=True)
                start = None if before is None else pd.Timestamp(before, unit="us")
                sent, end = cooldown_fold(table["ts"].to_numpy().astype("datetime64[us]"), start, COOLDOWN)
                changes.append(table.assign(sent=sent)[table["sent"].to_numpy(bool) != sent])
                self.rows.updateValue((number,), tuple(table.assign(sent=sent)[c].tolist() for c in batch.columns))
                after = int(end.asm8.astype("datetime64[us]").astype(np.int64))
                changed = known.get(number) != after
                known[number] = after
            before = known[number]
        self.order.update((stretches, [known[n] for n in stretches], turn + 1))
        found = pd.concat(changes)
        yield pd.DataFrame({
            "series_id": key[0], "level": key[1], "seq": found["seq"], "ts": pd.to_datetime(found["ts"], unit="us"),
            "aqi": found["aqi"].astype("int32"), "sent": found["sent"], "turn": turn,
        })

    def close(self) -> None:
        """Nothing to release."""


def read_alert_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The alerts a monitor has sent and not taken back; none where it has written nothing yet."""
    log = spark.read.schema(CHANGES).parquet(log_path) if exists(spark, log_path) else spark.createDataFrame([], CHANGES)
    latest = log.groupBy("series_id", "level", "seq", "ts", "aqi").agg(F.max_by("sent", "turn").alias("sent"))
    return as_alert_log(latest.where("sent"))


def start_alert_monitor(
    readings_stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True, stretch: int = STRETCH
) -> StreamingQuery:
    """Start the monitor, which appends to the log in ``log_path``; ``read_alert_log`` reads the alerts.

    The state needs Spark's RocksDB store, which is set for the session.
    """
    spark = readings_stream.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    changes = alerting_rows(readings_stream).groupBy(*KEYS).transformWithStateInPandas(
        CooldownState(stretch), outputStructType=CHANGES, outputMode="Append", timeMode="None"
    )
    writer = changes.writeStream.format("parquet").option("path", log_path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _alert_monitor_sql() -> str:
    from aerolens.functions.index import ADVICE

    lvl = "CASE WHEN aqi >= 300 THEN 'hazardous' WHEN aqi >= 200 THEN 'very_unhealthy' WHEN aqi >= 150 THEN 'unhealthy' END"
    title = "CASE level " + " ".join(f"WHEN '{k}' THEN '{k.replace('_', ' ').title()}'" for k in ADVICE) + " END"
    text = "CASE level " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ADVICE.items()) + " END"
    return (
        "WITH RECURSIVE d AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1), "
        f"al AS (SELECT series_id, seq, timezone('UTC', ts) AS ts, aqi, {lvl} AS level FROM d WHERE ts IS NOT NULL AND aqi IS NOT NULL), "
        "o AS (SELECT *, row_number() OVER (PARTITION BY series_id, level ORDER BY seq) AS i FROM al WHERE level IS NOT NULL), "
        "walk(series_id, level, i, seq, ts, aqi, last_sent, sent) AS (SELECT series_id, level, i, seq, ts, aqi, ts, true FROM o WHERE i = 1 "
        "UNION ALL SELECT o.series_id, o.level, o.i, o.seq, o.ts, o.aqi, CASE WHEN o.ts > walk.last_sent + INTERVAL 6 HOUR THEN o.ts ELSE walk.last_sent END, "
        "o.ts > walk.last_sent + INTERVAL 6 HOUR FROM walk JOIN o ON o.series_id = walk.series_id AND o.level = walk.level AND o.i = walk.i + 1) "
        "SELECT series_id, seq, ts, upper(replace(level, '_', ' ')) AS level, round_even(CAST(aqi AS DOUBLE), 0) AS aqi, "
        f"printf('%s air quality (index %d). %s', {title}, aqi, {text}) AS message FROM walk WHERE sent"
    )


ALERT_MONITOR_SQL = _alert_monitor_sql()
