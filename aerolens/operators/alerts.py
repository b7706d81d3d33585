"""Health alerts: levels, the per-level cooldown and summaries of the alert log.

The cooldown is sequential per (series_id, level): an alerting row is sent when nothing of that
level was sent before, or when it is more than six hours after the last *sent* one (suppressed rows
do not restart the timer). In batch the fold is split into chunks of time (see ``cooldown``) so a
station's history spreads over tasks; the streaming monitor runs the same fold from the last sent
time in its alert log.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.index import ALERTING_LEVELS, alert_level

COOLDOWN = pd.Timedelta(hours=6)


def cooldown_fold(ts: np.ndarray, last_sent: pd.Timestamp | None, cooldown: pd.Timedelta = COOLDOWN):
    """Sent flags for alerting times taken in order, and the last sent time afterwards."""
    times = np.asarray(pd.to_datetime(ts), "datetime64[us]").astype(np.int64)
    wait = cooldown // pd.Timedelta(microseconds=1)
    last = None if last_sent is None or pd.isna(last_sent) else pd.Timestamp(last_sent).value // 1000
    sent = np.zeros(len(times), dtype=bool)
    # The next alert sent is the first that beats the last one by more than the wait; all before it are earlier,
    # so the highest time so far beats it there first too.
    peaks = np.maximum.accumulate(times)
    i = 0 if last is None else int(np.searchsorted(peaks, last + wait, "right"))
    while i < len(times):
        sent[i], last = True, int(times[i])
        i = int(np.searchsorted(peaks, last + wait, "right"))
    return sent, None if last is None else pd.Timestamp(last, unit="us")


def alert_cooldown(store: DataFrame, chunk_days: int = 366) -> DataFrame:
    """Outcome of every stored hour: 'sent', 'suppressed' (within six hours of the last sent alert of
    its level) or 'none' (its level does not alert).

    The fold runs chunk by chunk (``chunk_days`` of time per chunk, see ``cooldown``): the store holds at
    most one row per hour, so a chunk of a year is at most 8,784 rows per station and level, and a long
    history is spread over tasks.
    """
    from aerolens.operators.cooldown import chunked_cooldown

    levelled = store.select("series_id", "ts", "aqi", alert_level(F.col("aqi")).alias("level"))
    chunk = F.floor(F.unix_micros("ts") / F.lit(chunk_days * 86_400_000_000)).cast("long")
    alerting = levelled.where(F.col("level").isin(ALERTING_LEVELS)).select("series_id", "level", "ts", chunk.alias("chunk"))
    sent = chunked_cooldown(alerting, ["series_id", "level"], "ts", "chunk").select("series_id", "ts", F.lit("sent").alias("outcome"))
    joined = levelled.join(sent, ["series_id", "ts"], "left")
    outcome = (
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(F.col("level").isin(ALERTING_LEVELS), F.lit("suppressed"))
        .otherwise(F.lit("none"))
    )
    return joined.select("series_id", "ts", "aqi", "level", outcome.alias("outcome"))


def alert_cooldown_sql(store_cte: str) -> str:
    """DuckDB check SQL: the cooldown as a recursive walk over each group's alerting rows."""
    lvl = (
        "CASE WHEN aqi >= 300 THEN 'hazardous' WHEN aqi >= 200 THEN 'very_unhealthy' WHEN aqi >= 150 THEN 'unhealthy' "
        "WHEN aqi >= 100 THEN 'moderate' ELSE 'good' END"
    )
    return (
        "WITH RECURSIVE " + store_cte + f", lv AS (SELECT series_id, ts, aqi, {lvl} AS level FROM store), "
        "al AS (SELECT series_id, level, ts, row_number() OVER (PARTITION BY series_id, level ORDER BY ts) AS i FROM lv "
        "WHERE level IN ('hazardous', 'very_unhealthy', 'unhealthy')), "
        "walk(series_id, level, i, ts, last_sent, sent) AS (SELECT series_id, level, i, ts, ts, true FROM al WHERE i = 1 "
        "UNION ALL SELECT al.series_id, al.level, al.i, al.ts, CASE WHEN al.ts > walk.last_sent + INTERVAL 6 HOUR THEN al.ts ELSE walk.last_sent END, "
        "al.ts > walk.last_sent + INTERVAL 6 HOUR FROM walk JOIN al ON al.series_id = walk.series_id AND al.level = walk.level AND al.i = walk.i + 1) "
        "SELECT lv.series_id, lv.ts, lv.aqi, lv.level, CASE WHEN walk.sent IS NULL THEN 'none' WHEN walk.sent THEN 'sent' ELSE 'suppressed' END AS outcome "
        "FROM lv LEFT JOIN walk ON walk.series_id = lv.series_id AND walk.ts = lv.ts"
    )


def alert_summary(alert_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Alerts sent and the last alert time per station (0 and NULL without alerts), with counts per level."""
    per_level = alert_log.groupBy("series_id", "level").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
    per_series = per_level.groupBy("series_id").agg(
        F.sum("n").alias("alerts"),
        F.max("last").alias("last_alert"),
        F.map_from_entries(F.collect_list(F.struct("level", "n"))).alias("by_level"),
    )
    ids = stations.select("series_id").union(alert_log.select("series_id")).distinct()
    joined = ids.join(per_series, "series_id", "left")
    return joined.select(
        "series_id",
        F.coalesce(F.col("alerts"), F.lit(0).cast("long")).alias("alerts"),
        "last_alert",
        F.coalesce(F.col("by_level"), F.create_map().cast("map<string,bigint>")).alias("by_level"),
    )


ALERT_SUMMARY_SQL = (
    "WITH ids AS (SELECT series_id FROM stations UNION SELECT series_id FROM alert_log), "
    "pl AS (SELECT series_id, level, count(*) AS n, max(ts) AS last FROM alert_log GROUP BY ALL), "
    "ps AS (SELECT series_id, sum(n) AS alerts, max(last) AS last_alert, map_from_entries(list(struct_pack(k := level, v := n))) AS by_level FROM pl GROUP BY series_id) "
    "SELECT ids.series_id, CAST(coalesce(ps.alerts, 0) AS BIGINT) AS alerts, timezone('UTC', ps.last_alert) AS last_alert, "
    "coalesce(ps.by_level, MAP {}::MAP(VARCHAR, BIGINT)) AS by_level FROM ids LEFT JOIN ps USING (series_id)"
)
