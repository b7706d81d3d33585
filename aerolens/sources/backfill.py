"""Archive backfill planning: which date ranges each station needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def backfill_ranges(stations: DataFrame, as_of: dt.date, days: int = 90, chunk_days: int = 30, recent_days: int = 5) -> DataFrame:
    """Archive ranges ``[s, least(s + chunk, as_of - recent)]`` with ``s`` stepping ``chunk + 1`` days
    from ``as_of - days`` while ``s < as_of - recent``, then the recent range ``[as_of - recent, as_of]``.

    Both ends are inclusive dates; ``range_no`` counts from 1. Each station expands locally through
    ``sequence``, with no join.
    """
    start = F.date_sub(F.lit(as_of), days)
    cutoff = F.date_sub(F.lit(as_of), recent_days)
    n_archive = F.greatest(F.ceil(F.datediff(cutoff, start) / F.lit(chunk_days + 1)).cast("int"), F.lit(0))
    starts = F.transform(
        F.sequence(F.lit(0), F.greatest(n_archive - 1, F.lit(0))),
        lambda i: F.struct(
            (i + 1).alias("range_no"),
            F.lit("archive").alias("kind"),
            F.date_add(start, i * (chunk_days + 1)).alias("start_date"),
            F.least(F.date_add(start, i * (chunk_days + 1) + chunk_days), cutoff).alias("end_date"),
        ),
    )
    archive = F.when(n_archive > 0, starts).otherwise(F.array())
    recent = F.array(
        F.struct(
            (n_archive + 1).alias("range_no"),
            F.lit("recent").alias("kind"),
            cutoff.alias("start_date"),
            F.lit(as_of).alias("end_date"),
        )
    )
    return stations.select("series_id", F.inline(F.concat(archive, recent)))


def backfill_ranges_sql(as_of: dt.date, days: int = 90) -> str:
    """DuckDB check SQL, written as a recursive walk over chunk starts."""
    a = f"DATE '{as_of:%Y-%m-%d}'"
    return (
        f"WITH RECURSIVE ch(series_id, range_no, s) AS (SELECT series_id, 1, CAST({a} - INTERVAL {days} DAY AS DATE) FROM stations "
        f"WHERE {a} - INTERVAL {days} DAY < {a} - INTERVAL 5 DAY "
        f"UNION ALL SELECT series_id, range_no + 1, CAST(s + INTERVAL 31 DAY AS DATE) FROM ch WHERE s + INTERVAL 31 DAY < {a} - INTERVAL 5 DAY), "
        f"arch AS (SELECT series_id, CAST(range_no AS INTEGER) AS range_no, 'archive' AS kind, s AS start_date, "
        f"CAST(least(s + INTERVAL 30 DAY, {a} - INTERVAL 5 DAY) AS DATE) AS end_date FROM ch), "
        "cnt AS (SELECT st.series_id, count(arch.series_id) AS n FROM stations st LEFT JOIN arch USING (series_id) GROUP BY st.series_id) "
        f"SELECT * FROM arch UNION ALL SELECT series_id, CAST(n + 1 AS INTEGER), 'recent', CAST({a} - INTERVAL 5 DAY AS DATE), {a} FROM cnt"
    )
