"""Reports from monthly summaries equal those over the stored hours, also after late rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from aerolens.operators import reports as R
from aerolens.plans.common import readings
from aerolens.plans.dashboard import run_index_report
from aerolens.sources.index_summaries import IndexSummaries
from aerolens.sources.store import HourlyStore


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: tuple(map(str, r[:2])))


def _equal(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


def test_sections_equal_the_reports_and_only_changed_months_are_read(spark, odd, tmp_path):
    store, summaries = HourlyStore(spark, str(tmp_path / "store")), IndexSummaries(spark, str(tmp_path / "summaries"))
    every = readings(spark, odd)
    late = (F.col("seq") % 5 == 0) & (F.date_format("ts", "yyyy-MM") == "2026-09")
    store.upsert(every.where(~F.coalesce(late, F.lit(False))), now=dt.datetime(2026, 11, 1))
    assert summaries.refresh(store)["full"]
    now = dt.datetime(2026, 11, 2)
    assert store.upsert(every.where(late), now=now)["stored"] > 0
    assert run_index_report(summaries, store, str(tmp_path / "report"), since=now) == {"full": False, "months": 1}
    for name in summaries.sections():
        want = getattr(R, name)(store.table())
        got = spark.read.parquet(str(tmp_path / "report" / name))
        assert got.columns == want.columns
        got, want = _rows(got), _rows(want)
        assert len(got) == len(want) > 0
        for g, w in zip(got, want, strict=True):
            assert all(map(_equal, g, w)), (name, g, w)
