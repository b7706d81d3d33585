"""The chunked cooldown equals the plain fold, whatever the chunk boundaries."""

import numpy as np
import pandas as pd

from aerolens.operators import alerts as AL
from aerolens.operators.alerts import cooldown_fold
from aerolens.operators.cooldown import apply_summary, chunk_summary
from aerolens.operators.store_merge import STORE_CTE
from aerolens.plans.common import store
from aerolens.sources.tables import read_table
from aerolens.streaming.alert_monitor import ALERT_MONITOR_SQL, as_alert_log, sent_alerts_batch
from tests.oracle import assert_same

HOUR_US = 3600 * 10**6


def test_chunk_summaries_compose_like_the_fold():
    rng = np.random.default_rng(3)
    cooldown = 6 * HOUR_US
    for trial in range(200):
        n = int(rng.integers(1, 60))
        ts = rng.integers(0, 48 * HOUR_US, n)
        if trial % 2:
            ts = np.sort(ts)
        cuts = sorted(set(rng.integers(1, n + 1, 3).tolist() + [n]))
        state, start, sent_all = None, 0, []
        for c in cuts:
            part = ts[start:c]
            if len(part) == 0:
                continue
            first, pieces = chunk_summary(part, cooldown)
            incoming = None if state is None else pd.Timestamp(int(state), unit="us")
            sent, last = cooldown_fold(pd.to_datetime(part, unit="us").to_numpy(), incoming)
            expected = None if last is None else int(pd.Timestamp(last).value // 1000)
            state = apply_summary(state, first, pieces, cooldown)
            assert state == expected
            sent_all += list(sent)
            start = c
        full, _ = cooldown_fold(pd.to_datetime(ts, unit="us").to_numpy(), None)
        assert list(full) == sent_all


def test_small_chunks_on_the_odd_tables(spark, odd):
    assert_same(AL.alert_cooldown(store(spark, odd), chunk_days=1), AL.alert_cooldown_sql(STORE_CTE), odd, ["series_id", "ts"])
    alerts = as_alert_log(sent_alerts_batch(read_table(spark, odd, "readings"), chunk_rows=997))
    assert_same(alerts, ALERT_MONITOR_SQL, odd, ["seq"])
