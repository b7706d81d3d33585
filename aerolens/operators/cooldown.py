"""The alert cooldown split into chunks, so one busy station never lands in one task.

Per (station, level), alerting rows are taken in order; a row is sent when nothing was sent yet or
its time is more than the cooldown after the last sent time. The only state is the last sent time,
and a chunk of the sequence acts on it as a step function: the first row whose time exceeds
``state + cooldown`` is sent, and from there the chunk's own rows decide the rest. So:

1. per chunk (in parallel): for every row, the chain end reached when entry is at that row, and the
   step function as (time bound, outgoing state) pieces over the running-maximum rows — compact,
   because chains entered close together end at rows in the chunk's last cooldown window;
2. per station and level: propagate the state through its chunk summaries in order (small);
3. per chunk (in parallel): fold the rows again from the known incoming state.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.operators.alerts import COOLDOWN, cooldown_fold

_US = np.timedelta64(1, "us")


def _micros(ts: pd.Series) -> np.ndarray:
    return (pd.to_datetime(ts).to_numpy().astype("datetime64[us]") - np.datetime64(0, "us")) // _US


def chunk_summary(ts_us: np.ndarray, cooldown_us: int) -> tuple[int, list[tuple[int, int]]]:
    """(end state when entering at the first row, [(bound, end state)]): with incoming state s the
    entry is the first row with time > s + cooldown; pieces are ordered by bound and say "if
    s + cooldown < bound, the outgoing state is end state" (first matching piece wins)."""
    n = len(ts_us)
    nxt = np.full(n, -1, dtype=np.int64)
    # Next row j > i with ts[j] > ts[i] + cooldown. Going right to left, the stack holds the running
    # maxima of the suffix (read left to right); it is kept as negated times, ascending from bottom to
    # top, so the first row above a target is found by bisection.
    stack_ts: list[int] = []
    stack_idx: list[int] = []
    for i in range(n - 1, -1, -1):
        p = bisect.bisect_left(stack_ts, -(int(ts_us[i]) + cooldown_us)) - 1
        if p >= 0:
            nxt[i] = stack_idx[p]
        while stack_ts and -stack_ts[-1] <= ts_us[i]:
            stack_ts.pop()
            stack_idx.pop()
        stack_ts.append(-int(ts_us[i]))
        stack_idx.append(i)
    end = np.empty(n, dtype=np.int64)
    for i in range(n - 1, -1, -1):
        end[i] = ts_us[i] if nxt[i] < 0 else end[nxt[i]]
    pieces: list[tuple[int, int]] = []
    running = None
    for i in range(n):
        if running is None or ts_us[i] > running:
            running = ts_us[i]
            if pieces and pieces[-1][1] == end[i]:
                pieces[-1] = (int(ts_us[i]), int(end[i]))
            else:
                pieces.append((int(ts_us[i]), int(end[i])))
    return int(end[0]), pieces


def apply_summary(state: int | None, first_end: int, pieces: list[tuple[int, int]], cooldown_us: int) -> int | None:
    """Outgoing state of a chunk for an incoming state (None: nothing sent before)."""
    if state is None:
        return first_end
    threshold = state + cooldown_us
    bounds = [b for b, _ in pieces]
    k = bisect.bisect_right(bounds, threshold)
    return pieces[k][1] if k < len(pieces) else state


def chunked_cooldown(alerting: DataFrame, keys: list[str], order: str, chunk: str, cooldown=COOLDOWN) -> DataFrame:
    """Sent alerting rows (``keys``, ``order``, ``ts``) with the cooldown applied in ``order`` within
    each key, computed chunk by chunk (``chunk`` column, increasing along ``order``)."""
    cooldown_us = int(pd.Timedelta(cooldown) / pd.Timedelta(microseconds=1))
    group = keys + [chunk]
    key_schema = ", ".join(f"{k} string" for k in keys)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        first, pieces = chunk_summary(_micros(pdf["ts"]), cooldown_us)
        row = {k: pdf[k].iloc[0] for k in group}
        row["first_end"] = first
        row["bounds"] = [b for b, _ in pieces]
        row["ends"] = [e for _, e in pieces]
        return pd.DataFrame([row])

    summaries = alerting.groupBy(*group).applyInPandas(
        summarise, f"{key_schema}, {chunk} long, first_end long, bounds array<long>, ends array<long>"
    )

    def propagate(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(chunk)
        state = None
        incoming = []
        for r in pdf.itertuples(index=False):
            incoming.append(state)
            state = apply_summary(state, int(r.first_end), list(zip(r.bounds, r.ends)), cooldown_us)
        out = pdf[group].copy()
        out["incoming"] = pd.array(incoming, dtype="Int64")
        return out

    states = summaries.groupBy(*keys).applyInPandas(propagate, f"{key_schema}, {chunk} long, incoming long")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        inc = pdf["incoming"].iloc[0]
        start = None if pd.isna(inc) else pd.Timestamp(int(inc), unit="us")
        sent, _ = cooldown_fold(pdf["ts"].to_numpy(), start, cooldown)
        return pdf.loc[sent, keys + ([order] if order != "ts" else []) + ["ts"]]

    joined = alerting.join(states, group, "left")
    if order == "ts":
        return joined.groupBy(*group).applyInPandas(fold, f"{key_schema}, ts timestamp")
    return joined.groupBy(*group).applyInPandas(fold, f"{key_schema}, {order} long, ts timestamp")
