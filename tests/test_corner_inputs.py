"""Inputs on an edge: histogram bounds, odd elements in archive arrays, tables given by URI."""

import json
import os

from aerolens.operators.reports import histogram
from aerolens.plans import streams


def test_histogram_counts_a_value_on_an_edge_in_the_upper_bin(spark):
    store = spark.createDataFrame([("s", 10), ("s", 33), ("s", 56)], "series_id string, aqi int")
    full = {r["bin"]: r for r in histogram(store).where("hours > 0").collect()}
    assert sorted(full) == [1, 16, 30]
    assert abs(full[16]["lower"] - 33) < 1e-9


def test_streams_read_tables_given_by_uri(spark, odd):
    plain = streams.alert_monitor(spark, odd).count()
    assert plain > 0 and streams.alert_monitor(spark, "file://" + os.path.realpath(odd)).count() == plain
