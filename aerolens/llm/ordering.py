"""Places in sorted order, for groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.common import saved


def with_places(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add each row's ``place`` in its group, from 0 in the order of the columns, and the group's ``width`` in rows.

    The table is cut into sorted ranges of about equal size wherever a group begins or ends. A range counts its
    own rows, and what lies before it in a group is a running sum over ranges, of which there are as many as
    tasks. Rows equal in all columns of the order come in any order. ``group`` must not hold nulls.
    """
    keys = [group, *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    dealt = saved(dealt.withColumn("range", F.shiftright("at", 33)), "sorted")  # the id's upper bits number the partitions
    spans = dealt.groupBy(group, "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    ranges = Window.partitionBy(group)
    before = F.sum("rows").over(ranges.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(group, "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(ranges).alias("width"))
    return dealt.join(spans, [group, "range"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "width")
