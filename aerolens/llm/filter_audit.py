"""What each text filter removes, in every order in which the filters could be applied.

Filters overlap: a short text is often a repeated one too, so what a filter removes depends on those before it. The
documents are read once, into a count per set of failed filters. All orders are then enumerated on these few counts by
a recursive query: it extends each prefix of filters by every filter not yet used, and each level of the recursion
gives the figures of that step.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import saved
from aerolens.session import ship_package

FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, copy; bit i of a mask stands for filter i
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that begin no character
COPY_BIT = 1 << FILTERS.index("E")

# Every prefix of the filters with its figures. ``cells`` has a row per part, with the counts of each mask.
STEPS_SQL = """
WITH RECURSIVE steps AS (
  SELECT part, '' AS prefix, 0 AS applied, 0 AS step, '' AS filter, 0L AS kept, 0L AS removed, 0L AS redundant,
         0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM {cells}
  UNION ALL
  SELECT s.part, concat(s.prefix, s.letter), s.applied | s.bit, s.step + 1, s.letter,
         aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & (s.applied | s.bit) = 0, x.docs, 0L)),
         aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & s.bit != 0 AND x.mask & s.applied = 0, x.docs, 0L)),
         aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & s.bit != 0 AND x.mask & s.applied != 0, x.docs, 0L)),
         aggregate(c.cells, 0L, (n, x) -> n + if(x.mask = s.bit, x.docs, 0L)),
         aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & s.bit != 0 AND x.mask & s.applied = 0, x.good, 0L)),
         aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & s.bit != 0 AND x.mask & s.applied = 0, x.toxic, 0L))
  FROM (
    SELECT part, prefix, applied, step, substring('ABCDE', i + 1, 1) AS letter, shiftleft(1, i) AS bit
    FROM steps LATERAL VIEW explode(sequence(0, 4)) AS i
    WHERE applied & shiftleft(1, i) = 0
  ) s JOIN {cells} c ON s.part = c.part
)
SELECT * FROM steps WHERE step > 0
"""


def text_mask(text: bytes | None) -> int:
    """The filters that a text fails by itself, as bits."""
    text = text or b""
    words = text.split()
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITAL_PERCENT * len(text.translate(None, CONTINUATION)),
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def _masks(texts: pa.Array) -> pa.Array:
    return pa.array([text_mask(t) for t in texts.cast(pa.binary()).to_pylist()], pa.int32())


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Each document's id, ``part`` and ``mask`` of failed filters. Null texts are empty, null parts the empty string.

    A document fails the copy filter if a smaller id has the same text; null ids are larger than any other. The
    smallest ids are found per text and joined back by id, so thousands of copies are no hot key.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.arrow_udf(_masks, "int")(text).alias("mask"), F.sha2(text, 256).alias("digest"))
    rows = saved(rows, "masks")
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.lit(0).alias("copy")).withColumnRenamed("digest", "of")
    joined = rows.join(first, F.col("id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("of")), "left")
    return joined.select("id", "part", F.col("mask").bitwiseOR(F.coalesce("copy", F.lit(COPY_BIT))).alias("mask"))


def mask_cells(masks: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per part and mask, as one array a part: documents, good ones and toxic ones by their labels.

    A repeated label counts once, and a document is good or toxic if any of its labels says so.
    """

    def says(name: str) -> Column:
        return F.coalesce(F.max((F.col(name) == 1).cast("long")), F.lit(0)).alias(name)

    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(says("quality"), says("toxic"))
    counts = masks.join(known, "id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    return counts.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))


def order_figures(cells: DataFrame) -> DataFrame:
    """One row per part, order of all filters and step: the figures of the filter applied in that step.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but gone before), ``unique_fails`` (failing
    nothing else), ``good_lost`` and ``toxic_lost`` of those removed, and ``shapley``: what the filter removes, summed
    over all orders.
    """
    spark = cells.sparkSession
    cells = saved(cells, "cells")
    prefixes = sum(accumulate(range(len(FILTERS), 0, -1), lambda a, b: a * b)) + 1
    name = "spark.sql.cteRecursionRowLimit"
    limit = spark.conf.get(name)
    try:  # the rows of the recursion are known: so many prefixes a part
        spark.conf.set(name, max(int(limit), prefixes * cells.count()))
        steps = saved(spark.sql(STEPS_SQL, cells=cells), "steps")
    finally:
        spark.conf.set(name, limit)
    orders = steps.where(F.length("prefix") == len(FILTERS)).select("part", F.col("prefix").alias("filter_order"))
    places = F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    every = orders.select("part", "filter_order", places).withColumn("prefix", F.expr("substring(filter_order, 1, step)"))
    full = every.join(steps.drop("step"), ["part", "prefix"])
    shapley = full.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return full.join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures of every order of the filters over whole texts, per language. An empty table gives no rows."""
    return order_figures(mask_cells(failed_filters(docs), labels))
