"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words. A document is taken ``target / size of its source`` times:
the whole part always, the rest with that probability. The cube method rounds these probabilities to 0
or 1 along directions that change neither the number of documents nor the number of words expected
(Deville and Tillé 2004). Blocks of a source are rounded independently, each leaving at most two
documents undecided. Those are dealt into blocks again until one block holds all of a source's, with a few
ordinary documents kept back, and are rounded largest first, so that the small ones bring the source's words
to its target.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.common import WORD_PATTERN, numbered, row_hash, saved
from aerolens.session import ship_package

WEIGHTS = (1, 2, 3)  # of the sources in code point order, repeating
MAX_REPEATS = 3
BLOCK_ROWS = 2_000
KEPT_BACK = 256  # documents per source that the landing may use to make up for a very long one
EDGE = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target per source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources share all words by weight; none goes above
    ``MAX_REPEATS`` times its own size, and what is over is shared again by weight. That is one common
    level times the weight wherever the limit doesn't hold, so the level is found from running sums over
    the sources in the order in which they reach their limits. One row per source; null is a source and
    comes last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), ((place - 1) % len(WEIGHTS) + 1).cast("int"))
    limit = (MAX_REPEATS * F.col("source_size")).cast("double")
    ranked = totals.withColumn("weight", weight).withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy("full_at", F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    # The level if exactly the sources before this one are full.
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(upto), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(upto), F.lit(0))
    levels = ranked.withColumn("level", left / open_weight).withColumn("turn", F.row_number().over(order))
    # The first in this order whose level is below its limit has it right, whoever else gets full at the same level.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("turn", "level"))).over(every)["level"]
    return levels.withColumn("common", level).select("source", "source_size", F.least("limit", F.col("common") * F.col("weight")).alias("target"))


def cube_flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round probabilities to 0 or 1 in place, keeping their sum and their size-weighted sum.

    Three open documents always allow such a move; at most two stay open.
    """
    waiting = [i for i in range(len(p)) if EDGE < p[i] < 1 - EDGE][::-1]
    chance = iter(rng.random(2 * len(waiting) + 4).tolist())
    values, sizes = p.tolist(), size.tolist()
    held: list[int] = []
    while True:
        while waiting and len(held) < 3:
            held.append(waiting.pop())
        if len(held) < 3:
            break
        a, b, c = held
        # Orthogonal to (1, 1, 1) and to the sizes; for equal sizes any shift within a pair will do.
        step = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(step):
            step = (1, -1, 0)
        up = min((1 - values[i]) / d if d > 0 else values[i] / -d for i, d in zip(held, step, strict=True) if d)
        down = min(values[i] / d if d > 0 else (1 - values[i]) / -d for i, d in zip(held, step, strict=True) if d)
        move = up if next(chance) * (up + down) < down else -down
        for i, d in zip(held, step, strict=True):
            x = values[i] + move * d
            values[i] = 0.0 if x < EDGE else 1.0 if x > 1 - EDGE else x
        held = [i for i in held if 0 < values[i] < 1]
    p[:] = values
    return p


def _fly(frame: pd.DataFrame) -> pd.DataFrame:
    """Round a block; the first block of a source keeps some ordinary documents back for the landing."""
    frame = frame.sort_values(["chance", "size", "unit"], ignore_index=True)
    p, size = frame["p"].to_numpy(float, copy=True), frame["size"].to_numpy(float)
    flying = np.ones(len(frame), bool)
    if frame["block"].iloc[0] == 0:
        flying[np.flatnonzero(size <= np.quantile(size, 0.75))[: min(KEPT_BACK, len(frame) // 2)]] = False
    rng = np.random.default_rng([int(size.sum()) % 2**32, len(frame)])
    p[flying] = cube_flight(p[flying], size[flying], rng)
    return frame.assign(p=p)


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round what is open, largest first, each to the side that makes up for those before it."""
    p, owed = p.copy(), 0.0
    for i in np.lexsort((np.arange(len(p)), -size)):
        if 0 < p[i] < 1:
            owed += p[i] * size[i]
            p[i] = float(2 * owed >= size[i])
            owed -= p[i] * size[i]
    return p


def _land(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["chance", "size", "unit"], ignore_index=True)
    return frame.assign(p=land(frame["p"].to_numpy(float), frame["size"].to_numpy(float)))


def balanced_copies(units: DataFrame) -> DataFrame:
    """How often to take each unit: ``unit`` and ``copies``.

    ``units`` has ``unit`` (its number), ``chance`` (a hash of its contents), ``source``, ``size`` and ``rate``, the
    expected number of copies. A source's rows are dealt over blocks by their hashes, so a source of any size is
    spread over tasks, and the outcome doesn't depend on how the table is partitioned.
    """
    whole = F.floor(F.col("rate") + EDGE)
    p = F.greatest(F.col("rate") - whole, F.lit(0.0))
    undecided = units.select("source", "unit", "chance", "size", whole.alias("whole"), p.alias("p"))
    shape = "source string, block long, unit long, chance long, size long, whole long, p double"
    decided = []
    while True:
        n = undecided.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        block = F.pmod(F.xxhash64("chance", F.lit(len(decided))), F.col("blocks")).alias("block")
        dealt = undecided.join(n, F.col("source").eqNullSafe(F.col("of"))).select("source", block, "unit", "chance", "size", "whole", "p")
        flown = saved(dealt.groupBy("source", "block").applyInPandas(_fly, shape), "flight")
        decided.append(flown.where("p = 0 OR p = 1"))
        undecided = flown.where("p > 0 AND p < 1").drop("block")
        if (undecided.groupBy("source").count().agg(F.max("count")).first()[0] or 0) <= BLOCK_ROWS:
            break
    landed = undecided.withColumn("block", F.lit(0).cast("long")).select(*flown.columns).groupBy("source").applyInPandas(_land, shape)
    return reduce(DataFrame.union, [*decided, landed]).select("unit", (F.col("whole") + F.col("p").cast("long")).alias("copies"))


def _plan(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes, targets per source and copies per unit, of rows with ``unit``, ``chance``, ``doc_id``, ``source`` and ``text``."""
    ship_package(rows.sparkSession)
    sizes = saved(rows.select("unit", "chance", "doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")), "sizes")
    targets = saved(source_targets(sizes), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    of = targets.select(F.col("source").alias("of"), rate.alias("rate"))
    units = sizes.join(of, F.col("source").eqNullSafe(F.col("of"))).select("unit", "chance", "source", "size", "rate")
    return sizes, targets, balanced_copies(units)


def mix_sources(docs: DataFrame) -> DataFrame:
    """What the mix takes of each row: ``doc_id, size, source_size, target, taken``, sizes in words.

    Null texts have no words; null sources are one source. Repeated rows are decided one by one. Reruns agree: the
    random choices are seeded by the rows. An empty table gives no rows.
    """
    content = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    rows, targets, copies = _plan(content.withColumns({"unit": F.monotonically_increasing_id(), "chance": row_hash("row", docs.columns)}))
    of = targets.withColumnRenamed("source", "of")
    return (
        rows.join(copies, "unit")
        .join(of, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed documents in their own columns, each repeated as often as the mix takes it."""
    rows = numbered(docs, "numbered")
    hashed = rows.select(F.col("number").alias("unit"), row_hash("row", docs.columns).alias("chance"), "row.doc_id", "row.source", "row.text")
    _sizes, _targets, copies = _plan(hashed)
    chosen = rows.join(copies.where("copies > 0").withColumnRenamed("unit", "number"), "number")
    return chosen.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
