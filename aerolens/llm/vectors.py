"""Near-duplicate embeddings by cosine, through binary codes of randomly rotated vectors.

The signs of a rotated vector are its code; one number beside it, the inner product of the vector with its own
code, makes code products unbiased estimates of inner products, with a known error bound (Gao and Long 2024).
First, tables over samples of code bits bring near vectors together and chain them into clusters, moving codes
only. In a cluster, vectors close to a pivot form a ball whose members all link, so dense groups aren't compared
pair by pair. Balls are compared by their centres. The estimates rule out pairs whose upper bound stays below the
threshold, and all others are recomputed exactly in double precision; only balls that link in part are opened.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aerolens.llm.buckets import bucket_edges
from aerolens.llm.common import saved
from aerolens.llm.components import connected_components
from aerolens.session import ship_package

MIN_COSINE = 0.98
CODE_WORDS = 4  # of 64 bits
TABLE_BITS = 14
MISS = 1e-6  # chance that a pair at the threshold meets in no table
BOUND = 5.5  # standard errors on an estimate
BLOCK = 1024  # vectors compared with as many others by one task
LEAD_BITS = 8  # signs that choose a vector's second pivot
MARGIN = 1e-6  # of an angle, far above what rounding can change
_COMPARED = ["node", "copies", "v", "signs", "factor"]


@lru_cache(maxsize=256)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation."""
    q, r = np.linalg.qr(np.random.default_rng([size, seed]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def sign_code(vector: np.ndarray) -> list[int]:
    """Signs under as many rotations as fill the code, as signed 64-bit words."""
    need = 64 * CODE_WORDS
    turns = [rotation(len(vector), seed) @ vector > 0 for seed in range(-(-need // len(vector)))]
    return np.packbits(np.concatenate(turns)[:need]).view(">i8").tolist()


def correction(vector: np.ndarray) -> tuple[bytes, float]:
    """Signs under the first rotation, and the inner product of the unit vector with them as a unit vector."""
    turned = rotation(len(vector), 0) @ (vector / np.linalg.norm(vector))
    return np.packbits(turned > 0).tobytes(), float(np.abs(turned).sum() / math.sqrt(len(vector)))


def _codes(vector: Column) -> Column:
    kind = pa.struct([("code", pa.list_(pa.int64())), ("signs", pa.binary()), ("factor", pa.float64())])

    @F.arrow_udf("code array<long>, signs binary, factor double")
    def of(vectors: pa.Array) -> pa.Array:
        rows = [np.array(v, float) for v in vectors.to_pylist()]
        return pa.array([dict(zip(("code", "signs", "factor"), (sign_code(v), *correction(v)), strict=True)) for v in rows], kind)

    return of(vector)


def table_masks(min_cosine: float, seed: int = 11) -> list[list[int]]:
    """Bits that each table looks at: as many tables as keep a missed pair below ``MISS``."""
    same = (1 - math.acos(min_cosine) / math.pi) ** TABLE_BITS
    rng = np.random.default_rng(seed)
    masks = []
    for _ in range(math.ceil(math.log(MISS) / math.log(1 - same))):
        bits = np.zeros(64 * CODE_WORDS, np.uint8)
        bits[rng.choice(len(bits), TABLE_BITS, replace=False)] = 1
        masks.append(np.packbits(bits).view(">i8").tolist())
    return masks


def code_radius(min_cosine: float) -> int:
    """Differing bits that a pair at the threshold stays within, by six standard deviations."""
    bits, p = 64 * CODE_WORDS, math.acos(min_cosine) / math.pi
    return math.ceil(bits * p + 6 * math.sqrt(bits * p * (1 - p)))


def cosines(first: pd.DataFrame, second: pd.DataFrame, least: np.ndarray) -> np.ndarray:
    """Exact cosines of all pairs that may reach ``least``; -2 for those that the stored codes rule out."""
    left, right = (np.stack(side["v"]).astype(float) for side in (first, second))
    left = left / np.linalg.norm(left, axis=1, keepdims=True)
    right = right / np.linalg.norm(right, axis=1, keepdims=True)
    size = left.shape[1]
    packed = np.stack([np.frombuffer(signs, np.uint8) for signs in second["signs"]])
    code = np.where(np.unpackbits(packed, axis=1, count=size), 1.0, -1.0) / math.sqrt(size)
    own = second["factor"].to_numpy()
    error = BOUND * np.sqrt(np.maximum(1 - own**2, 0) / max(size - 1, 1)) / own
    open_pairs = (left @ rotation(size, 0).T) @ code.T / own + error >= least
    result = np.full(open_pairs.shape, -2.0)
    for i in np.flatnonzero(open_pairs.any(axis=1)):
        those = np.flatnonzero(open_pairs[i])
        result[i, those] = right[those] @ left[i]
    return result


def _found(hit: np.ndarray, first: pd.DataFrame, second: pd.DataFrame, same: bool) -> list[pd.DataFrame]:
    """Links per node, and edges enough to connect what the links connect."""
    a, b = first["node"].to_numpy(), second["node"].to_numpy()
    out = [pd.DataFrame({"node": a, "links": hit @ second["copies"].to_numpy(), "to": a})]
    if not same:
        out.append(pd.DataFrame({"node": b, "links": first["copies"].to_numpy() @ hit, "to": b}))
    # Walk over the links, so that one edge per node is enough.
    fresh_a, fresh_b = np.ones(len(a), bool), np.ones(len(b), bool)
    for start in range(len(a)):
        todo = [(True, start)] if fresh_a[start] else []
        while todo:
            is_a, k = todo.pop()
            near = np.flatnonzero(hit[k] & fresh_b if is_a else hit[:, k] & fresh_a)
            (fresh_b if is_a else fresh_a)[near] = False
            if near.size:
                out.append(pd.DataFrame({"node": b[near] if is_a else a[near], "links": 0, "to": a[k] if is_a else b[k]}))
                todo += [(not is_a, int(x)) for x in near]
    return out


_LINKS = "node long, links long, to long"


def _compare_balls(min_cosine: float):
    limit = math.acos(min_cosine)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """Links between balls of two blocks, or within one; pairs of balls that link in part are marked ``open``."""
        frame = frame.sort_values("node", ignore_index=True)
        i, j = frame["i"].iloc[0], frame["j"].iloc[0]
        first, second = frame[frame["block"] == i], frame[frame["block"] == j]
        if first.empty or second.empty:
            return pd.DataFrame({"node": [], "links": [], "to": [], "open": []})
        reach = first["radius"].to_numpy()[:, None] + second["radius"].to_numpy()
        cosine = cosines(first, second, np.where(reach > 0, np.cos(np.minimum(limit + reach + MARGIN, math.pi)), min_cosine))
        if i == j:
            cosine = np.maximum(cosine, cosine.T)
            np.fill_diagonal(cosine, -2)
        angle = np.where(cosine > -2, np.arccos(np.clip(cosine, -1, 1)), np.inf)
        hit = np.where(reach > 0, angle + reach <= limit - MARGIN, cosine >= min_cosine)
        part = (reach > 0) & ~hit & (angle - reach <= limit + MARGIN)
        x, y = np.nonzero(np.triu(part) if i == j else part)
        out = pd.concat(_found(hit, first, second, i == j), ignore_index=True).assign(open=False)
        rest = pd.DataFrame({"node": first["node"].to_numpy()[x], "links": 0, "to": second["node"].to_numpy()[y], "open": True})
        return pd.concat([out, rest], ignore_index=True)

    return compare


def _compare_members(min_cosine: float):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """Links between members of a ball and vectors of balls that link with it in part."""
        first, second = frame[~frame["guest"]], frame[frame["guest"]]
        if first.empty or second.empty:
            return pd.DataFrame({"node": [], "links": [], "to": []})
        hit = cosines(first, second, np.float64(min_cosine)) >= min_cosine
        return pd.concat(_found(hit, first, second, False), ignore_index=True)

    return compare


def _angle(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda total, p: total + p)

    cosine = F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))
    return F.when(cosine < 1, F.acos(cosine)).when(cosine < 1 + MARGIN, 0.0)


def in_balls(members: DataFrame, min_cosine: float) -> DataFrame:
    """Adds ``ball``, the node of a pivot, and ``off``, the angle to it: at most half of what two linked vectors may have.

    All vectors of a ball therefore link with each other, without comparing them. The first pivot is the cluster's
    smallest node; the others are the smallest far from it for each choice of leading signs. A vector far from both is a
    ball of its own. ``off`` is 0 for pivots only, so that rounding never decides for a whole ball.
    """

    def near(rows: DataFrame, pivot: str) -> DataFrame:
        vectors = members.select(F.col("node").alias(pivot), F.col("v").alias("p"))
        apart = _angle(F.col("v"), F.col("p"))
        angle = F.when(F.col("node") == F.col(pivot), 0.0).when(apart.isNotNull(), F.greatest(apart, F.lit(MARGIN)))
        close = F.coalesce(angle <= math.acos(min_cosine) / 2 - MARGIN, F.lit(False))
        return rows.join(vectors, pivot).withColumn("off", angle).withColumn("close", close).drop("p")

    tried = near(members.withColumn("lead", F.shiftrightunsigned(F.col("code")[0], 64 - LEAD_BITS)), "cluster")
    central = tried.where("close").withColumn("ball", F.col("cluster"))
    far = tried.where("NOT close").drop("off", "close")
    apart = near(far.join(far.groupBy("cluster", "lead").agg(F.min("node").alias("pivot")), ["cluster", "lead"]), "pivot")
    apart = apart.withColumn("ball", F.when(F.col("close"), F.col("pivot")).otherwise(F.col("node")))
    apart = apart.withColumn("off", F.when(F.col("close"), F.col("off")).otherwise(0.0))
    columns = [*members.columns, "ball", "off"]
    return central.select(columns).unionByName(apart.select(columns))


def open_pairs(pairs: DataFrame, balls: DataFrame, members: DataFrame) -> GroupedData:
    """Groups of at most about ``BLOCK`` members of a ball and as many vectors of balls that link with it in part.

    The larger ball of a pair is the host, so that a big one isn't sent to each of its small neighbours.
    """
    sizes = balls.select("node", "size")
    sized = pairs.select("node", "to").join(sizes, "node").join(sizes.toDF("to", "to_size"), "to")
    a, b = F.struct("size", "node"), F.struct(F.col("to_size").alias("size"), F.col("to").alias("node"))
    ranked = sized.select(F.greatest(a, b).alias("host"), F.least(a, b).alias("guest"))
    ranked = ranked.select(F.col("host.node").alias("host"), F.col("host.size").alias("size"), F.col("guest.node").alias("ball"), F.col("guest.size").alias("guests"))
    parts = ranked.groupBy("host").agg(F.ceil(F.max("size") / BLOCK).alias("rows"), F.ceil(F.sum("guests") / BLOCK).alias("columns"))

    def dealt(side: DataFrame, guest: bool) -> DataFrame:
        own, across = ("columns", "rows") if guest else ("rows", "columns")
        place = F.pmod(F.xxhash64("node"), F.col(own)).alias(own)
        return side.select("host", F.lit(guest).alias("guest"), *_COMPARED, place, F.explode(F.sequence(F.lit(0), F.col(across) - 1)).alias(across))

    hosts = members.join(parts.withColumn("ball", F.col("host")), "ball")
    guests = members.join(ranked.select("host", "ball").join(parts, "host"), "ball")
    return dealt(hosts, False).unionByName(dealt(guests, True)).groupBy("host", "rows", "columns")


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links among embeddings of equal label: ``vec_id, n_links, component_id, kept``, one row per input row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Null labels and vectors that are null, empty,
    zero or hold null or non-finite components link with nothing; vectors of different sizes don't link.
    ``component_id`` is the smallest id reachable, the row's own without links. Equal vectors are compared
    once and counted as often as they occur.
    """
    ship_package(vectors.sparkSession)
    e = F.col("embedding")
    finite = F.forall(e, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(e, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(usable, e).alias("v"))
    groups = rows.where("v IS NOT NULL").groupBy("label", "v").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    node = F.coalesce("least", -F.abs(F.xxhash64("label", "v")))
    distinct = saved(groups.select(node.alias("node"), "least", "label", "v", "copies", _codes(F.col("v")).alias("c")).select("*", "c.*").drop("c"), "vectors")

    words = [F.col("code")[w] for w in range(CODE_WORDS)]
    keys = [
        F.xxhash64(F.lit(t), F.col("label"), F.size("v"), *[w.bitwiseAND(F.lit(m)) for w, m in zip(words, mask, strict=True)])
        for t, mask in enumerate(table_masks(min_cosine))
    ]
    coded = distinct.select(F.explode(F.array(*keys)).alias("bucket"), "node", *[w.alias(f"w{i}") for i, w in enumerate(words)])
    clusters = connected_components(bucket_edges(coded, code_radius(min_cosine))).withColumnRenamed("root", "cluster")

    members = saved(in_balls(distinct.join(clusters, "node"), min_cosine), "members")
    inside = members.groupBy("cluster", "ball").agg(F.sum("copies").alias("copies"), F.count("*").alias("size"), F.max("off").alias("radius"))
    centres = members.select(F.col("node").alias("ball"), "v", "signs", "factor")
    balls = saved(inside.join(centres, "ball").select("cluster", F.col("ball").alias("node"), "copies", "size", "radius", "v", "signs", "factor"), "balls")

    # Each ball meets every block of its cluster once.
    blocks = balls.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = balls.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = other.select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", *_COMPARED, "radius")
    both = saved(pairs.groupBy("cluster", "i", "j").applyInPandas(_compare_balls(min_cosine), _LINKS + ", open boolean"), "links")
    single = saved(open_pairs(both.where("open"), balls, members).applyInPandas(_compare_members(min_cosine), _LINKS), "links")

    of_ball = both.where("NOT open").groupBy(F.col("node").alias("ball")).agg(F.sum("links").alias("outside"))
    alone = single.groupBy("node").agg(F.sum("links").alias("apart"))
    counted = members.join(inside.select("ball", F.col("copies").alias("together")), "ball").join(of_ball, "ball", "left").join(alone, "node", "left")
    links = F.col("together") - F.col("copies") + F.coalesce("outside", F.lit(0)) + F.coalesce("apart", F.lit(0))
    counts = counted.select("node", links.alias("links"))
    edges = both.where("NOT open").select("node", "to").union(single.select("node", "to")).union(members.select("node", "ball"))
    reached = connected_components(edges.toDF("a", "b"))

    found = distinct.join(counts, "node", "left").join(reached, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = found.groupBy("root").agg(F.min("least").alias("component_id"))
    named = found.join(least, "root").select(
        F.col("label").alias("l"), F.col("v").alias("w"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    joined = rows.join(named, (F.col("label") == F.col("l")) & (F.col("v") == F.col("w")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
