"""A hash tree over a dataset, whose versions share every node that a change leaves alone.

Each document is a leaf. The leaves of a branch (a language) pair up level by level to the branch's root, and the
branches' roots pair up the same way to the root of the dataset, which stands for every byte of it. Whoever holds
the root can check one document from its leaf and the nodes beside its path, without the other documents.

A changed leaf makes a new version of the tree by path copying: only the leaf's ancestors are made anew, and the
version points to the old nodes for all the rest. The tree is built in aligned blocks of a few levels, one
group each, whatever the branch's size; the tops of blocks are the leaves of the blocks above. A version starts in
the block of its leaf and goes on through the blocks above by their nodes beside the path, row by row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import saved
from aerolens.llm.ordering import with_places
from aerolens.session import ship_package

BLOCK_LEVELS = 9
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEFT, RIGHT = "<", ">"  # on which side of the path a neighbour stands


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 (hex) of the values in order, each with its length in bytes before it, so that none runs into the next."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(children: str) -> str:
    return hashlib.sha256(children.encode()).hexdigest()


def build_levels(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes of each level, the leaves first. A node without a partner climbs alone."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def neighbours(levels: list[list[str]], at: int) -> list[str]:
    """The node beside the path from a leaf to the top on each level, marked with its side; empty where there is none."""
    found = []
    for nodes in levels[:-1]:
        beside = at ^ 1
        found.append("" if beside >= len(nodes) else (LEFT if beside < at else RIGHT) + nodes[beside])
        at >>= 1
    return found


def copy_path(leaf: str, beside: list[str]) -> list[str]:
    """The ancestors of a changed leaf in the version it makes, bottom up; all other nodes are shared."""
    copies, node = [], leaf
    for other in beside:
        node = _digest(other[1:] + node if other.startswith(LEFT) else node + other[1:])
        copies.append(node)
    return copies


def _block(table: pa.Table, height: int) -> pa.Table:
    """Build one block of at most ``height`` levels: each leaf's neighbours, the copied nodes of its version, and the block's top."""
    table = table.sort_by("place")
    leaves, found = table["digest"].to_pylist(), table["found"].to_pylist()
    width = table["width"][0].as_py()
    levels = build_levels(leaves, min(height, (width - 1).bit_length()))
    beside = [neighbours(levels, i) for i in range(len(leaves))]
    copies = [[] if new == old else copy_path(new, b) for new, old, b in zip(found, leaves, beside, strict=True)]
    strings = pa.list_(pa.string())
    for name, column in (("beside", pa.array(beside, strings)), ("copies", pa.array(copies, strings)), ("top", pa.array([levels[-1][0]] * len(leaves)))):
        table = table.append_column(name, column)
    return table


def _paths(nodes: DataFrame, widest: int, height: int) -> DataFrame:
    """Climb from nodes to the roots of their branches.

    ``nodes`` has ``branch``, ``place``, ``width``, ``digest``, ``found`` and any other columns, and keeps them;
    added are ``beside`` (up to the branch's root), ``copies`` (within the node's own block) and ``top``, the
    branch's root.
    """
    block = F.shiftright("place", height)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema]
    schema = ", ".join([*kept, "beside array<string>", "copies array<string>", "top string"])
    blocks = saved(nodes.groupBy("branch", block.alias("block")).applyInArrow(lambda table: _block(table, height), schema), "blocks")
    if widest <= 1 << height:
        return blocks
    first = blocks.where(F.col("place") % (1 << height) == 0)
    tops = first.select("branch", block.alias("place"), F.ceil(F.col("width") / (1 << height)).alias("width"), F.col("top").alias("digest"), F.col("top").alias("found"))
    above = _paths(tops, -(-widest >> height), height)
    above = above.select("branch", F.col("place").alias("block"), F.col("beside").alias("higher"), F.col("top").alias("root"))
    joined = blocks.withColumn("block", block).join(above, ["branch", "block"])
    return joined.select(*nodes.columns, F.concat("beside", "higher").alias("beside"), "copies", F.col("root").alias("top"))


def _climb(start: Column, beside: Column) -> Column:
    """``start`` and its ancestors bottom up, by the nodes beside the path."""

    def parent(node: Column, other: Column) -> Column:
        digest = F.substring(other, 2, 64)
        return F.sha2(F.when(other.startswith(LEFT), F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(beside, F.array(start), lambda done, other: F.concat(done, F.array(parent(F.element_at(done, -1), other))))


def dataset_manifest(docs: DataFrame, found: dict[str, Column] | None = None, columns: tuple[str, ...] = LEAF_COLUMNS, id_col: str = "doc_id", branch_col: str = "lang", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Root, proof and check of every document.

    ``found`` gives columns as they stand in the copy under check, the others being unchanged. Returned per row:

    - the id, ``leaf``, ``subroot`` (of its branch) and ``root``;
    - ``proof``: the nodes beside the path from leaf to root, marked ``<`` or ``>``, empty where there is none;
    - ``copies``: the ancestors that the row's change makes anew, bottom up; empty if nothing changed;
    - ``folded_root``: the root of the version with the row as found, and ``verified``: whether it is the root.

    A null value is a value of its own, and the null branch comes first. Rows go by id, null ids first; repeated
    ids go by leaf, and rows equal in all columns are leaves of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    seen = [(found or {}).get(c, F.col(c)) for c in columns]
    branch = F.coalesce(F.concat(F.lit("="), F.col(branch_col).cast("string")), F.lit(""))  # null before the empty string
    leaves = saved(docs.select(F.col(id_col).alias("id"), branch.alias("branch"), leaf_digest([F.col(c) for c in columns]).alias("digest"), leaf_digest(seen).alias("found")), "leaves")

    def climbed(nodes: DataFrame) -> DataFrame:
        return _paths(nodes, nodes.agg(F.max("width")).first()[0] or 0, block_levels)

    low = climbed(with_places(leaves, "branch", "id", "digest"))
    subroots = low.where("place = 0").select(F.lit("").alias("branch"), F.col("branch").alias("of"), F.col("top").alias("digest"), F.col("top").alias("found"))
    high = climbed(with_places(subroots, "branch", "of")).select(F.col("of").alias("branch"), F.col("beside").alias("higher"), F.col("top").alias("root"))
    rows = low.join(high, "branch").withColumn("proof", F.concat("beside", "higher"))

    # A version goes on from its last copy in the leaf's own block; what is unchanged goes on from the shared node.
    done = F.size("copies")
    start = F.when(done > 0, F.element_at("copies", -1)).otherwise(F.col("found"))
    ancestors = _climb(start, F.slice("proof", done + 1, F.size("proof")))
    changed = F.col("found") != F.col("digest")
    return rows.withColumn("ancestors", ancestors).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "proof",
        F.when(changed, F.concat("copies", F.slice("ancestors", 2, F.size("ancestors")))).otherwise(F.array().cast("array<string>")).alias("copies"),
        F.element_at("ancestors", -1).alias("folded_root"),
        (F.element_at("ancestors", -1) == F.col("root")).alias("verified"),
    )
