"""Shards of nearly equal bytes in which equal texts stay together.

A text with so many copies that it is above an even share gets a shard of its own. The others are ordered by their
digest, and each shard takes a contiguous stretch of that order: equal texts can't be parted, a document's shard
follows from its own digest and a few cuts, and every shard is a fair mixture. The smallest capacity that lets the
shards hold everything is found by binary search, each guess being checked greedily: fill a shard, cut, go on.

The search needs sums over stretches of digests, not the texts. It starts with the stretches of the first
``FIRST_DIGITS`` hex digits, and splits by one digit more only those in which a cut may fall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import saved
from aerolens.llm.ordering import with_places

SHARDS = 40
ROW_BYTES = 16  # counted for each document besides its text
FIRST_DIGITS = 4
AFTER_DIGITS = "g"  # sorts after every hex digit


@dataclass
class Stretches:
    """Ordered stretches of digests: the digits each begins with, the bytes up to its end, and whether it holds several texts."""

    digits: np.ndarray
    ends: np.ndarray
    open: np.ndarray

    def fill(self, capacity: int, shards: int, hopeful: bool, start: int = 0) -> list[int]:
        """Where the shards end when each is filled up to the capacity.

        What lies inside an open stretch is unknown: the ends are lower bounds, or upper bounds if ``hopeful``.
        """
        cuts = []
        for _ in range(shards):
            reach = start + capacity
            at = int(np.searchsorted(self.ends, reach, "right"))
            inside = hopeful and at < len(self.ends) and self.open[at]
            start = max(start, reach if inside else int(self.ends[at - 1]) if at else 0)
            cuts.append(start)
        return cuts

    def capacity(self, shards: int, hopeful: bool) -> int:
        """The smallest capacity at which the shards reach the end."""
        total = int(self.ends[-1])
        low, high = -(-total // shards), total
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, hopeful)[-1] == total:
                high = middle
            else:
                low = middle + 1
        return low


def large_texts(groups: DataFrame, shards: int) -> list[str]:
    """Digests of the texts that are above an even share of all not larger, so that each needs a shard of its own."""
    total, alone = groups.agg(F.sum("bytes")).first()[0] or 0, []
    for row in groups.orderBy(F.desc("bytes"), "digest").take(shards - 1):
        if row["bytes"] * (shards - len(alone)) <= total:
            break
        alone.append(row["digest"])
        total -= row["bytes"]
    return alone


def _sums(groups: DataFrame, digits: int) -> list:
    """Bytes and number of texts of each stretch of so many first digits, in order."""
    return groups.groupBy(F.substring("digest", 1, digits).alias("digits")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("texts")).orderBy("digits").collect()


def smallest_capacity(groups: DataFrame, shards: int) -> tuple[int, Stretches]:
    """The smallest capacity for the groups (``digest`` in hex, ``bytes``), and stretches fine enough to cut there.

    What reaches the driver is a row per stretch: 65,536 at first, then a few for each one split. As errors add up
    from cut to cut, up to about the square of the number of shards are split at a time.
    """
    found = {r["digits"]: (r["bytes"], r["texts"]) for r in _sums(groups, FIRST_DIGITS)}
    digits = FIRST_DIGITS
    while True:
        names = sorted(found)
        ends = np.cumsum([found[n][0] for n in names], dtype=np.int64)
        stretches = Stretches(np.array(names), ends, np.array([found[n][1] > 1 for n in names]))
        least, most = (stretches.capacity(shards, hopeful) for hopeful in (True, False))
        starts = np.r_[0, ends[:-1]]
        unsure = np.zeros(len(names), bool)
        for low, high in zip(stretches.fill(least, shards, hopeful=False), stretches.fill(most, shards, hopeful=True), strict=True):
            unsure |= stretches.open & (starts < high) & (ends > low)
        if not unsure.any():
            return most, stretches
        digits += 1
        split = [str(names[i]) for i in np.flatnonzero(unsure)]
        within = F.lit(False)
        for length in {len(name) for name in split}:  # a list for each length, as a condition for each stretch may nest too deep
            within |= F.substring("digest", 1, length).isin([name for name in split if len(name) == length])
        for name in split:
            del found[name]
        found |= {r["digits"]: (r["bytes"], r["texts"]) for r in _sums(groups.where(within), digits)}


def even_cuts(stretches: Stretches, capacity: int, shards: int) -> list[str]:
    """Digests at which to cut so that the capacity holds and each shard takes an even share of what is left."""
    ends, total = stretches.ends, int(stretches.ends[-1])
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        after = int(np.searchsorted(ends, start, "right"))
        high = int(np.searchsorted(ends, start + capacity, "right")) - 1
        low = int(np.abs(ends - (start + (total - start) / (left + 1))).argmin())
        low = min(max(min(low, len(ends) - 1 - left), after), high)  # while texts are left, no shard stays empty
        while low < high:  # the first cut from which the other shards reach the end
            middle = (low + high) // 2
            if stretches.fill(capacity, left, hopeful=False, start=int(ends[middle]))[-1] == total:
                high = middle
            else:
                low = middle + 1
        start = int(ends[low])
        cuts.append(str(stretches.digits[low]) + AFTER_DIGITS)
    return cuts


def shard_of(groups: DataFrame, shards: int) -> Column:
    """The shard of a ``digest``, for the groups of equal texts (``digest``, ``bytes``)."""
    alone, cuts = large_texts(groups, shards), []
    rest = groups.where(~F.col("digest").isin(alone))
    if not rest.isEmpty():
        capacity, stretches = smallest_capacity(rest, shards - len(alone))
        cuts = even_cuts(stretches, capacity, shards - len(alone))
    before = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<string>"), lambda cut: cut < F.col("digest")))
    own = F.array_position(F.array(*map(F.lit, alone)).cast("array<string>"), F.col("digest")).cast("int")
    return F.when(own > 0, own - 1).otherwise(before + len(alone))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of the shards: the id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The largest shard is as small as it can be with equal texts in one shard. ``size`` is the text's bytes in
    UTF-8 plus ``ROW_BYTES``; null and empty texts are equal. ``slot`` numbers a shard's documents from 0 in the
    order of their ids, null ids first. With fewer different texts than shards, some shards stay empty; an empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("digest")
    )
    rows = saved(rows, "sizes")
    groups = saved(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "groups")
    placed = with_places(rows.withColumn("shard", shard_of(groups, shards)), "shard", "id", "digest")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("place").alias("slot"))
