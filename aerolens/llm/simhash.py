"""Near-duplicate texts by SimHash, with covering masks that miss no pair within the radius.

A text's fingerprint holds, per bit, the majority over the hashes of its word shingles. Texts whose
fingerprints differ in at most ``radius`` bits are linked, and linked texts form groups.

The masks come from a covering code: bit position i gets a non-zero vector p(i) of ``radius + 1``
bits, and the table of vector v keeps the positions where <p(i), v> is odd. For any ``radius``
positions some v is orthogonal to all their vectors, so the table of v ignores just those bits and the
pair meets there. Each table keeps about half of the bits, so strangers hardly ever meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.buckets import bucket_edges
from aerolens.llm.common import numbered, saved
from aerolens.llm.components import connected_components
from aerolens.session import ship_package

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BITS = 64


def text_fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, HASH_SEED) for p in parts), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a string column, as the long with the same 64 bits."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The bit masks of all tables, as signed 64-bit integers."""
    vectors = range(1, 2 ** (radius + 1))
    masks = []
    for v in vectors:
        mask = sum(1 << i for i in range(BITS) if (vectors[i % len(vectors)] & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def fingerprint_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Group distinct fingerprints (column ``fingerprint``): returns ``node`` and ``root`` for the linked ones."""
    value = F.col("fingerprint")
    keys = [F.xxhash64(F.lit(t), value.bitwiseAND(F.lit(m))) for t, m in enumerate(covering_masks(radius))]
    rows = prints.select(F.explode(F.array(*keys)).alias("bucket"), value.alias("id"), value.alias("code"))
    return connected_components(bucket_edges(rows, radius))


def simhash_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Fingerprint and group of every row: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own if it has none. Null and
    blank texts share fingerprint 0 and are linked like any other. Rows with a null id get their group's
    smallest id, null if the group has no other. Repeated rows are returned as often as they occur.
    Exact copies meet as one fingerprint before any bucket is made.
    """
    ship_package(docs.sparkSession)
    rows = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = fingerprint_groups(first.select("fingerprint"), radius).withColumnRenamed("node", "fingerprint")
    rooted = first.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Keep one document of each group, the one with the smallest id (null ids last), in its own columns."""
    rows = numbered(docs, "numbered")
    key = F.struct(F.col(f"row.`{id_col}`").isNull().alias("n"), F.col(f"row.`{id_col}`").alias("i"), F.col("number").alias("k"))
    groups = simhash_duplicates(rows.select(key.alias("key"), F.col(f"row.`{text_col}`").alias("text")), "key", "text")
    chosen = groups.where("key = component_id").select(F.col("key.k").alias("number"))
    return rows.join(chosen, "number", "left_semi").select("row.*")
