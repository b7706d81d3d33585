"""Link binary codes that share a bucket, without listing pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolens.llm.common import map_batches


def link_within(ids: np.ndarray, codes: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups chained by steps of at most ``radius`` bits: (a member's id, the ids it leads to).

    ``codes`` has one row of unsigned 64-bit words per id. Every code found leaves the rest at once, so a
    dense group costs a few passes, not all its pairs.
    """
    while ids.size > 1:
        root, todo = ids[0], [codes[0]]
        ids, codes = ids[1:], codes[1:]
        while todo and ids.size:
            near = np.bitwise_count(codes ^ todo.pop()).sum(axis=1, dtype=np.int64) <= radius
            if near.any():
                yield root, ids[near]
                todo.extend(codes[near])
                ids, codes = ids[~near], codes[~near]


def _edges(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Edges inside each bucket; rows arrive sorted by bucket, and a bucket may span batches."""

    def inside(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if keys.size else keys
        ends = np.r_[starts[1:], keys.size]
        a, b = [], []
        for i in np.flatnonzero(ends - starts > 1):
            part = table[starts[i] : ends[i]]
            for root, found in link_within(part[:, 1], part[:, 2:].view(np.uint64), radius):
                a.append(np.full(found.size, root))
                b.append(found)
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    rest = None
    for batch in batches:
        if batch.num_rows:
            new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            rest = new if rest is None else np.concatenate([rest, new])
            cut = np.searchsorted(rest[:, 0], rest[-1, 0])
            yield from inside(rest[:cut])
            rest = rest[cut:]
    if rest is not None:
        yield from inside(rest)


def bucket_edges(rows: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect, within each bucket, all ids whose codes chain together.

    ``rows`` has longs only: the bucket, the id, then the words of the code. Ids are distinct in a bucket.
    """
    bucket = rows.columns[0]
    dealt = rows.repartition(bucket).sortWithinPartitions(bucket)
    return map_batches(dealt, lambda batches: _edges(batches, radius), "a long, b long")
