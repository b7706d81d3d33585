"""Pack tokenized documents into fixed-length training sequences.

The packing works on counts of lengths, of which there are at most ``capacity``, so its plan is small
whatever the corpus holds. Large lengths are sorted, cut into groups of equal cardinality and rounded up
to the largest of their group (linear grouping, de la Vega and Lueker 1981). With so few sizes the best
mix of configurations is a small linear program, solved by column generation. The actual lengths then take
the places of the rounded ones, and everything else goes, longest first, where it fits best. Spark numbers
the documents of each length and looks their places up in the plan.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.common import saved
from aerolens.session import ship_package

CAPACITY = 2048
END_ID = 0
GROUPS = 24
RANKED_ROWS = 10_000  # per task when documents of one length are numbered
TOKENIZER_FILE = "byte_bpe_50k.json"
# How this vocabulary cuts text before merging; possessive, so no text makes it backtrack.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """Text to ids by the byte-level BPE of a tokenizers file.

    tiktoken runs the vocabulary, with the same ids at four times the speed; texts with millions of blanks in
    a row are beyond its splitter and go to tokenizers.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # The file writes each byte as a character: printable ones as themselves, the others from 256 up.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids

    return encode


def cut(n: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` ids: full ones, after a first one with what is over."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n, capacity))]


def token_pieces(text: Column, tokenizer: str, capacity: int = CAPACITY) -> Column:
    """Pieces of a tokenized text as an array of (piece, start, length, ids_crc32); null counts as empty."""

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def of(texts: pa.Array) -> pa.Array:
        encode = load_encoder(tokenizer)
        offsets, rows = [0], []
        for t in texts.to_pylist():
            ids = np.array([*encode(t or ""), END_ID], "<u4")
            rows += [(i, s, n, zlib.crc32(ids[s : s + n].tobytes())) for i, (s, n) in enumerate(cut(len(ids), capacity))]
            offsets.append(len(rows))
        table = np.array(rows, np.int64).reshape(-1, 4)
        columns = [pa.array(table[:, 0].astype(np.int32)), *(pa.array(table[:, i]) for i in (1, 2, 3))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32"]))

    return of(text)


def _best_configuration(sizes: list[int], worth: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of sizes that fits (an unbounded knapsack)."""
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.array(sizes)
    for room in range(min(sizes), capacity + 1):
        fits = np.flatnonzero(order <= room)
        value = best[room - order[fits]] + worth[fits]
        k = int(value.argmax())
        if value[k] > best[room - 1] + 1e-12:
            best[room], pick[room] = value[k], fits[k]
        else:
            best[room] = best[room - 1]
    config, room = np.zeros(len(sizes), np.int64), capacity
    while room >= min(sizes):
        if pick[room] < 0:
            room -= 1
            continue
        config[pick[room]] += 1
        room -= sizes[pick[room]]
    return config


def configurations(sizes: list[int], demand: list[int], capacity: int, rounds: int = 400) -> list[tuple[np.ndarray, int]]:
    """Configurations of a near-optimal packing and how often to use each, rounded down."""
    basis = np.diag([capacity // s for s in sizes]).astype(float)
    amount = np.linalg.solve(basis, demand)
    for _ in range(rounds):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = _best_configuration(sizes, worth, capacity)
        if new @ worth < 1 + 1e-7:
            break
        change = np.linalg.solve(basis, new)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        amount = np.maximum(amount - ratio[leaves] * change, 0)
        amount[leaves] = ratio[leaves]
        basis[:, leaves] = new
    return [(basis[:, i].astype(np.int64), int(amount[i] + 1e-6)) for i in range(len(sizes))]


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> np.ndarray:
    """Places for ``counts[length]`` items of each length.

    Returns runs as rows (length, first rank, first sequence, items per sequence, offset): from that rank
    on, items of that length fill consecutive sequences from the offset.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    given = dict.fromkeys(counts, 0)
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, how many alike)
    free: list[int] = []
    used = 0

    def offer(left: int, first: int, many: int) -> None:
        if left and many:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, many))

    def place(length: int, first: int, many: int, per: int, left: int) -> None:
        runs.append((length, given[length], first, per, capacity - left))
        given[length] += many

    # Large lengths in equal groups, longest first; each group is a list of [length, count].
    large = [[n, c] for n, c in sorted(counts.items(), reverse=True) if n > capacity // 3 and c]
    share = max(1, -(-sum(c for _, c in large) // groups)) if groups else 0
    grouped: list[list[list[int]]] = []
    filled = share
    for n, c in large if groups else []:
        while c:
            if filled == share:
                grouped.append([])
                filled = 0
            take = min(c, share - filled)
            grouped[-1].append([n, take])
            filled += take
            c -= take
    # Groups of one rounded size are one size.
    merged: dict[int, list[list[int]]] = {}
    for g in grouped:
        held = merged.setdefault(g[0][0], [])
        if held and held[-1][0] == g[0][0]:
            held[-1][1] += g.pop(0)[1]
        held.extend(g)
    sizes = list(merged)
    plan = configurations(sizes, [sum(c for _, c in merged[s]) for s in sizes], capacity) if sizes else []
    for config, times in plan:
        # The smallest place of a configuration stays open for whichever item fits it best.
        slots = [s for s, a in zip(sizes, config, strict=True) for _ in range(a)]
        slots = slots[: max(1, len(slots) - 1)]
        while times and slots:
            heads: dict[int, int] = {}
            for s in slots:
                heads[s] = heads.get(s, 0) + 1
            # As long as the longest item of every group stays the same, all sequences are alike.
            if any(sum(c for _, c in merged[s]) < a for s, a in heads.items()):
                break
            alike, lengths = times, []
            for s, a in heads.items():
                n, c = merged[s][0]
                if c >= a:
                    alike = min(alike, c // a)
                    lengths += [(s, n, a)]
                else:
                    alike = 1
                    need = a
                    for n, c in merged[s]:
                        lengths += [(s, n, min(need, c))]
                        need -= min(need, c)
                        if not need:
                            break
            left = capacity
            for s, n, a in lengths:
                place(n, used, a * alike, a, left)
                left -= a * n
                entry = next(e for e in merged[s] if e[0] == n)
                entry[1] -= a * alike
            for s in heads:
                merged[s] = [e for e in merged[s] if e[1]]
            offer(left, used, alike)
            used += alike
            times -= alike
    # The rest, longest first, each where the least stays free.
    for length in sorted(counts, reverse=True):
        while (n := counts[length] - given[length]) > 0:
            k = bisect_left(free, length)
            if k == len(free):
                per = capacity // length
                offer(capacity, used, -(-n // per))
                used += -(-n // per)
                continue
            left = free[k]
            first, many = room[left].pop()
            per = min(left // length, n)
            full = min(many, n // per)
            place(length, first, full * per, per, left)
            if not room[left]:
                del room[left]
                free.pop(k)
            offer(left, first + full, many - full)
            offer(left - per * length, first, full)
    return np.array(runs, np.int64).reshape(-1, 5)


def n_sequences(plan: np.ndarray, counts: dict[int, int]) -> int:
    """Sequences that a plan fills."""
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    end = np.where(np.r_[plan[1:, 0] == plan[:-1, 0], False], np.r_[plan[1:, 1], 0], [counts[n] for n in plan[:, 0].tolist()])
    return int((plan[:, 2] + -(-(end - plan[:, 1]) // plan[:, 3])).max(initial=0))


def _places(plan: np.ndarray):
    """Sequence and offset of (length, rank), looked up in the plan."""
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    key = (plan[:, 0] << 48) + plan[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def of(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (length, rank))
        run = plan[np.searchsorted(key, (n << 48) + r, side="right") - 1]
        at = r - run[:, 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + at // run[:, 3]), pa.array(run[:, 4] + at % run[:, 3] * n)], ["sequence_id", "offset"])

    return of


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document; returns one row per piece with its sequence and its offset there.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null or empty text is its
    end id alone. Null and repeated ids are packed like any other row. An empty table gives no rows.
    ``tokenizer`` is a tokenizers file; by default ``TOKENIZER_FILE`` in the folder ``TOKENIZER_DIR`` names.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = saved(docs.select("doc_id", F.inline(token_pieces(F.col("text"), path, capacity))), "pieces")
    # At most `capacity` rows: one per length.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(-(-sum(counts.values()) // RANKED_ROWS) or 1))
    dealt = pieces.withColumn("bucket", bucket)
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32"))
    ranked = dealt.withColumn("rank", within - 1).join(starts, ["length", "bucket"])
    place = _places(plan_packing(counts, capacity))(F.col("length"), F.col("first") + F.col("rank"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", place.alias("p")).select("doc_id", "piece", "start", "length", "ids_crc32", "p.*")
