"""Log-probability of texts under a unigram model over all segmentations.

A word is a path through the lattice of its pieces: its probability is the sum over every way to cut it into
pieces of an existing vocabulary, each piece weighted by how often the training words use it. Words seen in
training are entries of the vocabulary themselves, so a frequent word is one cheap step and an unknown one is
still spelled out. A forward recursion in log space adds up the ways.

Word counts grow with the corpus and stay in tables. The most frequent words, up to a fixed number, are sent to
every task and settle most tokens where the text is read; only the others travel to meet their counts.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import map_batches, saved

PIECES_FILE = "piece_bpe_32k.model"
FREQUENT_WORDS = 100_000
HELD_WORDS = 400_000  # distinct words a task counts before it passes them on
START = "▁"  # marks the first piece of a word


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "c"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            counts.update((text or b"").lower().split())
            if len(counts) > HELD_WORDS:
                yield flush()
    yield flush()


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _count_pieces(path: str):
    """How many of the distinct words use each piece, cut the vocabulary's own way.

    Spelling serves for words not seen before, and those resemble the many rare words, not the few common ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _vocabulary(path)
        used = np.zeros(model.get_piece_size())
        for batch in batches:
            words = [w.decode() for w in batch.column(0).to_pylist()]
            for ids in model.encode(words, num_threads=1):
                np.add.at(used, ids, 1)
        seen = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(used[seen].astype(np.int64))], ["piece", "c"])

    return count


class PieceLattice:
    """Natural-log probability of a word summed over all its segmentations."""

    def __init__(self, path: str, used: dict[int, int], words: int):
        model = _vocabulary(path)
        size = model.get_piece_size()
        total = sum(used.values()) + size
        # Each step either ends the word or takes a piece.
        self.end = math.log((words + 1) / (words + 1 + total))
        going_on = math.log(total / (words + 1 + total))
        weight = {i: math.log((used.get(i, 0) + 1) / total) + going_on for i in range(size)}
        self.pieces = {model.id_to_piece(i): w for i, w in weight.items() if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): w for i, w in weight.items() if model.is_byte(i)}
        self.longest = max(map(len, self.pieces), default=1)

    def log_probability(self, word: str) -> float:
        text = START + word
        pieces, longest, exp = self.pieces, self.longest, math.exp
        forward = [0.0]
        for j in range(1, len(text) + 1):
            ways = [forward[i] + pieces[part] for i in range(max(0, j - longest), j) if (part := text[i:j]) in pieces]
            if text[j - 1] not in pieces:
                # A character outside the vocabulary is spelled in bytes.
                ways.append(forward[j - 1] + sum(self.bytes.get(b, -20.0) for b in text[j - 1].encode()))
            top = max(ways)
            forward.append(top + math.log(sum([exp(w - top) for w in ways])) if len(ways) > 1 else top)
        return forward[-1] + self.end


def _spell(lattice: PieceLattice):
    """``log_probability`` of a binary column; null stays null."""

    @F.arrow_udf("double")
    def of(words: pa.Array) -> pa.Array:
        return pa.array([None if w is None else lattice.log_probability(w.decode()) for w in words.to_pylist()], pa.float64())

    return of


def score_texts(docs: DataFrame, training: DataFrame, pieces: str | None = None) -> DataFrame:
    """Log10 probabilities of whole texts: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    Both tables have ``doc_id`` and ``text``; the model learns from ``training`` alone. Tokens are the words,
    A-Z in lower case, and one end per text; null texts are their end. ``base_score`` is that of single words
    with one added to each count, ``score`` that of the lattice. ``pieces`` is a sentencepiece file, by default
    ``PIECES_FILE`` in the folder ``TOKENIZER_DIR`` names. Repeated rows are scored each; without training texts
    every token is unknown.
    """
    path = pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    counted = saved(map_batches(training.select("text"), _count_words, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")), "words")
    total = counted.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count_if(F.col("c") == 1)).first()
    words, distinct, once = total
    ends = training.count()
    tokens, kinds = words + ends, distinct + (ends > 0)
    rows = map_batches(counted.select("word"), _count_pieces(path), "piece long, c long").groupBy("piece").agg(F.sum("c").alias("c")).collect()  # one per piece at most
    spell = _spell(PieceLattice(path, {r["piece"]: r["c"] for r in rows}, distinct))

    # The chance of a new word is that of the words seen once (Good and Turing).
    new = min(max((once + 1) / (words + 2), 1e-6), 1 - 1e-6) if words else 1.0
    end = (ends + 1) / (tokens + 2)
    per_token = math.log10(tokens + kinds + 1)
    seen_share = F.lit((1 - new) / max(words, 1)) * F.coalesce("c", F.lit(0))
    word_score = F.log10(F.lit(1 - end) * (seen_share + F.lit(new) * F.exp("spelled")))
    # Very long words underflow; there the spelled part stands alone.
    word_score = F.when(F.col("spelled") > -700, word_score).otherwise(
        F.when(seen_share > 0, F.log10(F.lit(1 - end) * seen_share)).otherwise((F.col("spelled") + math.log(new) + math.log(1 - end)) / math.log(10))
    )
    # Every distinct word is spelled once, here; later only words outside this table.
    known_words = saved(counted.withColumn("spelled", spell(F.col("word"))), "spelled")
    # Counts in steps of a sixth of a doubling make a few hundred levels at most; whole levels are taken from the top while
    # they hold no more than FREQUENT_WORDS together.
    level = F.floor(F.log2("c") * 6)
    least, held = math.inf, 0
    for row in sorted(known_words.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > FREQUENT_WORDS:
            break
        least = row["level"]
    top = known_words.where(level >= F.lit(float(least))).select("word", "c", word_score.alias("s"))
    frequent = {bytes(r["word"]): (r["c"], r["s"]) for r in top.collect()}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over a text's frequent words, and a list of the others."""
        logs = {w: (math.log10(c + 1), s) for w, (c, s) in frequent.items()}
        for batch in batches:
            sums, offsets, others, times = [], [0], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                n, base, score = 0, 0.0, 0.0
                found = (text or b"").lower().split()
                for word, k in Counter(found).items():
                    if known := logs.get(word):
                        n, base, score = n + k, base + k * known[0], score + k * known[1]
                    else:
                        others.append(word)
                        times.append(k)
                offsets.append(len(others))
                sums.append((len(found), n, base, score))
            cols = list(zip(*sums, strict=True)) or [[]] * 4
            rare = pa.StructArray.from_arrays([pa.array(others, pa.binary()), pa.array(times, pa.int32())], ["word", "k"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()), pa.array(cols[2], pa.float64()), pa.array(cols[3], pa.float64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rare)],
                ["doc_id", "words", "known", "base", "score", "rare"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {id_type}, words long, known long, base double, score double, rare array<struct<word: binary, k: int>>"
    read = saved(map_batches(docs.select("doc_id", "text"), look_up, shape).withColumn("row", F.monotonically_increasing_id()), "scored")
    pairs = read.select("row", F.inline("rare")).join(known_words.withColumnRenamed("spelled", "known_as"), "word", "left")
    pairs = pairs.withColumn("spelled", F.coalesce("known_as", spell(F.when(F.col("c").isNull(), F.col("word")))))
    c = F.coalesce("c", F.lit(0))
    rest = pairs.select("row", "k", c.alias("n"), word_score.alias("s")).groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("k")).otherwise(0)).alias("k2"), F.sum(F.col("k") * F.log10(F.col("n") + 1)).alias("b2"), F.sum(F.col("k") * F.col("s")).alias("s2")
    )
    n = F.col("words") + 1
    return read.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        n.alias("n_tokens"),
        (F.col("known") + F.coalesce("k2", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("b2", F.lit(0.0)) + math.log10(ends + 1) - n * per_token).alias("base_score"),
        (F.col("score") + F.coalesce("s2", F.lit(0.0)) + math.log10(end)).alias("score"),
    )
