"""Quality filtering by a learned decision list over text statistics.

Sequential covering: a rule is a conjunction of thresholds on statistics, grown on one part of the
labelled rows until it covers hardly any good text, pruned on the other part, and kept if it stays
precise there. The rows it covers are set aside and the next rule is grown on what is left. The list is
emitted as one ordered Spark conditional expression, readable and free of Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import hash_sample
from aerolens.session import ship_package

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SAMPLE_ROWS = 20_000  # labelled rows the rules are learned from, at most
MIN_PRECISION = 0.97
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_same")

# What rules may test: name and SQL over the counts, all safe on empty texts. None depends on a text's
# length by itself, as the share of distinct words would: it falls in any long text.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "same_as_previous": "n_same / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``width`` words found at least twice, the first time included."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    count: dict = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    covered, upto = 0, 0
    for i, w in enumerate(windows):
        if count[w] > 1:
            covered += i + width - max(i, upto)
            upto = i + width
    return covered


def _counts(text: bytes, n_chars: int) -> tuple[int, ...]:
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        n_chars - len(text) + len(joined),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(joined) - len(joined.translate(None, UPPER)),
        len(joined) - len(joined.translate(None, b"!?")),
        sum(map(bytes.__eq__, words, words[1:])),
    )


def text_counts(text: Column) -> Column:
    """Counts of a text as a struct of longs (``COUNTS``); a null text counts as empty."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def of(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        rows = [_counts(t, n) for t, n in zip(texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist(), strict=True)]
        table = np.array(rows, np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(COUNTS))], list(COUNTS))

    return of(text)


@dataclass(frozen=True)
class Test:
    measure: str
    above: bool
    bound: float

    def holds(self, data: dict[str, np.ndarray]) -> np.ndarray:
        return data[self.measure] >= self.bound if self.above else data[self.measure] <= self.bound

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.above else '<='} {self.bound!r}D"


def _covers(rule: list[Test], data: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(t.holds(data) for t in rule)])


def _grow(data: dict[str, np.ndarray], bad: np.ndarray, max_tests: int) -> list[Test]:
    """Add the test with the largest information gain until no good row is covered."""
    rule: list[Test] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < max_tests and (inside & ~bad).any():
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for name, values in data.items():
            for bound in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, 33))):
                for test in (Test(name, True, float(bound)), Test(name, False, float(bound))):
                    now = inside & test.holds(data)
                    p, n = (now & bad).sum(), (now & ~bad).sum()
                    if p and (g := p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))) > gain:
                        best, gain = test, g
        if best is None:
            break
        # The bound moves halfway to the nearest value on its other side, clear of both.
        hit, values = best.holds(data) & inside, data[best.measure]
        if (inside & ~hit).any():
            ends = (values[hit].min(), values[inside & ~hit].max()) if best.above else (values[hit].max(), values[inside & ~hit].min())
            best = Test(best.measure, best.above, float(sum(ends) / 2))
        # A tighter bound on a measure replaces the looser one.
        rule = [t for t in rule if (t.measure, t.above) != (best.measure, best.above)] + [best]
        inside &= best.holds(data)
    return rule


def learn_rules(data: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_tests: int = 4) -> list[list[Test]]:
    """The ordered rules; each covers bad rows, and at least ``MIN_PRECISION`` of what it covers is bad.

    Two rows of three grow rules, the third prunes and judges them. No rules without both kinds of row.
    """
    rules: list[list[Test]] = []
    prune = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules and bad[~prune].any() and not bad.all():
        grown = _grow({k: v[~prune] for k, v in data.items()}, bad[~prune], max_tests)
        held = {k: v[prune] for k, v in data.items()}

        def worth(rule: list[Test], held: dict = held, truth: np.ndarray = bad[prune]) -> float:
            hit = _covers(rule, held, len(truth))
            return ((hit & truth).sum() - (hit & ~truth).sum()) / max(hit.sum(), 1)

        rule = max((grown[:k] for k in range(len(grown), 0, -1)), key=worth, default=[])
        hit = _covers(rule, data, len(bad))
        if not rule or (hit & bad).sum() < 5 or (hit & bad).sum() < MIN_PRECISION * hit.sum() or worth(rule) < 2 * MIN_PRECISION - 1:
            break
        rules.append(rule)
        data, bad, prune = {k: v[~hit] for k, v in data.items()}, bad[~hit], prune[~hit]
    return rules


def rules_sql(rules: list[list[Test]], counts: str) -> str:
    """The decision list as SQL over the struct ``counts``: true for texts to keep."""
    import re

    if not rules:
        return "true"
    arms = " ".join(f"WHEN {' AND '.join(t.sql() for t in rule)} THEN false" for rule in rules)
    return re.sub(r"\b(" + "|".join(COUNTS) + r")\b", lambda m: f"{counts}.{m[1]}", f"CASE {arms} ELSE true END")


def train_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[list[Test]]:
    """Learn rules from at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null in either are ignored.
    """
    ship_package(docs.sparkSession)
    picked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    picked = hash_sample(picked, sample_rows, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    # The picked rows are bounded by sample_rows, so they can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "quality", text_counts(F.col("text")).alias("c"))
    frame = (
        rows.select("doc_id", "quality", "c.*")
        .select("doc_id", "quality", *[F.expr(sql).alias(name) for name, sql in MEASURES.items()])
        .toPandas()
        .sort_values(["doc_id", "quality", *MEASURES])
    )
    return learn_rules({m: frame[m].to_numpy(float) for m in MEASURES}, frame["quality"].to_numpy() == 0)


def base_failed(counts: str) -> Column:
    """Too short, or too much of it repeated."""
    return F.expr(f"{counts}.n_words < {MIN_WORDS} OR 100 * {counts}.n_repeat_words > {MAX_REPEAT_PERCENT} * {counts}.n_words")


def quality_verdicts(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """Counts and verdict per row: ``doc_id``, the first five counts, ``base_failed`` and ``kept``.

    Null and blank texts have no words and fail. Repeated rows are judged alike, each on its own.
    """
    ship_package(docs.sparkSession)
    counted = docs.select("doc_id", text_counts(F.col("text")).alias("c"))
    return counted.select("doc_id", *[f"c.{c}" for c in COUNTS[:5]], base_failed("c").alias("base_failed"), F.expr(rules_sql(rules, "c")).alias("r")).select(
        "doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & F.col("r")).alias("kept")
    )


def keep_good(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """The documents that pass, in their own columns."""
    ship_package(docs.sparkSession)
    judged = docs.select(F.struct("*").alias("row"), text_counts(F.col("text")).alias("c"))
    return judged.where(~base_failed("c") & F.expr(rules_sql(rules, "c"))).select("row.*")
