"""Regular-expression matches with their places, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 64  # characters kept on either side of a match
BLOCK = 64  # matches per block; each has a character at least, so a block covers the context of its neighbour
MATCH = "struct<start: int, end: int, value: string, before: string, after: string>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def find_matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, left to right, as an array of ``MATCH``; null text has none.

    ``start`` and ``end`` count code points, the end excluded. ``before`` and ``after`` are the text around a match,
    other matches included. Write patterns possessively and so that a search can't restart inside a run it has
    rejected, or long runs take quadratic time.

    A match's place follows from the lengths of all that lies before it. They are summed within blocks of matches and
    then over the blocks, so that a text with very many matches takes time in proportion.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def piece(between: Column, value: Column) -> Column:
        return F.struct(between.alias("b"), value.alias("v"), (F.length(between) + F.length(value)).alias("n"))

    def paired(x: Column) -> Column:
        """Each match with the text before it, and what follows the last one."""
        pieces = F.zip_with(F.slice(x["between"], 1, F.size(x["found"])), x["found"], piece)
        return F.struct(pieces.alias("all"), F.element_at(x["between"], -1).alias("rest"))

    def dealt(x: Column) -> Column:
        """Blocks of pieces, each with its whole text and length."""

        def block(start: Column) -> Column:
            own = F.slice(x["all"], start, BLOCK)
            rest = F.when(start + BLOCK > F.size(x["all"]), x["rest"]).otherwise("")
            whole = F.concat(F.array_join(F.transform(own, lambda p: F.concat(p["b"], p["v"])), ""), rest)
            return F.struct(own.alias("own"), whole.alias("whole"), _total(F.transform(own, lambda p: p["n"])).alias("n"))

        return F.transform(F.sequence(F.lit(1), F.size(x["all"]), F.lit(BLOCK)), block)

    def around(blocks: Column) -> Column:
        """Each block with its place, and its text with the context from both neighbours."""

        def one(b: Column, i: Column) -> Column:
            head = F.coalesce(F.right(F.get(blocks, i - 1)["whole"], F.lit(CONTEXT)), F.lit(""))
            tail = F.coalesce(F.left(F.get(blocks, i + 1)["whole"], F.lit(CONTEXT)), F.lit(""))
            ends = F.transform(b["own"], lambda p, k: _total(F.transform(F.slice(b["own"], 1, k + 1), lambda q: q["n"])))
            at = _total(F.transform(F.slice(blocks, 1, i), lambda q: q["n"]))
            return F.struct(b["own"].alias("own"), ends.alias("ends"), at.alias("at"), F.length(head).alias("shift"), F.concat(head, b["whole"], tail).alias("text"))

        return F.transform(blocks, one)

    def matches(b: Column) -> Column:
        def match(p: Column, end: Column) -> Column:
            start = end - F.length(p["v"])
            first = F.greatest(b["shift"] + start - CONTEXT, F.lit(0))
            before = F.substring(b["text"], first + 1, b["shift"] + start - first)
            after = F.substring(b["text"], b["shift"] + end + 1, F.lit(CONTEXT))
            return F.struct((b["at"] + start).alias("start"), (b["at"] + end).alias("end"), p["v"].alias("value"), before.alias("before"), after.alias("after"))

        return F.zip_with(b["own"], b["ends"], match)

    split = F.struct(found.alias("found"), F.split(text, pattern, -1).alias("between"))
    listed = _let(_let(_let(split, paired), dealt), lambda blocks: F.flatten(F.transform(around(blocks), matches)))
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast(f"array<{MATCH}>"))
