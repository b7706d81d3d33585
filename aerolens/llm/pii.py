"""Find personal data: four kinds by their form, further identifiers by the contexts these stand in.

Entities found by form are the seeds. The words before a seed make a lexical pattern, and the other
identifier-like strings in the same pattern are its instances. Confidence passes back and forth over this
graph: a pattern is as good as its known instances agree, an instance as good as the patterns that hold it.
Instances of high confidence are reported too. Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import saved
from aerolens.llm.matches import find_matches

# Each pattern finds what the plain form beside it finds; possessive, and only from where a run begins or the
# last match ended, so that long runs of the same characters take linear time.
KINDS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([ -]?[0-9])+ of 16 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_LUHN = """aggregate(sequence(1, length(d)), 0, (s, i) -> s + CASE WHEN i % 2 = 1 THEN int(substr(d, -i, 1))
 ELSE 2 * int(substr(d, -i, 1)) - IF(int(substr(d, -i, 1)) > 4, 9, 0) END) % 10 = 0"""
_DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": f"x.value RLIKE '^{_PART}([.]{_PART}){{3}}$'",
    "card": _LUHN.replace("length(d)", f"length({_DIGITS})").replace("substr(d,", f"substr({_DIGITS},"),
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
}
# Looser forms of what may be personal data, judged by context: addresses without a domain's dot or spelled out,
# short groups of digits joined by blanks, brackets, dots or hyphens, and strings of at least six digits without blanks.
_AT, _DOT = r"(?:@|\x20(?:at|[(\[]at[)\]])\x20)", r"(?:\.|\x20(?:dot|[(\[]dot[)\]])\x20)"
LOOSE_EMAIL = rf"(?<![A-Za-z0-9@._%+-])[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++|{_AT}[A-Za-z0-9-]++(?={_DOT}[A-Za-z0-9]))(?:{_DOT}[A-Za-z0-9-]++)*+"
LOOSE_NUMBER = r"(?<![A-Za-z0-9@._%+/-])(?<![0-9][\x20(])(?=(?:[\x20().-]{0,3}[0-9]){6})\(?[0-9]{1,6}+(?:[\x20().-]{1,3}[0-9]{2,6}+){1,6}+(?![A-Za-z0-9@])"
LONG_STRING = r"(?<![A-Za-z0-9@._%+/-])(?=(?:[A-Za-z@._%+/-]*+[0-9]){6})[A-Za-z0-9@._%+/-]*[A-Za-z0-9]"
IDENTIFIER = f"{LOOSE_EMAIL}|{LOOSE_NUMBER}|{LONG_STRING}"
# Dates, times, UUIDs and hashes are known to be no personal data and speak against a pattern.
NO_IDENTIFIER = (
    r"^([0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}([T\x20].*)?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?=.*[a-fA-F])([0-9a-f]{32,}|[0-9A-F]{32,}))$"
)
OTHER = -1  # the kind of such strings
CONTEXT_WORDS = 2
MIN_SEEDS = 5  # different known instances a pattern must hold
MIN_CONFIDENCE = 0.9


def with_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``base``, the entities by form in order of kind and place; kinds may overlap."""
    text = F.col("text")
    found = docs.select("doc_id", "text", *[find_matches(text, pattern).alias(kind) for kind, pattern in KINDS.items()])
    parts = [
        f"transform(filter({kind}, x -> {VALID[kind]}), x -> struct({k} AS kind, x.start, x.end, x.value, x.before))" for k, kind in enumerate(KINDS)
    ]
    return found.select("doc_id", "text", F.expr(f"concat({', '.join(parts)})").alias("base"))


def _context() -> Column:
    """The last words before a match, in lower case: the lexical pattern. Numbers count as 0 and addresses as @."""
    before = F.regexp_replace(F.lower("x.before"), r"[^\x20\x09-\x0D]*@[a-z0-9.-]*[a-z0-9]", "@")
    before = F.regexp_replace(before, r"[0-9](?:[\x20().-]*+[0-9])*+", "0")
    return F.trim(F.regexp_extract(before, rf"((?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]+){{{CONTEXT_WORDS}}})[^\x20\x09-\x0D]*$", 1))


def score_graph(occurrences: DataFrame) -> DataFrame:
    """Confidence of instances that aren't seeds: ``value``, ``kind`` and ``confidence``, above the limit only.

    ``occurrences`` has ``pattern``, ``value`` and ``kind``, null where the kind is unknown and ``OTHER`` for what
    is no personal data. A pattern's confidence in a kind is the share of that kind among its known instances;
    unknown ones don't count against it. It counts from ``MIN_SEEDS`` known instances on, those found in earlier
    rounds included, and the rounds go on until one finds the same instances as an earlier one. An instance's confidence is one minus the chance that all its patterns are wrong. Addresses
    are found as emails only, and emails only among addresses.
    """
    edges = saved(occurrences.where("pattern != ''").groupBy("pattern", "value").agg(F.max("kind").alias("seed")), "patterns")
    seeds = edges.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("confidence")).distinct()
    is_address = F.col("value").rlike(_AT)
    known, states = seeds, []
    while True:
        held = edges.join(known, "value").groupBy("pattern", "kind").agg(F.sum("confidence").alias("sum"), F.count("*").alias("instances"))
        totals = held.groupBy("pattern").agg(F.sum("sum").alias("total"))
        share = F.col("sum") / F.col("total")
        good = held.join(totals, "pattern").where((F.col("kind") != OTHER) & (F.col("instances") >= MIN_SEEDS) & (share >= MIN_CONFIDENCE))
        sure = good.select("pattern", "kind", F.least(share, F.lit(1 - 1e-9)).alias("p"))
        fits = edges.where("seed IS NULL").join(sure, "pattern").where(is_address == (F.col("kind") == list(KINDS).index("email")))
        found = fits.groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("p"))))).alias("confidence"))
        found = saved(found.where(F.col("confidence") >= MIN_CONFIDENCE), "instances")
        state = found.agg(F.count("*"), F.sum(F.xxhash64("value", "kind").cast("decimal(20,0)"))).first()
        if state in states:
            return found
        states.append(state)
        known = seeds.union(found)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The counts and the hash are of the entities found by form; ``spans`` lists these and those found by
    context as ``kind:start:end``, by kind and place, in code points with the end excluded. Null texts are
    empty. Repeated rows are reported each.
    """
    scanned = with_spans(docs).select("doc_id", "base", find_matches(F.col("text"), IDENTIFIER).alias("ids"))
    free = F.filter("ids", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    rows = saved(scanned.select("doc_id", "base", free.alias("ids"), F.monotonically_increasing_id().alias("row")), "spans")
    seeds = rows.select("row", F.explode("base").alias("x")).select(_context().alias("pattern"), "x.value", "x.kind")
    others = rows.select("row", F.explode("ids").alias("x")).select("row", _context().alias("pattern"), "x.value", "x.start", "x.end")
    found = score_graph(seeds.union(others.select("pattern", "value", F.when(F.col("value").rlike(NO_IDENTIFIER), OTHER))))
    best = found.groupBy("value").agg(F.max_by("kind", F.struct("confidence", -F.col("kind"))).alias("kind"))
    added = others.join(best, "value").groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    every = F.when(F.col("added").isNull(), base).otherwise(F.array_sort(F.concat(base, F.col("added"))))
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = {k})))").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return rows.join(added, "row", "left").select("doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), _listed(every).alias("spans"))
