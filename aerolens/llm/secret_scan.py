"""Find leaked credentials, with a random forest that removes false alarms.

A scanner raises every value given to a credential's name, every private key block and every long token with
a digit in it. A forest judges these findings by their length, their changes between kinds of characters, the common
words in them, whether they are part of a path, and the words beside them. It learns from made-up texts whose secrets
are known, and from those findings of the corpus whose context leaves no doubt. Only well-known key formats pass
without its verdict. The trees are written out as SQL conditions, so scanning and redacting run inside one
projection, without joins or Python.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.common import hash_sample, saved
from aerolens.llm.matches import find_matches
from aerolens.llm.secret_examples import examples

CREDENTIAL_WORDS = "token(?!s|i)|secret(?!ar|i)|passw((or)?d)?|passphrase|pwd|api.?key|access.?key|private.?key|credential|bearer|auth(?!or(?!iz))"
PLACEHOLDERS = "example|sample|dummy|changeme|your|placeholder|xxxx|1234567890|abcdef"
# A credential's name with ':' or '=' and what may stand between these and the value.
NAMED = rf"""(?i:{CREDENTIAL_WORDS})[A-Za-z0-9_-]{{0,20}}["'\]]{{0,2}}\s{{0,3}}(?::\s?str(?:ing)?\s?)?[:=]{{1,2}}>?\s{{0,3}}(?i:(?:bearer|basic|token)\s)?["'`]?"""
# Names that speak of a credential but hold something else.
ABOUT = r"""(?i)(count|type|length|size|name|url|uri|path|file|field|hint|policy|limit|expir[a-z]*|expires_?(in|at))["'\]]{0,2}\s*[:=]{1,2}>?\s*["'`]?$"""

_KEY = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# A key block up to its end line or, where that is missing, as far as its lines go.
PEM = rf"-----BEGIN {_KEY}(?:(?:[^-]|-(?!----))*+-----END {_KEY}|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/]{{16,}}+=*+)++)"
# The cheap conditions come first, as most places fail them. A quoted value ends at its quote, others at a blank or the next URL parameter.
VALUE = (
    rf"""(?<=[:=>\s"'`])(?<=[:=>]\s{{0,3}}["'`]?|(?i:bearer|basic|token)\s["'`]?)(?<={NAMED})(?!(?i:bearer|basic|token|str|string)\s)"""
    r"""(?:(?<=")(?:[^"\\\r\n]|\\.)++(?=")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)"""
    r"""|(?![:=>])(?:[^\s"'`<>&,;]|&(?![A-Za-z0-9_.-]{1,40}=)|[,;](?![\s"'`]|$))++)"""
)
TOKEN = "A-Za-z0-9+/_-"
# '=' belongs to a token only as padding at its end; elsewhere it parts a name from its value.
LONG_TOKEN = rf"""(?<![{TOKEN}])(?=[A-Za-z+/_-]*+[0-9])[{TOKEN}]{{16,}}+(?:={{1,2}}+(?![="'{TOKEN}]))?+"""
CANDIDATE = f"{PEM}|{VALUE}|{LONG_TOKEN}"
# Words and fragments usual in names, addresses and identifiers, rare in random strings.
COMMON_WORDS = (
    "about access account address admin after archive article author backup before blog book build cache card category center "
    "change city class client code color comment config content country data date default detail document download edit email "
    "error event example export feature file first form game group guide health help history home house image import index "
    "info item journal label language last level library line link list local login mail main manager map media member menu "
    "message mobile model module money month music name network news number object office online order page paper parent part "
    "password path people person photo picture place play point post price print private process product profile program "
    "project public question radio record release remote report request research result review sample school science search "
    "section secure server service session setting share shop show size small social sound source sport start state station "
    "status stock store story street string student study style submit summary support system table target team test text "
    "theme time title tool topic total track travel type update upload user value version video view water week window word "
    "work world year"
).split()
SAMPLE_DOCS = 1_000_000  # documents searched for training findings
MAX_FINDINGS = 5_000  # of them used, at most; about as many as come from made-up texts
TREES, DEPTH, SEED = 20, 7, 7
MASK = "<secret>"
REPEATED = r"^(?=.*[0-9]).{8,}"  # secrets distinct enough to be masked wherever else they stand



def _matches(column: str, pattern: str) -> str:
    """``RLIKE`` with the pattern as an SQL literal."""
    literal = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return f"{column} RLIKE '{literal}'"


QUOTED = _matches("x.before", "[\"'`]$")
# Unquoted values that name a secret kept elsewhere, or none.
REFERENCE = rf"^(?i:none|null|nil|true|false|undefined|str|string|int|bytes|({CREDENTIAL_WORDS}))\W*$|^\$[{{(A-Z_]|^[{{%<\[(]|^[A-Za-z_.]+[(\[]|^[A-Za-z_]+(\.[A-Za-z_]+)+$"
# A bare word is a value right after '=', or alone on its line with its name; elsewhere it may be prose.
BARE_WORD = r"^[A-Za-z]+[.!?)]*$"
OWN_LINE = f"""({_matches("x.before", r"(^|[\r\n])[^\S\r\n]*(export )?[A-Za-z0-9_.-]+[^\S\r\n]*[:=][^\S\r\n]*$")} AND {_matches("x.after", r"^[^\S\r\n]*([\r\n]|$)")})"""
LITERAL = f"""({QUOTED} OR NOT ({_matches("x.value", REFERENCE)} OR {_matches("x.value", BARE_WORD)} AND NOT {_matches("x.before", "[^=\\s]=$")} AND NOT {OWN_LINE}))"""
# Addresses, paths, dates and times.
PLAIN_FORM = r"^([a-z]+://|/|\.{1,2}/)|^[a-z]+(/[a-z0-9._-]+)+$|^[0-9]{4}-[0-9]{2}-[0-9]{2}"
KEY_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]+|sk_live_[0-9A-Za-z]+)$|^-----BEGIN "

KNOWN_KEY = _matches("x.value", KEY_FORMAT)
# A random-looking value given to a credential's name is a secret; a token with no credential's name around it is none.
CERTAIN = f"""CASE WHEN {_matches("x.before", NAMED + "$")} AND NOT {_matches("x.before", ABOUT)} AND {_matches("x.value", "^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+_=]{20,}$")} THEN 1D
 WHEN NOT {_matches("concat(x.before, ' ', x.after)", f"(?i){CREDENTIAL_WORDS}")} AND NOT {KNOWN_KEY} THEN 0D END"""

# What the trees see of a finding x; all numbers.
FEATURES = {
    "characters": "length(x.value)",
    "kind_changes": "length(regexp_replace(x.value, '[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+', '.')) / length(x.value)",
    "digit_share": "length(regexp_replace(x.value, '[^0-9]', '')) / length(x.value)",
    "upper_share": "length(regexp_replace(x.value, '[^A-Z]', '')) / length(x.value)",
    "word_share": f"1 - length(regexp_replace(lower(x.value), '{'|'.join(sorted(COMMON_WORDS, key=len, reverse=True))}', '')) / length(x.value)",
    "in_path": "int(x.value LIKE '%/%' OR x.before RLIKE '[./:?&#]$' OR x.after RLIKE '^[./:?&#]')",
    "quoted": """int(x.before RLIKE '["\\'`]$' AND x.after RLIKE '^["\\'`]')""",
    "assigned": """int(x.before RLIKE '[:=]\\\\s*["\\']?$')""",
    "named": f"int({_matches('x.before', NAMED + '$')} AND NOT {_matches('x.before', ABOUT)})",
    "literal": f"int({LITERAL})",
    "plain_form": f"int({_matches('x.value', PLAIN_FORM)})",
    "credential_word": f"int(x.before RLIKE '(?i)({CREDENTIAL_WORDS})[^a-zA-Z]*$')",
    "credential_near": f"int(x.before RLIKE '(?i){CREDENTIAL_WORDS}' OR x.after RLIKE '(?i){CREDENTIAL_WORDS}')",
    "placeholder": f"int(x.value RLIKE '(?i){PLACEHOLDERS}' OR x.before RLIKE '(?i){PLACEHOLDERS}')",
}


def findings(text: Column) -> Column:
    """Everything the scanner raises, as an array of places, values and contexts."""
    return find_matches(text, CANDIDATE)


def _with_features(found: DataFrame, *more: Column) -> DataFrame:
    return found.select("x", *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()], *more)


def example_findings(spark: SparkSession, made: list[tuple[str, str | None]]) -> DataFrame:
    """Findings in made-up texts with their features and ``secret``: 1.0 if the value is the text's secret, else 0.0."""
    found = spark.createDataFrame(made, "text string, value string").select("value", F.explode(findings(F.col("text"))).alias("x"))
    return _with_features(found, F.coalesce((F.col("x.value") == F.col("value")).cast("double"), F.lit(0.0)).alias("secret"))


def labelled_findings(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, max_findings: int = MAX_FINDINGS) -> DataFrame:
    """Findings to train on, with their features and ``secret``: those in made-up texts, and certain ones of the corpus.

    The latter come from about ``sample_docs`` documents, or all if there are no more, and are at most
    ``max_findings``, chosen by a hash of value and context.
    """
    found = hash_sample(docs, sample_docs, "doc_id").where(F.col("text").rlike(CANDIDATE)).select(F.explode(findings(F.col("text"))).alias("x"))
    certain = _with_features(found, F.expr(CERTAIN).alias("secret")).where("secret IS NOT NULL")
    return example_findings(docs.sparkSession, examples()).union(certain.orderBy(F.xxhash64("x"), "x").limit(max_findings))


def _tree_sql(lines: list[str]) -> str:
    """One printed tree as a nested condition over ``f``, the array of features."""
    line = lines.pop(0)
    if m := re.match(r"Predict: (.+)", line):
        return m[1]
    feature, bound = re.match(r"If \(feature (\d+) <= (.+)\)", line).groups()
    low = _tree_sql(lines)
    lines.pop(0)
    return f"IF(f[{feature}] <= {float(bound)!r}D, {low}, {_tree_sql(lines)})"


def fit_forest(labelled: DataFrame) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings."""
    # Training reads its rows several times; the texts are scanned for them once.
    sample = saved(labelled.select(*FEATURES, "secret"), "findings")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    return RandomForestClassifier(labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="0.6").fit(rows)


def forest_sql(model: RandomForestClassificationModel) -> str:
    """The share of trees that vote for a secret, as SQL over ``x``; well-known key formats have all votes."""
    trees = re.split(r"Tree \d+ \(weight .*\):", model.toDebugString)[1:]
    votes = " + ".join(_tree_sql([x.strip() for x in t.strip().splitlines()]) for t in trees)
    features = ", ".join(f"double({sql})" for sql in FEATURES.values())
    return f"IF({KNOWN_KEY}, 1D, element_at(transform(array(array({features})), f -> double({votes}) / {len(trees)}), 1))"


def train_forest(labelled: DataFrame) -> str:
    """Fit the forest and write it out as SQL."""
    return forest_sql(fit_forest(labelled))


def scan_secrets(docs: DataFrame, forest: str) -> DataFrame:
    """One row per finding: ``doc_id, start, end, value_sha256, votes, secret``, places in code points.

    Null and empty texts have no findings; repeated rows are reported each. The value itself is not
    passed on, only its hash.
    """
    found = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", F.explode(findings(F.col("text"))).alias("x"))
    judged = found.select("doc_id", "x", F.expr(forest).alias("votes"))
    return judged.select("doc_id", "x.start", "x.end", F.sha2("x.value", 256).alias("value_sha256"), "votes", (F.col("votes") > 0.5).alias("secret"))


def mask_secrets(docs: DataFrame, forest: str) -> DataFrame:
    """The documents in their own columns, every secret's value replaced by ``MASK``.

    ``n_chars``, where there is such a column, follows the text. No document is dropped.
    """
    secret = F.expr(f"filter(found, x -> ({forest}) > 0.5)")
    shown = F.expr(f"transform(found, x -> IF(({forest}) > 0.5, '{MASK}', x.value))")
    placed = F.array_join(F.zip_with(F.split("row.text", CANDIDATE, -1), shown, lambda b, v: F.concat(b, F.coalesce(v, F.lit("")))), "")
    again = F.filter(secret, lambda x: x["value"].rlike(REPEATED))
    clean = F.aggregate(again, placed, lambda t, x: F.replace(t, x["value"], F.lit(MASK)))
    found = F.when(F.col("text").rlike(CANDIDATE), findings(F.col("text")))
    marked = docs.select(F.struct("*").alias("row"), found.alias("found"))
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(clean)
    masked = marked.select("row", text.alias("clean"))
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns}
    columns["text"] = F.col("clean")
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("clean") == F.col("row.text"), columns["n_chars"]).otherwise(F.length("clean").cast(kind))
    return masked.select(*[value.alias(c) for c, value in columns.items()])
