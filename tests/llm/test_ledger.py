"""Manifest, shards and filter audit against plain versions in Python."""

import hashlib
import random
import zlib
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from aerolens.llm import filter_audit, manifest, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, place string, digest string"


def _documents():
    """Invented rows: nulls in every column, copies, a long text, a repeated row, and columns named like the operators' own."""
    rng = random.Random(3)
    words = ["tide", "Wind", "RAIN", "sand #1", "a|b", "øre", "fog"]
    rows = []
    for i in range(150):
        text = rng.choice([None, "", "same text", " ".join(rng.choices(words, k=rng.choice([3, 60, 260])))])
        lang = rng.choice(["en"] * 8 + ["fr", "", None, "zz"])
        rows.append((i * 3, text, lang, rng.choice(["web", None]), None if text is None else len(text), "x", "y"))
    rows.append((9_000, "word " * 30_000, "de", "web", 150_000, "x", "y"))
    rows.append((None, "without an id", "en", "web", 13, "x", "y"))
    return [*rows, rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3)


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, extra=0):
    doc_id, text, lang, source, n_chars = row[:5]
    values = [doc_id, source, lang, None if n_chars is None else n_chars + extra, text]
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _climb(nodes):
    """The root of the nodes and each one's neighbours bottom up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            beside[i].append((other < place, nodes[other]) if other < len(nodes) else None)
            at[i] = place // 2
        nodes = [_hash(nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def _fold(node, beside):
    for other in beside:
        node = _hash([node]) if other is None else _hash([other[1], node] if other[0] else [node, other[1]])
    return node


@pytest.mark.parametrize("levels", [2, 9])
def test_manifest_equals_a_plain_tree(docs, levels):
    changed = F.col("doc_id") % 2 == 0
    got = manifest.dataset_manifest(docs, {"n_chars": F.col("n_chars") + F.when(changed, 1).otherwise(0)}, block_levels=levels).collect()

    rows = _documents()
    branches = sorted({r[2] for r in rows}, key=lambda b: (b is not None, b or ""))
    subroots, expected = [], []
    members = {b: sorted((r for r in rows if r[2] == b), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for b in branches}
    for b in branches:
        subroots.append(_climb([_leaf(r) for r in members[b]]))
    root, upper = _climb([s for s, _ in subroots])
    for b, (subroot, low), high in zip(branches, subroots, upper, strict=True):
        for row, path in zip(members[b], low, strict=True):
            beside = path + high
            extra = int(row[0] is not None and row[0] % 2 == 0 and row[4] is not None)
            proof = "".join(o[1] for o in beside if o)
            expected.append((row[0], _leaf(row), subroot, root, proof, _fold(_leaf(row, extra), beside), not extra, len(beside) if extra else 0))
    found = [(r.doc_id, r.leaf, r.subroot, r.root, "".join(n[1:] for n in r.proof), r.folded_root, r.verified, len(r.copies)) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert all(r.copies[-1] == r.folded_root for r in got if r.copies)


def test_manifest_of_one_document_is_its_leaf(spark):
    row = manifest.dataset_manifest(spark.createDataFrame([(1, "a", "en", "web", 1, "", "")], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof == row.copies == []


def _smallest_capacity(sizes, shards):
    """Over all ways to cut the list, by dynamic programming."""
    best = [0] + [sum(sizes)] * len(sizes)
    for _ in range(shards):
        best = [0] + [min(max(best[i], sum(sizes[i:j])) for i in range(j)) for j in range(1, len(sizes) + 1)]
    return best[-1]


@pytest.mark.parametrize("digits", [1, 4])
@pytest.mark.parametrize("shards", [1, 2, 5, 40])
def test_largest_shard_is_as_small_as_possible(docs, monkeypatch, digits, shards):
    monkeypatch.setattr(sharding, "FIRST_DIGITS", digits)
    rows = sharding.shard_documents(docs, shards).collect()
    texts = [r[1] or "" for r in _documents()]
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len(t.encode()) + 16, zlib.crc32(t.encode())) for t in texts)
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})
    fill = {}
    for r in rows:
        fill.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in fill.values())
    groups = {}
    for t in texts:
        groups[hashlib.sha256(t.encode()).hexdigest()] = groups.get(hashlib.sha256(t.encode()).hexdigest(), 0) + len(t.encode()) + 16
    alone = []
    for g in sorted(groups, key=groups.get, reverse=True)[: shards - 1]:
        if groups[g] * (shards - len(alone)) > sum(groups.values()) - sum(alone):
            alone.append(groups[g])
    others = [groups[g] for g in sorted(groups) if groups[g] not in alone]
    assert max(sum(r.size for r in part) for part in fill.values()) == max([*alone, _smallest_capacity(others, shards - len(alone))])
    assert set(fill) == set(range(shards))


def test_cuts_among_thousands_of_scattered_stretches(spark):
    groups = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.lit(100).cast("long").alias("bytes")).cache()
    assert sharding.smallest_capacity(groups, 150)[0] == 60_000 * 100 // 150


def test_shards_are_even_beside_a_group_that_fills_one(spark):
    rows = [(i, "copy " * 40 if i < 500 else f"text {i} " * 5) for i in range(1500)]
    sizes = [r["sum(size)"] for r in sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and sorted(sizes)[-2] < 1.05 * min(sizes)


def _failed(row, rows):
    doc_id, text = row[0], row[1] or ""
    words = text.split()
    earlier = any((r[1] or "") == text and r[0] is not None and (doc_id is None or r[0] < doc_id) for r in rows)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in text for c in "#$%&*|"),
        "E": earlier,
    }
    return {name for name, fails in tests.items() if fails}


def test_audit_equals_applying_the_filters(spark, docs):
    labels = [(i * 3, i % 2, int(i % 5 == 0)) for i in range(0, 150, 2)] + [(0, 0, 0), (None, 1, 1), (12, None, None)]
    got = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    rows = _documents()
    good = {i for i, quality, _ in labels if i is not None and quality == 1}
    toxic = {i for i, _, t in labels if i is not None and t == 1}
    failed = [(r[2] or "", r[0], _failed(r, rows)) for r in rows]
    expected, shapley = {}, {}
    for part in {p for p, _, _ in failed}:
        for order in permutations("ABCDE"):
            left = [(i, f) for p, i, f in failed if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                figures = (len(left), len(gone), sum(name in f for _, f in everyone) - len(gone), sum(f == {name} for _, f in everyone))
                expected[part, "".join(order), step] = (*figures, sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == expected and len(got) == len(expected)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got)


def test_empty_tables_give_no_rows(docs, spark):
    none = docs.where("false")
    assert manifest.dataset_manifest(none).isEmpty() and sharding.shard_documents(none).isEmpty()
    assert filter_audit.audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
