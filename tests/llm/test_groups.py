"""Near-duplicate groups against brute force over all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from aerolens.llm import simhash, vectors
from aerolens.llm.components import connected_components


def roots(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(i) for i in range(n)]


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 400)] + [(5, 5)] + [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots(900, links)
    assert got == {i: expected[i] for pair in links if pair[0] != pair[1] for i in pair}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_within_the_radius_shares_a_table():
    masks = simhash.covering_masks(3)
    rng = random.Random(5)
    for _ in range(3000):
        bits = sum(1 << i for i in rng.sample(range(64), 3))
        assert any(bits & (m % 2**64) == 0 for m in masks)


def test_fingerprints_equal_those_from_sparks_own_hash(spark):
    texts = ["One two THREE four five", "a b", "one", "x y z x y z x y z", "Ärger ÄRGER über alles\tund\nmehr"]
    for text in texts:
        words = text.translate({c: c + 32 for c in range(65, 91)}).split()
        parts = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        hashes = [r[0] % 2**64 for r in spark.createDataFrame([(p,) for p in parts], "s string").select(F.xxhash64("s")).collect()]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text.encode()) == expected


def test_text_groups_equal_brute_force(spark):
    rng = random.Random(6)
    base = [" ".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(150)) for _ in range(12)]
    texts = [b.replace(" ", "  ", k) + (" tail" if k % 3 == 0 else "") for b in base for k in range(8)] + [None, "", " ", "one", "one two"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r for r in simhash.simhash_duplicates(docs).collect()}
    prints = [simhash.text_fingerprint(t.encode() if t is not None else None) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert [got[i]["component_id"] for i in range(len(texts))] == roots(len(texts), near)
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    kept = simhash.drop_near_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in got.values()})
    assert simhash.simhash_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((30, 24))
    data = np.concatenate([base + rng.standard_normal(base.shape) * 0.14 * k for k in (0, 0, 1, 1, 1, 1, 1)]).astype(np.float32)
    label = [int(i % 30 % 3) for i in range(len(data))]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(data, label, strict=True))]
    n = len(rows)
    odd = [(n, None, 1), (n + 1, [], 1), (n + 2, [0.0] * 24, 1), (n + 3, [float("nan")] * 24, 1), (n + 4, [None, 1.0], 1), (n + 5, rows[0][1], None)]
    got = {r["vec_id"]: r for r in vectors.vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = data.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer(label, label)
    np.fill_diagonal(near, False)
    component = roots(n, np.argwhere(near).tolist())
    assert near.sum() > 60
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(n)] == list(zip(near.sum(axis=1), component, strict=True))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(n, n + 6))


def test_blocks_of_a_large_cluster_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)
    rng = np.random.default_rng(8)
    data = rng.standard_normal(16) + rng.standard_normal((60, 16)) * 0.02
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    assert vectors.vector_links(frame).agg(F.min("n_links"), F.max("n_links"), F.max("component_id")).first() == (59, 59, 0)


def test_a_dense_cluster_is_counted_without_comparing_its_pairs(spark):
    rng = np.random.default_rng(9)
    data = rng.standard_normal(16) + rng.standard_normal((20_000, 16)) * 0.01
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    assert vectors.vector_links(frame).agg(F.min("n_links"), F.max("n_links"), F.max("component_id")).first() == (19_999, 19_999, 0)
    coded = frame.select(F.col("vec_id").alias("node"), F.lit(0).cast("long").alias("cluster"), F.col("embedding").alias("v"), vectors._codes(F.col("embedding")).alias("c"))
    assert vectors.in_balls(coded.select("node", "cluster", "v", "c.*"), 0.98).select("ball").distinct().count() == 1


def test_groups_around_the_threshold_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(10)
    centre = rng.standard_normal(12)
    shifts = rng.standard_normal((6, 12)) * 0.25
    data = np.concatenate([centre + s + rng.standard_normal((50, 12)) * spread for s, spread in zip(shifts, (0.01, 0.03, 0.06, 0.1, 0.2, 0.05), strict=True)])
    data = np.concatenate([data, data[:40] * 3, data[:20]])
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    got = {r["vec_id"]: r for r in vectors.vector_links(frame).collect()}
    component = roots(len(data), np.argwhere(near).tolist())
    assert 0.1 < near.mean() < 0.9
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(len(data))] == list(zip(near.sum(axis=1), component, strict=True))
