"""The whole corpus pipeline over a small table with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number long, row string"


def _documents():
    """Invented texts: good prose, near-copies, junk, a made-up credential, nulls, a repeated row, and columns named like the operators' own."""
    rng = random.Random(12)
    words = "river stone garden window letter morning train bridge paper winter market harbour music story light cloud".split()
    rows = []
    for i in range(120):
        text = " ".join(rng.choice(words) + rng.choice(["", "s", "ed"]) for _ in range(rng.randrange(60, 160)))
        rows.append((i, text + ".", "en", rng.choice(["web", "books", None])))
    rows += [(200 + i, rows[i][1] + " ", "en", "web") for i in range(10)]  # copies but for a blank
    rows.append((300, rows[50][1] + ' The file says api_key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" and goes on.', "en", "web"))
    rows += [(400 + i, "buy now " * rng.randrange(30, 60), "en", "web") for i in range(20)]
    rows += [(500, None, None, None), (501, "", "en", "web"), (None, rows[60][1] + " It has no id and ends in another way.", "en", "books")]
    rows.append(rows[70])
    return [(*r, None if r[1] is None else len(r[1]), 7, "x") for r in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(_documents(), SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(120)] + [(400 + i, 0, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_take_effect_one_after_another(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        left[name] = docs.collect()
    good, single, clean, mixed = left.values()
    ids = {r["doc_id"] for r in good}
    assert set(range(120)) <= ids and None in ids and not ids & set(range(400, 420)) and not ids & {500, 501}
    assert sorted(r["doc_id"] for r in single if r["doc_id"] is not None and r["doc_id"] < 400) == [*range(120), 300]
    texts = {r["doc_id"]: r["text"] for r in clean}
    assert "9f8e7d6c5b4a" not in texts[300] and "api_key" in texts[300] and len(clean) == len(single)
    assert all(texts[r["doc_id"]] == r["text"] for r in single if r["doc_id"] != 300)
    assert {r["doc_id"] for r in mixed} <= set(texts) and mixed


def test_run_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert places and all(p["n"] == p["end"] <= 2048 for p in places)


def test_an_empty_table_gives_no_rows(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder}/labels.parquet").where("false").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
